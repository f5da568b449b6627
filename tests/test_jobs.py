"""Tests for batch job outputs, preservation of existing data, status tracking and failure recovery."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.builders import (
    MONDAY,
    THURSDAY,
    TUESDAY,
    WEDNESDAY,
    write_feed_file,
    frame,
    make_trade,
    values,
)
from tests.made_up_market import to_csv_line
from tickloom.plans.incremental import IncrementalLoader
from tickloom.plans.warehouse import Warehouse

WEEK = [MONDAY, TUESDAY, WEDNESDAY, THURSDAY]
FRIDAY = THURSDAY.replace(day=THURSDAY.day + 1)


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse.at(spark, str(tmp_path / "warehouse"))


def read_bid_movements(warehouse: Warehouse) -> dict:
    return dict(values(warehouse.analytics.read(), "trade_dt", "bid_pr_mv"))


def read_job_statuses(warehouse: Warehouse) -> list[str]:
    return [
        status for _, status in values(warehouse.job_status.read(), "job_id", "status")
    ]


def add_corrupt_file(directory: str) -> None:
    """Add an invalid Parquet file so that any read of ``directory`` fails."""
    Path(directory, "part-spoilt.parquet").write_text("made unreadable for the test")


def test_nested_paths_with_same_suffix_are_tracked_as_distinct_files(spark, tmp_path):
    paths = [f"csv/{day}/X/09/part.txt" for day in (MONDAY, TUESDAY)]
    for path in paths:
        write_feed_file(
            tmp_path, path, [to_csv_line(make_trade("16:00", 9)), "not a tick"]
        )
        loader = IncrementalLoader(spark, str(tmp_path / "log"))
        assert [
            loader.load_new_files({"csv": str(tmp_path / "csv")}) for _ in range(2)
        ] == [1, 0]
    assert values(loader.ledger.read(), "file_path", "line_count") == [
        (path, 2) for path in paths
    ]
    assert values(loader.log.quarantine.read(), "file_path") == paths
