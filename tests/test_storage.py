"""Tests for Parquet tables, job status, scratch storage and feed files."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, raise_error

from tests.builders import (
    MONDAY,
    TUESDAY,
    WEDNESDAY,
    list_parquet_files,
    write_feed_file,
    frame,
    make_trade,
    make_trades_df,
    values,
)
from tests.faults import InjectedFailure, stopping_at
from tickloom.concurrency import run_concurrently
from tickloom.schema import LINE_SCHEMA, TRADE_SCHEMA
from tickloom.session import preferring
from tickloom.sources.feeds import delivered_path, read_lines, restore_files
from tickloom.sources.job_status import JobStatus
from tickloom.sources.scratch import (
    CHECKPOINT_SETTING,
    materialize,
    new_scratch_path,
    scratch_scope,
)
from tickloom.sources.table import ParquetTable


@pytest.fixture
def table(spark, tmp_path):
    trades_table = ParquetTable(spark, str(tmp_path / "trades"), TRADE_SCHEMA)
    trades_table.overwrite(
        make_trades_df(make_trade("10:00", 1), make_trade("10:00", 2, TUESDAY))
    )
    return trades_table


def doubled(rows):
    return rows.withColumn("trade_pr", (col("trade_pr") * 2).cast("decimal(18,6)"))


def test_unwritten_table_is_empty(spark, tmp_path):
    unwritten_table = ParquetTable(spark, str(tmp_path / "none"), TRADE_SCHEMA)
    assert (unwritten_table.read().collect(), unwritten_table.sessions()) == ([], [])
    assert unwritten_table.read().schema == TRADE_SCHEMA


def test_replace_partitions_preserves_other_partitions(table):
    monday_files = list_parquet_files(f"{table.path}/trade_dt={MONDAY}")
    table.replace_partitions(
        make_trades_df(
            make_trade("10:00", 3, TUESDAY), make_trade("10:00", 4, WEDNESDAY)
        )
    )
    assert values(table.read(), "trade_pr") == [1, 3, 4]
    assert table.sessions() == [MONDAY, TUESDAY, WEDNESDAY]
    assert monday_files <= list_parquet_files(table.path)


def test_fingerprint_changes_only_for_rewritten_session(table):
    before = dict(table.fingerprints().collect())
    table.replace_partitions(make_trades_df(make_trade("10:00", 2, TUESDAY)))
    after = dict(table.fingerprints().collect())
    assert [before[session] == after[session] for session in (MONDAY, TUESDAY)] == [
        True,
        False,
    ]


def test_update_can_empty_session_and_write_null_date_partition(table):
    table.update(
        lambda existing_df: make_trades_df(make_trade("10:00", 5, trade_dt=None)),
        [MONDAY, None],
    )
    table.update(doubled, [None])
    assert values(table.read(), "trade_dt", "trade_pr") == [(None, 10), (TUESDAY, 2)]
    assert not list_parquet_files(f"{table.path}.journal")


def test_update_interrupted_during_publish_is_recovered_exactly_once(table):
    with stopping_at(ParquetTable, "_publish"), pytest.raises(InjectedFailure):
        table.update(doubled, [MONDAY])
    # Simulate the worst-case crash: the old files are deleted but the new ones are not yet published.
    for data_file in list_parquet_files(f"{table.path}/trade_dt={MONDAY}"):
        data_file.unlink()
    table.recover()
    assert values(table.read(), "trade_dt", "trade_pr") == [(MONDAY, 2), (TUESDAY, 2)]
    table.replace_partitions(make_trades_df(make_trade("10:00", 7)))
    table.recover()
    assert values(table.read([MONDAY]), "trade_pr") == [7]


def test_update_failure_before_journal_commit_leaves_table_unchanged(table):
    with pytest.raises(Exception, match="unusable"):
        table.update(
            lambda existing_df: existing_df.withColumn(
                "symbol", raise_error("unusable").cast("string")
            ),
            [MONDAY],
        )
    table.recover()
    assert values(table.read(), "trade_pr") == [1, 2]


@pytest.mark.usefixtures("either_way")
def test_ordered_table_is_sorted_across_partition_files(spark, tmp_path):
    ticks = [
        make_trade(f"10:{minute * 7 % 60:02}", 1, session)
        for minute in range(60)
        for session in (MONDAY, TUESDAY)
    ]
    ticks += [make_trade("10:30", 1)] * 40 + [
        make_trade("11:00", 1, WEDNESDAY),
        make_trade("10:00", 1, WEDNESDAY),
    ]
    ParquetTable(spark, str(tmp_path), TRADE_SCHEMA, order_by=["event_tm"]).overwrite(
        make_trades_df(*ticks)
    )
    for session in (MONDAY, TUESDAY, WEDNESDAY):
        part_files = sorted(list_parquet_files(tmp_path / f"trade_dt={session}"))
        stored_timestamps = [
            timestamp
            for part_file in part_files
            for timestamp in pq.read_table(part_file)["event_tm"].to_pylist()
        ]
        assert stored_timestamps == sorted(
            tick["event_tm"] for tick in ticks if tick["trade_dt"] == session
        )


def test_job_status_keeps_one_row_per_job(spark, tmp_path):
    status = JobStatus(spark, str(tmp_path / "status"))
    assert status.lookup("first") is None
    with pytest.raises(InjectedFailure), status.tracking("first", "second"):
        raise InjectedFailure
    with status.tracking("first"):
        pass
    assert values(status.read(), "job_id", "status") == [
        ("first", "success"),
        ("second", "failed"),
    ]
    assert status.succeeded(["first", "second", "third"]) == {"first"}
    assert status.lookup("first").updated_time > status.lookup("second").updated_time


def test_concurrent_status_writes_lose_no_rows(spark, tmp_path):
    job_ids = ["", "a/b=c", "A/B=C", *(f"job {index}" for index in range(5))]
    run_concurrently(
        spark,
        *(
            partial(
                JobStatus(spark, str(tmp_path / "status")).record, "success", job_id
            )
            for job_id in job_ids
        ),
    )
    assert values(
        JobStatus(spark, str(tmp_path / "status")).read(), "job_id"
    ) == sorted(job_ids)


def test_status_write_preserves_other_jobs_files_and_reads_do_not_write(
    spark, tmp_path
):
    status = JobStatus(spark, str(tmp_path / "status"))
    status.record("success", "first")
    first_job_files = list_parquet_files(tmp_path)
    status.record("failed", "second")
    paths_before_read = set(tmp_path.rglob("*"))
    with stopping_at(ParquetTable, "recover"), stopping_at(ParquetTable, "_write"):
        assert status.read().count() == 2 and status.succeeded(["first", "second"]) == {
            "first"
        }
    assert first_job_files < paths_before_read == set(tmp_path.rglob("*"))


def test_scratch_scope_deletes_only_tables_created_within_it(spark):
    def create_scratch_file() -> Path:
        return Path(
            urlparse(materialize(spark.range(3), "numbers").inputFiles()[0]).path
        )

    outer_file = create_scratch_file()
    with scratch_scope(spark):
        inner_files = run_concurrently(spark, create_scratch_file, create_scratch_file)
    assert [path.exists() for path in (outer_file, *inner_files)] == [
        True,
        False,
        False,
    ]


def test_preferred_config_is_unset_on_exit_and_does_not_override_existing_value(spark):
    config_key = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    with pytest.raises(InjectedFailure), preferring(spark, config_key, "1k"):
        with preferring(spark, config_key, "2k"):
            assert spark.conf.get(config_key) == "1k"
        assert spark.conf.get(config_key) == "1k"
        raise InjectedFailure
    assert spark.conf.get(config_key, None) is None


def test_cluster_requires_shared_checkpoint_directory():
    mock_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    mock_spark = SimpleNamespace(
        sparkContext=mock_context, conf={CHECKPOINT_SETTING: "hdfs:///shared/"}
    )
    assert new_scratch_path(mock_spark, "closes").startswith("hdfs:///shared/closes-")
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(SimpleNamespace(sparkContext=mock_context, conf={}), "closes")


def test_run_concurrently_waits_for_remaining_actions_before_raising(spark):
    def fail():
        raise InjectedFailure

    counts = []
    with pytest.raises(InjectedFailure):
        run_concurrently(spark, fail, lambda: counts.append(spark.range(5).count()))
    assert counts == [5]


def collect_raw_lines(spark, feed_dir) -> list[tuple[str, str]]:
    lines_df = read_lines(spark, str(feed_dir)).withColumn(
        "file_path", delivered_path()
    )
    return values(lines_df, "file_path", "raw_line")


def test_reading_feed_files_preserves_paths_and_all_lines(spark, tmp_path):
    write_feed_file(tmp_path, "csv/2024-03-04/a b+c%20.txt", ["one", "", "one"])
    write_feed_file(tmp_path, "csv/2024-03-05/other.txt", ["two"])
    first_day_lines = [
        ("csv/2024-03-04/a b+c%20.txt", line) for line in ("", "one", "one")
    ]
    assert collect_raw_lines(spark, tmp_path / "csv") == [
        *first_day_lines,
        ("csv/2024-03-05/other.txt", "two"),
    ]
    assert collect_raw_lines(spark, tmp_path / "csv" / "*-04") == first_day_lines


def test_restored_files_match_archived_lines(spark, tmp_path):
    file_paths = [
        "csv/day/plain.txt",
        "csv/_day/.hidden",
        "csv/a=b/x y+z%2F:*[1].txt",
        "csv/é/ü.txt",
    ]
    archived_lines = sorted(
        (file_path, line)
        for file_path in file_paths
        for line in ("", " padded ", 'quoted "\\" é', "twice", "twice")
    )
    lines_df = frame(
        [dict(zip(LINE_SCHEMA.names, pair)) for pair in archived_lines], LINE_SCHEMA
    )
    assert (
        collect_raw_lines(spark, restore_files({"csv": lines_df}, str(tmp_path))["csv"])
        == archived_lines
    )
