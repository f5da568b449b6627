"""Compaction preserves all rows, writes sorted files within the row limit, and recovers from failures."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.builders import (
    MONDAY,
    TUESDAY,
    list_parquet_files,
    frame,
    make_quote,
    make_trade,
)
from tests.comparison import assert_same_rows
from tests.faults import InjectedFailure, stopping_at
from tickloom.plans.compaction import FILE_SORT_COLUMNS, compact_ticks
from tickloom.plans.queries import compact_tick_store
from tickloom.sources.table import ParquetTable


@pytest.fixture
def store(spark, tmp_path):
    """Write a tick table with an extra ``note`` column: 60 trades and 30 bad records in six files each, and one quote."""
    for batch_id in range(6):
        trade_keys = [
            (f"10:{i * 7 % 60:02}", (MONDAY, TUESDAY)[i % 2], "BAB"[i % 3])
            for i in range(10)
        ]
        trades = [
            make_trade(event_time, batch_id, trade_date, symbol=symbol)
            for event_time, trade_date, symbol in trade_keys
        ]
        ticks = [
            *trades,
            *[{"rec_type": "B"}] * 5,
            *[make_quote("10:00", 1, 2)] * (batch_id == 0),
        ]
        batch_df = frame(ticks).withColumn("note", lit(batch_id)).coalesce(1)
        batch_df.write.mode("append").partitionBy("rec_type").parquet(
            str(tmp_path / "ticks")
        )
    return tmp_path / "ticks"


def test_compaction_writes_sorted_files_within_row_limit_and_is_idempotent(
    spark, store
):
    expected = spark.read.parquet(str(store)).toArrow()
    quote_files = list_parquet_files(store / "rec_type=Q")
    report = compact_ticks(spark, str(store), max_file_rows=30)
    assert [
        (rec_type, before[:2], after.rows) for rec_type, before, after in report
    ] == [
        ("B", (6, 30), 30),
        ("Q", (1, 1), 1),
        ("T", (6, 60), 60),
    ]
    assert all(after.is_compact(30) for _, _, after in report)
    assert_same_rows(spark.read.parquet(str(store)), expected)
    for file in list_parquet_files(store / "rec_type=T"):
        sort_keys = [
            tuple(row.values())
            for row in pq.read_table(file, columns=list(FILE_SORT_COLUMNS)).to_pylist()
        ]
        assert sort_keys == sorted(sort_keys) and 0 < len(sort_keys) <= 30

    compacted_files = list_parquet_files(store)
    compact_ticks(spark, str(store), max_file_rows=30)
    assert quote_files < compacted_files == list_parquet_files(store)


def test_interrupted_compaction_completes_on_next_run(spark, store):
    expected = spark.read.parquet(str(store)).toArrow()
    with stopping_at(ParquetTable, "_publish"), pytest.raises(InjectedFailure):
        compact_ticks(spark, str(store))
    for file in list_parquet_files(store / "rec_type=B"):
        file.unlink()
    compact_ticks(spark, str(store))
    assert len(list_parquet_files(store)) == 3
    assert_same_rows(spark.read.parquet(str(store)), expected)


def test_preserves_original_files_when_verification_fails(spark, store, monkeypatch):
    original_files = list_parquet_files(store)
    original_entry_rows = ParquetTable._entry_rows
    monkeypatch.setattr(
        ParquetTable,
        "_entry_rows",
        lambda *args: original_entry_rows(*args).withColumn("note", lit(0)),
    )
    with pytest.raises(RuntimeError, match="differ"):
        compact_ticks(spark, str(store))
    assert list_parquet_files(store) == original_files


def test_rejects_table_with_nested_partitions(spark, store, tmp_path):
    spark.read.parquet(str(store)).write.partitionBy("rec_type", "note").parquet(
        str(tmp_path / "deeper")
    )
    with pytest.raises(ValueError, match="folders below"):
        compact_ticks(spark, str(tmp_path / "deeper"))
