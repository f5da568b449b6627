"""Tests for updating a streaming result table."""

from tests.builders import list_parquet_files, make_trade, make_trades_df, values
from tickloom.schema import TRADE_SCHEMA
from tickloom.streaming.live_table import LiveTable


def test_diff_compares_only_rows_overlapping_existing_data(
    spark, tmp_path, monkeypatch
):
    table = LiveTable(spark, str(tmp_path / "live"), TRADE_SCHEMA, "event_tm")
    table.revise(table.stored.read(), make_trades_df(make_trade("10:00", 99)), 0)
    new_df = make_trades_df(
        *(make_trade(f"10:{minute:02}", minute) for minute in range(60))
    )
    compared_counts = []
    original_group_by = type(new_df).groupBy
    monkeypatch.setattr(
        type(new_df),
        "groupBy",
        lambda df, *cols: compared_counts.append(df.count())
        or original_group_by(df, *cols),
    )
    table.revise(table.stored.read(), new_df, 1)
    assert compared_counts == [2]
    assert values(table.read(), "trade_pr") == list(range(60))


def test_updates_duplicate_row_counts_idempotently(spark, tmp_path):
    table = LiveTable(spark, str(tmp_path / "live"), TRADE_SCHEMA, "event_tm")
    for batch_id, prices in enumerate([[1, 2, 2, 3, 3, 4], [1, 1, 1, 2, 3, 3, 5, 5]]):
        new_df = make_trades_df(
            *(make_trade("10:00", price, symbol=None) for price in prices)
        )
        table.revise(table.stored.read(), new_df, batch_id)
        assert values(table.read(), "trade_pr") == prices
    files = list_parquet_files(tmp_path)
    table.revise(table.stored.read(), new_df, batch_id)
    assert list_parquet_files(tmp_path) == files
