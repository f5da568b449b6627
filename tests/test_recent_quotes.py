"""Tests for counting quotes in a trade's lookback window."""

from tests.builders import (
    make_quote,
    make_quotes_df,
    make_trade,
    make_trades_df,
    values,
)
from tickloom.microstructure.execution import count_recent_quotes
from tickloom.operators.slices import Slices


def test_quotes_are_not_replicated_in_shuffle(spark, monkeypatch):
    shuffled_row_counts = []
    original_in_bundles = Slices.in_bundles
    monkeypatch.setattr(
        Slices,
        "in_bundles",
        lambda self, df: shuffled_row_counts.append(df.count())
        or original_in_bundles(self, df),
    )
    matching_quotes = [
        make_quote("10:00:00", 4, 5),
        make_quote("10:00:01", 5, 6),
        make_quote("10:00:01", 6, 7),
        make_quote("10:00:01", 6, 4),
    ]
    excluded_quotes = [
        make_quote("09:59:59.999999", 4, 6),
        make_quote("10:00:01.000001", 4, 6),
        make_quote("10:00:01", 4, 6, exchange="Y"),
    ]
    counts_df = count_recent_quotes(
        make_trades_df(make_trade("10:00:01", 5), make_trade("11:00", 5)),
        make_quotes_df(*matching_quotes, *excluded_quotes),
    )
    assert values(counts_df, "quote_count", "covering_count") == [(0, 0), (4, 2)]
    assert shuffled_row_counts == [2 + len(matching_quotes) + len(excluded_quotes)]
