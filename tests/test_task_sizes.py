"""Test that the task count scales with the row count while task size stays bounded."""

import re

import pytest
from pyspark.sql import DataFrame

from tests.builders import make_quote, make_quotes_df, make_trade, make_trades_df
from tests.comparison import assert_same_rows
from tickloom.microstructure.execution import summarize_nearby_quotes
from tickloom.prices.trends import compute_price_bands
from tickloom.session import preferring

EVENT_TIMES = [
    f"10:{minute:02}:{second:02}" for minute in range(4) for second in range(60)
]


def get_max_shuffle_partitions(df: DataFrame, capsys) -> int:
    df.explain()
    return max(
        map(
            int,
            re.findall(
                r"Exchange hashpartitioning\(.*?, (\d+)\), [A-Z]",
                capsys.readouterr().out,
            ),
        )
    )


@pytest.mark.usefixtures("tiny_slices")
@pytest.mark.parametrize("symbols", [1, 60])
def test_nearby_quotes_are_sorted_in_fixed_size_tasks(spark, capsys, symbols):
    row_symbols = [
        f"S{index * symbols // len(EVENT_TIMES)}" for index in range(len(EVENT_TIMES))
    ]
    trades_df = make_trades_df(
        *(
            make_trade(event_time, 5, symbol=symbol)
            for event_time, symbol in zip(EVENT_TIMES, row_symbols)
        )
    )
    quotes_df = make_quotes_df(
        *(
            make_quote(event_time, 4, 6, symbol=symbol)
            for event_time, symbol in zip(EVENT_TIMES, row_symbols)
        )
    )
    with preferring(spark, "spark.tickloom.taskRows", "24"):
        partitioned_df = summarize_nearby_quotes(trades_df, quotes_df)
    assert (
        get_max_shuffle_partitions(partitioned_df, capsys) >= 2 * len(EVENT_TIMES) // 24
    )
    assert_same_rows(partitioned_df, summarize_nearby_quotes(trades_df, quotes_df))


@pytest.mark.usefixtures("tiny_slices")
def test_price_bands_partition_count_accounts_for_replicated_rows(spark, capsys):
    trades_df = make_trades_df(
        *(
            make_trade(event_time, 1 + index % 7)
            for index, event_time in enumerate(EVENT_TIMES)
        )
    )
    with preferring(spark, "spark.tickloom.taskRows", "24"):
        partitioned_df = compute_price_bands(trades_df)
    assert (
        get_max_shuffle_partitions(partitioned_df, capsys) == 2 * len(EVENT_TIMES) // 24
    )
    assert_same_rows(partitioned_df, compute_price_bands(trades_df))
