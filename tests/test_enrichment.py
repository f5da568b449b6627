"""Unit tests for the quote analytics rules, with one minimal case per rule."""

from decimal import Decimal

from tests.builders import make_quote, make_trade, make_trades_df, values
from tickloom.operators.closes import with_moving_average
from tickloom.plans.tape import rank_from_close


def averages(*trades: dict) -> list[Decimal]:
    return [
        average
        for _, average in values(
            with_moving_average(make_trades_df(*trades)), "event_tm", "mov_avg_pr"
        )
    ]


def test_moving_average_window_is_exactly_thirty_minutes(spark):
    assert averages(
        make_trade("10:00", 10),
        make_trade("10:30", 20),
        make_trade("10:30:00.000001", 40),
    ) == [10, 15, 30]


def test_trades_with_same_timestamp_share_moving_average_across_exchanges(spark):
    expected = [Decimal("0.6666666667")] * 3
    assert (
        averages(
            make_trade("10:00", 1),
            make_trade("10:00", 1),
            make_trade("10:00", 0, exchange="Y"),
        )
        == expected
    )


def test_closing_trades_tie_for_first_rank(spark):
    ranked_df = rank_from_close(
        make_trades_df(
            make_trade("10:00", 1), make_trade("16:00", 2), make_trade("16:00", 3)
        )
    )
    assert values(ranked_df, "trade_pr", "time_rank") == [(1, 3), (2, 1), (3, 1)]
