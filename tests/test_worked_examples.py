"""Test report queries on small synthetic tick datasets against hand-calculated results."""

from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pytest import approx

from tests.builders import (
    MONDAY,
    TUESDAY,
    make_arrow_table,
    at,
    make_quote,
    make_trade,
    values,
)
from tickloom.catalog import QUERIES
from tickloom.schema import QUOTE, QUOTE_SCHEMA, TICK_SCHEMA, TRADE, TRADE_SCHEMA


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a named query on ``stored`` trades and quotes and ``staged`` ticks."""

    def run_query(name: str, *stored: dict, staged: tuple[dict, ...] = ()):
        for table, rec_type, schema in (
            ("trades", TRADE, TRADE_SCHEMA),
            ("quotes", QUOTE, QUOTE_SCHEMA),
        ):
            rows = [tick for tick in stored if tick["rec_type"] == rec_type]
            pq.write_table(
                make_arrow_table(rows, schema), tmp_path / f"{table}.parquet"
            )
        pq.write_table(
            make_arrow_table(staged, TICK_SCHEMA), tmp_path / "ticks.parquet"
        )
        return QUERIES[name](spark, str(tmp_path))

    return run_query


def test_trade_side(report):
    trades = [
        make_trade("09:59", 10),
        make_trade("10:00", 9),
        make_trade("10:01", 12),
        make_trade("10:02", 11),
        make_trade("10:03", 11),
    ]
    result_df = report(
        "trade_side",
        *trades,
        make_trade("10:04", 10.5),
        make_quote("10:00", 10, 12),
        make_quote("10:01", 30, 20),
    )
    assert [
        row[1:] for row in values(result_df, "event_tm", "mid_pr", "side", "decided_by")
    ] == [
        (None, 0, "none"),
        (None, -1, "tick"),
        (11, 1, "quote"),
        (11, -1, "tick"),
        (11, -1, "tick"),
        (11, -1, "quote"),
    ]


def test_trade_throughs(report):
    quotes = [
        make_quote("10:00", 10, 12, exchange="Y"),
        make_quote("10:00", 11, 13, exchange="Z", bid_size=0),
    ]
    quotes.append(make_quote("10:00", 50, 51, exchange="X"))
    prices = {
        "10:00": 1,
        "10:00:01": 9,
        "10:00:02": 10,
        "10:00:10": 12.5,
        "10:00:10.000001": 99,
    }
    result_df = report(
        "trade_throughs",
        *quotes,
        *(make_trade(time, price) for time, price in prices.items()),
    )
    assert values(result_df, "trade_pr", "away_bid_pr", "away_ask_pr") == [
        (9, 10, 12),
        (12.5, 10, 12),
    ]


def test_effective_spread(report):
    trades = [
        make_trade("10:00", 100),
        make_trade("10:01", 101),
        make_trade("10:02", 99.5),
        make_trade("10:02", 100, exchange="Y"),
    ]
    result_df = report("effective_spread", make_quote("10:00", 99, 101), *trades)
    columns = (
        "exchange",
        "trade_count",
        "matched_count",
        "improved_count",
        "quoted_bps",
        "effective_bps",
    )
    assert values(result_df, *columns) == [
        ("X", 3, 2, 1, approx(200), approx(150)),
        ("Y", 1, 0, 0, None, None),
    ]


def test_realized_spread(report):
    # A buy executes 1.00 above the midpoint, which then rises by 0.25, so the seller realizes 0.75.
    ticks = (
        make_quote("10:00", 99, 101),
        make_trade("10:01", 101),
        make_quote("10:06", 99.25, 101.25),
        make_quote("10:07", 1, 2),
    )
    actual = values(
        report("realized_spread", *ticks),
        "trade_count",
        "effective_bps",
        "realized_bps",
        "impact_bps",
    )
    assert actual == [approx((1, 200, 150, 50))]


def test_market_breadth(report):
    closes = [make_trade("16:00", 10, symbol=symbol) for symbol in "ABC"]
    price_updates = [
        ("09:35", "A", 12),
        ("09:36", "B", 5),
        ("09:41", "C", 10),
        ("09:30", "NEW", 7),
    ]
    trades = [
        make_trade(time, price, TUESDAY, symbol=symbol)
        for time, symbol, price in price_updates
    ]
    result_df = report("market_breadth", *closes, *trades)
    metrics_by_time = {
        timestamp: metrics for _, timestamp, *metrics in result_df.collect()
    }
    assert len(metrics_by_time) == 2 * 79 and metrics_by_time[at("16:00")] == [
        0,
        0,
        0,
        None,
    ]
    assert [
        metrics_by_time[at(time, TUESDAY)]
        for time in ("09:30", "09:35", "09:40", "16:00")
    ] == [
        [0, 0, 0, None],
        [1, 0, 0, approx(1.2)],
        [1, 1, 0, approx(0.85)],
        [1, 1, 1, approx(0.9)],
    ]


def test_top_movers(report):
    prices = {f"G{gain:02}": 100 + gain for gain in range(1, 12)} | {
        "FLAT": 100,
        "LB": 50,
        "LA": 50,
    }
    previous_closes = [make_trade("16:00", 100, symbol=symbol) for symbol in prices]
    current_closes = [
        make_trade("16:00", price, TUESDAY, symbol=symbol)
        for symbol, price in (prices | {"NEW": 999}).items()
    ]
    assert values(
        report("top_movers", *previous_closes, *current_closes),
        "side",
        "place",
        "symbol",
        "change_ratio",
    ) == [
        *(
            ("gainer", 12 - gain, f"G{gain:02}", approx(gain / 100))
            for gain in range(11, 1, -1)
        ),
        ("loser", 1, "LA", -0.5),
        ("loser", 2, "LB", -0.5),
    ]


def test_crossed_market_episodes(report):
    bids = {"10:01": 11, "10:02": 12, "10:03": 12.5, "10:04": 9, "10:05": 11}
    quotes = [
        make_quote("10:00", 10, 11),
        *(make_quote(time, bid, 13, exchange="Y") for time, bid in bids.items()),
    ]
    assert values(
        report("crossed_market_episodes", *quotes),
        "from_tm",
        "market_state",
        "lasted_us",
    ) == [
        (at("10:01"), "locked", 60_000_000),
        (at("10:02"), "crossed", 120_000_000),
        (at("10:05"), "locked", None),
    ]


def test_crossover_backtest(report):
    # Trades are six minutes apart, so the fast average equals each price. Signals: down at 10:12, up at 10:18, down at 10:24.
    prices = {"10:00": 10, "10:06": 12, "10:12": 8, "10:18": 14, "10:24": 5}
    trades = [
        make_trade(time, price, session)
        for time, price in prices.items()
        for session in (MONDAY, TUESDAY)
    ]
    monday_quotes = [
        make_quote("10:12", 1, 2),
        make_quote("10:13", 20, 21),
        make_quote("10:13", 9, 10, event_seq_nb=2),
        make_quote("10:19", 6, 7),
    ]
    monday_quotes += [
        make_quote("10:20", 50, 51, ask_size=0),
        make_quote("10:21", 6.5, 8),
    ]
    result_df = report(
        "crossover_backtest",
        *trades,
        *monday_quotes,
        make_quote("11:00", 4, 5, TUESDAY),
    )
    assert values(
        result_df,
        "trade_dt",
        "signal_count",
        "position_count",
        "winning_count",
        "profit",
        "total_profit",
    ) == [
        (MONDAY, 3, 2, 1, (9 - 7) + Decimal("-0.5"), Decimal("1.5")),
        (TUESDAY, 3, 3, 0, -3, Decimal("-1.5")),
    ]
