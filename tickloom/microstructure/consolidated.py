"""Consolidated quote analytics across exchanges."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, expr, isnotnull, lit, when

from tickloom.functions.clock import SECOND, interval, micros_between
from tickloom.functions.prices import is_priced_trade
from tickloom.operators.book import (
    best_prices,
    build_book_snapshots,
    has_symbol_and_exchange,
    with_best_quotes,
    with_prior_book,
)
from tickloom.operators.measures import lead, lag
from tickloom.operators.sliced_window import SlicedWindow
from tickloom.schema import EVENT_KEY, SYMBOL_SESSION_KEY

BEST_QUOTE_COLUMNS = ("best_bid_pr", "best_bid_size", "best_ask_pr", "best_ask_size")


def compute_best_quotes(quotes: DataFrame) -> DataFrame:
    """Compute the best bid and offer across exchanges as of each of a symbol's quote timestamps."""
    market_state = (
        when(expr("best_bid_pr < best_ask_pr"), "normal")
        .when(expr("best_bid_pr = best_ask_pr"), "locked")
        .when(expr("best_bid_pr > best_ask_pr"), "crossed")
        .otherwise("incomplete")
    )
    best_quotes = with_best_quotes(build_book_snapshots(quotes))
    return best_quotes.select(
        "trade_dt",
        "symbol",
        "event_tm",
        *BEST_QUOTE_COLUMNS,
        market_state.alias("market_state"),
    )


def find_locked_or_crossed_periods(quotes: DataFrame) -> DataFrame:
    """Find each symbol's contiguous locked or crossed periods. ``to_tm`` is null if still open at session end."""
    window = SlicedWindow.fit(quotes, keys=SYMBOL_SESSION_KEY)
    states = window.settled(compute_best_quotes(quotes).drop(*BEST_QUOTE_COLUMNS))
    with_prev_state = window.evaluate(states, before=lag(col("market_state")))
    transitions = window.settled(
        with_prev_state.filter("market_state IS DISTINCT FROM before")
    )
    return (
        window.evaluate(transitions, to_tm=lead(col("event_tm")))
        .filter(col("market_state").isin("locked", "crossed"))
        .selectExpr(
            "trade_dt", "symbol", "market_state", "event_tm AS from_tm", "to_tm"
        )
        .withColumn("lasted_us", micros_between("from_tm", "to_tm"))
    )


def compute_time_at_best(quotes: DataFrame) -> DataFrame:
    """Compute each exchange's time at the best bid and ask per symbol and session. Ties all get full credit."""
    duration_us = coalesce(micros_between("event_tm", "until_tm"), lit(0))
    return (
        build_book_snapshots(quotes)
        .withColumns({**best_prices(), "stood_us": duration_us})
        .withColumn("entry", explode("book"))
        .filter(isnotnull("entry"))
        .groupBy("trade_dt", "symbol", "entry.exchange")
        .agg(
            expr("sum(IF(entry.live_bid = best_bid_pr, stood_us, 0)) AS best_bid_us"),
            expr("sum(IF(entry.live_ask = best_ask_pr, stood_us, 0)) AS best_ask_us"),
            # The first exchange to quote is in every snapshot, so its total spans the symbol's whole session.
            F.max(F.sum("stood_us"))
            .over(Window.partitionBy(*SYMBOL_SESSION_KEY))
            .alias("span_us"),
        )
    )


def find_trade_throughs(
    trades: DataFrame, quotes: DataFrame, max_age: timedelta = 10 * SECOND
) -> DataFrame:
    """Find trades priced below another exchange's bid or above its ask, ignoring quotes older than ``max_age``."""
    priced_trades = trades.filter(is_priced_trade() & has_symbol_and_exchange()).select(
        *EVENT_KEY, "trade_pr"
    )
    is_recent_away_quote = "entry.exchange != exchange AND entry.event_tm >= oldest_tm"
    return (
        with_prior_book(priced_trades, quotes)
        .withColumn("oldest_tm", col("event_tm") - interval(max_age))
        .withColumn("book", expr(f"filter(book, entry -> {is_recent_away_quote})"))
        .withColumns(best_prices())
        .filter("trade_pr < best_bid_pr OR trade_pr > best_ask_pr")
        .selectExpr(
            *priced_trades.columns,
            "best_bid_pr AS away_bid_pr",
            "best_ask_pr AS away_ask_pr",
        )
    )
