"""Views of trades and quotes in event-time order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit, struct, when

from tickloom.functions.clock import micros_between
from tickloom.operators.asof import asof_join
from tickloom.operators.measures import Frame, greatest, total
from tickloom.operators.sliced_window import SlicedWindow
from tickloom.schema import (
    EVENT_KEY,
    LONG,
    QUOTE,
    SYMBOL_SESSION_KEY,
    TICK_COLUMNS,
    TRADE,
    TRADE_ORDER,
)


def merge_tape(trades: DataFrame, quotes: DataFrame) -> DataFrame:
    """Union trades and quotes, filling the columns missing from either side with nulls."""
    typed_trades = trades.withColumn("rec_type", lit(TRADE))
    tape = typed_trades.unionByName(
        quotes.withColumn("rec_type", lit(QUOTE)), allowMissingColumns=True
    )
    return tape.select(*(column for column in TICK_COLUMNS if column != "arrival_tm"))


def with_trade_state(tape: DataFrame) -> DataFrame:
    """Add ``trades_so_far`` and ``last_trade_pr`` per symbol and session, as of each row's timestamp (inclusive)."""
    is_trade = col("rec_type") == TRADE
    enriched_tape = SlicedWindow.fit(tape, keys=SYMBOL_SESSION_KEY).evaluate(
        tape,
        trades_so_far=total(is_trade.cast(LONG)),
        last_trade=greatest(when(is_trade, struct(*TRADE_ORDER))),
    )
    return enriched_tape.withColumn("last_trade_pr", col("last_trade.trade_pr")).drop(
        "last_trade"
    )


def compute_price_intervals(tape: DataFrame) -> DataFrame:
    """Return one row per interval between consecutive trade timestamps, with its opening price.

    The interval before a session's first trade has ``trades_so_far`` 0 and a null price.
    """
    intervals = with_trade_state(tape).groupBy("trade_dt", "symbol", "trades_so_far")
    return intervals.agg(
        F.min("event_tm").alias("first_tm"),
        F.max("event_tm").alias("last_tm"),
        F.max("last_trade_pr").alias("opening_trade_pr"),
        count_if(col("rec_type") == QUOTE).alias("quote_count"),
    )


def rank_from_close(trades: DataFrame) -> DataFrame:
    """Add ``time_rank``, defined as one plus the number of later trades in the same symbol and session."""
    window = SlicedWindow.fit(trades, keys=SYMBOL_SESSION_KEY)
    with_later_counts = window.evaluate(trades, time_rank=total(lit(1), Frame.AFTER))
    return with_later_counts.withColumn("time_rank", expr("coalesce(time_rank, 0) + 1"))


def match_last_trade(quotes: DataFrame, trades: DataFrame) -> DataFrame:
    """Return each quote with the time, exchange, price and age of the latest trade at or before it."""
    window = SlicedWindow.fit(quotes, trades, keys=SYMBOL_SESSION_KEY)
    quote_prices = quotes.select(*EVENT_KEY, "bid_pr", "ask_pr")
    return asof_join(
        quote_prices,
        window,
        trade=trades.select(*SYMBOL_SESSION_KEY, *TRADE_ORDER, "exchange"),
    ).select(
        *quote_prices.columns,
        col("trade.event_tm").alias("last_trade_tm"),
        col("trade.exchange").alias("last_trade_exchange"),
        col("trade.trade_pr").alias("last_trade_pr"),
        micros_between("trade.event_tm", "event_tm").alias("age_us"),
    )
