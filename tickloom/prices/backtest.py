"""Backtest trading signals by simulating fills against historical quotes."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    struct,
    when,
    zeroifnull,
)

from tickloom.functions.prices import has_depth
from tickloom.operators.asof import asof_join
from tickloom.operators.measures import Frame, lead
from tickloom.operators.sliced_window import SlicedWindow
from tickloom.schema import SYMBOL_SESSION_KEY
from tickloom.sources.scratch import materialize


def run_backtest(signals: DataFrame, quotes: DataFrame) -> DataFrame:
    """Compute P&L per symbol and session for a one-share long or short position that follows the latest signal.

    ``signals`` must have at most one row per symbol, session and ``event_tm``, with ``direction`` up or down. A signal
    fills at the first later quote with depth on both sides; timestamp ties go to the highest sequence number, then the
    highest prices. Buys fill at the ask and sells at the bid. The final position closes at the session's last such
    quote, so nothing is held overnight. ``total_profit`` is each symbol's cumulative P&L across sessions.
    """
    signals = materialize(
        signals.select(*SYMBOL_SESSION_KEY, "event_tm", "direction"), "signals"
    )
    tradable_quotes = quotes.filter(has_depth())
    window = SlicedWindow.fit(signals, tradable_quotes, keys=SYMBOL_SESSION_KEY)
    # A forward as-of join picks the minimum row at a timestamp, so invert the tie-breakers to get the maximum.
    tie_breaker = struct(
        bitwise_not("event_seq_nb"), -col("bid_pr"), -col("ask_pr")
    ).alias("precedence")
    fill_candidates = tradable_quotes.select(
        *SYMBOL_SESSION_KEY, "event_tm", tie_breaker, "bid_pr", "ask_pr"
    )
    fills = window.settled(
        asof_join(signals, window, Frame.AFTER, opening=fill_candidates)
    )

    positions = window.evaluate(fills, next=lead(struct("opening")))
    pnl = _position_pnl(col("direction"), col("opening"), col("next.opening"))
    is_last_position = isnotnull("opening") & isnull("next.opening")
    session_stats = positions.groupBy(*SYMBOL_SESSION_KEY).agg(
        count("*").alias("signal_count"),
        count("opening").alias("position_count"),
        count_if(pnl > 0).alias("earlier_wins"),
        F.sum(pnl).alias("earlier_gains"),
        F.max(when(is_last_position, struct("direction", "opening"))).alias("last"),
    )

    last_quote = F.max(struct("event_tm", "event_seq_nb", "bid_pr", "ask_pr")).alias(
        "closing"
    )
    with_last_quote = session_stats.join(
        tradable_quotes.groupBy(*SYMBOL_SESSION_KEY).agg(last_quote),
        list(SYMBOL_SESSION_KEY),
        "left",
    )
    last_pnl = zeroifnull(
        _position_pnl(col("last.direction"), col("last.opening"), col("closing"))
    )
    return with_last_quote.select(
        "trade_dt",
        "symbol",
        "signal_count",
        "position_count",
        (col("earlier_wins") + (last_pnl > 0).cast("long")).alias("winning_count"),
        (zeroifnull("earlier_gains") + last_pnl).cast("decimal(28,6)").alias("profit"),
    ).withColumn(
        "total_profit",
        F.sum("profit").over(Window.partitionBy("symbol").orderBy("trade_dt")),
    )


def _position_pnl(direction: Column, entry_quote: Column, exit_quote: Column) -> Column:
    """Compute the P&L of a one-share position from its entry and exit quotes."""
    long_pnl = exit_quote["bid_pr"] - entry_quote["ask_pr"]
    short_pnl = entry_quote["bid_pr"] - exit_quote["ask_pr"]
    return when(direction == "up", long_pnl).otherwise(short_pnl)
