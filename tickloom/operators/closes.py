"""Moving averages of the trade price, and the session closing prices derived from them."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    isnotnull,
    isnull,
    lit,
    struct,
    unix_date,
)

from tickloom.functions.clock import HALF_HOUR, interval
from tickloom.functions.prices import mean_price
from tickloom.operators.joins import join_null_safe
from tickloom.operators.sliced_window import SlicedWindow
from tickloom.operators.trailing import trailing_totals
from tickloom.schema import SYMBOL_SESSION_KEY
from tickloom.sources.scratch import materialize

MOVING_AVERAGE_SPAN = HALF_HOUR


def with_moving_average(
    trades: DataFrame,
    window: SlicedWindow | None = None,
    span: timedelta = MOVING_AVERAGE_SPAN,
) -> DataFrame:
    """Add ``mov_avg_pr``, the mean price per symbol and session over the trailing ``span`` (bounds inclusive)."""
    window = window or SlicedWindow.fit(trades, keys=SYMBOL_SESSION_KEY)
    totals = trailing_totals(
        trades, window, _price_total=(col("trade_pr"), span), _trades=(lit(1), span)
    )
    average = mean_price(col("_price_total"), col("_trades"))
    return totals.withColumn("mov_avg_pr", average).drop("_price_total", "_trades")


def compute_session_closes(trades: DataFrame, *session_aggregates: Column) -> DataFrame:
    """Return one row per symbol and session with ``close_pr``, the moving average at its last trade.

    ``close_tm`` is the time of that trade and ``window_trades`` is the number of trades averaged. Any
    ``session_aggregates`` are computed over the whole session. Uses two pre-aggregated scans and never sorts trades.
    """
    session_ends = trades.groupBy(*SYMBOL_SESSION_KEY).agg(
        F.max("event_tm").alias("close_tm"), *session_aggregates
    )
    session_ends = materialize(
        session_ends.withColumn(
            "_closing_from", col("close_tm") - interval(MOVING_AVERAGE_SPAN)
        ),
        "session-ends",
    )
    joined = join_null_safe(
        trades.select(*SYMBOL_SESSION_KEY, "event_tm", "trade_pr"),
        session_ends,
        SYMBOL_SESSION_KEY,
    )
    return (
        joined.filter("event_tm >= _closing_from")
        .groupBy(
            *(column for column in session_ends.columns if column != "_closing_from")
        )
        .agg(count("*").alias("window_trades"), avg("trade_pr").alias("close_pr"))
    )


def with_prior_close(sessions: DataFrame, closes: DataFrame) -> DataFrame:
    """Add ``prior_trade_dt`` and ``close_pr`` from the symbol's most recent prior session in ``closes``.

    The lookback is unbounded. Both inputs have one row per symbol and session, so the number of trading days bounds
    the size of each window partition. A null symbol has no prior close.
    """
    valid_closes = closes.filter(isnotnull("symbol")).select(
        *SYMBOL_SESSION_KEY, struct("trade_dt", "close_pr").alias("_own")
    )
    prior_window = (
        Window.partitionBy("symbol")
        .orderBy(unix_date("trade_dt"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.unionByName(valid_closes, allowMissingColumns=True)
        .withColumn("_prior", F.max("_own").over(prior_window))
        .filter(isnull("_own"))
        .select(
            *sessions.columns,
            col("_prior.trade_dt").alias("prior_trade_dt"),
            "_prior.close_pr"
        )
    )


def get_prior_closes(quotes: DataFrame, closes: DataFrame) -> DataFrame:
    """Apply :func:`with_prior_close` to each distinct symbol and session in ``quotes``."""
    return with_prior_close(quotes.select(*SYMBOL_SESSION_KEY).distinct(), closes)
