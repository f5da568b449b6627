"""Intraday quote load forecasts per symbol."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_position, broadcast, col, expr, isnotnull

from tickloom.functions.clock import (
    DAY,
    HALF_HOUR,
    MINUTE,
    calendar_day,
    bucket_minute_of_day,
)
from tickloom.schema import SYMBOL_SESSION_KEY
from tickloom.sources.scratch import materialize
from tickloom.sources.table import build_session_filter, get_distinct_sessions

# Exponential decay factor: the weight of a session relative to the following one.
_SESSION_DECAY = 0.85

# Prior strength: at this quote count, a symbol's intraday profile and the market's have equal weight.
_MARKET_PRIOR_QUOTES = 2_000


def forecast_quote_load(
    quotes: DataFrame, bucket_size: timedelta = HALF_HOUR
) -> DataFrame:
    """Return forecast and actual quote counts per symbol and time bucket of the latest session.

    The forecast is a daily level times an intraday profile, both fitted on earlier sessions. The level is the
    exponentially weighted mean of quotes per session since the symbol first appeared. The profile is the symbol's
    share of quotes per bucket, shrunk towards the market profile.
    """
    bucketed_quotes = quotes.filter(isnotnull("symbol")).withColumn(
        "slot_minute", bucket_minute_of_day("event_tm", bucket_size)
    )
    counts = materialize(
        bucketed_quotes.groupBy(*SYMBOL_SESSION_KEY, "slot_minute").count(),
        "slot-counts",
    )
    sessions = sorted(get_distinct_sessions(counts), reverse=True)
    is_target_session = build_session_filter(sessions[:1])
    session_age = (
        array_position(array(*map(calendar_day, sessions)), col("trade_dt")) - 2
    )
    weighted_counts = counts.filter(~is_target_session).withColumn(
        "weight", F.pow(_SESSION_DECAY, session_age)
    )
    history = weighted_counts.groupBy("symbol", "slot_minute").agg(
        expr("sum(weight * count) AS slot_quotes"),
        F.min("weight").alias("oldest_weight"),
    )

    # One row per time-of-day bucket, so this is small enough for an unpartitioned window and a broadcast join.
    market_profile = history.groupBy("slot_minute").agg(
        (
            F.sum("slot_quotes")
            / F.sum(F.sum("slot_quotes")).over(Window.partitionBy())
        ).alias("market_share")
    )
    total_session_weight = (1 - F.min("oldest_weight") * _SESSION_DECAY) / (
        1 - _SESSION_DECAY
    )
    levels = history.groupBy("symbol").agg(
        F.sum("slot_quotes").alias("all_quotes"),
        (F.sum("slot_quotes") / total_session_weight).alias("level"),
    )
    smoothed_share = f"(slot_quotes + {_MARKET_PRIOR_QUOTES} * market_share) / (all_quotes + {_MARKET_PRIOR_QUOTES})"
    return (
        levels.withColumn(
            "slot_minute",
            expr(f"explode(sequence(0, {DAY // MINUTE - 1}, {bucket_size // MINUTE}))"),
        )
        .join(broadcast(market_profile), "slot_minute", "left")
        .join(history, ["symbol", "slot_minute"], "left")
        .join(counts.filter(is_target_session), ["symbol", "slot_minute"], "left")
        .fillna(0)
        .selectExpr(
            "symbol",
            "slot_minute",
            "count AS actual_count",
            f"level * {smoothed_share} AS forecast_count",
        )
    )
