"""Resample priced trades to fixed intervals. Trades are aggregated first, so the calendar bounds all window sizes."""

import math
from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    explode,
    expr,
    lag,
    lead,
    lit,
    row_number,
    struct,
    when,
)

from tickloom.functions.clock import (
    MICROSECOND,
    MINUTE,
    time_bucket_index,
    time_bucket_start,
    interval,
    micros_between,
)
from tickloom.operators.closes import compute_session_closes
from tickloom.schema import AVERAGE, SYMBOL_SESSION_KEY, TIME, TRADE_ORDER

SESSION_OPEN = timedelta(hours=9, minutes=30)
SESSION_CLOSE = timedelta(hours=16)

BAR_VALUES = (
    "first.trade_pr AS open_pr",
    "high_pr",
    "low_pr",
    "last.trade_pr AS last_pr",
    "trade_count",
)


def bar_aggregates() -> list[Column]:
    """Return the trade aggregations that ``BAR_VALUES`` selects from."""
    return [
        F.min(struct(*TRADE_ORDER)).alias("first"),
        F.max(struct(*TRADE_ORDER)).alias("last"),
        F.max("trade_pr").alias("high_pr"),
        F.min("trade_pr").alias("low_pr"),
        count("*").alias("trade_count"),
    ]


def build_ohlc_bars(
    trades: DataFrame, bar_minutes: Sequence[int] = (1, 5, 30)
) -> DataFrame:
    """Build clock-aligned OHLC bars per symbol and session, rolling shorter bars up into longer ones."""
    base_minutes = math.gcd(*bar_minutes)
    start_minute = (
        time_bucket_index("event_tm", base_minutes * MINUTE) * base_minutes
    ).alias("minute")
    return (
        trades.groupBy(start_minute, *SYMBOL_SESSION_KEY)
        .agg(*bar_aggregates())
        .withColumn("bar_minutes", explode(lit(list(bar_minutes))))
        .groupBy(
            expr("minute - pmod(minute, bar_minutes)").alias("minute"),
            *SYMBOL_SESSION_KEY,
            "bar_minutes",
        )
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.max("high_pr").alias("high_pr"),
            F.min("low_pr").alias("low_pr"),
            F.sum("trade_count").alias("trade_count"),
        )
        .withColumn("bar_start", time_bucket_start("minute", MINUTE))
        .selectExpr("bar_minutes", "trade_dt", "symbol", "bar_start", *BAR_VALUES)
    )


def build_daily_history(trades: DataFrame, lookback_sessions: int = 5) -> DataFrame:
    """Build daily OHLC bars per symbol, with the gap and change from the previous close and a moving average close."""
    symbol_window = Window.partitionBy("symbol").orderBy("trade_dt")
    previous_close = lag("close_pr").over(symbol_window)
    moving_average = avg("close_pr").over(
        symbol_window.rowsBetween(1 - lookback_sessions, Window.currentRow)
    )
    return compute_session_closes(trades, *bar_aggregates()).select(
        "trade_dt",
        "symbol",
        col("first.trade_pr").alias("open_pr"),
        "high_pr",
        "low_pr",
        "trade_count",
        "close_pr",
        (col("first.trade_pr") - previous_close).alias("gap_pr"),
        (col("close_pr") - previous_close).alias("change_pr"),
        moving_average.cast(AVERAGE).alias("avg_close_pr"),
    )


def build_price_grid(trades: DataFrame, step: timedelta = MINUTE) -> DataFrame:
    """Forward-fill the latest trade per symbol and session at every ``step`` from the open through the close."""
    last_mark = (SESSION_CLOSE - SESSION_OPEN) // step
    step_us = step // MICROSECOND
    open_time = col("trade_dt").cast(TIME) + interval(SESSION_OPEN)
    # Map each trade to the first grid point at or after it. Trades after the close share an overflow index, so a
    # session with only after-hours trades still appears in the output.
    grid_index = expr(
        f"least(greatest(since_open + {step_us - 1}, 0) DIV {step_us}, {last_mark + 1})"
    )
    latest_trades = (
        trades.withColumn("since_open", micros_between(open_time, "event_tm"))
        .groupBy(grid_index.alias("seen_from"), *SYMBOL_SESSION_KEY)
        .agg(F.max(struct(*TRADE_ORDER)).alias("trade"))
    )
    grid_window = Window.partitionBy(*SYMBOL_SESSION_KEY).orderBy("seen_from")
    fill_ranges = latest_trades.withColumns(
        {
            "first_mark": when(row_number().over(grid_window) == 1, 0).otherwise(
                col("seen_from")
            ),
            "last_mark": lead("seen_from", default=last_mark + 1).over(grid_window) - 1,
            "opening": open_time,
        }
    )
    grid = fill_ranges.filter("first_mark <= last_mark").selectExpr(
        "*", "explode(sequence(first_mark, last_mark)) AS mark"
    )
    return grid.select(
        "trade_dt",
        "symbol",
        (col("opening") + interval(step) * col("mark")).alias("mark_tm"),
        expr("IF(mark >= seen_from, trade.trade_pr, NULL) AS last_trade_pr"),
        expr("IF(mark >= seen_from, trade.event_tm, NULL) AS last_trade_tm"),
    )
