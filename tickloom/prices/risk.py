"""Risk metrics for priced trades: realized volatility and maximum drawdown."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    expr,
    lag,
    ln,
    min_by,
    struct,
)

from tickloom.functions.clock import MINUTE, time_bucket_index
from tickloom.functions.prices import price_ratio, price_units
from tickloom.operators.measures import greatest
from tickloom.operators.sliced_window import SlicedWindow
from tickloom.schema import SYMBOL_SESSION_KEY, TRADE_ORDER


def compute_session_volatility(
    trades: DataFrame, interval: timedelta = 5 * MINUTE
) -> DataFrame:
    """Compute realized volatility per symbol and session.

    This is the square root of the sum of squared log returns between the last prices of each ``interval``.
    """
    prices = trades.groupBy(
        time_bucket_index("event_tm", interval).alias("block"), *SYMBOL_SESSION_KEY
    ).agg(F.max(struct(*TRADE_ORDER))["trade_pr"].alias("price"))
    prev_price = lag("price").over(
        Window.partitionBy(*SYMBOL_SESSION_KEY).orderBy("block")
    )
    return (
        prices.withColumn("log_return", ln(price_ratio(col("price"), prev_price)))
        .groupBy("trade_dt", "symbol")
        .agg(
            count("log_return").alias("return_count"),
            expr("sqrt(sum(log_return * log_return))").alias("volatility"),
            expr("max(abs(log_return))").alias("largest_move"),
        )
    )


def compute_max_drawdown(trades: DataFrame) -> DataFrame:
    """Compute each symbol's largest relative peak-to-trough decline, breaking ties by the earliest trough."""
    prices = trades.select("symbol", "event_tm", "trade_pr")
    drawdowns = (
        SlicedWindow.fit(prices, keys=["symbol"])
        .evaluate(prices, peak_pr=greatest(col("trade_pr")))
        .groupBy("symbol", "peak_pr")
        .agg(
            F.min("event_tm").alias("peak_tm"),
            F.min(struct("trade_pr", "event_tm")).alias("trough"),
        )
        .selectExpr(
            "symbol",
            "peak_pr",
            "peak_tm",
            "trough.trade_pr AS trough_pr",
            "trough.event_tm AS trough_tm",
        )
    )
    # Two steps of long division give 36 digits, enough to distinguish any two ratios of 18-digit prices.
    scale = expr("1000000000000000000BD")
    peak_units = price_units(col("peak_pr"))
    scaled_trough = price_units(col("trough_pr")) * scale
    ratio_parts = [
        call_function("div", dividend, peak_units)
        for dividend in (scaled_trough, scaled_trough % peak_units * scale)
    ]
    details = struct("peak_pr", "peak_tm", "trough_pr", "trough_tm")
    max_drawdowns = drawdowns.groupBy("symbol").agg(
        min_by(details, struct(*ratio_parts, "trough_tm")).alias("fall")
    )
    drawdown_ratio = price_ratio(
        expr("fall.peak_pr - fall.trough_pr"), col("fall.peak_pr")
    )
    return max_drawdowns.select("symbol", drawdown_ratio.alias("drawdown"), "fall.*")
