"""Spread, depth and order flow metrics over two-sided quotes (0 < bid <= ask)."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    get,
    lit,
    percentile_approx,
    posexplode,
    struct,
    try_divide,
)

from tickloom.functions.clock import (
    HALF_HOUR,
    MINUTE,
    time_bucket_index,
    time_bucket_start,
    micros_between,
    bucket_minute_of_day,
)
from tickloom.functions.prices import depth, has_depth, is_two_sided, relative_spread
from tickloom.operators.measures import lead, lag
from tickloom.operators.quantiles import median_price, build_ranked_histogram
from tickloom.operators.sliced_window import SlicedWindow
from tickloom.schema import QUOTE_ORDER, QUOTE_VALUES, VENUE_SESSION_KEY

BASIS_POINTS = 10_000

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def build_quote_window(quotes: DataFrame) -> tuple[DataFrame, SlicedWindow]:
    """Return ``quotes`` with duplicates counted in ``copies``, and a totally ordered window per symbol and exchange."""
    projected = quotes.select(*VENUE_SESSION_KEY, *QUOTE_ORDER)
    window = SlicedWindow.fit(projected, keys=VENUE_SESSION_KEY, order=QUOTE_ORDER)
    return window.count_copies(projected), window


def compute_time_weighted_averages(quotes: DataFrame) -> DataFrame:
    """Compute the time-weighted average spread, midpoint and depth per symbol, session and exchange."""
    deduplicated, window = build_quote_window(quotes.filter(is_two_sided()))
    # When quotes share a timestamp, all but the last have zero duration and therefore zero weight.
    with_end_time = window.evaluate(deduplicated, until_tm=lead(col("event_tm")))
    metrics = {
        "avg_spread": expr("double(ask_pr - bid_pr)"),
        "avg_mid": expr("double(ask_pr + bid_pr) / 2"),
        "avg_depth": depth().cast("double"),
    }
    total_duration_us = F.sum("stood_us")
    return (
        with_end_time.withColumn(
            "stood_us", coalesce(micros_between("event_tm", "until_tm"), lit(0))
        )
        .groupBy("trade_dt", "symbol", "exchange")
        .agg(
            total_duration_us.alias("covered_us"),
            *(
                try_divide(F.sum(metric * col("stood_us")), total_duration_us).alias(
                    name
                )
                for name, metric in metrics.items()
            ),
        )
    )


def compute_order_flow_imbalance(
    quotes: DataFrame, bar_size: timedelta = 5 * MINUTE
) -> DataFrame:
    """Compute order flow imbalance per symbol and bar from consecutive quotes (Cont, Kukanov and Stoikov, 2014)."""
    deduplicated, window = build_quote_window(quotes.filter(has_depth()))
    order_flow = expr(
        "IF(bid_pr >= before.bid_pr, bid_size, 0L) - IF(bid_pr <= before.bid_pr, before.bid_size, 0L)"
        " - IF(ask_pr <= before.ask_pr, ask_size, 0L) + IF(ask_pr >= before.ask_pr, before.ask_size, 0L)"
    )
    return (
        window.evaluate(deduplicated, before=lag(struct(*QUOTE_VALUES)))
        .groupBy(
            "trade_dt",
            "symbol",
            time_bucket_index("event_tm", bar_size).alias("bar_start"),
        )
        .agg(F.sum(order_flow).alias("net_flow"), F.sum("copies").alias("quote_count"))
        .withColumn("bar_start", time_bucket_start("bar_start", bar_size))
    )


def compute_intraday_profile(
    quotes: DataFrame, bucket_size: timedelta = HALF_HOUR
) -> DataFrame:
    """Compute quote count, quote share and median spread per symbol and time-of-day bucket across all sessions."""
    keys = ("symbol", "slot_minute")
    spreads = quotes.filter(is_two_sided()).select(
        "symbol",
        bucket_minute_of_day("event_tm", bucket_size).alias("slot_minute"),
        "trade_dt",
        expr("CAST(ask_pr - bid_pr AS DECIMAL(18, 6)) AS spread"),
    )
    quote_count = F.sum("weight")
    return (
        build_ranked_histogram(spreads, keys, "spread")
        .groupBy(*keys)
        .agg(
            quote_count.alias("quote_count"),
            count_distinct("trade_dt").alias("session_count"),
            (quote_count / F.sum(quote_count).over(Window.partitionBy("symbol"))).alias(
                "quote_share"
            ),
            median_price("spread").alias("median_spread"),
        )
    )


def estimate_spread_quantiles(
    quotes: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95, 99)
) -> DataFrame:
    """Estimate spread percentiles in basis points per symbol, plus market-wide rollup rows with a null symbol."""
    spread_bps = relative_spread(col("bid_pr"), col("ask_pr")) * BASIS_POINTS
    estimates = percentile_approx(
        "spread", [percentile / 100 for percentile in percentiles], _QUANTILE_ACCURACY
    )
    spreads = quotes.filter(is_two_sided()).select("symbol", spread_bps.alias("spread"))
    spread_stats = spreads.rollup("symbol").agg(
        count("*").alias("quote_count"), estimates.alias("estimates")
    )
    return spread_stats.select(
        "*", posexplode("estimates").alias("place", "spread_bps")
    ).select(
        "symbol",
        get(lit(list(percentiles)), "place").alias("percentile"),
        "quote_count",
        "spread_bps",
    )
