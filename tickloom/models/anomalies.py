"""Anomaly scores for quote activity per symbol and minute."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    greatest,
    isnotnull,
    lag,
    lead,
    least,
    lit,
    percentile_approx,
    when,
    xxhash64,
)

from tickloom.functions.clock import MINUTE, time_bucket_index, time_bucket_start
from tickloom.functions.prices import depth, has_depth, relative_spread
from tickloom.microstructure.quoting import BASIS_POINTS
from tickloom.prices.bars import SESSION_CLOSE, SESSION_OPEN
from tickloom.schema import QUOTE_VALUES, SYMBOL_SESSION_KEY, TIME, VENUE_SESSION_KEY
from tickloom.sources.scratch import materialize

# Anomaly type -> (metric expression, whether unusually low values are also anomalous).
_SIGNALS = {
    "storm": ("nullif(quote_count, 0)", False),
    "frozen": ("repeated_quotes", False),
    "silence": ("silent_minutes", False),
    "spread": ("spread_bps", True),
    "size": ("depth", True),
}

# The interquartile range of a standard normal distribution, and the floor on the log-scale standard deviation.
_NORMAL_IQR = 1.349
_MIN_DEVIATION = 0.5

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1_000


def score_minute_anomalies(quotes: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Score each symbol and minute per anomaly type, flagging the top-scoring type if it reaches ``threshold``.

    Scores are robust z-scores on a log scale, relative to the symbol's median minute. The baseline uses quartiles,
    so outliers have little effect on it. Stale quotes are reported as ``frozen`` when an exchange keeps repeating
    the same quote, and as ``silence`` when no updates arrive.
    """
    minute_stats = materialize(
        _fill_missing_minutes(_aggregate_quotes_by_minute(quotes)), "quote-minutes"
    )
    quartiles = [
        percentile_approx(
            expr(f"log1p({metric})"), [0.25, 0.5, 0.75], _QUANTILE_ACCURACY
        ).alias(f"{anomaly_type}_quartiles")
        for anomaly_type, (metric, _) in _SIGNALS.items()
    ]
    scores = {
        f"{anomaly_type}_score": _anomaly_score(anomaly_type)
        for anomaly_type in _SIGNALS
    }
    top_anomaly = greatest(
        *(
            expr(f"struct({anomaly_type}_score AS score, '{anomaly_type}' AS kind)")
            for anomaly_type in _SIGNALS
        )
    )
    return (
        minute_stats.join(minute_stats.groupBy("symbol").agg(*quartiles), "symbol")
        .withColumns(scores)
        .select(
            *minute_stats.columns,
            *scores,
            top_anomaly["score"].alias("anomaly_score"),
            when(top_anomaly["score"] >= threshold, top_anomaly["kind"]).alias(
                "anomaly"
            ),
        )
    )


def _anomaly_score(anomaly_type: str) -> Column:
    metric, is_two_tailed = _SIGNALS[anomaly_type]
    q1, median, q3 = (col(f"{anomaly_type}_quartiles")[i] for i in range(3))
    robust_stddev = greatest((q3 - q1) / _NORMAL_IQR, lit(_MIN_DEVIATION))
    z_score = (expr(f"log1p({metric})") - median) / robust_stddev
    return greatest(F.abs(z_score) if is_two_tailed else z_score, lit(0.0))


def _aggregate_quotes_by_minute(quotes: DataFrame) -> DataFrame:
    """Compute quote count, mean spread, mean depth and ``repeated_quotes`` per symbol and minute.

    ``repeated_quotes`` is the longest ongoing run of repeated quotes on any one exchange, counted over whole minutes.
    """
    spread_bps = when(
        has_depth(), relative_spread(col("bid_pr"), col("ask_pr")) * BASIS_POINTS
    )
    quote_hash = xxhash64(*QUOTE_VALUES)
    exchange_stats = (
        quotes.filter(isnotnull("symbol"))
        .groupBy(
            *VENUE_SESSION_KEY, time_bucket_index("event_tm", MINUTE).alias("minute")
        )
        .agg(
            count("*").alias("quotes"),
            count(spread_bps).alias("priced"),
            F.sum(spread_bps).alias("spreads"),
            F.sum(when(has_depth(), depth().cast("double"))).alias("depths"),
            when(F.min(quote_hash) == F.max(quote_hash), F.min(quote_hash)).alias(
                "only_content"
            ),
        )
    )
    minute_window = Window.partitionBy(*VENUE_SESSION_KEY).orderBy("minute")
    is_unchanged = col("only_content") == lag("only_content").over(minute_window)
    with_running_count = exchange_stats.withColumns(
        {"so_far": F.sum("quotes").over(minute_window), "continues": is_unchanged}
    )
    run_start = expr(
        "IF(continues, NULL, IF(only_content IS NULL, so_far, so_far - quotes + 1))"
    )
    return (
        with_running_count.withColumn(
            "repeats", col("so_far") - F.max(run_start).over(minute_window)
        )
        .groupBy(*SYMBOL_SESSION_KEY, "minute")
        .agg(
            F.sum("quotes").alias("quote_count"),
            F.max("repeats").alias("repeated_quotes"),
            expr("try_divide(sum(spreads), sum(priced)) AS spread_bps"),
            expr("try_divide(sum(depths), sum(priced)) AS depth"),
        )
    )


def _fill_missing_minutes(minute_stats: DataFrame) -> DataFrame:
    """Fill the gap after each quoted minute within regular trading hours, numbering new rows in ``silent_minutes``."""
    midnight = time_bucket_index(col("trade_dt").cast(TIME), MINUTE)
    next_quoted_minute = lead("minute").over(
        Window.partitionBy(*SYMBOL_SESSION_KEY).orderBy("minute")
    )
    gap_bounds = {
        "gap_start": greatest(col("minute") + 1, midnight + SESSION_OPEN // MINUTE),
        "gap_end": least(next_quoted_minute, midnight + SESSION_CLOSE // MINUTE),
    }
    return (
        minute_stats.withColumns(gap_bounds)
        .withColumn(
            "silent_minutes",
            expr("explode(sequence(0, greatest(gap_end - gap_start, 0)))"),
        )
        .withColumn(
            "minute",
            expr("IF(silent_minutes = 0, minute, gap_start + silent_minutes - 1)"),
        )
        .withColumn("minute_start", time_bucket_start("minute", MINUTE))
        .selectExpr(
            "trade_dt",
            "symbol",
            "minute_start",
            *(
                f"IF(silent_minutes = 0, {name}, 0) AS {name}"
                for name in ("quote_count", "repeated_quotes")
            ),
            "silent_minutes",
            *(
                f"IF(silent_minutes = 0, {name}, NULL) AS {name}"
                for name in ("spread_bps", "depth")
            ),
        )
    )
