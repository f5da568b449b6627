"""Exchange traffic and completeness checks. All reports take a tape of merged trades and quotes."""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    inline,
    isnotnull,
    lit,
    struct,
    try_divide,
    when,
)

from tickloom.functions.clock import (
    MICROSECOND,
    MINUTE,
    SECOND,
    time_bucket_index,
    interval,
    micros_between,
)
from tickloom.operators.joins import join_null_safe
from tickloom.operators.measures import lag
from tickloom.operators.sliced_window import SlicedWindow
from tickloom.operators.trailing import trailing_totals
from tickloom.schema import QUOTE, SYMBOL_SESSION_KEY, TRADE, VENUE_SESSION_KEY
from tickloom.sources.scratch import materialize

_EXCHANGE_SESSION_KEY = ("exchange", "trade_dt")


def _counts_by_type() -> list[Column]:
    rec_types = {"trade_count": TRADE, "quote_count": QUOTE}
    return [
        count_if(col("rec_type") == rec_type).alias(name)
        for name, rec_type in rec_types.items()
    ]


def find_sequence_gaps(tape: DataFrame) -> DataFrame:
    """Find missing sequence number ranges per record type, session, symbol and exchange.

    Sequence numbers are packed into 64-bit bitmaps for the shuffle. Only the boundaries of consecutive runs within
    each bitmap are sorted.
    """
    feed_key = (*VENUE_SESSION_KEY, "rec_type")
    bitmaps = tape.groupBy(*feed_key, expr("event_seq_nb & -64 AS first_nb")).agg(
        expr("bit_or(shiftleft(1L, int(event_seq_nb & 63))) AS seen")
    )
    bits = bitmaps.selectExpr(
        "*",
        "seen & ~shiftleft(seen, 1) AS openings",
        "seen & ~shiftrightunsigned(seen, 1) AS endings",
        "explode(sequence(0, 63)) AS bit",
    )
    run_boundaries = bits.filter("getbit(openings | endings, bit) = 1").selectExpr(
        *feed_key,
        "first_nb + bit AS event_seq_nb",
        "getbit(openings, bit) = 1 AS opens_run",
    )
    run_boundaries = materialize(run_boundaries, "run-ends")
    window = SlicedWindow.fit(run_boundaries, keys=feed_key, order=["event_seq_nb"])
    with_previous = window.evaluate(run_boundaries, before=lag(col("event_seq_nb")))
    return with_previous.filter(
        "opens_run AND try_add(before, 1) < event_seq_nb"
    ).selectExpr(
        "rec_type",
        "trade_dt",
        "symbol",
        "exchange",
        "before + 1 AS missing_from",
        "event_seq_nb - 1 AS missing_to",
        "try_subtract(event_seq_nb - 1, before) AS missing_count",
    )


def find_outages(tape: DataFrame, gap_threshold: timedelta = 10 * MINUTE) -> DataFrame:
    """Find outages per exchange and session, and count the ticks sent by other exchanges during each one.

    An outage is a gap longer than ``gap_threshold``. It cannot fit inside a time bucket of that size, so the first and
    last tick of each bucket are enough to detect it. The tick count is the difference between the session's running
    counts at the two endpoints. Running counts are computed per bucket, so individual ticks are only needed for the
    two buckets that contain the endpoints.
    """
    ticks = tape.filter(isnotnull("exchange")).withColumn(
        "block", time_bucket_index("event_tm", gap_threshold)
    )
    buckets = ticks.groupBy("trade_dt", "exchange", "block").agg(
        F.min("event_tm").alias("first_tm"),
        F.max("event_tm").alias("last_tm"),
        count("*").alias("ticks"),
    )
    running_count = F.sum("ticks").over(Window.partitionBy("trade_dt").orderBy("block"))
    exchange_window = Window.partitionBy("trade_dt", "exchange").orderBy("block")
    endpoints = (
        buckets.withColumn("through_block", running_count)
        .withColumn(
            "before",
            F.lag(struct("block", "last_tm", "through_block")).over(exchange_window),
        )
        .filter(col("first_tm") > col("before.last_tm") + interval(gap_threshold))
        .selectExpr(
            "trade_dt",
            "exchange",
            "before.last_tm AS silent_from",
            "first_tm AS silent_to",
            "stack(2, -1, before.block, before.last_tm, before.through_block,"
            " 1, block, first_tm - INTERVAL 1 MICROSECOND, through_block) AS (sign, block, end_tm, through_block)",
        )
    )
    return (
        ticks.select("trade_dt", "block", "event_tm")
        .join(materialize(endpoints, "silence-ends"), ["trade_dt", "block"])
        .groupBy(*endpoints.columns)
        .agg(expr("through_block - count_if(event_tm > end_tm) AS through_end"))
        .groupBy("trade_dt", "exchange", "silent_from", "silent_to")
        .agg(
            micros_between("silent_from", "silent_to").alias("silent_us"),
            expr("sum(sign * through_end) AS others_count"),
        )
    )


def compute_session_coverage(tape: DataFrame) -> DataFrame:
    """Classify each symbol's trade and quote coverage for every session from its first to its last on the tape."""
    counts = materialize(
        tape.groupBy(*SYMBOL_SESSION_KEY).agg(*_counts_by_type()), "session-counts"
    )
    by_symbol = counts.filter(isnotnull("symbol")).groupBy("symbol")
    date_ranges = by_symbol.agg(
        expr("sequence(min(trade_dt), max(trade_dt))").alias("days")
    )
    coverage = (
        when(expr("trade_count > 0 AND quote_count > 0"), "both")
        .when(col("trade_count") > 0, "trades_only")
        .when(col("quote_count") > 0, "quotes_only")
        .otherwise("absent")
    )
    return (
        date_ranges.select("symbol", explode("days").alias("trade_dt"))
        .join(counts.select("trade_dt").distinct(), "trade_dt", "left_semi")
        .join(counts, list(SYMBOL_SESSION_KEY), "left")
        .fillna(0)
        .withColumn("coverage", coverage)
    )


def compute_peak_rates(
    tape: DataFrame, span_seconds: Sequence[int] = (1, 60)
) -> DataFrame:
    """Return the peak sliding-window tick count and when it was first reached, per session, exchange and span."""
    candidates = _filter_peak_candidates(
        tape.select(*_EXCHANGE_SESSION_KEY, "event_tm"), span_seconds
    )
    timestamp_counts = materialize(
        candidates.groupBy(*candidates.columns).count(), "near-peaks"
    )
    window = SlicedWindow.fit(timestamp_counts, keys=_EXCHANGE_SESSION_KEY)
    total_specs = {
        f"in_{seconds}": (col("count"), seconds * SECOND - MICROSECOND)
        for seconds in span_seconds
    }
    peak_exprs = [
        expr(f"min(struct({n} AS span_seconds, -in_{n} AS negated, event_tm))")
        for n in span_seconds
    ]
    return (
        trailing_totals(timestamp_counts, window, **total_specs)
        .groupBy(*window.keys)
        .agg(inline(array(*peak_exprs)))
        .selectExpr(
            "trade_dt",
            "exchange",
            "span_seconds",
            "-negated AS peak_count",
            "event_tm AS peak_end_tm",
        )
    )


def _filter_peak_candidates(ticks: DataFrame, span_seconds: Sequence[int]) -> DataFrame:
    """Keep only the ticks that could belong to a peak window, which usually leaves few rows to sort.

    One-second bucket counts bound the peak among windows ending in a given second: the last such window contains at
    least the buckets it fully covers, and none contains more than the buckets it overlaps. A peak cannot end in a
    second whose upper bound is below the group's highest lower bound.
    """
    bucketed = ticks.withColumn("second", time_bucket_index("event_tm", SECOND))
    window = Window.partitionBy(*_EXCHANGE_SESSION_KEY)

    def running_count(lag_seconds: int) -> Column:
        frame = window.orderBy("second").rangeBetween(
            Window.unboundedPreceding, -lag_seconds
        )
        return coalesce(F.sum("count").over(frame), lit(0))

    counts = bucketed.groupBy(*_EXCHANGE_SESSION_KEY, "second").count()
    bounds = counts.withColumns(
        {
            f"least_{span}": running_count(0) - running_count(span)
            for span in span_seconds
        }
        | {
            f"most_{span}": running_count(0) - running_count(span + 1)
            for span in span_seconds
        }
    )
    candidate_spans = [
        when(col(f"most_{n}") >= F.max(f"least_{n}").over(window), n)
        for n in span_seconds
    ]
    candidate_seconds = bounds.withColumn(
        "reach", array_max(array(*candidate_spans))
    ).selectExpr(
        *_EXCHANGE_SESSION_KEY, "explode(sequence(second - reach, second)) AS second"
    )
    candidate_seconds = materialize(candidate_seconds.distinct(), "busy-seconds")
    return join_null_safe(
        bucketed, candidate_seconds, ["second", *_EXCHANGE_SESSION_KEY], "left_semi"
    ).drop("second")


def compute_activity_rollup(tape: DataFrame) -> DataFrame:
    """Count trades, quotes and symbols by session, exchange and symbol, with subtotals and a grand total."""
    levels = ("trade_dt", "exchange", "symbol")
    return (
        tape.groupBy(*levels)
        .agg(*_counts_by_type(), col("symbol").alias("counted_symbol"))
        .rollup(*levels)
        .agg(
            expr(
                "decode(grouping_id(), 0, 'symbol', 1, 'exchange', 3, 'session', 'total')"
            ).alias("level"),
            F.sum("trade_count").alias("trade_count"),
            F.sum("quote_count").alias("quote_count"),
            count_distinct("counted_symbol").alias("symbol_count"),
        )
        .select("level", *levels, "trade_count", "quote_count", "symbol_count")
        .withColumn("quotes_per_trade", try_divide("quote_count", "trade_count"))
    )
