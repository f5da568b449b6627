"""Streaming jobs that join trades and quotes. Either side may arrive arbitrarily late."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit, when

from tickloom.functions.clock import SECOND, interval
from tickloom.microstructure.execution import count_recent_quotes
from tickloom.operators.closes import (
    MOVING_AVERAGE_SPAN,
    get_prior_closes,
    compute_session_closes,
)
from tickloom.operators.joins import join_null_safe
from tickloom.plans.enrichment import enrich_quotes
from tickloom.plans.warehouse import ANALYTICS_SCHEMA, CLOSE_SCHEMA
from tickloom.schema import (
    EVENT_KEY,
    LONG,
    QUOTE,
    SYMBOL_SESSION_KEY,
    TICK_SCHEMA,
    TIME,
    TRADE,
    build_schema,
)
from tickloom.sources.scratch import materialize
from tickloom.sources.table import (
    ParquetTable,
    create_batch_table,
    get_distinct_sessions,
)
from tickloom.streaming.event_log import EventLog, Stretches
from tickloom.streaming.job import LiveJob
from tickloom.streaming.live_table import LiveTable

MATCH_SCHEMA = build_schema(
    (TICK_SCHEMA[name] for name in (*EVENT_KEY, "trade_pr")),
    quote_count=LONG,
    covering_count=LONG,
)
_SUMMARY_SCHEMA = build_schema(
    (TICK_SCHEMA[name] for name in (*SYMBOL_SESSION_KEY, "rec_type")),
    from_tm=TIME,
    to_tm=TIME,
)


def _filter_by_record_type(record_type: str, ticks: DataFrame) -> DataFrame:
    return ticks.filter(col("rec_type") == record_type)


class LiveQuoteAnalytics(LiveJob):
    """Incrementally maintains the quote analytics to match the batch job's output for all ticks streamed so far.

    The first and last trade times of each batch and symbol are stored as boundaries. They determine the time range
    that a new tick affects and the lookback needed to recompute it, without scanning the rest of the session.
    """

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.log = EventLog(spark, f"{root}/tape")
        self.summaries = create_batch_table(
            spark, f"{root}/summaries", _SUMMARY_SCHEMA, "trade_dt"
        )
        self.closes = ParquetTable(spark, f"{root}/closes", CLOSE_SCHEMA)
        self.analytics = LiveTable(
            spark, f"{root}/analytics", ANALYTICS_SCHEMA, "event_tm"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch_summary = self.log.append(batch, batch_id)
        self.summaries.replace_partitions(
            batch_summary.withColumn("batch_id", lit(batch_id))
        )
        min_session = min(get_distinct_sessions(batch_summary), default=date.max)
        summaries = self.summaries.read(
            [session for session in self.summaries.sessions() if session >= min_session]
        )
        batch_ranges = materialize(
            _get_affected_time_ranges(
                batch_summary, _filter_by_record_type(TRADE, summaries)
            ),
            "reach",
        )

        closing_ranges = _filter_by_record_type(TRADE, batch_ranges).filter(
            "to_tm IS NULL"
        )
        close_windows = Stretches.of(
            closing_ranges.withColumn("from_tm", col("close_tm"))
        ).reaching_back(MOVING_AVERAGE_SPAN)
        new_closes = compute_session_closes(
            _filter_by_record_type(TRADE, self.log.within(close_windows))
        )
        close_windows.whole_sessions().revise(self.closes, new_closes, time="close_tm")
        closes = self.closes.read()

        # An updated close requires a full recompute of every session that uses it as the prior close.
        close_keys = closing_ranges.select(
            "symbol", col("trade_dt").alias("prior_trade_dt")
        )
        dependents = get_prior_closes(
            _filter_by_record_type(QUOTE, summaries), closes
        ).join(close_keys, close_keys.columns, "left_semi")
        ranges = materialize(
            batch_ranges.unionByName(
                dependents.select(*SYMBOL_SESSION_KEY), allowMissingColumns=True
            ),
            "affected",
        )
        affected_ranges = Stretches.of(ranges)
        lookback_ranges = Stretches.of(
            ranges.withColumn("from_tm", col("anchor_tm"))
        ).reaching_back(MOVING_AVERAGE_SPAN)

        quotes = _filter_by_record_type(QUOTE, self.log.within(affected_ranges))
        trades = _filter_by_record_type(TRADE, self.log.within(lookback_ranges))
        self.analytics.revise(
            self.analytics.within(affected_ranges),
            enrich_quotes(quotes, trades, closes),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.analytics.read()


def _get_affected_time_ranges(
    batch_summary: DataFrame, trade_summaries: DataFrame
) -> DataFrame:
    """Return the range of quote times, ``from_tm`` to ``to_tm``, that each row of ``batch_summary`` can affect.

    For trades, the range ends at the first boundary whose moving average window excludes them, or else at the end of
    the session. No quote in the range takes its price from a trade before ``anchor_tm``. ``close_tm`` is the time of
    the session's last trade.
    """
    boundaries = trade_summaries.select(
        *SYMBOL_SESSION_KEY, explode(array("from_tm", "to_tm")).alias("landmark")
    )
    boundary = col("landmark")
    start = col("from_tm")
    end = col("to_tm")
    grouped = join_null_safe(
        batch_summary, boundaries, SYMBOL_SESSION_KEY, "left"
    ).groupBy(*batch_summary.columns)
    return grouped.agg(
        coalesce(F.max(when(boundary <= start, boundary)), start).alias("anchor_tm"),
        F.min(when(boundary > end + interval(MOVING_AVERAGE_SPAN), boundary)).alias(
            "unaffected_tm"
        ),
        F.max(boundary).alias("close_tm"),
    ).withColumn(
        "to_tm", when(col("rec_type") == TRADE, col("unaffected_tm")).otherwise(end)
    )


class LiveQuoteMatches(LiveJob):
    """Counts, for each distinct streamed trade, the same exchange's quotes in the preceding ``lookback`` window."""

    def __init__(self, spark: SparkSession, root: str, lookback: timedelta = SECOND):
        super().__init__(spark, root)
        self.reach = lookback
        self.log = EventLog(spark, f"{root}/tape")
        self.matches = LiveTable(spark, f"{root}/matches", MATCH_SCHEMA, "event_tm")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        batch_summary = self.log.append(batch, batch_id)
        affected_ranges = Stretches.of(
            batch_summary.withColumn("to_tm", col("to_tm") + interval(self.reach))
        )
        trades = _filter_by_record_type(TRADE, self.log.within(affected_ranges))
        quotes = _filter_by_record_type(
            QUOTE, self.log.within(affected_ranges.reaching_back(self.reach))
        )
        self.matches.revise(
            self.matches.within(affected_ranges),
            count_recent_quotes(trades, quotes, self.reach),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.matches.read()
