"""Streaming jobs that load ticks into tables."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct

from tickloom.functions.clock import MINUTE, interval
from tickloom.operators.joins import join_null_safe
from tickloom.operators.versions import (
    filter_accepted_ticks,
    get_latest_versions,
    get_tick_key_columns,
    version_struct,
)
from tickloom.plans.incremental import TickLog
from tickloom.plans.ingestion import staged_ticks
from tickloom.schema import TEXT, TICK_COLUMNS, TICK_SCHEMA, TICK_VALUES, build_schema
from tickloom.sources.feeds import FeedFolders, stream_lines
from tickloom.sources.scratch import materialize
from tickloom.sources.table import Sessions, create_batch_table
from tickloom.streaming.event_log import EventLog, Stretches, summarize_ticks
from tickloom.streaming.job import LiveJob
from tickloom.streaming.live_table import LiveTable


def read_feed_stream(spark: SparkSession, feeds: FeedFolders) -> DataFrame:
    """Read the files that land in ``feeds`` as a stream with one staged tick per line."""
    return staged_ticks(
        {source: stream_lines(spark, folder) for source, folder in feeds.items()}
    )


class LiveIngestion(LiveJob):
    """Appends the stream from :func:`read_feed_stream` to the tick and quarantine tables, exactly once."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.log = TickLog(spark, root)

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.log.append(batch, batch_id)

    def result(self) -> DataFrame:
        return self.log.ticks.read().select("source", *TICK_COLUMNS)


class LatestTicks(LiveJob):
    """Upserts a stream of ticks into a table that holds the latest version of each tick."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root)
        self.table = LiveTable(spark, f"{root}/latest", TICK_SCHEMA, "event_tm")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        incoming = filter_accepted_ticks(batch).select(*TICK_COLUMNS)
        existing = join_null_safe(
            self.table.around(incoming),
            incoming,
            get_tick_key_columns(incoming),
            "left_semi",
        )
        self.table.revise(
            existing,
            get_latest_versions(incoming.union(existing.select(*TICK_COLUMNS))),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.table.read()


class TickRouter(LiveJob):
    """Routes each tick to live consumers once, and diverts late records and corrections to the end-of-day load.

    A record is ``late`` if it arrived more than ``allowed_lateness`` after its event time, or its date or either
    timestamp is null. The first on-time record for a tick is routed ``live``. Subsequent ones are dropped as duplicates
    while all values match; once any differs, they are diverted as a ``correction``. No state is kept in memory between
    batches: each batch looks up only its own event time range, which extends back by at most ``allowed_lateness``.
    """

    def __init__(
        self, spark: SparkSession, root: str, allowed_lateness: timedelta = 15 * MINUTE
    ):
        super().__init__(spark, root)
        self.lateness = allowed_lateness
        self.live = EventLog(spark, f"{root}/live")
        self.diverted = create_batch_table(
            spark, f"{root}/diverted", build_schema(TICK_SCHEMA, route=TEXT), "trade_dt"
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        ticks = filter_accepted_ticks(batch)
        key_columns = get_tick_key_columns(batch)
        is_on_time = isnotnull("trade_dt") & (
            col("arrival_tm") <= col("event_tm") + interval(self.lateness)
        )
        on_time = ticks.filter(is_on_time)
        late = ticks.filter(~is_on_time.eqNullSafe(True))
        already_routed = self._routed_before(
            Stretches.of(summarize_ticks(on_time)), batch_id
        )

        versions = already_routed.withColumn("is_new", lit(False)).unionByName(
            on_time.withColumn("is_new", lit(True))
        )
        version_summary = versions.groupBy(*key_columns).agg(
            F.min(struct("is_new", version_struct(ticks).alias("version"))).alias(
                "first"
            ),
            (F.min(struct(*TICK_VALUES)) != F.max(struct(*TICK_VALUES))).alias(
                "is_disputed"
            ),
        )
        version_summary = materialize(version_summary, "verdicts")
        first_versions = version_summary.filter("first.is_new").select(
            *key_columns, "first.version.*"
        )
        differs_from_first = version_struct(ticks) != col("first.version")
        corrections = join_null_safe(
            on_time,
            version_summary.filter("is_disputed"),
            key_columns,
            "left_semi",
            differs_from_first,
        )

        diverted = corrections.subtract(already_routed).withColumn(
            "route", lit("correction")
        )
        diverted = diverted.unionByName(late.withColumn("route", lit("late")))
        self.diverted.replace_partitions(diverted.withColumn("batch_id", lit(batch_id)))
        self.live.store(first_versions, batch_id)

    def result(self) -> DataFrame:
        live = self.live.events.read().select(*TICK_COLUMNS, lit("live").alias("route"))
        return live.unionByName(self.diverted.read().drop("batch_id"))

    def for_end_of_day(self, sessions: Sessions) -> DataFrame:
        """Return the live and diverted ticks for ``sessions`` as input for the end-of-day load."""
        live, diverted = (
            table.read(sessions).select(*TICK_COLUMNS)
            for table in (self.live.events, self.diverted)
        )
        return live.union(diverted)

    def _routed_before(self, time_ranges: Stretches, batch_id: int) -> DataFrame:
        corrections = (
            self.diverted.read(time_ranges.sessions)
            .filter("route = 'correction'")
            .drop("route")
        )
        routed = self.live.within(time_ranges).unionByName(
            time_ranges.inside(corrections)
        )
        return routed.filter(col("batch_id") < batch_id).select(*TICK_COLUMNS)
