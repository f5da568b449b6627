"""A log of the ticks streamed so far, and the time ranges that a new micro-batch must reprocess."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date, timedelta
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit

from tickloom.concurrency import run_concurrently
from tickloom.functions.clock import MINUTE, time_bucket_index, interval
from tickloom.operators.joins import join_null_safe
from tickloom.schema import (
    LONG,
    SYMBOL_SESSION_KEY,
    TICK_COLUMNS,
    TICK_SCHEMA,
    TIME,
    build_schema,
)
from tickloom.sources.scratch import materialize
from tickloom.sources.table import ParquetTable, create_batch_table

_ALL_MINUTES = (-(2**40), 2**40)


def summarize_ticks(ticks: DataFrame) -> DataFrame:
    """Materialize the min and max event time and the row count of ``ticks`` per symbol, session and record type."""
    summary = ticks.groupBy(*SYMBOL_SESSION_KEY, "rec_type").agg(
        F.min("event_tm").alias("from_tm"),
        F.max("event_tm").alias("to_tm"),
        count("*").alias("row_count"),
    )
    return materialize(summary, "batch-summary")


@dataclass(frozen=True)
class Stretches:
    """Inclusive time ranges from ``from_tm`` to ``to_tm``, each for one symbol and session. Null means unbounded."""

    ranges: DataFrame
    minutes: Mapping[date, tuple[int, int]]
    """The first and last minute bucket covered by each session's ranges."""

    @classmethod
    def of(cls, ranges: DataFrame) -> "Stretches":
        """Build from ``ranges``, collecting each session's minute bounds so that reads can skip data outside them."""
        bounds = ranges.groupBy("trade_dt").agg(
            F.min(coalesce(time_bucket_index("from_tm", MINUTE), lit(_ALL_MINUTES[0]))),
            F.max(coalesce(time_bucket_index("to_tm", MINUTE), lit(_ALL_MINUTES[1]))),
        )
        minutes = {session: (first, last) for session, first, last in bounds.collect()}
        return cls(ranges.select(*SYMBOL_SESSION_KEY, "from_tm", "to_tm"), minutes)

    @property
    def sessions(self) -> set[date]:
        """The sessions that have at least one time range."""
        return set(self.minutes)

    def reaching_back(self, lookback: timedelta) -> "Stretches":
        """Return a copy in which every range starts ``lookback`` earlier."""
        minutes = {
            session: (first + -lookback // MINUTE, last)
            for session, (first, last) in self.minutes.items()
        }
        return Stretches(
            self.ranges.withColumn("from_tm", col("from_tm") - interval(lookback)),
            minutes,
        )

    def whole_sessions(self) -> "Stretches":
        """Return a copy in which every range is unbounded and covers its entire session."""
        ranges = self.ranges.withColumns(
            {"from_tm": open_time_bound(), "to_tm": open_time_bound()}
        )
        return Stretches(ranges, dict.fromkeys(self.minutes, _ALL_MINUTES))

    def read(
        self,
        table: ParquetTable,
        bucket_col: str,
        width: timedelta,
        time: str = "event_tm",
    ) -> DataFrame:
        """Read the rows of ``table`` within the ranges. ``bucket_col`` indexes time buckets of size ``width``."""
        session_dfs = [
            table.read([session]).filter(
                col(bucket_col).between(
                    first // (width // MINUTE), last // (width // MINUTE)
                )
            )
            for session, (first, last) in self.minutes.items()
        ]
        return self.inside(
            reduce(DataFrame.union, session_dfs or [table.read([])]), time
        )

    def inside(self, df: DataFrame, time: str = "event_tm") -> DataFrame:
        """Filter ``df`` to the rows within the ranges."""
        return join_null_safe(
            df, self.ranges, SYMBOL_SESSION_KEY, "left_semi", _in_time_range(time)
        )

    def revise(
        self, table: ParquetTable, updates: DataFrame, time: str = "event_tm"
    ) -> None:
        """Replace the stored rows within the ranges with ``updates``. For tables with one row per symbol and session."""

        def apply_updates(existing: DataFrame) -> DataFrame:
            unaffected = join_null_safe(
                existing,
                self.ranges,
                SYMBOL_SESSION_KEY,
                "left_anti",
                _in_time_range(time),
            )
            return unaffected.unionByName(updates.select(*existing.columns))

        if self.sessions:
            table.update(apply_updates, self.sessions)


def _in_time_range(time: str) -> Column:
    return expr(
        f"(from_tm IS NULL OR {time} >= from_tm) AND (to_tm IS NULL OR {time} <= to_tm)"
    )


def open_time_bound() -> Column:
    """Return the null timestamp that marks ``from_tm`` or ``to_tm`` as unbounded."""
    return lit(None).cast(TIME)


class EventLog:
    """A log of ticks that have a session and an event time, appended one batch at a time."""

    def __init__(self, spark: SparkSession, path: str):
        # Parquet statistics allow skipping old batches by a numeric column, but not by a timestamp without a time zone.
        self.events = create_batch_table(
            spark, path, build_schema(TICK_SCHEMA, minute=LONG), "trade_dt", "rec_type"
        )

    def store(self, ticks: DataFrame, batch_id: int) -> None:
        """Write a batch, filling any missing tick columns with nulls."""
        missing_fields = [
            field for field in TICK_SCHEMA if field.name not in ticks.columns
        ]
        null_columns = {
            field.name: lit(None).cast(field.dataType) for field in missing_fields
        }
        metadata_columns = {
            "minute": time_bucket_index("event_tm", MINUTE),
            "batch_id": lit(batch_id),
        }
        self.events.replace_partitions(
            ticks.withColumns(null_columns | metadata_columns)
        )

    def append(self, ticks: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch and return its summary."""
        _, summary = run_concurrently(
            self.events.spark,
            lambda: self.store(ticks, batch_id),
            lambda: summarize_ticks(ticks),
        )
        return summary

    def within(self, time_ranges: Stretches) -> DataFrame:
        """Read the ticks within ``time_ranges``, including their ``batch_id``."""
        return time_ranges.read(self.events, "minute", MINUTE).select(
            *TICK_COLUMNS, "batch_id"
        )
