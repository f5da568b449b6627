"""A streaming result table whose update cost scales with the size of the micro-batch rather than the session."""

from dataclasses import replace
from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, lit
from pyspark.sql.types import StructType

from tickloom.concurrency import run_concurrently
from tickloom.functions.clock import HOUR, MINUTE, time_bucket_index
from tickloom.operators.joins import join_null_safe
from tickloom.schema import LONG, build_schema
from tickloom.sources.scratch import materialize
from tickloom.sources.table import create_batch_table
from tickloom.streaming.event_log import Stretches


class LiveTable:
    """A table partitioned by session, by ``block``-sized bucket of the ``time`` column, and by batch ID.

    New rows go to the current batch's partitions. Updating a row rewrites only the partition that contained it, which
    holds at most what one earlier batch wrote for that time bucket.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        time: str,
        block: timedelta = HOUR,
    ):
        self.path = path
        self.time = time
        self.block = block
        self.columns = schema.names
        storage_schema = build_schema(schema, block=LONG)
        self.stored = replace(
            create_batch_table(spark, path, storage_schema, "trade_dt", "block"),
            rebalance=True,
        )

    def read(self) -> DataFrame:
        """Read all rows, excluding the internal partition columns."""
        return self.stored.read().select(*self.columns)

    def within(self, time_ranges: Stretches) -> DataFrame:
        """Read the rows within ``time_ranges``, as input for :meth:`revise`."""
        self.stored.recover()
        return time_ranges.read(self.stored, "block", self.block, self.time)

    def around(self, df: DataFrame) -> DataFrame:
        """Read the stored rows in the same time buckets as ``df``, as input for :meth:`revise`."""
        self.stored.recover()
        buckets = df.select(
            "trade_dt", time_bucket_index(self.time, self.block).alias("block")
        )
        return self.stored.read(self.stored.partitions_of(buckets))

    def revise(self, existing: DataFrame, updates: DataFrame, batch_id: int) -> None:
        """Replace the ``existing`` rows with ``updates``. ``existing`` must include every stored duplicate of its rows.

        Rows that occur equally often in both are left in place, so reapplying a batch is idempotent.
        """
        partition_exprs = {
            "block": time_bucket_index(self.time, self.block),
            "batch_id": lit(batch_id).cast(LONG),
        }
        join_keys = ["trade_dt", "_minute"]
        minute = time_bucket_index(self.time, MINUTE).alias("_minute")
        existing = existing.select(
            *self.columns, minute, col("batch_id").alias("_holder")
        )
        updates, existing_minutes = run_concurrently(
            self.stored.spark,
            partial(materialize, updates.select(*self.columns, minute), "revised-rows"),
            partial(
                materialize,
                existing.select(*join_keys, "_holder").distinct(),
                "occupied-minutes",
            ),
        )

        # Most incoming rows fall in minutes with no existing rows, so they can skip the comparison.
        non_overlapping, overlapping = (
            join_null_safe(updates, existing_minutes, join_keys, how)
            for how in ("left_anti", "left_semi")
        )
        combined = existing.unionByName(overlapping, allowMissingColumns=True)
        row_counts = combined.groupBy(*self.columns).agg(
            count_if(isnull("_holder")).alias("_copies"),
            count("_holder").alias("_old_copies"),
            F.min("_holder").alias("_first_holder"),
            F.max("_holder").alias("_last_holder"),
        )
        changed = materialize(
            row_counts.filter("_copies != _old_copies"), "changed-rows"
        )
        duplicates = materialize(changed.filter("_copies > 1"), "repeated-rows")
        deletes = changed.filter("_old_copies > 0")
        insert_dfs = (
            non_overlapping,
            changed.filter("_copies = 1"),
            join_null_safe(updates, duplicates, self.columns, "left_semi"),
        )
        inserts = reduce(
            DataFrame.union, [df.select(*self.columns) for df in insert_dfs]
        ).withColumns(partition_exprs)

        in_batch_range = col("_holder").between(
            col("_first_holder"), col("_last_holder")
        )
        delete_locations = join_null_safe(
            deletes.select("*", minute),
            existing_minutes,
            join_keys,
            also=in_batch_range,
        )
        insert_times = non_overlapping.select("trade_dt", self.time).union(
            changed.filter("_copies > 0").select("trade_dt", self.time)
        )
        insert_partitions = insert_times.withColumns(partition_exprs).select(
            *self.stored.partition_by
        )
        affected_partitions = insert_partitions.union(
            delete_locations.select("trade_dt", partition_exprs["block"], "_holder")
        )
        self.stored.update(
            lambda df: join_null_safe(
                df, deletes, self.columns, "left_anti"
            ).unionByName(inserts),
            self.stored.partitions_of(affected_partitions),
        )
