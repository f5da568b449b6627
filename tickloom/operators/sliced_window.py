"""Ordered windows that handle skew by splitting oversized groups into slices.

Each slice is evaluated as a separate window partition. A second, pre-aggregated pass computes the values carried over
from the group's other slices, with one row per slice. Without slice boundaries the plan is a plain window.

Rows whose sort key equals a boundary form their own slice and take their result from the second pass alone. They need
not be co-located, so even a single timestamp that holds much of the data is distributed across tasks.
"""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lag,
    lead,
    lit,
    nvl2,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from tickloom.functions.clock import micros
from tickloom.operators.measures import Aggregate, Measure
from tickloom.operators.slices import SLICE, Slices, is_on_boundary
from tickloom.schema import LONG, TIME
from tickloom.sources.scratch import materialize


class SlicedWindow(Slices):
    """A window over :class:`~tickloom.operators.slices.Slices`. Create one with ``SlicedWindow.fit``."""

    def count_copies(self, df: DataFrame) -> DataFrame:
        """Add a ``copies`` count, collapsing duplicate rows only where they could overload a slice."""
        with_copies = df.withColumn("copies", lit(1).cast(LONG))
        if not self.has_crowds:
            return with_copies
        deduplicated = (
            self.cut_groups(df).groupBy(*df.columns).agg(count("*").alias("copies"))
        )
        return self.whole_groups(with_copies).unionByName(deduplicated)

    def settled(self, df: DataFrame) -> DataFrame:
        """Materialize an expensive ``df`` if :meth:`evaluate` would otherwise compute it twice."""
        return materialize(df, "window-input") if self.cuts else df

    def evaluate(self, df: DataFrame, **measures: Measure) -> DataFrame:
        """Add one column per measure to ``df``, replacing any column of the same name.

        Frames that exclude ties require a single integer or timestamp order column. Lag and lead keep tied rows in
        one task, so give them a total order and pass ``df`` through :meth:`count_copies` first.
        """
        # A range frame can end at a numeric offset before the current row only if the order is numeric, not a timestamp.
        if self.order[0].dataType == TIME and any(
            measure.steps_back for measure in measures.values()
        ):
            with_micros = df.withColumn("_micros", micros(self.time))
            return self._evaluate(with_micros, measures, [col("_micros")]).drop(
                "_micros"
            )
        return self._evaluate(df, measures, [col(name) for name in self.order.names])

    def _evaluate(
        self, df: DataFrame, measures: dict[str, Measure], order: Sequence[Column]
    ) -> DataFrame:
        if not self.cuts:
            df = self.spread(df, *self.keys)
            group_window = Window.partitionBy(*self.keys)
            return df.withColumns(
                {
                    name: measure.within(group_window, order)
                    for name, measure in measures.items()
                }
            )

        # Salt hot sort keys by input partition ID. Unlike a random salt, it is stable across task retries.
        can_salt = self.has_crowds and all(
            isinstance(measure, Aggregate) for measure in measures.values()
        )
        salt = when(is_on_boundary(), spark_partition_id()) if can_salt else lit(0)
        # Put the hash first: Spark sorts fastest when the leading column distinguishes the window partitions.
        partition_cols = {
            "_part": xxhash64(self.group_hash, SLICE, salt),
            "_place": struct(*self.keys, SLICE),
        }
        slice_window = Window.partitionBy(*partition_cols)
        partitioned = self.spread(
            self.numbered(df).withColumns(partition_cols), *partition_cols
        )
        local_results = partitioned.withColumns(
            {
                name: measure.within(slice_window, order)
                for name, measure in measures.items()
            }
        )

        # Spark broadcasts the carryover if its runtime size allows, and otherwise shuffles it to the slices' partitions.
        join_keys = ["_place"] if can_salt else list(partition_cols)
        carryover_cols = [f"_carried_{name}" for name in measures]
        carryover = self._carried(df, measures, order).select(
            *(partition_cols[key].alias(key) for key in join_keys), *carryover_cols
        )
        results = {
            name: measure.combine(col(name), col(f"_carried_{name}"))
            for name, measure in measures.items()
        }
        return (
            local_results.join(carryover, join_keys, "left")
            .withColumns(results)
            .drop(SLICE, *partition_cols, *carryover_cols)
        )

    def _carried(
        self, df: DataFrame, measures: dict[str, Measure], order: Sequence[Column]
    ) -> DataFrame:
        """Compute each slice's carryover from the rest of its group. Returns at most three rows per boundary."""
        # Filter out rows that contribute no values, so the left side of an as-of join is not scanned again.
        has_value = reduce(
            or_, (measure.value.isNotNull() for measure in measures.values())
        )
        summaries = (
            self.numbered(self.cut_groups(df.filter(has_value)))
            .groupBy(SLICE, *self.keys)
            .agg(
                *(
                    measure.summary(order).alias(name)
                    for name, measure in measures.items()
                )
            )
        )
        group_window = Window.partitionBy(*self.keys)
        carryover_exprs = [
            measure.carry(col(name), group_window).alias(f"_carried_{name}")
            for name, measure in measures.items()
        ]
        return self._with_blank_slices(summaries, list(measures)).select(
            *self.keys, SLICE, *carryover_exprs
        )

    def _with_blank_slices(
        self, summaries: DataFrame, value_cols: list[str]
    ) -> DataFrame:
        """Fill gaps in ``summaries`` with a row of nulls for each slice missing from a group."""
        ordered_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        neighbours = {
            "_before": lag(SLICE).over(ordered_window),
            "_after": lead(SLICE).over(ordered_window),
        }
        with_neighbours = self.with_number_range(summaries).withColumns(neighbours)
        first = nvl2("_before", SLICE, "_first_slice")
        last = coalesce(col("_after") - 1, "_last_slice")
        masked_values = [
            when(col("_number") == col(SLICE), col(name)).alias(name)
            for name in value_cols
        ]
        exploded = with_neighbours.withColumn("_number", explode(sequence(first, last)))
        return exploded.select(*self.keys, col("_number").alias(SLICE), *masked_values)
