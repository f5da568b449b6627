"""Skew handling that splits oversized groups into slices by sort key range.

Spark assigns each window partition to one task, and adaptive execution does not split it, so the most active symbol
would determine the job's runtime. A small sample identifies the oversized groups and their slice boundaries. The sample
only affects load balancing: every row belongs to a slice, and results are the same for any boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import cached_property, reduce
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    isnotnull,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import ArrayType, StructType

from tickloom.functions.clock import MICROSECOND, micros
from tickloom.operators.barrier import evaluate_once
from tickloom.schema import INT, LONG, TIME, build_schema
from tickloom.session import get_shuffle_partitions

SLICE_ROWS_SETTING = "spark.tickloom.sliceRows"
TASK_ROWS_SETTING = "spark.tickloom.taskRows"
SLICE = "_slice"
IS_SLICED = "_is_cut"

# Slice number assigned to all rows of unsliced groups.
WHOLE_GROUP_SLICE = -2

# Target slice size, regardless of table size: large enough to justify a task, small enough for a Python worker.
_DEFAULT_SLICE_ROWS = 500_000
_SAMPLES_PER_SLICE = 32
_BUNDLES_PER_SLICE = 8
_TALLIES_PER_SLICE = 8

# Target number of rows sorted per task, regardless of table size.
_DEFAULT_TASK_ROWS = 500_000

# Lookup tables with a few values per boundary are broadcast up to this many boundaries; larger ones use a regular join.
MAX_BROADCAST_BOUNDARIES = 500_000


def _get_slice_rows(spark: SparkSession) -> int:
    return int(spark.conf.get(SLICE_ROWS_SETTING, None) or _DEFAULT_SLICE_ROWS)


def get_sample_fraction(spark: SparkSession) -> float:
    """Return the fraction of rows sampled to choose slice boundaries."""
    return min(_SAMPLES_PER_SLICE / _get_slice_rows(spark), 1.0)


def sample_for_boundaries(df: DataFrame) -> DataFrame:
    """Return the sample of ``df`` used to choose slice boundaries."""
    return df.sample(get_sample_fraction(df.sparkSession), seed=0)


@dataclass(frozen=True)
class Slices:
    """Slice boundaries for rows grouped by ``keys`` and sorted by ``order``.

    Null is a valid key value. The order columns must hold non-null numbers or timestamps.
    """

    spark: SparkSession
    keys: tuple[str, ...]
    order: StructType
    group_hash: Column
    bundle_count: int
    """Number of hash buckets (bundles) for unsliced groups, chosen so that each is a fraction of a slice."""
    cuts: tuple[tuple, ...] = ()
    """Sorted boundaries as group hash and order values. Times are microseconds, as ``datetime`` stops at year 9999."""
    has_crowds: bool = False
    """Whether any group has a hot sort key, shared by more rows than fit in one slice."""
    row_count: int = 0
    """Estimated total row count across all groups."""

    @classmethod
    def fit(
        cls,
        *inputs: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = ("event_tm",),
    ) -> Self:
        """Choose slice boundaries for the union of ``inputs``, in one pass over their key and order columns.

        Fit on stored tables rather than on expensive intermediate results: the boundaries also apply to any subset
        or aggregate of the rows they were fitted on.
        """
        combined = reduce(DataFrame.union, [df.select(*keys, *order) for df in inputs])
        return cls.from_probes(sample_for_boundaries(combined), keys, order)

    @classmethod
    def from_probes(
        cls,
        sample: DataFrame,
        keys: Sequence[str],
        order: Sequence[str] = ("event_tm",),
    ) -> Self:
        """Like :meth:`fit`, but from a sample drawn at :func:`get_sample_fraction`, which can be reused across fits."""
        projected = sample.select(*keys, *order)
        candidates, slice_count = _find_boundaries(projected, keys, order)
        boundaries = tuple(sorted(set(candidates)))
        return cls(
            projected.sparkSession,
            tuple(keys),
            order=projected.schema[len(keys) :].toNullable(),
            group_hash=xxhash64(*keys),
            bundle_count=get_shuffle_partitions(projected.sparkSession)
            + _BUNDLES_PER_SLICE * slice_count,
            cuts=boundaries,
            has_crowds=len(boundaries) < len(candidates),
            row_count=slice_count * _get_slice_rows(projected.sparkSession),
        )

    @property
    def time(self) -> str:
        """The name of the leading order column."""
        return self.order.names[0]

    @property
    def full_tasks(self) -> int:
        """The estimated number of tasks at the target rows per task, rounded down."""
        return self.row_count // int(
            self.spark.conf.get(TASK_ROWS_SETTING, None) or _DEFAULT_TASK_ROWS
        )

    def spread(self, df: DataFrame, *keys: str) -> DataFrame:
        """Repartition large inputs by ``keys`` for sorting. Spark coalesces shuffle partitions but never adds any."""
        if self.full_tasks <= 2:
            return df
        # Without boundaries the slice is a constant, and including it would stop Spark from skipping a later shuffle.
        partition_keys = [key for key in keys if key != SLICE or self.cuts]
        return df.repartition(
            max(self.full_tasks, get_shuffle_partitions(self.spark)), *partition_keys
        )

    def with_echoes(self, *delays: timedelta) -> Self:
        """Return a copy with extra boundaries shifted by each of ``delays``, to also cover delayed copies of the rows."""
        shifted = {
            (group, time + delay // MICROSECOND)
            for group, time in self.cuts
            for delay in delays
        }
        return replace(self, cuts=tuple(sorted(shifted.union(self.cuts))))

    def per_block(self, block_col: str, width: timedelta) -> Self:
        """Return a copy that also groups by ``block_col``, the index of each row's tumbling window of ``width``."""
        boundaries = tuple(
            sorted(
                (group ^ (time // (width // MICROSECOND)), time)
                for group, time in self.cuts
            )
        )
        return replace(
            self,
            keys=(*self.keys, block_col),
            group_hash=self.group_hash.bitwiseXOR(col(block_col)),
            cuts=boundaries,
        )

    def cut_groups(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to sliced groups."""
        return self._join_cuts(df, "left_semi") if self.cuts else df.filter(lit(False))

    def whole_groups(self, df: DataFrame) -> DataFrame:
        """Return the rows that belong to unsliced groups."""
        return self._join_cuts(df, "left_anti") if self.cuts else df

    def marked(self, df: DataFrame) -> DataFrame:
        """Add the ``IS_SLICED`` column, which flags rows whose group has multiple slices."""
        if not self.cuts:
            return df.withColumn(IS_SLICED, lit(False))
        return self._join_cuts(df, "left").select(
            *df.columns, isnotnull("_cut_group").alias(IS_SLICED)
        )

    def numbered(self, df: DataFrame) -> DataFrame:
        """Add the ``SLICE`` number, which increases with a group's sort order: even between boundaries, odd on one."""
        if not self.cuts:
            return df.withColumn(SLICE, lit(WHOLE_GROUP_SLICE))
        sort_key = struct(*self.order.names).cast(self.order)
        search_df = self._join_cuts(df, "left").withColumns(
            {"_point": sort_key, "_below": lit(0)}
        )
        # Unroll the binary search into one projection per bit, which keeps it inside generated code.
        for bit in reversed(range(len(self.cuts).bit_length())):
            step = f"IF(get(_cuts, _below + {2**bit - 1}) < _point, {2**bit}, 0)"
            search_df = search_df.withColumn("_below", expr(f"_below + {step}"))
        slice_number = expr(
            f"coalesce(_first_slice + 2 * _below + IF(get(_cuts, _below) = _point, 1, 0), {WHOLE_GROUP_SLICE})"
        )
        return evaluate_once(search_df, slice_number.alias(SLICE)).select(
            *df.columns, SLICE
        )

    def in_bundles(self, numbered_df: DataFrame) -> GroupedData:
        """Group by slice, batching unsliced groups into hash buckets to amortize the overhead of Python calls."""
        bucket = pmod(self.group_hash, lit(self.bundle_count))
        return self.spread(
            numbered_df.withColumn("_bundle", bucket), "_bundle", SLICE
        ).groupBy("_bundle", SLICE)

    def with_number_range(self, df: DataFrame) -> DataFrame:
        """Return the rows of sliced groups with their group's ``_first_slice`` and ``_last_slice``."""
        if not self.cuts:
            return self.cut_groups(df).withColumns(
                dict.fromkeys(("_first_slice", "_last_slice"), lit(0))
            )
        return self._join_cuts(df, "inner").select(
            *df.columns, "_first_slice", "_last_slice"
        )

    def as_lookup(self, lookup_df: DataFrame) -> DataFrame:
        """Add a broadcast hint to a table with a few values per boundary, unless there are too many boundaries."""
        return (
            broadcast(lookup_df)
            if len(self.cuts) <= MAX_BROADCAST_BOUNDARIES
            else lookup_df
        )

    def _join_cuts(self, df: DataFrame, how: str) -> DataFrame:
        return df.join(
            self.as_lookup(self._cut_table), self.group_hash == col("_cut_group"), how
        )

    @cached_property
    def _cut_table(self) -> DataFrame:
        """The boundary lookup table, with one row per sliced group.

        Inlining many boundaries as literals would make the plan take minutes to optimize.
        """
        rows_by_group = {}
        for index, (group, *sort_key) in enumerate(self.cuts):
            row = rows_by_group.setdefault(
                group, {"_cut_group": group, "_cuts": [], "_first_slice": 2 * index}
            )
            row["_cuts"].append(dict(zip(self.order.names, sort_key)))
            row["_last_slice"] = 2 * index + 2
        schema = build_schema(
            _cut_group=LONG,
            _cuts=ArrayType(self.order),
            _first_slice=INT,
            _last_slice=INT,
        )
        return self.spark.createDataFrame(
            pa.Table.from_pylist(list(rows_by_group.values())), schema
        )


def is_on_boundary() -> Column:
    """Return whether a row's sort key equals a slice boundary, based on its ``SLICE`` number."""
    return col(SLICE).bitwiseAND(1) == 1


def find_group_starts(table: pa.Table, keys: Sequence[str]) -> np.ndarray:
    """Return the index of each group's first row in a ``table`` sorted by ``keys``."""
    indexed = table.select(list(keys)).append_column(
        "_row", pa.array(np.arange(len(table)))
    )
    return np.sort(
        indexed.group_by(list(keys), use_threads=False)
        .aggregate([("_row", "min")])["_row_min"]
        .to_numpy()
    )


def _find_boundaries(
    sample: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> tuple[list[tuple], int]:
    """Return the slice boundaries and the estimated size of the full dataset in slices.

    Boundaries are the group hash and order values of evenly spaced rows in each group larger than two slices.
    """
    step = min(_SAMPLES_PER_SLICE, _get_slice_rows(sample.sparkSession))
    group_window = Window.partitionBy("_group")
    numbered = sample.select(xxhash64(*keys).alias("_group"), *order).withColumns(
        {
            "_number": row_number().over(group_window.orderBy(*order)),
            "_probes": count("*").over(group_window),
        }
    )
    numeric_order = [
        micros(name) if sample.schema[name].dataType == TIME else name for name in order
    ]
    is_boundary = expr(f"_probes > {2 * step} AND _number % {step} = 0")
    count_step = max(step // _TALLIES_PER_SLICE, 1)
    is_counted = expr(f"_number % {count_step} = pmod(_group, {count_step})")
    rows = (
        numbered.filter(is_boundary | is_counted)
        .select(is_boundary, is_counted, "_group", *numeric_order)
        .collect()
    )
    return [row[2:] for row in rows if row[0]], sum(
        row[1] for row in rows
    ) * count_step // step
