"""Repartitioning for partitioned writes, avoiding both small files and skewed tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    monotonically_increasing_id,
    pmod,
    shiftright,
    spark_partition_id,
    unix_date,
    when,
    xxhash64,
)

from tickloom.operators.slices import SLICE, WHOLE_GROUP_SLICE, Slices
from tickloom.session import get_shuffle_partitions


def rebalance_by_partition(df: DataFrame, partition_cols: Sequence[str]) -> DataFrame:
    """Rebalance so that a small output partition is written by one task and a large one by many."""
    return df.hint("rebalance", *partition_cols)


def repartition_by_session_slice(df: DataFrame, slices: Slices) -> DataFrame:
    """Repartition small sessions by date and large ones by slice, adding the partition ID as ``_task``."""
    num_slice_tasks = len(slices.cuts) + 1
    num_hash_tasks = get_shuffle_partitions(df.sparkSession) + 2 * slices.full_tasks
    hash_task_id = num_slice_tasks + pmod(
        coalesce(unix_date("trade_dt"), lit(0)), lit(num_hash_tasks)
    )
    task_id = when(col(SLICE) == WHOLE_GROUP_SLICE, hash_task_id).otherwise(
        shiftright(SLICE, 1)
    )
    assigned = slices.numbered(df).select(*df.columns, task_id.alias("_task"))
    return assigned.repartitionById(num_slice_tasks + num_hash_tasks, "_task")


def repartition_by_sorted_range(
    df: DataFrame,
    partition_cols: Sequence[str],
    order: Sequence[str],
    sample: DataFrame,
) -> DataFrame:
    """Split each output partition into sorted ranges, assigning consecutive ranges to consecutive tasks.

    ``repartitionByRange`` would compute ``df`` twice, once to sample it. Here the ranges come from ``sample``, which
    can be drawn from any data with the same distribution. Rows that tie in ``order`` may span several ranges.
    """
    salt = xxhash64(spark_partition_id())
    sample_salt = xxhash64(monotonically_increasing_id())
    ranges = Slices.from_probes(
        sample.withColumn("_origin", sample_salt), partition_cols, [*order, "_origin"]
    )
    num_slice_tasks = len(ranges.cuts) + 1
    num_hash_tasks = get_shuffle_partitions(df.sparkSession)
    hash_task_id = num_slice_tasks + pmod(ranges.group_hash, lit(num_hash_tasks)).cast(
        "int"
    )
    task_id = when(col(SLICE) == WHOLE_GROUP_SLICE, hash_task_id).otherwise(
        shiftright(SLICE, 1)
    )
    assigned = ranges.numbered(df.withColumn("_origin", salt)).select(
        *df.columns, task_id.alias("_task")
    )
    repartitioned = assigned.repartitionById(
        num_slice_tasks + num_hash_tasks, "_task"
    ).drop("_task")
    return repartitioned.sortWithinPartitions(*partition_cols, *order)
