"""Row numbering within arbitrarily large groups, in a reproducible random order."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tickloom.llm.columns import unique_column_name

# Each group is split into 2**14 range buckets by the leading hash bits: ten billion rows give 600,000 per bucket.
# The bucket totals are then prefix-summed the same way, 2**7 at a time.
_RANGE_BUCKET_BITS = (14, 7)


def with_offsets(
    df: DataFrame, output_col: str, group_col: str, sort_hash: Column, size: Column
) -> DataFrame:
    """Add ``output_col``, the exclusive prefix sum of ``size`` within each ``group_col`` group.

    Rows are ordered by ``sort_hash``, a uniform 64-bit hash that splits every group into even range buckets without
    sampling, so no task processes a whole group. Each bucket is summed independently and offset by the totals of the
    preceding buckets. Rows with equal hashes are consecutive. Neither ``group_col`` nor ``size`` may contain nulls.
    """
    return _with_offsets(
        df, output_col, group_col, sort_hash, size.cast("long"), _RANGE_BUCKET_BITS
    )


def _with_offsets(
    df: DataFrame,
    output_col: str,
    group_col: str,
    sort_hash: Column,
    size: Column,
    bucket_bits: Sequence[int],
) -> DataFrame:
    hash_col, size_col, bucket_col, offset_col, right_group_col, right_bucket_col = (
        unique_column_name(df, f"{output_col}_{suffix}")
        for suffix in ("draw", "size", "stretch", "before", "group", "part")
    )
    keyed = df.withColumns({hash_col: sort_hash, size_col: size})

    def exclusive_prefix_sum(*partition_cols: str) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(hash_col, size_col)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(size_col).over(window) - col(size_col)

    if not bucket_bits:
        return keyed.withColumn(output_col, exclusive_prefix_sum(group_col)).drop(
            hash_col, size_col
        )
    keyed = keyed.withColumn(
        bucket_col, col(hash_col).bitwiseAND(-(2 ** (64 - bucket_bits[0])))
    )
    bucket_totals = keyed.groupBy(group_col, bucket_col).agg(
        F.sum(size_col).alias(size_col)
    )
    bucket_offsets = _with_offsets(
        bucket_totals,
        offset_col,
        group_col,
        col(bucket_col),
        col(size_col),
        bucket_bits[1:],
    )
    bucket_offsets = bucket_offsets.select(group_col, bucket_col, offset_col).toDF(
        right_group_col, right_bucket_col, offset_col
    )
    join_condition = (col(group_col) == col(right_group_col)) & (
        col(bucket_col) == col(right_bucket_col)
    )
    result = keyed.join(bucket_offsets, join_condition).withColumn(
        output_col, col(offset_col) + exclusive_prefix_sum(group_col, bucket_col)
    )
    return result.drop(
        hash_col, size_col, bucket_col, offset_col, right_group_col, right_bucket_col
    )
