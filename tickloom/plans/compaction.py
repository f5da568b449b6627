"""Compact the small files created by appends to a tick table into a few large, sorted files."""

import math
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    input_file_name,
    isnull,
    row_number,
    spark_partition_id,
    xxhash64,
)

from tickloom.schema import TICK_SCHEMA
from tickloom.sources.scratch import materialize
from tickloom.sources.table import ParquetTable

MAX_FILE_ROWS = 5_000_000
FILE_SORT_COLUMNS = ("trade_dt", "symbol", "event_tm")


class PartitionStats(NamedTuple):
    """File and row counts for one table partition."""

    files: int
    rows: int
    empty_files: int
    largest_file_rows: int

    def is_compact(self, max_file_rows: int) -> bool:
        """Return whether no file is empty or oversized and the file count is at most twice the minimum needed."""
        within_file_limit = self.files <= 2 * math.ceil(self.rows / max_file_rows)
        return (
            within_file_limit
            and not self.empty_files
            and self.largest_file_rows <= max_file_rows
        )


class CompactionResult(NamedTuple):
    """Statistics for one ``rec_type`` partition before and after compaction."""

    rec_type: str
    before: PartitionStats
    after: PartitionStats


def compact_ticks(
    spark: SparkSession, path: str, max_file_rows: int = MAX_FILE_ROWS
) -> list[CompactionResult]:
    """Compact each ``rec_type`` partition of the tick table at ``path`` in place. Not safe with concurrent writers.

    All rows and columns are preserved. Empty or already compact partitions are skipped. The old files are deleted only
    after a copy passes checksum validation, and the copy is deleted only after the new files pass too. An interrupted
    compaction is completed by the next run.
    """
    table = ParquetTable(
        spark,
        path,
        TICK_SCHEMA,
        ("rec_type",),
        options={"maxRecordsPerFile": max_file_rows},
    )
    table.recover()
    if table.partition_values():
        stored_ticks = spark.read.option("mergeSchema", True).parquet(path)
        if not all(
            file.split("/")[-2].startswith("rec_type=")
            for file in stored_ticks.inputFiles()
        ):
            raise ValueError(
                f"{path} has folders below those of its record types, which compacting would merge."
            )
        table = replace(table, schema=stored_ticks.schema)
    results = []
    for rec_type in table.partition_values():
        before = after = _compute_partition_stats(table.read([rec_type]))
        if before.rows and not before.is_compact(max_file_rows):
            _rewrite(table, rec_type, math.ceil(before.rows / max_file_rows))
            after = _compute_partition_stats(table.read([rec_type]))
        results.append(CompactionResult(rec_type, before, after))
    return results


def with_file_numbers(stored_ticks: DataFrame) -> DataFrame:
    """Add ``file_nb``, the 1-based index of each tick's source file within its record type."""
    with_paths = stored_ticks.withColumn("_file", input_file_name())
    file_number = row_number().over(Window.partitionBy("rec_type").orderBy("_file"))
    file_lookup = (
        with_paths.select("rec_type", "_file")
        .distinct()
        .select("_file", file_number.alias("file_nb"))
    )
    return with_paths.join(materialize(file_lookup, "file-numbers"), "_file").select(
        *stored_ticks.columns, "file_nb"
    )


def _rewrite(table: ParquetTable, rec_type: str, min_files: int) -> None:
    """Rewrite one partition as ``min_files`` sorted ranges and validate its checksum.

    Each range produces at most one partially filled file, so the file count is at most twice ``min_files``.
    """
    expected_checksum = _compute_checksum(table.read([rec_type]))

    def validate_checksum(df: DataFrame) -> None:
        if _compute_checksum(df) != expected_checksum:
            raise RuntimeError(
                f"The rewritten {rec_type} rows of {table.path} differ from the stored ones."
            )

    def repartition_and_sort(df: DataFrame) -> DataFrame:
        # Salt with the input partition ID so that hot keys, like the one all rejected lines share, can span ranges.
        salted = df.withColumn("_origin", spark_partition_id())
        repartitioned = salted.repartitionByRange(
            min_files, *FILE_SORT_COLUMNS, "_origin"
        ).drop("_origin")
        return repartitioned.sortWithinPartitions("rec_type", *FILE_SORT_COLUMNS)

    replace(table, layout=repartition_and_sort).update(
        lambda df: df, [rec_type], validate_checksum
    )


def _compute_partition_stats(df: DataFrame) -> PartitionStats:
    rows_per_file = df.select(input_file_name().alias("file")).groupBy("file").count()
    non_empty_files, total_rows, largest_file_rows = rows_per_file.agg(
        count("*"), F.sum("count"), F.max("count")
    ).first()
    total_files = len(df.inputFiles())
    return PartitionStats(
        total_files,
        total_rows or 0,
        total_files - non_empty_files,
        largest_file_rows or 0,
    )


def _compute_checksum(df: DataFrame) -> tuple:
    """Compute an order-independent checksum. Null flags are hashed too, because ``xxhash64`` skips nulls."""
    row_hash = xxhash64(*df.columns, *map(isnull, df.columns))
    return tuple(df.agg(count("*"), F.sum(row_hash.cast("decimal(38,0)"))).first())
