"""Read, list and restore the raw text files of the CSV and JSON feeds.

Files can be at any depth under a feed's folder, usually at ``<feed>/<delivery date>/<file>``. Lines archived in a
table can be restored to files. A restored file is a folder of part files named after the original, so even a very
large file can be written and read in parallel.
"""

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    col,
    get,
    greatest,
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    size,
    split,
    url_decode,
    url_encode,
    when,
)

from tickloom.operators.layout import rebalance_by_partition
from tickloom.session import preferring, get_shuffle_partitions
from tickloom.sources import files

CSV, JSON = "csv", "json"
SOURCES = (CSV, JSON)

# Maps each source to its folder or folder glob.
FeedFolders = Mapping[str, str]

# The key columns that identify a delivered file.
FILE_KEY = ["source", "file_path"]

_RESTORED_PATH_PATTERN = r"/file_path=([^/]+)/[^/]+$"

# Spark's streaming file source skips files older than this (seven days by default). Backfilled files can be any age.
_MAX_FILE_AGE = "100000d"

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _configure_listing_parallelism(spark: SparkSession) -> None:
    """Set file listing parallelism to the shuffle partition count, unless it is already configured.

    Spark would otherwise launch one task per file, and each task result sent to the driver is far larger than the
    file's metadata. The setting is not reset, because a stream keeps listing files for as long as it runs.
    """
    if spark.conf.get(LISTING_TASKS_SETTING, None) is None:
        spark.conf.set(LISTING_TASKS_SETTING, get_shuffle_partitions(spark))


def _with_file_origin(df: DataFrame, folder: str, *columns: Column | str) -> DataFrame:
    """Select ``columns`` along with the source ``file_uri`` and ``root_depth``, the path depth of the feed folder."""
    base_path = re.sub(r"[^/]*[*?\[{].*", "", folder) or "."
    root_depth = lit(files.depth(df.sparkSession, base_path)).alias("root_depth")
    return df.select(col("_metadata.file_path").alias("file_uri"), root_depth, *columns)


def _to_raw_lines(text_df: DataFrame, folder: str) -> DataFrame:
    return _with_file_origin(text_df, folder, col("value").alias("raw_line"))


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``folder`` recursively into ``raw_line`` rows, with the file metadata that :func:`delivered_path` needs."""
    _configure_listing_parallelism(spark)
    return _to_raw_lines(spark.read.text(folder, recursiveFileLookup=True), folder)


def read_lines_from_paths(
    spark: SparkSession, folder: str, paths: Sequence[str]
) -> DataFrame:
    """Like :func:`read_lines`, but read only ``paths``. Glob characters in the paths are escaped."""
    _configure_listing_parallelism(spark)
    return _to_raw_lines(
        spark.read.text([re.sub(r"([\\*?\[\]{}])", r"\\\1", path) for path in paths]),
        folder,
    )


def stream_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Like :func:`read_lines`, but stream the files that land under ``folder``, regardless of their age."""
    _configure_listing_parallelism(spark)
    return _to_raw_lines(
        spark.readStream.option("maxFileAge", _MAX_FILE_AGE).text(
            folder, recursiveFileLookup=True
        ),
        folder,
    )


def list_files(spark: SparkSession, feeds: FeedFolders) -> DataFrame:
    """List every file in ``feeds`` with its ``source``, storage ``path`` and originally delivered ``file_path``."""

    def list_source_files(source: str, folder: str) -> DataFrame:
        df = _with_file_origin(
            spark.read.format("binaryFile").load(folder, recursiveFileLookup=True),
            folder,
            "path",
        )
        return df.select(
            lit(source).alias("source"), "path", delivered_path().alias("file_path")
        )

    _configure_listing_parallelism(spark)
    return reduce(
        DataFrame.union,
        [list_source_files(source, folder) for source, folder in feeds.items()],
    )


def delivered_path() -> Column:
    """Return the original delivery path of a line's file, usually ``<feed>/<delivery date>/<file>``.

    The path starts at the feed folder and keeps at least three segments, so it is the same whether a single delivery
    folder or the whole feed is read.
    """
    encoded_path = regexp_replace("file_uri", r"^[^/]*(//[^/]*)?", "")
    path = url_decode(replace(encoded_path, lit("+"), lit("%2B")))
    # Restored paths are encoded twice: once by restore_files and again by Spark's partitioned writer.
    restored_path = url_decode(
        url_decode(regexp_extract(path, _RESTORED_PATH_PATTERN, 1))
    )
    num_segments = greatest(size(split(path, "/")) - col("root_depth"), lit(3))
    relative_path = call_function("substring_index", path, lit("/"), -num_segments)
    return when(path.rlike(_RESTORED_PATH_PATTERN), restored_path).otherwise(
        relative_path
    )


def extract_delivery_folder(file_path: Column) -> Column:
    """Extract the delivery folder name from a delivered path."""
    return get(split(file_path, "/"), 1)


def restore_files(
    archives: Mapping[str, DataFrame], folder: str, compression: str | None = None
) -> FeedFolders:
    """Append each source's archived lines (``file_path``, ``raw_line``) to ``folder`` as text files.

    Files written with a ``compression`` codec such as ``gzip`` are decompressed transparently on read.
    """
    source_dfs = [
        lines.withColumn("source", lit(source)) for source, lines in archives.items()
    ]
    partition_by = ("source", "delivery", "file_path")
    df = reduce(DataFrame.unionByName, source_dfs).select(
        "source",
        url_encode(extract_delivery_folder(col("file_path"))).alias("delivery"),
        url_encode("file_path").alias("file_path"),
        "raw_line",
    )
    # Creating a small file takes longer than writing its contents, so high parallelism helps even with little data.
    with preferring(
        df.sparkSession,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
        "128k",
    ):
        rebalance_by_partition(df, partition_by).write.mode("append").partitionBy(
            *partition_by
        ).text(folder, compression)
    feed_folders = {source: f"{folder}/source={source}" for source in archives}
    for feed_folder in feed_folders.values():
        files.ensure_folder_exists(df.sparkSession, feed_folder)
    return feed_folders
