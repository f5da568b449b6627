"""Load feed files incrementally in batches, ingesting each file exactly once."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    lit,
    map_from_arrays,
)
from pyspark.sql.types import ArrayType

from tickloom.plans.ingestion import rejected_lines, staged_ticks
from tickloom.plans.warehouse import QUARANTINE_SCHEMA, STAGED_SCHEMA
from tickloom.schema import BAD, LONG, QUOTE, TEXT, TRADE, build_schema
from tickloom.sources.feeds import (
    FILE_KEY,
    FeedFolders,
    delivered_path,
    list_files,
    read_lines_from_paths,
)
from tickloom.sources.table import create_batch_table

LEDGER_SCHEMA = build_schema(
    source=TEXT,
    file_path=TEXT,
    line_count=LONG,
    trade_count=LONG,
    quote_count=LONG,
    reject_count=LONG,
)
_MANIFEST_SCHEMA = build_schema(
    source=TEXT, file_path=TEXT, folder=TEXT, paths=ArrayType(TEXT)
)


class TickLog:
    """Batch-appended tables of staged ticks, partitioned by record type, and of quarantined lines."""

    def __init__(self, spark: SparkSession, root: str):
        self.ticks = create_batch_table(
            spark, f"{root}/ticks", STAGED_SCHEMA, "rec_type"
        )
        self.quarantine = create_batch_table(
            spark, f"{root}/quarantine", QUARANTINE_SCHEMA
        )

    def append(self, ticks: DataFrame, batch_id: int) -> DataFrame:
        """Write one batch of staged ticks and its rejected lines, and return the batch as read from storage."""
        self.ticks.replace_partitions(ticks.withColumn("batch_id", lit(batch_id)))
        stored_ticks = self.ticks.read_folders(
            f"rec_type={rec_type}/batch_id={batch_id}"
            for rec_type in (TRADE, QUOTE, BAD)
        )
        self.quarantine.replace_partitions(rejected_lines(stored_ticks))
        return stored_ticks


class IncrementalLoader:
    """Appends files that are not yet recorded in the ledger to a :class:`TickLog`.

    A batch's files are listed in a manifest before any are read, and committed to the ledger after all are written. If
    a run finds an uncommitted manifest, it replays that batch and overwrites the interrupted run's partial output.
    """

    def __init__(self, spark: SparkSession, root: str, files_per_batch: int = 50_000):
        self.spark = spark
        self.files_per_batch = files_per_batch
        self.log = TickLog(spark, root)
        self.ledger = create_batch_table(spark, f"{root}/ledger", LEDGER_SCHEMA)
        self.manifests = create_batch_table(
            spark, f"{root}/manifests", _MANIFEST_SCHEMA
        )

    def load_new_files(self, feeds: FeedFolders) -> int:
        """Load all files in ``feeds`` that are not in the ledger and return the number loaded."""
        loaded_count = self._load_open_batch()
        while True:
            self._open_batch(feeds)
            batch_size = self._load_open_batch()
            loaded_count += batch_size
            if batch_size < self.files_per_batch:
                return loaded_count

    def _last_batch_id(self) -> int | None:
        return max(map(int, self.manifests.partition_values()), default=None)

    def _open_batch(self, feeds: FeedFolders) -> None:
        folder_by_source = map_from_arrays(lit(list(feeds)), lit(list(feeds.values())))
        new_files = (
            list_files(self.spark, feeds)
            .join(self.ledger.read(), FILE_KEY, "left_anti")
            .groupBy(*FILE_KEY)
            .agg(collect_list("path").alias("paths"))
            .withColumn("folder", folder_by_source[col("source")])
        )
        batch = new_files.orderBy(*FILE_KEY).limit(self.files_per_batch)
        self.manifests.replace_partitions(
            batch.withColumn("batch_id", lit((self._last_batch_id() or 0) + 1))
        )

    def _load_open_batch(self) -> int:
        batch_id = self._last_batch_id()
        if batch_id is None:
            return 0
        manifest_df, ledger_df = (
            table.read_folders([f"batch_id={batch_id}"])
            for table in (self.manifests, self.ledger)
        )
        manifest = manifest_df.collect()
        if ledger_df.count() == len(manifest):
            return 0
        stored_ticks = self.log.append(staged_ticks(self._read(manifest)), batch_id)
        self.ledger.replace_partitions(
            manifest_df.join(_count_lines(stored_ticks), FILE_KEY, "left").fillna(0)
        )
        return len(manifest)

    def _read(self, manifest: Sequence[Row]) -> Mapping[str, DataFrame]:
        paths_by_source: dict[str, list[str]] = {}
        for entry in manifest:
            paths_by_source.setdefault(entry.source, []).extend(entry.paths)
        folder_by_source = {entry.source: entry.folder for entry in manifest}
        return {
            source: read_lines_from_paths(self.spark, folder_by_source[source], paths)
            for source, paths in paths_by_source.items()
        }


def _count_lines(ticks: DataFrame) -> DataFrame:
    """Count the lines, trades, quotes and rejects in each source file for the ledger."""
    count_columns = {"trade_count": TRADE, "quote_count": QUOTE, "reject_count": BAD}
    part_counts = ticks.groupBy("source", "file_uri", "root_depth").agg(
        count("*").alias("line_count"),
        *(
            count_if(col("rec_type") == rec_type).alias(name)
            for name, rec_type in count_columns.items()
        ),
    )
    grouped_by_file = part_counts.groupBy("source", delivered_path().alias("file_path"))
    return grouped_by_file.agg(
        *(F.sum(name).alias(name) for name in ("line_count", *count_columns))
    )
