"""Partitioned Parquet tables with idempotent loads and crash-safe updates."""

import uuid
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, lit, xxhash64
from pyspark.sql.types import StructType

from tickloom.concurrency import run_concurrently
from tickloom.functions.clock import calendar_day
from tickloom.operators.layout import (
    rebalance_by_partition,
    repartition_by_sorted_range,
)
from tickloom.operators.slices import sample_for_boundaries
from tickloom.schema import LONG, build_schema
from tickloom.session import get_parquet_codec
from tickloom.sources import files

Sessions = Collection[date | None]

# Each item is a value of the leading partition column, or a tuple for multiple columns. Values must not need escaping.
Partitions = Collection[object]

_COMPLETE = "_COMPLETE"
_PUBLISHED = "_PUBLISHED"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def get_distinct_sessions(df: DataFrame) -> set[date | None]:
    """Collect the distinct ``trade_dt`` values of ``df``, at most one per calendar day."""
    return {row.trade_dt for row in df.select("trade_dt").distinct().collect()}


def build_session_filter(sessions: Sessions) -> Column:
    """Build a partition-pruning filter on ``trade_dt``. ``None`` matches rows with a null date."""
    in_sessions = col("trade_dt").isin(
        [calendar_day(session) for session in sorted(filter(None, sessions))]
    )
    return in_sessions | col("trade_dt").isNull() if None in sessions else in_sessions


@dataclass(frozen=True)
class ParquetTable:
    """A plain Parquet table at ``path``, partitioned by ``partition_by``.

    Jobs may overwrite different partitions concurrently, but :meth:`update` requires exclusive access to the table.

    With ``order_by``, each partition's files hold consecutive sorted ranges in file name order. With ``rebalance``
    disabled, rows are written without a shuffle, which suits a table with only a few partitions.
    A custom ``layout`` overrides both settings.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ("trade_dt",)
    order_by: Sequence[str] = ()
    rebalance: bool = True
    layout: Callable[[DataFrame], DataFrame] | None = None
    options: Mapping[str, object] = field(default_factory=dict)
    """Options passed to Spark's Parquet reader and writer."""

    def read(self, partitions: Partitions | None = None) -> DataFrame:
        """Read the table, or only ``partitions`` if given. A table that was never written reads as empty."""
        return self.read_folders(
            [""] if partitions is None else map(self._folder, partitions)
        )

    def read_folders(self, folders: Iterable[str]) -> DataFrame:
        """Read the given partition folders directly. A filter would also prune, but only after listing all partitions."""
        paths = [
            f"{self.path}/{folder}"
            for folder in files.find_existing_paths(self.spark, self.path, folders)
        ]
        if not paths:
            return self._no_rows()
        reader = self.spark.read.schema(self.schema).options(
            basePath=self.path, **self.options
        )
        return reader.parquet(*paths).selectExpr(*self.schema.names)

    def partitions_of(self, df: DataFrame) -> set[tuple]:
        """Collect the distinct partition values in ``df``, using whichever partition columns it has."""
        columns = [name for name in self.partition_by if name in df.columns]
        return {tuple(row) for row in df.select(*columns).distinct().collect()}

    def partition_values(self) -> list[str]:
        """List the values of the leading partition column as they appear in the folder names."""
        prefix = f"{self.partition_by[0]}="
        return [
            name.removeprefix(prefix)
            for name in files.list_folder_names(self.spark, self.path)
            if name.startswith(prefix)
        ]

    def sessions(self) -> list[date]:
        """List the dates that have a partition, in order."""
        return [
            date.fromisoformat(value)
            for value in self.partition_values()
            if value[0].isdigit()
        ]

    def fingerprints(self) -> DataFrame:
        """Hash the file names of each ``trade_dt`` into a ``fingerprint`` that changes on every write. Reads no data."""
        if not self.partition_values():
            return self._no_rows().select(
                "trade_dt", lit(0).cast("long").alias("fingerprint")
            )
        listing = self.spark.read.format("binaryFile").load(self.path)
        file_names = listing.select(col("trade_dt").cast("date"), "_metadata.file_name")
        return file_names.groupBy("trade_dt").agg(
            bit_xor(xxhash64("file_name")).alias("fingerprint")
        )

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table with ``df``."""
        self.recover()
        self._write(df, "static")

    def replace_partitions(
        self, df: DataFrame, boundary_sample: DataFrame | None = None
    ) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite).

        A sorted table samples ``df`` first. If ``df`` is expensive to compute, pass a ``boundary_sample`` of similar rows.
        """
        self.recover()
        self._write(df, "dynamic", boundary_sample)

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Partitions,
        validate: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Rewrite ``partitions`` by applying ``transform`` to their rows. The result may add new partitions.

        An interrupted overwrite would lose rows that no other table holds, so the updated rows are first written to
        a write-ahead journal next to the table, which :meth:`recover` can replay. ``validate`` can abort the update by
        raising. It runs on the journal entry before any file is replaced, and on the result before the entry is deleted.
        """
        self.recover()
        existing_folders = files.find_existing_paths(
            self.spark, self.path, map(self._folder, partitions)
        )
        if not existing_folders:
            self._write(transform(self._no_rows()), "dynamic")
            return
        entry_path = f"{self._journal}/{uuid.uuid4().hex}"
        updated = transform(self.read_folders(existing_folders)).selectExpr(
            *self.schema.names
        )
        updated.write.parquet(entry_path, compression=get_parquet_codec(self.spark))
        if validate:
            validate(self._entry_rows(entry_path))
        files.touch(self.spark, f"{entry_path}/{_COMPLETE}")
        run_concurrently(
            self.spark,
            lambda: self._publish(entry_path),
            lambda: self._clear_emptied(existing_folders, entry_path),
        )
        if validate:
            validate(self.read(partitions))
        # Delete the marker first so that a partially deleted entry is never mistaken for a complete one.
        for cleanup_path in (f"{entry_path}/{_COMPLETE}", entry_path):
            fs, hadoop_path = files.get_filesystem_and_path(self.spark, cleanup_path)
            fs.delete(hadoop_path, True)

    def recover(self) -> None:
        """Replay any update that an earlier run journaled but did not finish."""
        for name in files.list_folder_names(self.spark, self._journal):
            entry_path = f"{self._journal}/{name}"
            if files.find_existing_paths(
                self.spark, entry_path, (_COMPLETE, _PUBLISHED)
            ) == [_COMPLETE]:
                # The entry may have columns that are missing from this instance's schema.
                replace(
                    self, schema=self.spark.read.parquet(entry_path).schema
                )._publish(entry_path)
                files.touch(self.spark, f"{entry_path}/{_PUBLISHED}")

    @property
    def _journal(self) -> str:
        return f"{self.path.rstrip('/')}.journal"

    def _folder(self, partition: object) -> str:
        partition_spec = zip(
            self.partition_by,
            partition if isinstance(partition, tuple) else [partition],
        )
        return "/".join(
            f"{name}={_NULL_PARTITION if value is None else value}"
            for name, value in partition_spec
        )

    def _no_rows(self) -> DataFrame:
        null_columns = [
            f"CAST(NULL AS {column.dataType.simpleString()}) AS {column.name}"
            for column in self.schema
        ]
        return self.spark.range(1).selectExpr(*null_columns).filter("false")

    def _entry_rows(self, entry_path: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(entry_path)

    def _publish(self, entry_path: str) -> None:
        self._write(self._entry_rows(entry_path), "dynamic")

    def _clear_emptied(self, folders: Collection[str], entry_path: str) -> None:
        """Truncate the ``folders`` that have no rows in the journal entry, which a dynamic overwrite cannot do."""
        emptied = set(folders) - set(
            map(self._folder, self.partitions_of(self._entry_rows(entry_path)))
        )
        empty_df = self._no_rows().drop(*self.partition_by)
        run_concurrently(
            self.spark,
            *(
                partial(empty_df.write.parquet, f"{self.path}/{name}", "overwrite")
                for name in emptied
            ),
        )

    def _write(
        self,
        df: DataFrame,
        overwrite_mode: str,
        boundary_sample: DataFrame | None = None,
    ) -> None:
        df = df.selectExpr(*self.schema.names)
        if self.layout:
            df = self.layout(df)
        elif self.order_by:
            boundary_sample = (
                sample_for_boundaries(df)
                if boundary_sample is None
                else boundary_sample
            )
            df = repartition_by_sorted_range(
                df, self.partition_by, self.order_by, boundary_sample
            )
        elif self.rebalance:
            df = rebalance_by_partition(df, self.partition_by)
        options = {"parquet.compression": get_parquet_codec(self.spark), **self.options}
        writer = df.write.mode("overwrite").options(
            partitionOverwriteMode=overwrite_mode, **options
        )
        writer.partitionBy(*self.partition_by).parquet(self.path)


def create_batch_table(
    spark: SparkSession, path: str, schema: StructType, *leading_columns: str
) -> ParquetTable:
    """Create a table partitioned by ``leading_columns`` and ``batch_id``, so a retried batch overwrites its own output."""
    return ParquetTable(
        spark,
        path,
        build_schema(schema, batch_id=LONG),
        (*leading_columns, "batch_id"),
        rebalance=False,
    )
