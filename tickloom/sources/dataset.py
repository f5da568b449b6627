"""Read input tables with explicit schemas from a data directory containing one Parquet file or folder per table."""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickloom.schema import (
    JOB_STATUS_SCHEMA,
    LINE_SCHEMA,
    QUOTE_SCHEMA,
    TICK_SCHEMA,
    TRADE_SCHEMA,
)
from tickloom.sources import files


@dataclass(frozen=True)
class Dataset:
    """Input tables for the built-in queries, read from ``<folder>/<name>.parquet`` or a warehouse's ``<name>``."""

    spark: SparkSession
    folder: str

    def _read(self, name: str, schema: StructType) -> DataFrame:
        export_path = f"{self.folder}/{name}.parquet"
        path = (
            export_path
            if files.exists(self.spark, export_path)
            else f"{self.folder}/{name}"
        )
        return self.spark.read.schema(schema).parquet(path).selectExpr(*schema.names)

    def lines(self, source: str) -> DataFrame:
        """Read the archived lines of the ``csv`` or ``json`` feed, each with its source file path."""
        return self._read(f"{source}_lines", LINE_SCHEMA)

    @cached_property
    def ticks(self) -> DataFrame:
        """All delivered versions of the staged trades and quotes."""
        return self._read("ticks", TICK_SCHEMA)

    @cached_property
    def trades(self) -> DataFrame:
        """Trades for all loaded sessions."""
        return self._read("trades", TRADE_SCHEMA)

    @cached_property
    def quotes(self) -> DataFrame:
        """Quotes for all loaded sessions."""
        return self._read("quotes", QUOTE_SCHEMA)

    @cached_property
    def job_status(self) -> DataFrame:
        """The recorded status of each job."""
        return self._read("job_status", JOB_STATUS_SCHEMA)
