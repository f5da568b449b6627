"""Materialise a step's result in the shared checkpoint directory and free the disk space the step used."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tickloom.sources.scratch import new_scratch_path, scratch_scope

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# These tables are mostly hashes, so Parquet would build dictionaries only to fall back to plain encoding.
_WRITE_OPTIONS = {
    "parquet.enable.dictionary": False,
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
}


def materialise(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to Parquet and read it back. Its shuffle files are no longer needed and are deleted immediately."""
    return materialise_result(df.sparkSession, lambda: df, label)


def materialise_result(
    spark: SparkSession, compute: Callable[[], DataFrame], label: str
) -> DataFrame:
    """Materialise the result of ``compute`` as in :func:`materialise`, then delete its intermediate tables."""
    path = new_scratch_path(spark, label)
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    with scratch_scope(spark):
        df = compute()
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, True)
        try:
            df.write.options(**_WRITE_OPTIONS).parquet(path)
        finally:
            spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(df.schema).parquet(path)
