"""SparkSession defaults and configuration helpers. All jobs also run in a caller-provided session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The jobs generate more classes than the default codegen cache holds, and evicted classes need another JIT warm-up.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression takes longer than many of the smaller queries.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tickloom", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The master is set by ``spark-submit`` or ``conf``."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=DEFAULT_SPARK_CONF | dict(conf or {}))
        .getOrCreate()
    )


@contextmanager
def preferring(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily set ``setting`` to ``value``, unless it is already set on the session."""
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)


def get_parquet_codec(spark: SparkSession) -> str:
    """Return the configured codec, or Zstandard, which compresses timestamps and prices much better than Snappy."""
    return spark.conf.get("spark.sql.parquet.compression.codec", None) or "zstd"


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Unlike the core count, it is known before executors are allocated."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
