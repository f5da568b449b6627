"""Job status tracking, used on restart to determine which jobs still need to run."""

import hashlib
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, explode, lit, localtimestamp, sha2

from tickloom.schema import JOB_STATUS_SCHEMA, TEXT, build_schema
from tickloom.session import get_shuffle_partitions
from tickloom.sources.table import ParquetTable

# A job is stale when its input has changed since it last ran.
SUCCESS = "success"
FAILED = "failed"
STALE = "stale"

_STORED_SCHEMA = build_schema(JOB_STATUS_SCHEMA, missing_input=TEXT, job_key=TEXT)


class MissingInputError(Exception):
    """A job started before its input was available. ``missing`` names the input and is recorded with the failure."""

    def __init__(self, message: str, missing: str):
        super().__init__(message)
        self.missing = missing


class JobStatus:
    """A table with one row per ``job_id``, holding its latest status, update time and any ``missing_input``.

    The table is partitioned by a hash of the job ID and each job writes only its own partition, so jobs can record
    their status concurrently, even from different processes. Reads never modify the table.
    """

    def __init__(self, spark: SparkSession, path: str):
        # If a row is being overwritten during a read, the job is treated as having no recorded status.
        options = {"ignoreMissingFiles": True}
        self.table = ParquetTable(
            spark, path, _STORED_SCHEMA, ("job_key",), rebalance=False, options=options
        )

    def read(self, job_ids: Iterable[str] | None = None) -> DataFrame:
        """Read the status rows, optionally filtered to ``job_ids``."""
        if job_ids is None:
            return self.table.read().drop("job_key")
        return self.table.read(
            [hashlib.sha256(job_id.encode()).hexdigest() for job_id in job_ids]
        ).drop("job_key")

    def lookup(self, job_id: str) -> Row | None:
        """Return the status row for ``job_id``, or ``None`` if there is none."""
        return self.read([job_id]).first()

    def succeeded(self, job_ids: Collection[str]) -> set[str]:
        """Return the subset of ``job_ids`` recorded as successful."""
        return {
            row.job_id
            for row in self.read(job_ids).filter(col("status") == SUCCESS).collect()
        }

    def record(
        self, status: str, *job_ids: str, missing_input: str | None = None
    ) -> None:
        """Upsert the status rows for ``job_ids``."""
        if job_ids:
            updates = self.table.spark.range(0, 1, numPartitions=1).select(
                explode(lit(sorted(set(job_ids)))).alias("job_id"),
                lit(status).alias("status"),
                localtimestamp().alias("updated_time"),
            )
            self._store(updates, missing_input)

    def take_over(self, updates: DataFrame) -> None:
        """Upsert status rows from an external source, preserving their timestamps."""
        self._store(
            updates.repartition(get_shuffle_partitions(self.table.spark), "job_id"),
            None,
        )

    @contextmanager
    def tracking(self, *job_ids: str) -> Iterator[None]:
        """Record success when the block completes. On an exception, record failure and re-raise."""
        try:
            yield
        except BaseException as error:
            self.record(
                FAILED,
                *job_ids,
                missing_input=(
                    error.missing if isinstance(error, MissingInputError) else None
                )
            )
            raise
        self.record(SUCCESS, *job_ids)

    def _store(self, updates: DataFrame, missing_input: str | None) -> None:
        extra_columns = {
            "missing_input": lit(missing_input).cast(TEXT),
            "job_key": sha2("job_id", 256),
        }
        self.table.replace_partitions(updates.withColumns(extra_columns))
