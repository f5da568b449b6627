"""Replay recorded data through a streaming job for backfills or testing. The job is restarted for every delivery."""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, when, xxhash64

from tickloom.concurrency import run_concurrently
from tickloom.functions.clock import micros
from tickloom.sources.feeds import restore_files
from tickloom.streaming.job import LiveJob
from tickloom.streaming.loading import LiveIngestion, read_feed_stream

DEFAULT_NUM_DELIVERIES = 3


def replay_tables(
    job: LiveJob, *tables: DataFrame, num_deliveries: int = DEFAULT_NUM_DELIVERIES
) -> DataFrame:
    """Stream all rows of ``tables`` to ``job`` in arrival order and return its result.

    Each table is written to its own landing folder and streamed from there with its schema.
    """
    tables_by_path = {
        f"{job.root}/inbox-{index}": table for index, table in enumerate(tables)
    }
    delivery_index = _delivery_by_arrival(tables, num_deliveries)
    for delivery in range(num_deliveries):
        writers = {
            path: table.filter(delivery_index == delivery).write
            for path, table in tables_by_path.items()
        }
        run_concurrently(
            job.spark,
            *(
                partial(writer.parquet, path, mode="append")
                for path, writer in writers.items()
            ),
        )
        streams = [
            job.spark.readStream.schema(table.schema).parquet(path)
            for path, table in tables_by_path.items()
        ]
        job.drain(
            reduce(partial(DataFrame.unionByName, allowMissingColumns=True), streams)
        )
    return job.result()


def replay_files(
    job: LiveIngestion,
    archives: Mapping[str, DataFrame],
    num_deliveries: int = DEFAULT_NUM_DELIVERIES,
) -> DataFrame:
    """Stream each source's archived files to ``job``, unsplit and in arbitrary order, and return its result."""
    delivery_index = pmod(xxhash64("file_path"), lit(num_deliveries))
    for delivery in range(num_deliveries):
        lines_by_source = {
            source: lines.filter(delivery_index == delivery)
            for source, lines in archives.items()
        }
        job.drain(
            read_feed_stream(
                job.spark, restore_files(lines_by_source, f"{job.root}/inbox")
            )
        )
    return job.result()


def _delivery_by_arrival(tables: tuple[DataFrame, ...], num_deliveries: int) -> Column:
    """Bucket rows by arrival time into deliveries of roughly equal size. Null arrival times go in the first delivery."""
    arrival = micros("arrival_tm")
    arrivals = reduce(
        DataFrame.union, [table.select(arrival.alias("arrival")) for table in tables]
    )
    boundaries = arrivals.approxQuantile(
        "arrival", [i / num_deliveries for i in range(1, num_deliveries)], 0.05
    )
    return sum(
        (when(arrival > boundary, 1).otherwise(0) for boundary in boundaries), lit(0)
    )
