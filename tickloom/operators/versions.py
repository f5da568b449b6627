"""Deduplicate ticks that were delivered in multiple versions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, isnotnull, struct

from tickloom.functions.clock import EPOCH, timestamp_ntz_literal
from tickloom.operators.joins import join_null_safe
from tickloom.operators.layout import (
    rebalance_by_partition,
    repartition_by_session_slice,
)
from tickloom.operators.slices import Slices
from tickloom.schema import QUOTE, TICK_KEY, TICK_VALUES, TRADE

# The latest version is the maximum by these columns, with nulls sorting first.
VERSION_ORDER = ("arrival_tm", *TICK_VALUES)


def filter_accepted_ticks(ticks: DataFrame) -> DataFrame:
    """Return only trades and quotes, dropping the placeholder rows for rejected lines."""
    return ticks.filter(col("rec_type").isin(TRADE, QUOTE))


def get_tick_key_columns(ticks: DataFrame) -> list[str]:
    """Return the key columns in ``ticks``, with ``event_tm`` first because it decides nearly all sort comparisons."""
    return [
        "event_tm",
        *(
            column
            for column in TICK_KEY
            if column != "event_tm" and column in ticks.columns
        ),
    ]


def version_struct(ticks: DataFrame) -> Column:
    """Build a struct of the arrival time and value columns that sorts by version precedence."""
    return struct(*(column for column in VERSION_ORDER if column in ticks.columns))


def get_latest_versions(ticks: DataFrame, by_session: bool = False) -> DataFrame:
    """Return the full row of each tick's latest version, using partial aggregation before the shuffle.

    With ``by_session``, the output is partitioned for a write by ``trade_dt``. A single shuffle by session slice then
    serves both deduplication and the write, unless a timestamp is so skewed that it must be deduplicated first.
    """
    if not by_session:
        return _deduplicate_versions(ticks)
    slices = Slices.fit(
        ticks.withColumn(
            "event_tm", coalesce("event_tm", timestamp_ntz_literal(EPOCH))
        ),
        keys=["trade_dt"],
    )
    if slices.has_crowds:
        return rebalance_by_partition(_deduplicate_versions(ticks), ["trade_dt"])
    return _deduplicate_versions(
        repartition_by_session_slice(ticks, slices), "_task"
    ).drop("_task")


def _deduplicate_versions(ticks: DataFrame, *partition_columns: str) -> DataFrame:
    key_columns = [*get_tick_key_columns(ticks), *partition_columns]
    latest_versions = ticks.groupBy(*key_columns).agg(
        F.max(version_struct(ticks)).alias("version")
    )
    return latest_versions.select(*key_columns, "version.*").select(*ticks.columns)


def summarize_arrivals(ticks: DataFrame) -> DataFrame:
    """Return the first arrival time, last arrival time and delivery count for each tick."""
    return ticks.groupBy(*TICK_KEY).agg(
        F.min("arrival_tm").alias("first_arrival_tm"),
        F.max("arrival_tm").alias("last_arrival_tm"),
        count("*").alias("deliveries"),
    )


def get_latest_deliveries(ticks: DataFrame) -> DataFrame:
    """Return all rows tied for each tick's latest arrival time, preserving conflicting deliveries.

    Uses a semi join instead of a window rank so that adaptive execution can split a skewed key across tasks.
    """
    deliveries = ticks.filter(isnotnull("arrival_tm"))
    key_columns = get_tick_key_columns(ticks)
    latest_arrivals = deliveries.groupBy(*key_columns).agg(
        F.max("arrival_tm").alias("arrival_tm")
    )
    return join_null_safe(
        deliveries, latest_arrivals, [*key_columns, "arrival_tm"], "left_semi"
    )
