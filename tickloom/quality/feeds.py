"""Data quality checks on the raw feeds: reject rates, cross-feed reconciliation and JSON schema drift."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, posexplode, when

from tickloom.functions.strict_json import key_types
from tickloom.operators.parsing import JSON_KEYS, REJECT_REASONS, line_text
from tickloom.operators.versions import (
    filter_accepted_ticks,
    get_tick_key_columns,
    version_struct,
)
from tickloom.schema import TICK_KEY, TICK_VALUES
from tickloom.sources.feeds import SOURCES, extract_delivery_folder


def count_rejects(parsed: DataFrame) -> DataFrame:
    """Count total lines and rejects by reason, per source and delivery folder of the ``parsed`` feeds."""
    return parsed.groupBy(
        "source", extract_delivery_folder(col("file_path")).alias("delivery")
    ).agg(
        count("*").alias("line_count"),
        *(
            count_if(col("reject_reason") == reason).alias(reason)
            for reason in REJECT_REASONS
        ),
        (count("reject_reason") / count("*")).alias("reject_share"),
    )


def reconcile_feeds(parsed: DataFrame) -> DataFrame:
    """Classify each tick as CSV-only, JSON-only, equal or different by comparing its latest version in each feed."""
    latest_versions = [
        F.max(when(col("source") == source, version_struct(parsed))).alias(source)
        for source in SOURCES
    ]
    outcome = (
        when(isnull("json"), "csv_only")
        .when(isnull("csv"), "json_only")
        .when(
            expr(
                " AND ".join(
                    f"csv.{column} <=> json.{column}" for column in TICK_VALUES
                )
            ),
            "equal",
        )
        .otherwise("different")
    )
    arrival_columns = [
        col(f"{source}.arrival_tm").alias(f"{source}_arrival_tm") for source in SOURCES
    ]
    paired = (
        filter_accepted_ticks(parsed)
        .groupBy(*get_tick_key_columns(parsed))
        .agg(*latest_versions)
    )
    return paired.select(*TICK_KEY, outcome.alias("outcome"), *arrival_columns)


def profile_json_keys(lines: DataFrame) -> DataFrame:
    """Count JSON objects per delivery folder, top-level key and value type."""
    # Nearly all lines share a few layouts, so aggregate by layout before exploding the keys.
    delivery = extract_delivery_folder(col("file_path")).alias("delivery")
    layout = key_types(line_text()).alias("layout")
    layout_counts = lines.groupBy(delivery, layout).count()
    is_last_occurrence = "NOT array_contains(slice(layout.json_key, place + 2, size(layout)), member.json_key)"
    return (
        layout_counts.select("*", posexplode("layout").alias("place", "member"))
        .filter(is_last_occurrence)
        .groupBy("delivery", "member.json_key", "member.value_type")
        .agg(F.sum("count").alias("line_count"))
        .withColumn("is_declared", col("json_key").isin(*JSON_KEYS.values()))
    )
