"""Feed quality queries that run against a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom.operators.versions import (
    filter_accepted_ticks,
    summarize_arrivals,
    get_latest_deliveries,
)
from tickloom.plans.tape import merge_tape
from tickloom.quality import deliveries, feeds, sketches, traffic, validation
from tickloom.schema import EVENT_KEY, QUOTE_SCHEMA, QUOTE_VALUES
from tickloom.sources.dataset import Dataset
from tickloom.sources.feeds import JSON
from tickloom.sources.scratch import new_scratch_path
from tickloom.sources.table import ParquetTable


def _load_staged_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_accepted_ticks(Dataset(spark, data_dir).ticks)


def _load_tape(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return merge_tape(dataset.trades, dataset.quotes)


def latest_ties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged versions with the latest arrival time for each tick, including ties.

    A load silently breaks ties by value. This report keeps conflicting deliveries visible.
    """
    return get_latest_deliveries(_load_staged_ticks(spark, data_dir))


def latest_semi(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored trades, excluding stale versions left by earlier loads."""
    return get_latest_deliveries(Dataset(spark, data_dir).trades)


def max_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and latest arrival times and the delivery count for each staged tick.

    The interval between the two times shows how long a tick stays provisional.
    """
    return summarize_arrivals(_load_staged_ticks(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile staged row counts per session and record type.

    The tick and superseded version counts sum to the row count, so they can be used to check a load for data loss.
    """
    return deliveries.audit_load(Dataset(spark, data_dir).ticks)


def ticks_known_at(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2024, 3, 20, 12)
) -> DataFrame:
    """Return a point-in-time snapshot of the staged ticks as of ``cutoff``.

    Backtests and audits must not use corrections that arrived after the cutoff.
    """
    return deliveries.get_ticks_as_of(_load_staged_ticks(spark, data_dir), cutoff)


def tick_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validity interval of each version of each staged tick.

    The intervals are contiguous, so a point-in-time query is a single range lookup.
    """
    return deliveries.build_version_history(_load_staged_ticks(spark, data_dir))


def trade_correction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged trades whose price was corrected.

    The size and delay of the corrections show how reliable a first print is.
    """
    return deliveries.find_price_corrections(_load_staged_ticks(spark, data_dir))


def out_of_order_ticks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged deliveries that arrived after a later event from the same feed.

    Their lag is how long a streaming consumer would have to buffer to restore event order.
    """
    return deliveries.find_out_of_order_deliveries(_load_staged_ticks(spark, data_dir))


def arrival_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-delivery latency percentiles per session and exchange.

    The percentiles are exact, so they can be checked against an SLA. Negative latencies indicate clock skew.
    """
    return deliveries.compute_latency_percentiles(_load_staged_ticks(spark, data_dir))


def json_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the keys and value types in each delivery folder of the JSON feed.

    The parser ignores unknown keys, so upstream schema drift shows up here first.
    """
    return feeds.profile_json_keys(Dataset(spark, data_dir).lines(JSON))


def quote_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean and suspect quotes to separate tables, and return the suspect quotes with their faults.

    A quote can parse successfully and still be invalid, which would distort spreads and best prices.
    """
    root = new_scratch_path(spark, "validated")
    suspect_table = ParquetTable(spark, f"{root}/suspect", validation.SUSPECT_SCHEMA)
    clean_table = ParquetTable(spark, f"{root}/clean", QUOTE_SCHEMA)
    validation.write_clean_and_suspect_quotes(
        Dataset(spark, data_dir).quotes, clean_table, suspect_table
    )
    return suspect_table.read().select(*EVENT_KEY, *QUOTE_VALUES, "faults")


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trades whose price is an outlier relative to the trailing median.

    These are likely bad prints. Unlike the mean, the median is robust to them.
    """
    return validation.find_spikes(Dataset(spark, data_dir).trades)


def name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find variant spellings of symbols and exchanges whose ticks are not grouped with the most common spelling."""
    return validation.find_name_variants(_load_tape(spark, data_dir))


def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the missing sequence number ranges to request for retransmission.

    Each feed numbers its ticks, so a sequence gap is the only evidence of ticks that never arrived.
    """
    return traffic.find_sequence_gaps(_load_tape(spark, data_dir))


def feed_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of over ten minutes in which an exchange sent no ticks.

    Traffic from other exchanges during the same period distinguishes a feed outage from a quiet market.
    """
    return traffic.find_outages(_load_tape(spark, data_dir))


def session_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sessions are missing trades or quotes for each symbol.

    One missing symbol suggests a trading suspension, while many suggest a missed load.
    """
    return traffic.compute_session_coverage(_load_tape(spark, data_dir))


def peak_message_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the busiest one-second and one-minute sliding windows per exchange and session.

    Feed handlers are sized for bursts, which tumbling windows would split at their boundaries.
    """
    return traffic.compute_peak_rates(_load_tape(spark, data_dir))


def activity_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up trade and quote counts from the symbol level to the grand total.

    One table supports both overview and drill-down. A high quote-to-trade ratio flags quoting with little trading.
    """
    return traffic.compute_activity_rollup(_load_tape(spark, data_dir))


def approx_load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write sketches per exchange and arrival date, then estimate distinct tick and symbol counts from them alone.

    Distinct counts are not additive, but sketches are mergeable, so no date range requires rescanning the ticks.
    """
    summaries = ParquetTable(
        spark,
        new_scratch_path(spark, "load-summaries"),
        sketches.SUMMARY_SCHEMA,
        ("arrival_dt",),
    )
    summaries.replace_partitions(
        sketches.build_daily_sketches(_load_staged_ticks(spark, data_dir))
    )
    return sketches.estimate_distinct_counts(summaries.read())


def approx_busiest_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symbols with at least two percent of a session's quotes.

    These hot keys dominate the load on any system that partitions by symbol.
    """
    return sketches.find_busiest_symbols(Dataset(spark, data_dir).quotes)
