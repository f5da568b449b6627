"""Load audits based on tick delivery history. All functions expect accepted ticks unless stated otherwise."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from tickloom.functions.clock import micros_between, timestamp_ntz_literal
from tickloom.operators.measures import Frame, lead, greatest, lag, total
from tickloom.operators.quantiles import percentile, with_ranks
from tickloom.operators.sliced_window import SlicedWindow
from tickloom.operators.versions import (
    summarize_arrivals,
    get_tick_key_columns,
    version_struct,
)
from tickloom.schema import EVENT_KEY, TICK_KEY, TICK_VALUES, TRADE, VENUE_SESSION_KEY

LATENCY_PERCENTILES = (50, 95, 99)


def audit_load(ticks: DataFrame) -> DataFrame:
    """Report row, distinct tick and superseded version counts and the latest arrival, per session and record type.

    Rejected lines are included.
    """
    return (
        summarize_arrivals(ticks)
        .groupBy("trade_dt", "rec_type")
        .agg(
            F.sum("deliveries").alias("row_count"),
            count("*").alias("key_count"),
            expr("sum(deliveries - 1)").alias("superseded_count"),
            F.max("last_arrival_tm").alias("newest_arrival_tm"),
        )
    )


def get_ticks_as_of(ticks: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the latest version of each tick as of ``cutoff``, flagging whether another version arrived later."""
    arrived_by_cutoff = col("arrival_tm") <= timestamp_ntz_literal(cutoff)
    return (
        ticks.groupBy(*get_tick_key_columns(ticks))
        .agg(
            F.max(when(arrived_by_cutoff, version_struct(ticks))).alias("known"),
            F.max(~arrived_by_cutoff).alias("superseded_later"),
        )
        .filter(isnotnull("known"))
        .select(*TICK_KEY, "known.*", "superseded_later")
    )


def build_version_history(ticks: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each tick. A redelivery with unchanged values does not create a new version."""
    timestamped = ticks.filter(isnotnull("arrival_tm"))
    key_columns = get_tick_key_columns(ticks)
    window = SlicedWindow.fit(timestamped, keys=key_columns, order=["arrival_tm"])
    deliveries = timestamped.groupBy(*key_columns, "arrival_tm").agg(
        F.max(struct(*TICK_VALUES)).alias("content")
    )
    changes = window.evaluate(deliveries, before=lag(col("content"))).filter(
        "content IS DISTINCT FROM before"
    )
    versions = window.evaluate(
        changes, version_nb=total(lit(1)), valid_to=lead(col("arrival_tm"))
    )
    return versions.select(
        *TICK_KEY,
        col("version_nb").cast("int"),
        col("arrival_tm").alias("valid_from"),
        "valid_to",
        "content.*",
    )


def find_price_corrections(ticks: DataFrame) -> DataFrame:
    """Find trades whose last delivered price differs from the first, with the size and delay of the correction."""
    trades = ticks.filter(col("rec_type") == TRADE).dropna(
        subset=["arrival_tm", "trade_pr"]
    )
    return (
        trades.groupBy(*EVENT_KEY, "arrival_tm")
        .agg(F.max("trade_pr").alias("trade_pr"))
        .groupBy(*EVENT_KEY)
        .agg(
            min_by("trade_pr", "arrival_tm").alias("first_pr"),
            max_by("trade_pr", "arrival_tm").alias("final_pr"),
            micros_between(F.min("arrival_tm"), F.max("arrival_tm")).alias("delay_us"),
            count("*").alias("arrivals"),
        )
        .filter("first_pr != final_pr")
        .selectExpr(
            *EVENT_KEY,
            "first_pr",
            "final_pr",
            "final_pr - first_pr AS change_pr",
            "delay_us",
            "arrivals",
        )
    )


def find_out_of_order_deliveries(ticks: DataFrame) -> DataFrame:
    """Find deliveries that arrived after a tick with a later event time for the same symbol, session and exchange."""
    timestamped = ticks.dropna(subset=["event_tm", "arrival_tm"]).select(
        *TICK_KEY, "arrival_tm"
    )
    window = SlicedWindow.fit(timestamped, keys=VENUE_SESSION_KEY, order=["arrival_tm"])
    return (
        window.evaluate(
            timestamped, newest_seen_tm=greatest(col("event_tm"), Frame.BEFORE)
        )
        .filter("event_tm < newest_seen_tm")
        .withColumn("behind_us", micros_between("event_tm", "newest_seen_tm"))
    )


def compute_latency_percentiles(ticks: DataFrame) -> DataFrame:
    """Compute exact percentiles of the latency from event time to first delivery, per session and exchange."""
    timestamped = ticks.dropna(subset=["event_tm", "arrival_tm"])
    delays = timestamped.select(
        *TICK_KEY, micros_between("event_tm", "arrival_tm").alias("delay_us")
    )
    window = SlicedWindow.fit(delays, keys=("exchange", "trade_dt"), order=["delay_us"])
    first_delays = delays.groupBy(*TICK_KEY).agg(F.min("delay_us").alias("delay_us"))
    return (
        with_ranks(first_delays, window, lit(1))
        .groupBy("trade_dt", "exchange")
        .agg(
            count("*").alias("tick_count"),
            count_if(col("delay_us") < 0).alias("negative_count"),
            *(
                percentile("delay_us", percent).alias(f"p{percent}_us")
                for percent in LATENCY_PERCENTILES
            ),
            F.max("delay_us").alias("max_us"),
        )
    )
