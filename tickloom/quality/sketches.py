"""Volume reports that use bounded memory regardless of the number of ticks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    isnull,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from tickloom.operators.joins import join_null_safe
from tickloom.schema import DATE, LONG, TEXT, TICK_KEY, build_schema

SUMMARY_SCHEMA = build_schema(
    exchange=TEXT,
    arrival_dt=DATE,
    row_count=LONG,
    ticks=BinaryType(),
    symbols=BinaryType(),
)

# 2**14 HyperLogLog registers: at most 16 KB per sketch, for a standard error under one percent.
_HLL_LG_CONFIG_K = 14


def build_daily_sketches(ticks: DataFrame) -> DataFrame:
    """Aggregate accepted ``ticks`` into a row count and tick and symbol HLL sketches per exchange and arrival date."""
    # xxhash64 skips nulls, so also hash a null flag for each key column.
    tick_hash = xxhash64(*TICK_KEY, *map(isnull, TICK_KEY))
    symbol_hash = when(isnotnull("symbol"), xxhash64("symbol"))
    return (
        ticks.dropna(subset=["exchange", "arrival_tm"])
        .groupBy("exchange", col("arrival_tm").cast(DATE).alias("arrival_dt"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(tick_hash, _HLL_LG_CONFIG_K).alias("ticks"),
            hll_sketch_agg(symbol_hash, _HLL_LG_CONFIG_K).alias("symbols"),
        )
    )


def estimate_distinct_counts(summaries: DataFrame) -> DataFrame:
    """Estimate distinct tick and symbol counts per exchange and date, plus a total per exchange with a null date."""
    return summaries.groupingSets(
        [["exchange", "arrival_dt"], ["exchange"]], "exchange", "arrival_dt"
    ).agg(
        F.sum("row_count").alias("row_count"),
        *(
            hll_sketch_estimate(hll_union_agg(name)).alias(f"approx_{name}")
            for name in ("ticks", "symbols")
        ),
    )


def find_busiest_symbols(quotes: DataFrame, min_percent: int = 2) -> DataFrame:
    """Return the symbols with at least ``min_percent`` percent of a session's quotes.

    Per-symbol counts are partially aggregated before the shuffle and spill to disk if needed. This bounds memory like
    a frequent-items sketch, runs in generated code, and makes ``approx_count`` exact.
    """
    counts = (
        quotes.filter(isnotnull("symbol"))
        .groupBy("trade_dt", "symbol")
        .agg(count("*").alias("approx_count"))
    )
    totals = counts.groupBy("trade_dt").agg(
        F.sum("approx_count").alias("session_quotes")
    )
    return join_null_safe(counts, totals, ["trade_dt"]).filter(
        f"approx_count * 100 >= session_quotes * {min_percent}"
    )
