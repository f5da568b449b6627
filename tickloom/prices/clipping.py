"""Compute a session price that is robust to bad prints, using iterative sigma clipping.

Clipping needs only the trade count per distinct price and only removes prices from the tails. Each task therefore
receives a session's outer price slices in full and its inner slices as one aggregated row. Nearly all sessions fit in
the outer slices. If clipping reaches the aggregated row, the session's remaining prices are processed in another pass.
Clipping uses exact integer arithmetic.
"""

from functools import reduce
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, max_by, struct

from tickloom.functions.prices import UNITS_PER_PRICE, price_from_units, price_units
from tickloom.operators.slices import (
    SLICE,
    WHOLE_GROUP_SLICE,
    Slices,
    find_group_starts,
)
from tickloom.schema import SYMBOL_SESSION_KEY
from tickloom.sources.scratch import materialize

_CLIP_PASS_SCHEMA = """symbol string, trade_dt date, rounds long, total long, kept long, mean double, low long, high long,
    is_final boolean"""

# Split prices into two nine-digit halves before squaring to avoid decimal overflow in the sums.
_SPLIT_BASE = 10**9


def sigma_clip_prices(trades: DataFrame, n_sigma: int = 3) -> DataFrame:
    """Summarize prices per symbol and session, clipping until all are within ``n_sigma`` sigmas of their mean."""
    trade_counts = trades.groupBy(*SYMBOL_SESSION_KEY, "trade_pr").agg(
        F.count("*").alias("trades")
    )
    levels = trade_counts.withColumn("units", price_units(col("trade_pr"))).drop(
        "trade_pr"
    )
    pass_results = []
    while True:
        levels = materialize(levels, "price-levels")
        slices = Slices.fit(levels, keys=SYMBOL_SESSION_KEY, order=["units"])
        sessions = slices.in_bundles(_aggregate_inner_slices(levels, slices))
        pass_result = materialize(
            sessions.applyInArrow(
                lambda table: _clip_outliers(table, n_sigma), _CLIP_PASS_SCHEMA
            ),
            "clipped",
        )
        pass_results.append(pass_result)
        unconverged = pass_result.filter("NOT is_final")
        if unconverged.isEmpty():
            break
        remaining_levels = levels.join(unconverged, list(SYMBOL_SESSION_KEY)).filter(
            "units BETWEEN low AND high"
        )
        levels = remaining_levels.select(*levels.columns)

    final_stats = max_by(struct("kept", "mean", "low", "high"), "is_final").alias(
        "final"
    )
    grouped_results = reduce(DataFrame.union, pass_results).groupBy(
        "trade_dt", "symbol"
    )
    return grouped_results.agg(
        F.sum("rounds").alias("rounds"), F.max("total").alias("total"), final_stats
    ).select(
        "trade_dt",
        "symbol",
        col("rounds").cast("int"),
        col("final.kept").alias("kept_count"),
        expr("total - final.kept AS removed_count"),
        (col("final.mean") / UNITS_PER_PRICE).alias("mean_pr"),
        price_from_units(col("final.low")).alias("low_pr"),
        price_from_units(col("final.high")).alias("high_pr"),
    )


def _aggregate_inner_slices(levels: DataFrame, slices: Slices) -> DataFrame:
    """Assign each session one slice number and aggregate its inner slices into one row with a ``middle`` summary."""
    unsliced = slices.whole_groups(levels).withColumn(SLICE, lit(WHOLE_GROUP_SLICE))
    sliced = slices.with_number_range(slices.numbered(levels))
    inner_flag = {
        "is_inner": expr(
            f"{SLICE} NOT IN (_first_slice, _first_slice + 1, _last_slice - 1, _last_slice)"
        )
    }
    sliced = sliced.withColumns(inner_flag | {SLICE: col("_first_slice")})
    upper = expr(f"units DIV {_SPLIT_BASE}")
    lower = col("units") % _SPLIT_BASE
    weight = col("trades").cast("decimal(18)")
    weighted_sums = [
        F.sum(weight * term)
        for term in (col("units"), upper * upper, upper * lower, lower * lower)
    ]
    inner_summaries = (
        sliced.filter("is_inner")
        .groupBy(*SYMBOL_SESSION_KEY, SLICE)
        .agg(
            F.sum("trades").alias("trades"),
            F.min("units").alias("units"),
            array(F.max("units"), *weighted_sums).alias("middle"),
        )
    )
    outer_levels = sliced.filter("NOT is_inner").select(*levels.columns, SLICE)
    return unsliced.union(outer_levels).unionByName(
        inner_summaries, allowMissingColumns=True
    )


def _clip_outliers(table: pa.Table, n_sigma: int) -> pa.Table:
    """Run vectorized sigma clipping until each session in ``table`` converges or reaches its aggregated row."""
    table = table.sort_by(
        [(name, "ascending") for name in (*SYMBOL_SESSION_KEY, "units")]
    )
    group_starts = find_group_starts(table, SYMBOL_SESSION_KEY)
    group_sizes = np.diff(group_starts, append=len(table))
    lows, highs, moments = _compute_moments(table)
    start = group_starts.copy()
    end = group_starts + group_sizes
    lower_bound = lows[start]
    upper_bound = highs[end - 1]
    iterations = np.zeros(len(group_starts), np.int64)
    converged = np.zeros(len(group_starts), bool)
    active = np.arange(len(group_starts))
    while len(active):
        count, price_sum, sum_squares = (
            moments[:, end[active]] - moments[:, start[active]]
        )
        scaled_variance = (
            n_sigma**2
            * count
            * (count * sum_squares - price_sum**2)
            // np.maximum(count - 1, 1)
        )
        scaled_threshold = np.frompyfunc(isqrt, 1, 1)(scaled_variance)
        min_price = lows[start[active]]
        max_price = highs[end[active] - 1]
        lower_bound[active] = np.maximum(
            -((scaled_threshold - price_sum) // count), min_price
        )
        upper_bound[active] = np.minimum(
            (price_sum + scaled_threshold) // count, max_price
        )
        converged[active] = (lower_bound[active] == min_price) & (
            upper_bound[active] == max_price
        )
        active = active[~converged[active]]
        iterations[active] += 1
        start[active] = _search_lower_bounds(
            highs, lower_bound[active], start[active], end[active]
        )
        end[active] = _search_lower_bounds(
            lows, upper_bound[active] + 1, start[active], end[active]
        )
        active = active[
            (lows[start[active]] >= lower_bound[active])
            & (highs[end[active] - 1] <= upper_bound[active])
        ]

    kept_count, price_sum, _ = moments[:, end] - moments[:, start]
    counts = {
        "total": moments[0, group_starts + group_sizes] - moments[0, group_starts],
        "kept": kept_count,
    }
    results = {
        "rounds": iterations,
        **{name: values.astype(np.int64) for name, values in counts.items()},
    }
    results |= {
        "mean": (price_sum / kept_count).astype(float),
        "low": lower_bound,
        "high": upper_bound,
        "is_final": converged,
    }
    return pa.table(
        {name: table[name].take(group_starts) for name in SYMBOL_SESSION_KEY} | results
    )


def _compute_moments(table: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's min and max price, and the cumulative count, sum and sum of squares as unbounded integers."""
    lows = table["units"].to_numpy()
    highs = lows.copy()
    prices = lows.astype(object)
    weights = table["trades"].to_numpy().astype(object)
    terms = np.stack([weights, weights * prices, weights * prices * prices])
    for row in np.flatnonzero(table["middle"].is_valid()):
        highs[row], terms[1, row], upper_squares, cross_products, lower_squares = map(
            int, table["middle"][row].as_py()
        )
        terms[2, row] = (
            upper_squares * _SPLIT_BASE**2
            + 2 * cross_products * _SPLIT_BASE
            + lower_squares
        )
    return lows, highs, np.cumsum(np.insert(terms, 0, 0, axis=1), axis=1)


def _search_lower_bounds(
    values: np.ndarray, targets: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    """Binary search for each target's leftmost insertion index in its sorted ``[start, end)`` range of ``values``."""
    while (is_active := start < end).any():
        mid = (start + end) // 2
        is_below = is_active & (values.take(mid, mode="clip") < targets)
        start = np.where(is_below, mid + 1, start)
        end = np.where(is_below, end, mid)
    return start
