"""Trailing-window price aggregates that cannot be merged from partial results.

A median, or the number of price ranges that contain a price, can still be computed from counts per price level. Each
slice of a group receives the counts carried over from earlier slices along with their expiry times, and a vectorized
NumPy kernel evaluates all of the slice's rows at once. This avoids a pairwise join, however many rows a window holds.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, sequence, when

from tickloom.functions.clock import MICROSECOND, interval, micros
from tickloom.functions.prices import midpoint, price_from_units, price_units
from tickloom.operators.joins import join_null_safe
from tickloom.operators.slices import SLICE, Slices
from tickloom.schema import LONG, build_schema

_MIN_TIMESTAMP = -(2**63) + 1
_PRICE_UPPER_BOUND = 2**62


@dataclass(frozen=True)
class Histograms:
    """One histogram per query row, defined as the per-level sum of the changes in that row's ``[start, end)`` range."""

    levels: np.ndarray
    """The distinct levels, sorted."""
    places: np.ndarray
    """The index into ``levels`` of each change, with changes ordered by group and time."""
    weights: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def size(self, level_mask: np.ndarray | bool = True) -> np.ndarray:
        """Return each histogram's total weight, optionally restricted to the levels selected by ``level_mask``."""
        is_counted = np.broadcast_to(level_mask, self.levels.shape)[self.places]
        cumulative_weights = _prefix_sums(self.weights * is_counted)
        return cumulative_weights[self.ends] - cumulative_weights[self.starts]

    def level_at(self, ranks: np.ndarray) -> np.ndarray:
        """Return the level at each 0-based rank."""
        return self.levels[
            self._descend(lambda bit, weight_below: ranks >= weight_below)[0]
        ]

    def weight_through(self, levels: np.ndarray) -> np.ndarray:
        """Return the cumulative weight at or below each of ``levels``."""
        ends = np.searchsorted(self.levels, levels, side="right")
        return self._descend(lambda bit, weight_below: (ends >> bit) & 1 == 1)[1]

    def _descend(
        self, should_set_bit: Callable[[int, np.ndarray], np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Traverse a wavelet matrix, returning the level index each query row reaches and the weight below it.

        All rows are processed together. For each bit of the index, ``should_set_bit`` receives the bit position and
        the weight that would lie below if it were set. Runs in O(changes * log(levels)).
        """
        level_indices, weights, starts, ends = (
            self.places,
            self.weights,
            self.starts,
            self.ends,
        )
        result_indices = skipped_weight = np.zeros_like(ends)
        for bit in reversed(range(len(self.levels).bit_length())):
            is_zero = (level_indices >> bit) & 1 == 0
            zero_counts, zero_weights = _prefix_sums(is_zero), _prefix_sums(
                weights * is_zero
            )
            weight_below = skipped_weight + zero_weights[ends] - zero_weights[starts]
            is_set = should_set_bit(bit, weight_below)
            result_indices = result_indices + is_set * (1 << bit)
            skipped_weight = np.where(is_set, weight_below, skipped_weight)
            starts, ends = (
                np.where(
                    is_set,
                    zero_counts[-1] + bound - zero_counts[bound],
                    zero_counts[bound],
                )
                for bound in (starts, ends)
            )
            zeros_first = np.concatenate(
                [np.flatnonzero(is_zero), np.flatnonzero(~is_zero)]
            )
            level_indices = level_indices[zeros_first]
            weights = weights[zeros_first]
        return result_indices, skipped_weight


# Takes the histograms and the query rows' levels, and returns one array per output column.
HistogramQuery = Callable[[Histograms, np.ndarray], Sequence[np.ndarray]]


def with_trailing_median(
    trades: DataFrame, slices: Slices, span: timedelta
) -> DataFrame:
    """Add ``window_trades`` and ``median_pr`` over the group's trades in the trailing ``span`` (bounds inclusive)."""

    def compute_middle_levels(
        histograms: Histograms, _: np.ndarray
    ) -> Sequence[np.ndarray]:
        sizes = histograms.size()
        return sizes, *histograms.level_at(np.stack([(sizes - 1) // 2, sizes // 2]))

    events = trades.withColumns(
        {"_level": price_units(col("trade_pr")), "_weight": lit(1), "_asks": lit(True)}
    )
    results = _query_histograms(
        events,
        slices,
        span,
        compute_middle_levels,
        ("window_trades", "_lower", "_upper"),
    )
    median = midpoint(price_from_units(col("_lower")), price_from_units(col("_upper")))
    return results.select(*trades.columns, "window_trades", median.alias("median_pr"))


def with_trailing_quote_coverage(
    trades: DataFrame, quotes: DataFrame, slices: Slices, span: timedelta
) -> DataFrame:
    """Add the group's ``quote_count`` and ``covering_count`` over the trailing ``span``.

    A quote covers a trade if its bid-ask range contains the trade price. Each range opens at the even level of its bid
    and closes at the odd level just above its ask, so the cumulative weight at a price counts the quotes that cover it.
    A crossed quote opens above all prices, so it covers nothing.
    """

    def count_quotes(
        histograms: Histograms, query_levels: np.ndarray
    ) -> Sequence[np.ndarray]:
        return histograms.size(histograms.levels % 2 == 0), histograms.weight_through(
            query_levels
        )

    price, bid, ask = (
        price_units(col(name)) * 2 for name in ("trade_pr", "bid_pr", "ask_pr")
    )
    is_uncrossed = col("bid_pr") <= col("ask_pr")
    bounds = when(is_uncrossed, bid).otherwise(_PRICE_UPPER_BOUND).alias(
        "_level"
    ), when(is_uncrossed, ask + 1).alias("_close")
    ranges = quotes.select(*slices.keys, slices.time, *bounds).withColumns(
        {"_weight": lit(1), "_asks": lit(False)}
    )
    query_rows = trades.withColumns(
        {"_level": price, "_weight": lit(0), "_asks": lit(True)}
    )
    output_cols = ("quote_count", "covering_count")
    results = _query_histograms(
        query_rows.unionByName(ranges, allowMissingColumns=True),
        slices,
        span,
        count_quotes,
        output_cols,
    )
    return results.select(*trades.columns, *output_cols)


def _get_level_columns(events: DataFrame) -> list[str]:
    return [name for name in ("_level", "_close") if name in events.columns]


def _query_histograms(
    events: DataFrame,
    slices: Slices,
    span: timedelta,
    query: HistogramQuery,
    output_cols: Sequence[str],
) -> DataFrame:
    """Return the query rows (events flagged ``_asks``) with the results of ``query`` in ``output_cols``.

    Each event adds its ``_weight`` at its ``_level`` for ``span``. An event with a ``_close`` also subtracts its weight
    at that level, so a range of levels is shuffled as a single row.
    """
    lifetime = span + MICROSECOND
    slices = slices.with_echoes(lifetime)
    if not slices.has_crowds:
        return _query_sliced_histograms(events, slices, lifetime, query, output_cols)
    event_key = (*slices.keys, slices.time, *_get_level_columns(events))
    aggregated = events.groupBy(*event_key).agg(
        F.sum("_weight").alias("_weight"), F.max("_asks").alias("_asks")
    )
    results = _query_sliced_histograms(
        aggregated, slices, lifetime, query, output_cols
    ).select(*event_key, *output_cols)
    return join_null_safe(events.where("_asks"), results, event_key)


def _query_sliced_histograms(
    events: DataFrame,
    slices: Slices,
    lifetime: timedelta,
    query: HistogramQuery,
    output_cols: Sequence[str],
) -> DataFrame:
    changes = slices.numbered(events).withColumns(
        {"_at": micros(slices.time), "_expires": lit(True)}
    )
    changes = changes.withColumn(slices.time, when(col("_asks"), col(slices.time)))
    if slices.cuts:
        carryover = _compute_slice_carryover(
            slices.cut_groups(events.where("_weight != 0")), slices, lifetime
        )
        carryover_changes = carryover.withColumns(
            {"_asks": lit(False), "_expires": lit(False)}
        )
        changes = changes.unionByName(carryover_changes, allowMissingColumns=True)
    passthrough_schema = events.drop("_weight", "_asks").schema.toNullable()
    keys = list(slices.keys)
    lifetime_us = lifetime // MICROSECOND

    def evaluate_query(table: pa.Table) -> pa.Table:
        result = table.select(passthrough_schema.names).filter(table["_asks"])
        for name, values in zip(
            output_cols,
            query(
                _build_histograms(table, keys, lifetime_us), result["_level"].to_numpy()
            ),
        ):
            result = result.append_column(name, pa.array(values, pa.int64()))
        return result

    return slices.in_bundles(changes).applyInArrow(
        evaluate_query,
        build_schema(passthrough_schema, **dict.fromkeys(output_cols, LONG)),
    )


def _compute_slice_carryover(
    events: DataFrame, slices: Slices, lifetime: timedelta
) -> DataFrame:
    """Compute each slice's initial weight per level from still-active earlier events, and the changes that expire it."""
    expiring = (
        slices.numbered(
            events.select(
                *slices.keys, slices.time, *_get_level_columns(events), "_weight"
            )
        )
        .withColumnRenamed(SLICE, "_home")
        .withColumn(slices.time, col(slices.time) + interval(lifetime))
        .transform(slices.numbered)
        .where(col(SLICE) > col("_home"))
    )
    initial_weights = (
        expiring.groupBy(*slices.keys, *_get_level_columns(events), "_home", SLICE)
        .agg(F.sum("_weight").alias("_weight"))
        .withColumn(SLICE, explode(sequence(col("_home") + 1, SLICE)))
        .withColumn("_at", lit(_MIN_TIMESTAMP))
    )
    expirations = expiring.withColumns(
        {"_at": micros(slices.time), "_weight": -col("_weight")}
    ).drop(slices.time)
    changes = initial_weights.unionByName(expirations).groupBy(
        *slices.keys, SLICE, "_at", *_get_level_columns(events)
    )
    return changes.agg(F.sum("_weight").alias("_weight"))


def _has_query_in_lifetime(
    group: np.ndarray, time_us: np.ndarray, is_query: np.ndarray, lifetime_us: int
) -> np.ndarray:
    """Return a mask of the rows whose lifetime contains a query row from the same group."""
    if is_query.all():
        return is_query
    sort_order = np.lexsort((is_query, time_us, group))
    last_index = len(time_us) - 1
    next_query = sort_order[
        np.minimum.accumulate(
            np.where(is_query[sort_order], np.arange(len(time_us)), last_index)[::-1]
        )[::-1]
    ]
    has_query = np.empty_like(is_query)
    in_lifetime = time_us[next_query] < time_us[sort_order] + lifetime_us
    has_query[sort_order] = (
        is_query[next_query] & (group[next_query] == group[sort_order]) & in_lifetime
    )
    return has_query


def _flatten_level_changes(
    changes: pa.Table, keys: list[str], lifetime_us: int
) -> list[np.ndarray]:
    """Convert ``changes`` to group, time, level, weight, query flag and expiry flag arrays.

    Drops changes that expire without affecting a query, and appends a negated change for each ``_close`` level.
    """
    columns = ("_at", "_level", "_weight", "_asks", "_expires")
    time_us, level, weight, is_query, expires = (
        changes[name].to_numpy() for name in columns
    )
    group = (
        changes.select(keys)
        .to_pandas()
        .groupby(keys, dropna=False, sort=False)
        .ngroup()
        .to_numpy()
    )
    is_relevant = ~expires | _has_query_in_lifetime(
        group, time_us, is_query, lifetime_us
    )
    parts = [
        [
            values[is_relevant]
            for values in (group, time_us, level, weight, is_query, expires)
        ]
    ]
    if "_close" in changes.column_names:
        has_close = is_relevant & changes["_close"].is_valid().to_numpy()
        close_level = changes["_close"].fill_null(0).to_numpy()
        parts.append(
            [
                values[has_close]
                for values in (
                    group,
                    time_us,
                    close_level,
                    -weight,
                    np.zeros_like(is_query),
                    expires,
                )
            ]
        )
    return [np.concatenate(values) for values in zip(*parts)]


def _build_histograms(
    changes: pa.Table, keys: list[str], lifetime_us: int
) -> Histograms:
    group, time_us, level, weight, is_query, expires = _flatten_level_changes(
        changes, keys, lifetime_us
    )
    levels, level_indices = np.unique(level, return_inverse=True)

    # Every row contributes one change. Rows that expire contribute a second, negated change at their expiry time.
    source_rows = np.concatenate([np.arange(len(time_us)), np.flatnonzero(expires)])
    unique_times, time_indices = np.unique(
        np.concatenate([time_us, time_us[expires] + lifetime_us]), return_inverse=True
    )
    sort_key = group[source_rows] * len(unique_times) + time_indices
    sort_order = np.argsort(sort_key)
    return Histograms(
        levels,
        places=level_indices[source_rows[sort_order]],
        weights=np.concatenate([weight, -weight[expires]])[sort_order],
        starts=np.searchsorted(
            sort_key[sort_order], group[is_query] * len(unique_times)
        ),
        ends=np.searchsorted(
            sort_key[sort_order], sort_key[: len(time_us)][is_query], side="right"
        ),
    )


def _prefix_sums(values: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of ``values``, with a leading zero."""
    return np.concatenate([[0], np.cumsum(values)])
