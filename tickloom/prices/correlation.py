"""Pairwise return correlations between symbols.

All symbol pairs are compared without materializing a row per pair. Symbols are hashed into blocks, and each pair of
blocks (a tile) is processed in one task. The task multiplies their return matrices in chunks of periods and emits only
the rows the report needs: a few per symbol in either block.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, expr, row_number, size

from tickloom.operators.components import connected_components
from tickloom.prices.returns import (
    MIN_PERIODS,
    compute_period_returns,
    build_return_series,
)
from tickloom.session import get_shuffle_partitions
from tickloom.sources.scratch import materialize

BLOCK_SYMBOLS = 512
_MAX_BLOCK_RETURNS = 4_000_000
PERIODS_AT_ONCE = 2048

# Below this fraction of the raw sum of squares, a variance from matrix products suffers catastrophic cancellation.
_CONDITIONING_THRESHOLD = 1e-4


@dataclass(frozen=True)
class CorrelationTile:
    """Correlation matrix between two blocks of symbols, with NaN for ineligible pairs."""

    symbols: np.ndarray
    partners: np.ndarray
    correlation: np.ndarray
    period_count: np.ndarray


def find_most_correlated_symbols(
    trades: DataFrame, places: int = 5, block_symbols: int = BLOCK_SYMBOLS
) -> DataFrame:
    """For each symbol, return the top ``places`` other symbols by correlation of half-hour returns."""

    def select_top_partners(tile: CorrelationTile) -> pd.DataFrame:
        columns = np.argsort(-tile.correlation, axis=1, kind="stable")[:, :places]
        rows = np.repeat(np.arange(len(columns)), columns.shape[1])
        columns = columns.ravel()
        metrics = {
            "correlation": tile.correlation[rows, columns],
            "period_count": tile.period_count[rows, columns],
        }
        return pd.DataFrame(
            {"symbol": tile.symbols[rows], "partner": tile.partners[columns], **metrics}
        ).dropna()

    schema = "symbol string, partner string, correlation double, period_count long"
    rank = row_number().over(
        Window.partitionBy("symbol").orderBy(desc("correlation"), "partner")
    )
    ranked = _reduce_tiles(
        trades, block_symbols, select_top_partners, schema
    ).withColumn("place", rank)
    return ranked.where(col("place") <= places).select(
        "symbol", "place", "partner", "correlation", "period_count"
    )


def linked_groups(
    trades: DataFrame, min_correlation: float = 0.6, block_symbols: int = BLOCK_SYMBOLS
) -> DataFrame:
    """Group symbols into connected components, with an edge for each correlation of at least ``min_correlation``."""
    schema = "node string, other string, link_count long"
    edges = _reduce_tiles(
        trades,
        block_symbols,
        lambda tile: _find_tile_components(tile, min_correlation),
        schema,
    )
    edges = materialize(edges, "linked-symbols")
    link_counts = edges.groupBy("node").agg(F.sum("link_count").alias("link_count"))
    roots = connected_components(edges)
    group_sizes = roots.groupBy(col("root").alias("group_symbol")).agg(
        expr("count(*) + 1").alias("group_size")
    )
    return (
        trades.select(col("symbol").alias("node"))
        .distinct()
        .join(roots, "node", "left")
        .join(link_counts, "node", "left")
        .withColumn("group_symbol", coalesce("root", "node"))
        .join(group_sizes, "group_symbol", "left")
        .fillna({"group_size": 1, "link_count": 0})
        .selectExpr("node AS symbol", "group_symbol", "group_size", "link_count")
    )


def _find_tile_components(
    tile: CorrelationTile, min_correlation: float
) -> pd.DataFrame:
    """Return each linked symbol with its component's smallest symbol and its degree, both local to the tile."""
    rows, columns = np.nonzero(tile.correlation >= min_correlation)
    nodes, node_ids = np.unique(
        np.concatenate([tile.symbols, tile.partners]), return_inverse=True
    )
    left = node_ids[rows]
    right = node_ids[len(tile.symbols) + columns]
    labels = np.arange(len(nodes))
    while (labels[left] != labels[right]).any():
        np.minimum.at(labels, left, labels[right])
        np.minimum.at(labels, right, labels[left])
        labels = labels[labels]
    edges = pd.DataFrame(
        {
            "node": nodes,
            "other": nodes[labels],
            "link_count": np.bincount(left, minlength=len(nodes)),
        }
    )
    return edges.iloc[np.union1d(left, right)]


def _reduce_tiles(
    trades: DataFrame,
    block_symbols: int,
    reducer: Callable[[CorrelationTile], pd.DataFrame],
    schema: str,
) -> DataFrame:
    series = materialize(
        build_return_series(compute_period_returns(trades)), "return-series"
    )
    symbol_count, max_series_length = series.agg(
        count("*"), F.max(size("periods"))
    ).first()
    block_symbols = max(
        1, min(block_symbols, _MAX_BLOCK_RETURNS // (max_series_length or 1))
    )
    block_count = max(1, math.ceil(symbol_count / block_symbols))
    replicated = series.selectExpr(
        "*",
        f"pmod(xxhash64(symbol), {block_count}) AS own",
        f"explode(sequence(0L, {block_count - 1})) AS other",
    ).selectExpr(
        "symbol",
        "periods",
        "returns",
        "own",
        "least(own, other) AS i",
        "greatest(own, other) AS j",
    )
    # Tiles are small but compute-heavy, so repartition explicitly to stop AQE from coalescing them by size.
    tiles = replicated.repartition(
        min(block_count**2, get_shuffle_partitions(series.sparkSession)), "i", "j"
    ).groupBy("i", "j")
    return tiles.applyInPandas(
        lambda pdf: pd.concat(map(reducer, _compute_tiles(pdf))), schema
    )


def _compute_tiles(series: pd.DataFrame) -> list[CorrelationTile]:
    """Return the tile for a block pair and its transpose, or a single tile for a block paired with itself."""
    left, right = (
        series[series["own"] == series[block_col]].sort_values("symbol")
        for block_col in "ij"
    )
    symbols = left["symbol"].to_numpy()
    partners = right["symbol"].to_numpy()
    correlation, counts = pairwise_pearson(left, right)
    correlation[symbols[:, None] == partners] = np.nan
    tiles = [
        CorrelationTile(symbols, partners, correlation, counts),
        CorrelationTile(partners, symbols, correlation.T, counts.T),
    ]
    return tiles[:1] if series["i"].equals(series["j"]) else tiles


def pairwise_pearson(
    left: pd.DataFrame, right: pd.DataFrame
) -> tuple[np.ndarray, np.ndarray]:
    """Return the Pearson correlation and overlapping period count for each pair of ``left`` and ``right`` series.

    The correlation is NaN if too few periods overlap or either series is constant over the overlap.
    """
    periods = np.unique(np.concatenate([*left["periods"], *right["periods"]]))
    counts, sum_x, sum_y, sum_xx, sum_yy, sum_xy = sums = np.zeros(
        (6, len(left), len(right))
    )
    for start in range(0, len(periods), PERIODS_AT_ONCE):
        (mask_x, x), (mask_y, y) = (
            _build_masked_returns(side, periods[start : start + PERIODS_AT_ONCE])
            for side in (left, right)
        )
        sums += [
            mask_x @ mask_y.T,
            x @ mask_y.T,
            mask_x @ y.T,
            x**2 @ mask_y.T,
            mask_x @ (y**2).T,
            x @ y.T,
        ]
    with np.errstate(divide="ignore", invalid="ignore"):
        centered_xx = sum_xx - sum_x**2 / counts
        centered_yy = sum_yy - sum_y**2 / counts
        correlation = (sum_xy - sum_x * sum_y / counts) / np.sqrt(
            centered_xx * centered_yy
        )

    is_eligible = (counts >= MIN_PERIODS) & (sum_xx > 0) & (sum_yy > 0)
    is_ill_conditioned = (centered_xx < _CONDITIONING_THRESHOLD * sum_xx) | (
        centered_yy < _CONDITIONING_THRESHOLD * sum_yy
    )
    for row, column in zip(*np.nonzero(is_eligible & is_ill_conditioned)):
        left_row = left.iloc[row]
        right_row = right.iloc[column]
        _, left_idx, right_idx = np.intersect1d(
            left_row["periods"], right_row["periods"], return_indices=True
        )
        pair = np.stack(
            [left_row["returns"][left_idx], right_row["returns"][right_idx]]
        )
        correlation[row, column] = (
            np.corrcoef(pair)[0, 1] if np.ptp(pair, axis=1).all() else np.nan
        )
    return np.where(is_eligible, np.clip(correlation, -1, 1), np.nan), counts.astype(
        np.int64
    )


def _build_masked_returns(series: pd.DataFrame, periods: np.ndarray) -> np.ndarray:
    """Build a presence mask and a zero-filled return matrix over a range of ``periods``, with one row per series."""
    mask, returns = stacked = np.zeros((2, len(series), len(periods)))
    for row, (symbol_periods, symbol_returns) in enumerate(
        zip(series["periods"], series["returns"])
    ):
        period_slice = slice(
            *np.searchsorted(symbol_periods, [periods[0], periods[-1] + 1])
        )
        columns = np.searchsorted(periods, symbol_periods[period_slice])
        mask[row, columns], returns[row, columns] = 1, symbol_returns[period_slice]
    return stacked
