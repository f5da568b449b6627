"""The dominant common factor of all symbols' returns.

Let A be the matrix of L2-normalized return vectors, one row per symbol. The loadings are the leading eigenvector of
AA', which is quadratic in the number of symbols and is never materialized. A'A has the same leading eigenvalue and
only one row per period, so subspace iteration runs on it instead while A stays distributed.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from tickloom.prices.returns import (
    compute_period_returns,
    build_return_matrix,
    build_return_series,
)
from tickloom.sources.scratch import materialize

# Size of the basis exchanged with the executors per iteration. For up to 1,000 periods, one iteration is exact.
BASIS_CELLS = 1_000_000
_MIN_BASIS_WIDTH = 4
_MATRIX_CELLS = 8_000_000
_TOLERANCE = 1e-10
_MAX_ITERATIONS = 1_000


def compute_factor_loadings(
    trades: DataFrame, basis_cells: int = BASIS_CELLS
) -> DataFrame:
    """Compute each symbol's ``loading`` on the leading factor, and the factor's explained variance ratio."""
    nonzero_series = build_return_series(compute_period_returns(trades)).where(
        "exists(returns, value -> value != 0)"
    )
    series = materialize(nonzero_series, "return-series")
    periods = np.sort(
        series.select(explode("periods")).distinct().toArrow()[0].to_numpy()
    )
    if len(periods) == 0:
        return series.select(
            "symbol", lit(0.0).alias("loading"), lit(0.0).alias("explained_share")
        )

    eigenvalue, factor = _compute_leading_factor(series, periods, basis_cells)

    def project_onto_factor(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for symbols, matrix in _iter_normalized_rows(batches, periods):
            yield pd.DataFrame(
                {"symbol": symbols, "loading": matrix @ factor / np.sqrt(eigenvalue)}
            )

    loadings = series.mapInPandas(project_onto_factor, "symbol string, loading double")
    return loadings.withColumn("explained_share", lit(eigenvalue / series.count()))


def _iter_normalized_rows(
    batches: Iterator[pd.DataFrame], periods: np.ndarray
) -> Iterator[tuple[pd.Series, np.ndarray]]:
    """Yield a partition's symbols and their rows of A in chunks of bounded size."""
    chunk_size = max(1, _MATRIX_CELLS // len(periods))
    for batch in batches:
        for start in range(0, len(batch), chunk_size):
            chunk = batch.iloc[start : start + chunk_size]
            matrix = build_return_matrix(chunk, periods, missing=0.0)
            yield chunk["symbol"], matrix / np.linalg.norm(
                matrix, axis=1, keepdims=True
            )


def _compute_leading_factor(
    series: DataFrame, periods: np.ndarray, basis_cells: int
) -> tuple[float, np.ndarray]:
    """Return the leading eigenvalue of A'A and its unit eigenvector, sign-aligned with the sum of A's rows."""
    basis_width = min(len(periods), max(_MIN_BASIS_WIDTH, basis_cells // len(periods)))
    product = np.random.default_rng(0).standard_normal((len(periods), basis_width))
    for _ in range(_MAX_ITERATIONS):
        basis = np.linalg.qr(product).Q
        product, summed_rows = _multiply_gram_matrix(series, periods, basis)
        eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
        eigenvalue = float(eigenvalues[-1])
        factor = basis @ eigenvectors[:, -1]
        if (
            np.linalg.norm(product @ eigenvectors[:, -1] - eigenvalue * factor)
            <= _TOLERANCE * eigenvalue
        ):
            return eigenvalue, factor if summed_rows @ factor >= 0 else -factor
    raise ArithmeticError(
        f"No single factor stands out after {_MAX_ITERATIONS} passes; try a larger basis."
    )


def _multiply_gram_matrix(
    series: DataFrame, periods: np.ndarray, basis: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the product of A'A and ``basis``, and the sum of A's rows."""

    def compute_partial_product(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        product = np.zeros((len(periods), basis.shape[1] + 1))
        for _, matrix in _iter_normalized_rows(batches, periods):
            product += matrix.T @ np.column_stack(
                [matrix @ basis, np.ones(len(matrix))]
            )
        yield pd.DataFrame({"cell": np.arange(product.size), "value": product.ravel()})

    cells = (
        series.mapInPandas(compute_partial_product, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    product = cells.toArrow().sort_by("cell")[1].to_numpy().reshape(len(periods), -1)
    return product[:, :-1], product[:, -1]
