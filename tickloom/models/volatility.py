"""Per-symbol GARCH(1,1) models, fitted to five-minute returns to forecast one session ahead."""

from collections.abc import Iterator
from datetime import timedelta
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tickloom.functions.clock import MINUTE
from tickloom.prices.returns import compute_period_returns, build_return_series
from tickloom.session import get_shuffle_partitions

# Symbols with fewer returns than this fall back to a constant-variance model.
MIN_RETURNS = 30

# Grid search values for persistence (alpha + beta) and alpha's share of it.
_PERSISTENCE_GRID = np.array(
    [0.3, 0.5, 0.6, 0.7, 0.8, 0.85, 0.9, 0.93, 0.95, 0.97, 0.98, 0.99, 0.995]
)
_SHOCK_SHARE_GRID = np.array(
    [0.01, 0.02, 0.035, 0.05, 0.075, 0.1, 0.15, 0.2, 0.3, 0.45]
)

# Returns beyond this multiple of the median nonzero absolute return are treated as bad prints and clipped.
_RETURN_CLIP_FACTOR = 10

# AIC penalty for two parameters: the gain in twice the log-likelihood needed to justify alpha and beta.
_PARAMETER_PENALTY = 4.0


class GarchModel(NamedTuple):
    """A fitted GARCH(1,1) model. Variances are for a single period's return."""

    alpha: float
    beta: float
    long_run_variance: float
    next_variance: float

    def variance_over(self, periods: float) -> float:
        """Return the expected cumulative variance over the next ``periods``, accounting for mean reversion."""
        persistence = self.alpha + self.beta
        decay_sum = (1 - persistence**periods) / (1 - persistence)
        return (
            periods * self.long_run_variance
            + (self.next_variance - self.long_run_variance) * decay_sum
        )


def fit_garch(returns: np.ndarray) -> GarchModel:
    """Fit by Gaussian quasi-maximum likelihood grid search, fixing the long-run variance at the sample variance."""
    abs_returns = np.abs(returns[returns != 0])
    squared_returns = np.minimum(
        returns**2,
        (
            (_RETURN_CLIP_FACTOR * np.median(abs_returns)) ** 2
            if len(abs_returns)
            else 0.0
        ),
    )
    long_run_variance = float(squared_returns.mean())
    constant_model = GarchModel(0.0, 0.0, long_run_variance, long_run_variance)
    if len(returns) < MIN_RETURNS or long_run_variance == 0:
        return constant_model

    alphas = np.outer(_PERSISTENCE_GRID, _SHOCK_SHARE_GRID).ravel()
    betas = np.outer(_PERSISTENCE_GRID, 1 - _SHOCK_SHARE_GRID).ravel()
    omegas = 1 - alphas - betas
    variances = np.ones_like(alphas)
    deviances = np.zeros_like(alphas)
    for squared_return in squared_returns / long_run_variance:
        deviances += np.log(variances) + squared_return / variances
        variances = omegas + alphas * squared_return + betas * variances
    best_idx = np.argmin(deviances)
    if deviances[best_idx] + _PARAMETER_PENALTY >= len(squared_returns):
        return constant_model
    return GarchModel(
        float(alphas[best_idx]),
        float(betas[best_idx]),
        long_run_variance,
        float(variances[best_idx]) * long_run_variance,
    )


def forecast_volatility(trades: DataFrame, period: timedelta = 5 * MINUTE) -> DataFrame:
    """Return GARCH parameters and long-run and next-session volatility per symbol.

    Expects priced ``trades``. Symbols without returns are omitted.
    """
    schema = (
        "symbol string, return_count long, alpha double, beta double, persistence double,"
        " long_run_volatility double, forecast_volatility double"
    )

    def forecast_symbol(symbol: str, returns: np.ndarray, session_count: int) -> tuple:
        model = fit_garch(returns)
        periods_per_session = len(returns) / session_count
        volatilities = np.sqrt(
            [
                periods_per_session * model.long_run_variance,
                model.variance_over(periods_per_session),
            ]
        )
        return (
            symbol,
            len(returns),
            model.alpha,
            model.beta,
            model.alpha + model.beta,
            *volatilities,
        )

    def forecast_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame(
                map(
                    forecast_symbol,
                    batch["symbol"],
                    batch["returns"],
                    batch["session_count"],
                )
            )

    series = build_return_series(
        compute_period_returns(trades, period), min_periods=1
    ).drop("periods")
    # Each series is small but slow to fit, so set the partition count to stop AQE from coalescing by size.
    return series.repartition(
        get_shuffle_partitions(trades.sparkSession), "symbol"
    ).mapInPandas(forecast_partition, schema)
