"""Least-squares regression using mergeable aggregates."""

from pyspark.sql import Column
from pyspark.sql.functions import avg, covar_pop, expr, try_divide, var_pop, when

# Relative tolerance below which differences between doubles are treated as rounding error.
_ROUNDING_TOLERANCE = 1e-15


def is_non_constant(column: str) -> Column:
    """Check whether ``column`` varies within a group. The computed variance of a constant is not reliably 0."""
    return expr(
        f"max({column}) - min({column}) > {_ROUNDING_TOLERANCE}D * abs(max({column}))"
    )


def fit_linear_regression(y: str, x: str) -> list[Column]:
    """Return ``slope``, ``intercept`` and ``r_squared`` of ``y`` on ``x``, each null if constant input makes it undefined."""
    covariance = covar_pop(y, x)
    slope = when(is_non_constant(x), try_divide(covariance, var_pop(x)))
    return [
        slope.alias("slope"),
        (avg(y) - slope * avg(x)).alias("intercept"),
        when(is_non_constant(y), try_divide(slope * covariance, var_pop(y))).alias(
            "r_squared"
        ),
    ]
