"""Exact percentiles from ranks. Unlike Spark's ``percentile``, no task holds all the values of a group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from tickloom.functions.prices import midpoint
from tickloom.operators.measures import Frame, total
from tickloom.operators.sliced_window import SlicedWindow


def with_ranks(df: DataFrame, window: SlicedWindow, weight: Column) -> DataFrame:
    """Add ``_rank`` and ``_group_size`` for the aggregates below. ``window`` must be ordered by the value to rank."""
    return window.evaluate(
        df, _rank=total(weight), _group_size=total(weight, Frame.WHOLE)
    )


def build_ranked_histogram(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Apply :func:`with_ranks` to low-cardinality values, collapsing duplicate rows into a ``weight`` before sorting."""
    window = SlicedWindow.fit(df, keys=keys, order=[value_col])
    return with_ranks(
        df.groupBy(*df.columns).agg(count("*").alias("weight")), window, col("weight")
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return the nearest-rank percentile: the smallest value with at least ``percent``% of its group at or below it."""
    return expr(
        f"min({value_col}) FILTER (WHERE _rank * 100 >= _group_size * {percent})"
    )


def middle_values(value_col: str) -> tuple[Column, Column]:
    """Return the lower and upper middle values of a group, which are equal if its size is odd."""
    return percentile(value_col, 50), expr(
        f"min({value_col}) FILTER (WHERE _rank * 2 > _group_size)"
    )


def median(value_col: str) -> Column:
    """Return the median as a double."""
    lower, upper = middle_values(value_col)
    return (lower.cast("double") + upper.cast("double")) / 2


def median_price(value_col: str) -> Column:
    """Return the exact median of a price column."""
    return midpoint(*middle_values(value_col))
