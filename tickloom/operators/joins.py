"""Null-safe equi-joins, in which null join keys match each other."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def join_null_safe(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    also: Column | None = None,
) -> DataFrame:
    """Join on null-safe equality of ``keys`` and the optional extra condition ``also``.

    Supports inner, left, semi and anti joins. Keeps the left side's key columns.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    keys_match = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in right_aliases.items())
    )
    condition = keys_match if also is None else keys_match & also
    return left.join(right.withColumnsRenamed(right_aliases), condition, how).drop(
        *right_aliases.values()
    )
