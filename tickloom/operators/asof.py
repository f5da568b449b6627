"""As-of joins implemented as a union and a running min or max, avoiding the row explosion of a range join."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from tickloom.operators.measures import Frame, greatest, least
from tickloom.operators.sliced_window import SlicedWindow


def asof_join(
    left_df: DataFrame,
    window: SlicedWindow,
    frame: Frame = Frame.THROUGH,
    **right_dfs: DataFrame
) -> DataFrame:
    """Join each row of ``left_df`` to the nearest row within ``frame`` from each of ``right_dfs``, on ``window.keys``.

    Each match is a struct column named after its keyword argument, or null if unmatched. It holds the right row's
    timestamp followed by its other non-key columns, which break ties in column order: backward joins take the
    maximum and forward joins the minimum.
    Join keys are null-safe; filter null keys out of a right DataFrame if they should not match.
    """
    join_cols = (*window.keys, window.time)
    combined = left_df.withColumn("_asks", lit(True))
    for name, right_df in right_dfs.items():
        value_cols = [column for column in right_df.columns if column not in join_cols]
        candidates = right_df.select(
            *join_cols, struct(window.time, *value_cols).alias(name)
        )
        combined = combined.unionByName(candidates, allowMissingColumns=True)
    nearest_agg = least if frame.looks_ahead else greatest
    matched = window.evaluate(
        combined, **{name: nearest_agg(col(name), frame) for name in right_dfs}
    )
    return matched.filter("_asks").drop("_asks")
