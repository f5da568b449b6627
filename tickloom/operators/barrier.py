"""An optimizer barrier that prevents repeated evaluation of expensive expressions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct


def evaluate_once(df: DataFrame, *columns: Column) -> DataFrame:
    """Add the named ``columns`` through a generator, so downstream filters cannot inline and re-evaluate them."""
    return df.select("*", inline(array(struct(*columns))))
