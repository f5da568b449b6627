"""Helpers for adding columns to document tables of any schema and computing them in Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    explode,
    lit,
    make_valid_utf8,
    struct,
)
from pyspark.sql.types import StructType

ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_BYTES = 2**22

# A kernel allocates dozens of arrays as long as its input. At this size they fit in the CPU cache.
_KERNEL_BYTES = 2**19

Kernel = Callable[..., Sequence]


def whole_text(column: str = "text") -> Column:
    """Return ``column`` as valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(column), lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name based on ``name`` that does not collide with any column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name.lower() in existing_names:
        name = f"_{name}"
    return name


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size in bytes, unless the session already configures it."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, _ARROW_BATCH_BYTES)


def split_batch(batch: pa.Array | pa.RecordBatch) -> Iterator:
    """Yield consecutive slices of ``batch``, each within the kernel size limit or containing a single row."""
    if len(batch) > 1 and batch.nbytes > _KERNEL_BYTES:
        yield from split_batch(batch.slice(0, len(batch) // 2))
        yield from split_batch(batch.slice(len(batch) // 2))
    elif len(batch):
        yield batch


def with_arrow_columns(
    df: DataFrame, kernel: Kernel, output_ddl: str, *inputs: Column
) -> DataFrame:
    """Add the columns declared in ``output_ddl`` to ``df`` without a shuffle. Only ``inputs`` are serialized to Python.

    ``kernel`` takes one Arrow array per input and returns one array of the same length per output column.
    """
    limit_arrow_batches(df.sparkSession)
    schema = StructType.fromDDL(output_ddl)
    output_names = schema.names

    @arrow_udf(schema)
    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in split_batch(batch):
                yield pa.StructArray.from_arrays(kernel(*chunk.flatten()), output_names)

    input_struct = struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
    )
    result_col = unique_column_name(df, "result")
    # The explode prevents a downstream filter on the new columns from evaluating the kernel a second time.
    computed_df = df.withColumn(result_col, explode(array(compute(input_struct))))
    return computed_df.withColumns(
        {name: col(result_col)[name] for name in output_names}
    ).drop(result_col)
