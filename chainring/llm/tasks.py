"""Apply Python functions to columns using Arrow UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from chainring.llm.corpus import with_struct_fields
from chainring.workspace import ship_package

_ROWS_PER_BATCH = 256


def with_computed_columns(
    df: DataFrame, input_cols: Sequence[Column], func: Callable[..., tuple], schema: str
) -> DataFrame:
    """Add the columns in ``schema`` by calling ``func`` on each row's inputs as bytes. Nulls become empty bytes.

    Only ``input_cols`` are sent to the Python worker, and they become Python objects one small batch at a time.
    """
    return with_batch_computed_columns(
        df, input_cols, lambda *columns: list(map(func, *columns)), schema
    )


def with_batch_computed_columns(
    df: DataFrame,
    input_cols: Sequence[Column],
    func: Callable[..., list[tuple]],
    schema: str,
) -> DataFrame:
    """Like ``with_computed_columns``, but ``func`` takes a batch of values per input and returns a result per row."""
    ship_package(df.sparkSession)
    return_type = StructType.fromDDL(schema)
    arrow_type = to_arrow_type(return_type)

    @F.arrow_udf(return_type)
    def compute_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_PER_BATCH):
                rows = batch.slice(start, _ROWS_PER_BATCH).to_pylist()
                yield pa.array(func(*zip(*rows)), arrow_type)

    binary_cols = (
        F.coalesce(column.cast("binary"), F.lit(b"")) for column in input_cols
    )
    return with_struct_fields(df, compute_udf(F.array(*binary_cols)))
