"""DataFrame helpers shared across jobs."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def with_expensive_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column, such as a parsed document, evaluating it only once per row.

    Catalyst inlines an ordinary expression into every filter that references it, but cannot push a
    filter below the generator that produces its column.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def ensure_min_partitions(df: DataFrame, key: str) -> DataFrame:
    """Repartition by the unique ``key`` if the DataFrame has fewer partitions than there are cores.

    Intended for scans whose rows are expensive to parse: a few megabytes of compressed documents
    can take minutes to process. Large tables already have enough partitions and are not shuffled.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n_cores, key) if df.rdd.getNumPartitions() < n_cores else df


def latest(df: DataFrame, keys: Sequence[str], version_col: str) -> DataFrame:
    """Return the latest row per key by ``version_col``. Rows with the same key and version must be identical.

    Partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    return df.groupBy(*keys).agg(
        *(
            F.max_by(name, version_col).alias(name)
            for name in df.columns
            if name not in keys
        )
    )


def filter_max_per_key(df: DataFrame, keys: Sequence[str], score_col: str) -> DataFrame:
    """Keep the rows with the highest ``score_col`` per key, including ties. Null scores are dropped.

    Spark also applies the rank limit within each task, so only each task's top-ranked rows are shuffled.
    """
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(F.desc(score_col)))
    return (
        df.where(F.isnotnull(score_col))
        .withColumn("_rank", rank)
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def require_columns(
    df: DataFrame, columns: Iterable[str], dataset_name: str
) -> DataFrame:
    """Return ``df``, or raise ``ValueError`` listing any missing required columns."""
    missing_columns = [name for name in columns if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"{dataset_name} lacks required columns: {', '.join(missing_columns)}"
        )
    return df


def create_small_df(
    spark: SparkSession, records: Sequence[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few driver-side records, such as one per model. Missing fields are null."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )
