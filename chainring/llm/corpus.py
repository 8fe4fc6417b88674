"""Corpus table readers, document keys, and helpers for adding result columns to documents."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.functions.columns import any_of
from chainring.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the conversations table: ``conv_id``, ``turn``, ``role`` and ``text``."""
    return spark.read.parquet(table_path(data_dir, "conversations"))


def sanitize_text(name: str = "text") -> Column:
    """Return a text column as valid UTF-8, replacing nulls with empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def split_words(text: Column) -> Column:
    """Split text into words on ASCII whitespace."""
    return F.regexp_extract_all(text, F.lit(r"\S+"), 0)


def normalize_whitespace(text: Column) -> Column:
    """Replace all ASCII whitespace except line feeds with spaces, which Spark splits on fastest.

    Most texts need no replacement, and checking for a character is cheaper than replacing it.
    """
    whitespace_chars = "\t\v\f\r"
    normalized = reduce(
        lambda acc, char: F.replace(acc, F.lit(char), F.lit(" ")),
        whitespace_chars,
        text,
    )
    return F.when(any_of(map(text.contains, whitespace_chars)), normalized).otherwise(
        text
    )


def document_key() -> Column:
    """Return the composite key that identifies and orders documents. It is never null, so it is a safe join key."""
    return F.struct(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct into top-level columns, replacing existing columns with the same names.

    The struct is expanded by a generator, so it is evaluated once per row even if a filter follows.
    """
    fields = F.inline(F.array(struct_col))
    field_names = {name.lower() for name in df.select(fields).columns}
    return df.select(
        *(quoted_col(name) for name in df.columns if name.lower() not in field_names),
        fields,
    )


def join_document_results(
    docs: DataFrame, results: DataFrame, build_fields: Callable[[Column], Column]
) -> DataFrame:
    """Left-join ``results`` to ``docs`` and add the fields of the struct returned by ``build_fields``.

    ``build_fields`` receives each document's result row as a struct, or null if there is no match.
    ``results`` must have at most one row per ``document`` key.
    """
    join_key = make_temp_column_name(docs)
    result_col = f"{join_key}_results"
    # Compute the key once as a column. Joining on the expression would rehash the text on every sort comparison.
    keyed_docs = docs.withColumn(join_key, document_key())
    keyed_results = results.select("document", F.struct("*")).toDF(join_key, result_col)
    return with_struct_fields(
        keyed_docs.join(keyed_results, join_key, "left"),
        build_fields(F.col(result_col)),
    ).drop(join_key, result_col)


def quoted_col(name: str) -> Column:
    """Return a backtick-quoted column reference, so special characters in the name are treated literally."""
    return F.col("`" + name.replace("`", "``") + "`")


def make_temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that is longer than every existing name, to avoid collisions."""
    return "_" * max(map(len, df.columns)) + "work"
