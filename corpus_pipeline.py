"""Five-stage ``chainring.llm`` pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's full output. Results are written to Parquet and read back, so losing
an executor reruns only tasks of the current stage. Every stage except the last preserves the document schema.
See the operators' docstrings for how nulls, duplicate rows and empty tables are handled.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.llm.corpus import read_documents, sanitize_text
from chainring.llm.line_dedup import dedup_lines
from chainring.llm.packing import pack_documents
from chainring.llm.quality import keep_passing
from chainring.llm.scratch import stored
from chainring.llm.secret_scan import redact_secrets
from chainring.llm.simhash import drop_near_duplicates


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the documents that pass the standard quality policy. Documents with null or empty text are dropped."""
    return keep_passing(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates of earlier lines. Drop a document if it had lines and all of them were removed."""

    def dedup_and_filter(df: DataFrame) -> DataFrame:
        return dedup_lines(df).filter(
            (F.col("n_removed_lines") < F.col("n_lines")) | (F.col("n_lines") == 0)
        )

    return _apply_text_operator(docs, dedup_and_filter)


def simhash_near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row for the first document in each SimHash cluster (3-word shingles, Hamming distance <= 2)."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def secret_scan(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets except widely copied example values. No documents are dropped."""
    return _apply_text_operator(docs, redact_secrets, "source")


def best_fit_packing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token sequences, returning each chunk's token IDs and position."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("simhash_near_dedup", simhash_near_dedup),
    ("secret_scan", secret_scan),
    ("best_fit_packing", best_fit_packing),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def _apply_text_operator(
    docs: DataFrame, operator: Callable[[DataFrame], DataFrame], *required_cols: str
) -> DataFrame:
    """Apply an operator to ``text`` and recompute ``n_chars``, preserving the input schema.

    The other columns are passed through in a struct so the operator's output cannot overwrite them.
    """
    passthrough = F.struct(docs.colRegex("`(?!(?:text|n_chars)$).*`")).alias("others")
    result = operator(docs.select("doc_id", "text", *required_cols, passthrough))
    updated_cols = {
        "text": F.col("text"),
        "n_chars": F.when(F.isnotnull("text"), F.length(sanitize_text())),
    }
    columns = {
        name: updated_cols.get(name, F.col("others")[name]) for name in docs.columns
    }
    return result.select(
        *(
            columns[field.name].cast(field.dataType).alias(field.name)
            for field in docs.schema
        )
    )
