"""Small synthetic corpora for tests."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.operators.frames import create_small_df

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"

# Names the operators use for output or intermediate columns, plus some that need quoting.
CONFLICTING_COLUMNS = """document key row others place line tokens prefix numbers kind start words n_words n_lines kept failed_bits
    Fingerprint fingerprints token_ids length offset rank secrets edits labels score turns a.b c`d _salt""".split()


def words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def generate_prose(seed: int, n_words: int, words_per_line: int = 20) -> str:
    """Generate sentences of random words, with different sentences for each seed."""
    rng = random.Random(seed)
    tokens = [
        "".join(rng.choices("abdegilmnorstu", k=rng.randint(3, 8)))
        for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(tokens[i : i + words_per_line]) + "."
        for i in range(0, n_words, words_per_line)
    )


def documents(spark: SparkSession, rows: Iterable[str | None | Sequence]) -> DataFrame:
    """Create a documents DataFrame from texts (numbered from 0), ``(doc_id, text)`` or ``(doc_id, text, source)``."""
    records = []
    for index, row in enumerate(rows):
        doc_id, text, source = (
            *(row if isinstance(row, tuple) else (index, row)),
            None,
        )[:3]
        n_chars = None if text is None else len(text)
        records.append(
            {"doc_id": doc_id, "text": text, "source": source, "n_chars": n_chars}
        )
    return create_small_df(spark, records, SCHEMA).coalesce(2)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank and very long texts, a duplicate row, and duplicate, null and extreme ids."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c\n"),
        (4, "one"),
        (5, generate_prose(5, 80)),
        (5, generate_prose(5, 80)),
        (6, generate_prose(6, 70)),
        (6, generate_prose(7, 60)),
        (None, generate_prose(8, 90)),
        (-(2**63), "İK ΣΑΣ 😀 é a b c \x00\x1f\x85 <|endoftext|>"),
        (2**63 - 1, generate_prose(9, 40_000, 20_000)),
    ]


def with_conflicting_columns(docs: DataFrame) -> DataFrame:
    """Add a column with the literal value ``mine`` for each name in ``CONFLICTING_COLUMNS``."""
    return docs.select(
        "*", *(F.lit("mine").alias(name) for name in CONFLICTING_COLUMNS)
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect the rows as dictionaries."""
    return df.toArrow().to_pylist()


def assert_columns_preserved(rows: list[dict], *overwritten: str) -> None:
    """Assert that all ``CONFLICTING_COLUMNS`` are unchanged, except those overwritten by output columns."""
    assert all(
        row[name] == "mine"
        for row in rows
        for name in CONFLICTING_COLUMNS
        if name not in overwritten
    )


def read_texts_by_id(data_dir: str) -> dict[int, str | None]:
    """Read the document texts from a data directory, keyed by ``doc_id``."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )
