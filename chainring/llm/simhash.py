"""Near-duplicate detection: group documents whose SimHash fingerprints are within a small Hamming distance."""

from __future__ import annotations

from itertools import islice, repeat

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from chainring.llm.components import find_connected_components
from chainring.llm.corpus import (
    quoted_col,
    document_key,
    read_documents,
    make_temp_column_name,
    sanitize_text,
)
from chainring.llm.hamming_trie import KEY_BITS, MAX_KEYS_PER_TASK, find_close_pairs
from chainring.llm.scratch import stored
from chainring.llm.tasks import with_computed_columns
from chainring.operators.joins import compute_salt, salted_join

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
_SEED = 42
_SHINGLES_PER_BATCH = 2**15


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the SimHash as a signed integer: a bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts.
    A text with too few words forms a single shingle, and a text with no words returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, start, None)
                for start in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(KEY_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8), bitorder="little")
            .reshape(-1, KEY_BITS)
            .sum(0, np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little"),
        "little",
        signed=True,
    )


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    max_keys_per_task: int = MAX_KEYS_PER_TASK,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint``, ``component_id`` and whether it ``is_first`` in its group.

    A group is a connected component of fingerprints linked when within ``max_distance`` bits. Its id is
    its smallest ``doc_id``, nulls first. Texts with no words have fingerprint 0 and are matched like any
    other. Fingerprints are deduplicated before the search, so exact duplicates are never paired. Duplicate
    rows are preserved, empty input returns an empty result, and all other columns are dropped except for
    the ``document`` key.
    """
    keyed_df = docs.select(document_key().alias("document"), "text")
    hashed_df = with_computed_columns(
        keyed_df,
        [sanitize_text()],
        lambda text: (simhash(text, shingle_words),),
        "key BIGINT",
    )
    fingerprints_df = stored(hashed_df.drop("text"), "fingerprints")
    keys_df = stored(
        fingerprints_df.groupBy("key").agg(F.min("document").alias("first")),
        "distinct-fingerprints",
    )

    components_df = find_connected_components(
        find_close_pairs(keys_df, max_distance, max_keys_per_task)
    ).withColumnRenamed("node", "key")
    key_roots_df = stored(
        keys_df.join(components_df, "key", "left").withColumn(
            "root", F.coalesce("root", "key")
        ),
        "roots",
    )
    first_docs_df = key_roots_df.groupBy("root").agg(F.min("first").alias("first"))
    groups_df = salted_join(
        key_roots_df.drop("first"), first_docs_df, ["root"], compute_salt("key")
    ).drop("root")
    return salted_join(
        fingerprints_df, groups_df, ["key"], compute_salt("document")
    ).select(
        "document.doc_id",
        F.lpad(F.lower(F.hex("key")), 16, "0").alias("fingerprint"),
        F.col("first.doc_id").alias("component_id"),
        (F.col("document") == F.col("first")).alias("is_first"),
        "document",
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the first document of each group from ``find_near_duplicate_groups``, with all its columns.

    If that document has several rows, one is chosen deterministically.
    """
    key_col = make_temp_column_name(docs)
    rank_col = f"{key_col}_rank"
    first_docs_df = find_near_duplicate_groups(
        docs, shingle_words, max_distance
    ).filter("is_first")
    matched_df = docs.withColumn(key_col, document_key()).join(
        first_docs_df.select(F.col("document").alias(key_col)), key_col, "left_semi"
    )
    tiebreaker = F.struct(
        *(quoted_col(name) for name in docs.columns if name != "text")
    ).cast("string")
    ranked_df = matched_df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(key_col).orderBy(tiebreaker))
    )
    return ranked_df.filter(F.col(rank_col) == 1).drop(key_col, rank_col)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    return find_near_duplicate_groups(read_documents(spark, data_dir)).drop("document")
