"""Order MinHash: text fingerprints whose similarity decreases as edit distance increases.

Standard MinHash ignores order, so it cannot distinguish a shuffled text from the original. Order MinHash
tags each k-mer with its occurrence number, selects the smallest tagged k-mers under each of several
random permutations, and hashes them in text order (Marçais et al., "Locality-sensitive
hashing for the edit distance", 2019).
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.llm.corpus import read_documents, sanitize_text
from chainring.llm.spans import let
from chainring.llm.tasks import with_computed_columns

_DIGITS_PER_HASH = 8
# Permutations are processed in small batches so that their ranks fit in the CPU cache.
_RANKS_PER_BATCH = 2**17
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class OrderMinHash:
    """Fingerprints a text as ``n_hashes`` tuples of ``tuple_size`` k-mers, each ``k`` code points long."""

    k: int = 8
    tuple_size: int = 2
    n_hashes: int = 128
    seed: int = 42

    def __post_init__(self) -> None:
        if min(self.k, self.tuple_size, self.n_hashes) < 1:
            raise ValueError("k, tuple_size and n_hashes must be at least 1.")

    def fingerprint(self, text: str) -> str:
        """Return eight hex digits per tuple. A text shorter than ``k``, even an empty one, is a single k-mer."""
        kmers = self.numbered_kmers(text)
        signature = np.arange(self.n_hashes, dtype=np.uint64)
        for selected_kmers in kmers[self.selected_places(kmers)].T:
            signature = _splitmix64_finalize(signature * _GOLDEN_GAMMA + selected_kmers)
        return (signature >> 32).astype(">u4").tobytes().hex()

    def numbered_kmers(self, text: str) -> np.ndarray:
        """Hash each k-mer together with its occurrence number, in text order."""
        code_points = (
            np.frombuffer(text.encode("utf-32-le"), "<u4").astype(np.uint64) + 1
        )
        hashes = np.zeros(max(len(code_points) - self.k + 1, 1), np.uint64)
        for offset in range(min(self.k, len(code_points))):
            hashes += code_points[offset : offset + len(hashes)]
            hashes *= _GOLDEN_GAMMA
        hashes = _splitmix64_finalize(hashes)
        return hashes + count_prior_occurrences(hashes) * _GOLDEN_GAMMA

    def selected_places(self, kmers: np.ndarray) -> np.ndarray:
        """Return the sorted positions of the lowest-ranked k-mers under each random permutation."""
        keys = (_splitmix64_finalize(kmers) >> 32).astype(np.uint32) | 1
        positions = np.empty((self.n_hashes, min(self.tuple_size, len(kmers))), np.intp)
        batch_size = max(_RANKS_PER_BATCH // len(kmers), 1)
        for start in range(0, self.n_hashes, batch_size):
            ranks = self._multipliers[start : start + batch_size, None] * keys
            for min_positions in positions[start : start + batch_size].T:
                min_positions[:] = ranks.argmin(axis=1)
                ranks[np.arange(len(ranks)), min_positions] = 2**32 - 1
        return np.sort(positions, axis=1)

    @cached_property
    def _multipliers(self) -> np.ndarray:
        """One random odd multiplier per hash. Multiplying by an odd number permutes the 32-bit integers."""
        random_bits = _splitmix64_finalize(
            np.arange(1, self.n_hashes + 1, dtype=np.uint64) * _GOLDEN_GAMMA
            + np.uint64(self.seed)
        )
        return (random_bits >> 32).astype(np.uint32) | 1


def fingerprint_documents(
    docs: DataFrame,
    column_mapping: Mapping[str, str] | None = None,
    hasher: OrderMinHash = OrderMinHash(),
) -> DataFrame:
    """Add a fingerprint column for each input-to-output entry in ``column_mapping``, without a shuffle.

    By default, ``text`` is mapped to ``fingerprint``. Identical texts get identical fingerprints, and null
    is treated as an empty string. If k-mers tie under a permutation, the first is selected. Task memory
    depends only on the longest text. Null ids, duplicate rows, empty tables and other columns follow the
    package conventions.
    """
    column_mapping = column_mapping or {"text": "fingerprint"}
    previous_row_cache: dict[bytes, str] = {}

    def compute_fingerprints(*texts: bytes) -> tuple[str, ...]:
        # When rows pair a text with its neighbours, it repeats in consecutive rows, so cache it to avoid rehashing.
        fingerprints = tuple(
            previous_row_cache.get(text) or hasher.fingerprint(text.decode())
            for text in texts
        )
        previous_row_cache.clear()
        previous_row_cache.update(zip(texts, fingerprints, strict=True))
        return fingerprints

    schema = ", ".join(f"`{name}` STRING" for name in column_mapping.values())
    return with_computed_columns(
        docs,
        [sanitize_text(column) for column in column_mapping],
        compute_fingerprints,
        schema,
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Return the fraction of matching tuples in two fingerprints: 1 for equal texts, about 0 for unrelated ones."""
    starts = F.sequence(F.lit(1), F.octet_length(left), F.lit(_DIGITS_PER_HASH))

    def count_matches(pair: Column) -> Column:
        def matches_at(start: Column) -> Column:
            return F.substring(pair[0], start, _DIGITS_PER_HASH) == F.substring(
                pair[1], start, _DIGITS_PER_HASH
            )

        return F.size(F.filter(starts, matches_at))

    # Cast to binary for constant-time slicing; a substring of a string requires a scan from the start.
    return let(F.array(left, right).cast("array<binary>"), count_matches) / F.size(
        starts
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Order MinHash fingerprint of each document."""
    return fingerprint_documents(read_documents(spark, data_dir)).select(
        "doc_id", "fingerprint"
    )


def count_prior_occurrences(hashes: np.ndarray) -> np.ndarray:
    """Count the earlier occurrences of each hash.

    Each hash's low bits are replaced by its index, so one unstable sort orders by both, much faster than a stable sort.
    """
    indices = np.arange(len(hashes), dtype=np.uint64)
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    sorted_keys = np.sort(hashes & ~index_mask | indices)
    run_starts = indices.copy()
    run_starts[1:] *= (sorted_keys[1:] ^ sorted_keys[:-1]) > index_mask
    counts = np.empty_like(indices)
    counts[(sorted_keys & index_mask).view(np.int64)] = indices - np.maximum.accumulate(
        run_starts
    )
    return counts


def _splitmix64_finalize(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, so that every input bit affects every output bit."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
