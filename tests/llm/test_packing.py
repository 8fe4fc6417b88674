"""Test dominance reduction optimality, best-fit packing, and that sequences contain every token exactly once."""

import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from chainring.llm.bin_patterns import (
    BinPattern,
    best_fit_decreasing,
    reduce_by_dominance,
)
from chainring.llm.packing import assemble_sequences, pack_documents, packing_plan
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    collect_dicts,
    read_texts_by_id,
    with_conflicting_columns,
)

BIN_CAPACITY = 30
SIZES = st.lists(st.integers(1, BIN_CAPACITY) | st.integers(6, 16), max_size=11)


def expand_bin_patterns(patterns: list[BinPattern]) -> list[list[int]]:
    return [
        [size for size, n in pattern.runs for _ in range(n)]
        for pattern in patterns
        for _ in range(pattern.n_bins)
    ]


@cache
def fewest_bins(sizes: tuple[int, ...], rooms: tuple[int, ...] = ()) -> int:
    if not sizes:
        return len(rooms)
    choices = [
        (*rooms[:i], free_space - sizes[-1], *rooms[i + 1 :])
        for i, free_space in enumerate((*rooms, BIN_CAPACITY))
    ]
    return min(
        fewest_bins(sizes[:-1], tuple(sorted(choice)))
        for choice in choices
        if min(choice) >= 0
    )


def reference_best_fit(sizes: list[int], capacity: int) -> list[int]:
    loads: list[int] = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= capacity), default=0)
        if best_load:
            loads.remove(best_load)
        loads.append(best_load + size)
    return sorted(loads)


def assert_packed(
    chunks: list[dict], rows: list[tuple], tokenizer, capacity: int
) -> None:
    expected = []
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk_tokens = ids[start : start + capacity]
            expected.append(
                (
                    doc_id,
                    chunk_index,
                    start,
                    len(chunk_tokens),
                    zlib.crc32(chunk_tokens.tobytes()),
                )
            )
    assert Counter(tuple(chunk.values())[:5] for chunk in chunks) == Counter(expected)
    sequence_lengths = defaultdict(int)
    for chunk_index in sorted(chunks, key=lambda chunk: chunk["offset"]):
        assert chunk_index["offset"] == sequence_lengths[chunk_index["sequence_id"]]
        sequence_lengths[chunk_index["sequence_id"]] += chunk_index["length"]
    assert max(sequence_lengths.values()) <= capacity and sorted(
        sequence_lengths
    ) == list(range(len(sequence_lengths)))
    assert len(sequence_lengths) <= len(
        reference_best_fit([chunk["length"] for chunk in chunks], capacity)
    )


@settings(deadline=None, max_examples=400)
@given(SIZES)
def test_reduction_preserves_optimal_bin_count(sizes):
    fixed_patterns, remaining = reduce_by_dominance(Counter(sizes), BIN_CAPACITY)
    bins = expand_bin_patterns(fixed_patterns)
    remaining_sizes = sorted(Counter(remaining).elements())
    assert sorted(sum(bins, remaining_sizes)) == sorted(sizes) and all(
        sum(items) <= BIN_CAPACITY for items in bins
    )
    assert len(bins) + fewest_bins(tuple(remaining_sizes)) == fewest_bins(
        tuple(sorted(sizes))
    )


def test_reduction_fixes_bins_of_up_to_three_items():
    fixed_patterns, remaining = reduce_by_dominance(
        Counter([99, 94, 79, 64, 50, 46, 43, 37, 32, 19, 18, 7, 6, 3]), 100
    )
    assert (
        expand_bin_patterns(fixed_patterns) == [[99], [94, 6]]
        and sum(remaining.values()) == 14 - 3
    )
    assert expand_bin_patterns(reduce_by_dominance({50: 1, 30: 1, 20: 1}, 100)[0]) == [
        [50, 30, 20]
    ]


@given(st.lists(st.integers(1, BIN_CAPACITY), max_size=80))
def test_pattern_best_fit_matches_per_item_reference(sizes):
    bins = expand_bin_patterns(best_fit_decreasing(Counter(sizes), BIN_CAPACITY))
    assert sorted(sum(bins, [])) == sorted(sizes)
    assert sorted(map(sum, bins)) == reference_best_fit(sizes, BIN_CAPACITY)


def test_plan_stays_small_for_large_corpus():
    histogram = {size: 10**12 // (size + 100) for size in range(1, 2049)}
    fixed_patterns, remaining = reduce_by_dominance(histogram, 2048)
    patterns = fixed_patterns + best_fit_decreasing(remaining, 2048)
    assert len(patterns) < 4 * 2048
    assert sum(pattern.n_bins for pattern in patterns) * 2048 < 1.0001 * sum(
        size * n for size, n in histogram.items()
    )


def test_packs_realistic_data(spark, tiny_dir, library_tokenizer):
    assert_packed(
        collect_dicts(packing_plan(spark, tiny_dir)),
        list(read_texts_by_id(tiny_dir).items()),
        library_tokenizer,
        2048,
    )


def test_packs_and_assembles_edge_case_rows(spark, library_tokenizer):
    rows = [*make_edge_case_rows(), *((100 + n, "a " * n) for n in (62, 63, 64, 127))]
    rows += [(200 + n, "same text") for n in range(90)]
    packed_df = pack_documents(
        with_conflicting_columns(documents(spark, rows)), capacity=64
    )
    chunks = collect_dicts(packed_df)
    assert_packed(chunks, rows, library_tokenizer, 64)
    sequences = {
        row["sequence_id"]: row for row in collect_dicts(assemble_sequences(packed_df))
    }
    for chunk in chunks:
        sequence = sequences[chunk["sequence_id"]]
        assert sequence["token_ids"].startswith(chunk["token_ids"], 4 * chunk["offset"])
        assert (
            sequence["doc_ids"][sequence["offsets"].index(chunk["offset"])]
            == chunk["doc_id"]
        )


def test_handles_empty_input(spark):
    assert pack_documents(documents(spark, [])).select("sequence_id").isEmpty()
