"""Test SimHash near-duplicate groups against a brute-force comparison of all pairs."""

import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest
import xxhash

from chainring.llm.components import find_connected_components
from chainring.llm.hamming_trie import find_close_pairs, traverse_trie
from chainring.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicate_groups,
    simhash,
    simhash_groups,
)
from chainring.operators.frames import create_small_df
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    generate_prose,
    collect_dicts,
    read_texts_by_id,
    with_conflicting_columns,
    words,
)


def reference_simhash(text: str | None) -> int:
    lowered = [
        "".join(c.lower() if "A" <= c <= "Z" else c for c in word)
        for word in words(text)
    ]
    shingles = [
        " ".join(lowered[start : start + 3])
        for start in range(max(len(lowered) - 2, bool(lowered)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def brute_force_components(rows: list[tuple]) -> Counter:
    """Compute each row's ``(doc_id, fingerprint, component_id)`` by comparing all pairs."""
    fingerprints = [reference_simhash(text) for _, text in rows]
    groups = [{i} for i in range(len(rows))]
    for left, right in combinations(range(len(rows)), 2):
        if (fingerprints[left] ^ fingerprints[right]).bit_count() <= 2:
            for member in (merged := groups[left] | groups[right]):
                groups[member] = merged
    min_ids = [
        min(
            (rows[m][0] for m in group), key=lambda doc_id: (doc_id is not None, doc_id)
        )
        for group in groups
    ]
    return Counter(
        (row[0], f"{value:016x}", min_id)
        for row, value, min_id in zip(rows, fingerprints, min_ids, strict=True)
    )


def collect_components(df) -> Counter:
    return Counter(
        (row["doc_id"], row["fingerprint"], row["component_id"])
        for row in collect_dicts(df)
    )


def generate_clustered_keys(seed: int, bits: int = 64) -> list[int]:
    rng = random.Random(seed)
    keys = [
        0,
        2**bits - 1,
        2 ** (bits - 1),
        *(rng.getrandbits(bits) for _ in range(20)),
    ]
    while len(keys) < 400:
        keys.append(
            rng.choice(keys)
            ^ sum(1 << bit for bit in rng.sample(range(bits), rng.randint(1, 3)))
        )
    return sorted(set(keys))


def test_fingerprints_match_reference():
    for text in [
        *(text for _, text in make_edge_case_rows()),
        "A b",
        "a b c d",
        "É é A a " * 9,
    ]:
        assert simhash((text or "").encode()) % 2**64 == reference_simhash(text)


@pytest.mark.parametrize("budget", range(5))
def test_trie_traversal_matches_brute_force(budget):
    keys = generate_clustered_keys(budget, bits=60)
    actual = sorted(
        zip(*traverse_trie(np.array(keys, np.uint64), 4, [budget] * 65), strict=True)
    )
    assert actual == [
        (a, b)
        for a, b in combinations(range(len(keys)), 2)
        if (keys[a] ^ keys[b]).bit_count() <= budget
    ]


@pytest.mark.parametrize("max_distance, task_keys", [(2, 70), (3, 1000)])
def test_distributed_join_matches_brute_force(spark, max_distance, task_keys):
    keys = generate_clustered_keys(7)
    keys_df = create_small_df(
        spark, [{"key": key - (key >> 63 << 64)} for key in keys], "key BIGINT"
    )
    pairs = collect_dicts(find_close_pairs(keys_df, max_distance, task_keys))
    actual = {tuple(sorted(key % 2**64 for key in row.values())) for row in pairs}
    assert actual == {
        (a, b) for a, b in combinations(keys, 2) if (a ^ b).bit_count() <= max_distance
    }


def test_connected_components_of_shuffled_chain_and_star_graph(spark):
    chain = random.Random(1).sample(range(-20, 20), 40)
    edges = [*pairwise(chain), *((500, leaf) for leaf in range(100, 400)), (7000, 7000)]
    edges_df = create_small_df(
        spark,
        [{"first": a, "second": b} for a, b in edges],
        "first BIGINT, second BIGINT",
    )
    expected = dict.fromkeys(range(-19, 20), -20) | dict.fromkeys(
        [*range(101, 400), 500], 100
    )
    assert sorted(map(tuple, find_connected_components(edges_df).collect())) == sorted(
        expected.items()
    )


def test_matches_brute_force_on_realistic_data(spark, data_dir):
    assert collect_components(
        simhash_groups(spark, data_dir)
    ) == brute_force_components(list(read_texts_by_id(data_dir).items()))


def test_groups_edge_case_rows_and_chained_near_duplicates(spark):
    revisions = [
        (100 - step, generate_prose(1, 1500) + " " + generate_prose(2, 4 * step))
        for step in range(12)
    ]
    rows = [*make_edge_case_rows(), *revisions, (50, dict(make_edge_case_rows())[None])]
    expected = brute_force_components(rows)
    assert (
        len({group for *_, group in expected})
        < len({fingerprint for _, fingerprint, _ in expected}) - 1
    )
    assert (
        collect_components(
            find_near_duplicate_groups(with_conflicting_columns(documents(spark, rows)))
        )
        == expected
    )


def test_dedup_keeps_one_row_per_group(spark):
    docs = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(), (0, "ONE")])
    )
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns
    assert Counter(row["doc_id"] for row in collect_dicts(deduped_df)) == Counter(
        [0, 1, 5, 6, 6, None, -(2**63), 2**63 - 1]
    )


def test_handles_empty_input(spark):
    assert (
        find_near_duplicate_groups(documents(spark, []))
        .select("component_id")
        .isEmpty()
    )
