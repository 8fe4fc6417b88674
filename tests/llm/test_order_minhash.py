"""Test that Order MinHash matches its definition and that its similarity tracks edit distance."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from chainring.llm.order_minhash import (
    OrderMinHash,
    fingerprint_documents,
    fingerprint_similarity,
    count_prior_occurrences,
)
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_prose,
    collect_dicts,
    with_conflicting_columns,
)


def signature_match_rate(hasher: OrderMinHash, first: str, second: str) -> float:
    first_sig, second_sig = (
        np.frombuffer(bytes.fromhex(hasher.fingerprint(text)), ">u4")
        for text in (first, second)
    )
    return float(np.mean(first_sig == second_sig))


def exact_collision_probability(first: str, second: str, k: int) -> float:
    """Return the probability that both texts select the same two (k-mer, occurrence) pairs in the same order."""

    def index_kmers(text: str) -> dict[tuple[str, int], int]:
        kmers = [text[start : start + k] for start in range(len(text) - k + 1)]
        return {(kmer, kmers[:pos].count(kmer)): pos for pos, kmer in enumerate(kmers)}

    first_pos = index_kmers(first)
    second_pos = index_kmers(second)
    shared = first_pos.keys() & second_pos.keys()
    n_concordant = sum(
        (first_pos[a] < first_pos[b]) == (second_pos[a] < second_pos[b])
        for a, b in combinations(shared, 2)
    )
    return n_concordant / len(
        list(combinations(first_pos.keys() | second_pos.keys(), 2))
    )


@given(st.lists(st.integers(0, 5), min_size=1))
def test_counts_prior_occurrences(values):
    expected = [values[:pos].count(value) for pos, value in enumerate(values)]
    assert (
        count_prior_occurrences(np.array(values, np.uint64) << 61).tolist() == expected
    )


@pytest.mark.parametrize(
    "first, second",
    [
        ("a" * 10 + "b" * 40, "a" * 40 + "b" * 10),
        (
            generate_prose(1, 15) + generate_prose(2, 15),
            generate_prose(2, 15) + generate_prose(1, 15),
        ),
        (generate_prose(1, 30), generate_prose(1, 20) + generate_prose(3, 10)),
    ],
    ids=["same k-mers in other numbers", "halves swapped", "end replaced"],
)
def test_match_rate_estimates_collision_probability(first, second):
    match_rate = signature_match_rate(OrderMinHash(k=3, n_hashes=20_000), first, second)
    assert match_rate == pytest.approx(
        exact_collision_probability(first, second, 3), abs=0.015
    )


def test_match_rate_decreases_with_each_round_of_edits():
    rng = random.Random(0)
    text = generate_prose(0, 2000)
    edited, match_rates = list(text), []
    for _ in range(4):
        match_rates.append(
            signature_match_rate(OrderMinHash(n_hashes=512), text, "".join(edited))
        )
        for pos in rng.sample(range(len(text)), len(text) // 80):
            edited[pos] = "#"
    assert match_rates[0] == 1 and match_rates == sorted(set(match_rates), reverse=True)
    assert signature_match_rate(OrderMinHash(), text, generate_prose(1, 2000)) == 0


def test_handles_edge_case_rows(spark):
    hasher = OrderMinHash()
    input_rows = make_edge_case_rows()
    docs = fingerprint_documents(with_conflicting_columns(documents(spark, input_rows)))
    result = collect_dicts(
        docs.withColumn(
            "like_empty",
            fingerprint_similarity(F.col("fingerprint"), F.lit(hasher.fingerprint(""))),
        )
    )
    actual = Counter(
        (row["doc_id"], row["fingerprint"], row["like_empty"]) for row in result
    )
    assert actual == Counter(
        (doc_id, hasher.fingerprint(text or ""), float(not text))
        for doc_id, text in input_rows
    )
    assert_columns_preserved(result, "Fingerprint")


def test_handles_empty_input(spark):
    assert fingerprint_documents(documents(spark, [])).select("fingerprint").isEmpty()
