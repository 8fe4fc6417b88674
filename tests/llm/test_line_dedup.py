"""Test line deduplication against a brute-force comparison of each line with all earlier lines."""

import random
import re
from collections import Counter
from fractions import Fraction
from itertools import permutations

import pytest

from chainring.llm import line_dedup
from chainring.llm.line_dedup import dedup_lines, deduplicated_texts
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    collect_dicts,
    read_texts_by_id,
    with_conflicting_columns,
    words,
)


def brute_force_line_dedup(
    texts: list[str | None], threshold: str = "0.8"
) -> list[str | None]:
    num, denom = Fraction(threshold).as_integer_ratio()
    seen: list[set[str]] = []

    def should_keep(line: str) -> bool:
        tokens = set(words(line))
        is_duplicate = tokens and any(
            len(tokens & other) * denom >= len(tokens | other) * num for other in seen
        )
        seen.append(tokens)
        return not is_duplicate

    return [text and "\n".join(filter(should_keep, text.split("\n"))) for text in texts]


def collect_texts(df) -> list[str | None]:
    return [
        row["text"] for row in sorted(collect_dicts(df), key=lambda row: row["doc_id"])
    ]


def generate_near_duplicate_docs(seed: int) -> list[str]:
    """Generate documents by mutating a few base lines. The small vocabulary puts many pairs near any threshold."""
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    base_lines = [
        rng.sample(vocabulary[: 2 * size + 4], size)
        for size in (1, 2, 4, 5, 9, 10, 15, 20, 40, 190)
    ]

    def mutate_line(base: list[str]) -> str:
        drop_rate = rng.choice((0.03, 0.1, 0.2))
        retained = [word for word in base if rng.random() > drop_rate]
        return " ".join(
            retained
            + rng.sample(
                vocabulary[: 2 * len(base) + 4], rng.randint(0, 1 + len(base) // 8)
            )
        )

    return [
        "\n".join(mutate_line(rng.choice(base_lines)) for _ in range(6))
        for _ in range(150)
    ]


def test_removes_and_counts_near_duplicate_lines(spark):
    texts = [
        "a b c d\n\nd\tc  b a a\r",
        "a b c d e\nA B C D",
        "a b c d e f",
        "a b c x",
    ]
    result = sorted(
        collect_dicts(dedup_lines(documents(spark, texts))),
        key=lambda row: row["doc_id"],
    )
    # Jaccard similarity 4/5 just meets the threshold; 3/5 does not. The third document matches only a removed line.
    assert [row["text"] for row in result] == ["a b c d\n", "A B C D", "", "a b c x"]
    assert [(row["n_lines"], row["n_removed_lines"]) for row in result] == [
        (2, 1),
        (2, 1),
        (1, 1),
        (1, 0),
    ]


def test_splits_words_on_each_ascii_whitespace_character(spark):
    texts = ["a b c", *(f"a{space}b c" for space in "\t\v\f\r"), "a\xa0b c"]
    assert collect_texts(dedup_lines(documents(spark, texts))) == [
        "a b c",
        "",
        "",
        "",
        "",
        "a\xa0b c",
    ]


def test_matches_brute_force_on_realistic_data(spark, tiny_dir):
    texts = [text for _, text in sorted(read_texts_by_id(tiny_dir).items())]
    assert (
        collect_texts(deduplicated_texts(spark, tiny_dir))
        == brute_force_line_dedup(texts)
        != texts
    )


@pytest.mark.parametrize("threshold, crowded", [("0.8", 64), ("0.65", 1)])
def test_matches_brute_force_with_frequent_tokens_and_small_blocks(
    spark, monkeypatch, threshold, crowded
):
    for name, value in {
        "CROWDED_COUNT": crowded,
        "BLOCK_LINES": 4,
        "REACH_GROWTH": 5,
        "RARITY_BITS": 8,
    }.items():
        monkeypatch.setattr(line_dedup, name, value)
    texts = generate_near_duplicate_docs(crowded)
    assert collect_texts(
        dedup_lines(documents(spark, texts), float(threshold))
    ) == brute_force_line_dedup(texts, threshold)


def test_rarity_levels_are_not_projected_and_self_join_reuses_shuffle(
    spark, configure, monkeypatch, capsys
):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": -1,
        }
    )
    original_stored = line_dedup.stored

    def explain_until_postings(df, purpose):
        df.explain()
        if purpose == "postings":
            raise InterruptedError
        return original_stored(df, purpose)

    monkeypatch.setattr(line_dedup, "stored", explain_until_postings)
    with pytest.raises(InterruptedError):
        dedup_lines(documents(spark, ["a b"]))
    plans = capsys.readouterr().out
    assert not re.search(r"Project .*levels#|Python", plans)
    assert re.search(r"ReusedExchange .* hashpartitioning\(token#", plans)


def test_splits_corpus_into_words_once(spark, configure, monkeypatch, capsys):
    configure({"spark.sql.adaptive.enabled": "false"})

    def explain_sketches(df, purpose):
        df.explain("formatted")
        raise InterruptedError

    monkeypatch.setattr(line_dedup, "stored", explain_sketches)
    with pytest.raises(InterruptedError):
        dedup_lines(documents(spark, ["a b"]))
    assert len(re.findall(r"split\(\w+#\d+,  , -1\)", capsys.readouterr().out)) == 1


def test_dedup_ignores_word_order(spark):
    texts = [*map(" ".join, permutations("abcd")), "a b c d e"]
    assert collect_texts(dedup_lines(documents(spark, texts), 1)) == [
        "a b c d",
        *[""] * 23,
        "a b c d e",
    ]


def test_handles_edge_case_rows(spark):
    rows = make_edge_case_rows()
    result = collect_dicts(
        dedup_lines(
            with_conflicting_columns(documents(spark, [*rows, (0, dict(rows)[None])]))
        )
    )
    assert Counter((row["doc_id"], row["text"]) for row in result) == Counter(
        [*rows, (0, "")]
    )
    assert_columns_preserved(result, "n_lines")


def test_handles_empty_input(spark):
    result = dedup_lines(documents(spark, []))
    assert (
        result.columns[-3:] == ["text", "n_lines", "n_removed_lines"]
        and result.isEmpty()
    )


def test_rejects_zero_threshold(spark):
    with pytest.raises(ValueError, match="threshold"):
        dedup_lines(documents(spark, []), 0)
