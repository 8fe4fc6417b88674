"""Test quality signals against reference counts, and policies and ablations against the failed-rule bitmask."""

import random
from collections import Counter

import pyarrow.parquet as pq

from chainring.llm import quality
from chainring.llm.corpus import read_documents
from chainring.llm.quality import (
    RULE_BITS,
    STANDARD_POLICY,
    STRICT_POLICY,
    compute_ablations,
    apply_policy,
    keep_passing,
    with_quality_signals,
)
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_prose,
    collect_dicts,
    read_texts_by_id,
    with_conflicting_columns,
    words,
)

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
CLEAN_TEXT = generate_prose(0, 100)
# Each text is deliberately constructed to fail the rule named by its key.
FAILING_TEXTS_BY_RULE = {
    "too_few_words": generate_prose(0, 49),
    "repeated_words": CLEAN_TEXT + " buy it now" * 40,
    "short_words": " ".join(word[:2] for word in words(CLEAN_TEXT)),
    "long_words": " ".join(word * 4 for word in words(CLEAN_TEXT)),
    "many_symbols": CLEAN_TEXT.replace(" ", "# ", 11),
    "few_letters": CLEAN_TEXT.replace(" ", "12345 "),
    "shouting": CLEAN_TEXT.upper(),
    "mostly_duplicate_lines": CLEAN_TEXT + "\nmenu" * 20,
    "bullet_list": "- " + CLEAN_TEXT.replace("\n", "\n• "),
    "trailing_off": CLEAN_TEXT.replace(".", "… "),
    "broken_encoding": CLEAN_TEXT.replace("e", "\ufffd"),
    "filler_text": CLEAN_TEXT + " Lorem ipsum dolor.",
    "many_duplicate_lines": CLEAN_TEXT + "\nmenu" * 5,
    "some_repeated_words": CLEAN_TEXT + "\n" + generate_prose(0, 20).replace(".", "!"),
    "unfinished_lines": CLEAN_TEXT.replace(".", ""),
    "too_many_words": generate_prose(0, 100_001),
    "insults": CLEAN_TEXT + " Idiot!",
}


def reference_counts(text: str | None) -> tuple[int, ...]:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:], strict=False))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_signals_verdicts_and_ablations_on_realistic_data(spark, data_dir, out):
    texts = read_texts_by_id(data_dir)
    result = collect_dicts(quality.quality_verdicts(spark, data_dir, out=out))
    assert sorted(row["doc_id"] for row in result) == sorted(texts)
    for row in result:
        n_words, *_, n_repeat_words = counts = reference_counts(texts[row["doc_id"]])
        assert tuple(row[name] for name in COUNT_COLUMNS) == counts
        assert row["base_failed"] == (n_words < 50 or 2 * n_repeat_words > n_words)
        assert not (row["base_failed"] and row["kept"])

    labels = {
        row["doc_id"]: row
        for row in pq.read_table(f"{data_dir}/labels.parquet").to_pylist()
    }
    labelled = [
        row | labels[row["doc_id"]]
        for row in result
        if row["doc_id"] in labels and not row["base_failed"]
    ]
    # Some documents labelled toxic contain no insults, so a word list cannot detect them all.
    toxicity_counts = Counter(
        (row["toxic"], bool(row["failed_bits"] & RULE_BITS["insults"]))
        for row in labelled
        if row["kept"]
    )
    assert (
        toxicity_counts[0, True] == 0
        and toxicity_counts[1, True] > toxicity_counts[1, False]
    )
    quality_counts = Counter((row["quality"], row["kept"]) for row in labelled)
    assert (
        quality_counts[1, False] <= 0.02 * quality_counts[1, True]
        and quality_counts[0, False] > quality_counts[0, True]
    )

    for ablation in collect_dicts(quality.quality_ablations(spark, out)):
        bit = RULE_BITS[ablation["rule"]]
        assert ablation["in_policy"] == (ablation["rule"] in STANDARD_POLICY.rules)
        assert ablation["docs_failing"] == sum(
            bool(row["failed_bits"] & bit) for row in result
        )
        assert ablation["docs_kept_with"] == sum(
            not row["failed_bits"] & (STANDARD_POLICY.mask | bit) for row in result
        )
        word_counts = [
            row["n_words"]
            for row in result
            if not row["failed_bits"] & STANDARD_POLICY.mask & ~bit
        ]
        assert (ablation["docs_kept_without"], ablation["words_kept_without"]) == (
            len(word_counts),
            sum(word_counts),
        )


def test_each_rule_sets_its_bit_and_policies_differ(spark):
    boundary_texts = [generate_prose(0, 50), CLEAN_TEXT.replace(" ", "# ", 10)]
    signals_df = (
        with_quality_signals(
            documents(spark, [*FAILING_TEXTS_BY_RULE.values(), *boundary_texts])
        )
        .drop("text")
        .cache()
    )
    standard, strict = (
        collect_dicts(apply_policy(signals_df, policy).orderBy("doc_id"))
        for policy in (STANDARD_POLICY, STRICT_POLICY)
    )
    assert list(FAILING_TEXTS_BY_RULE) == list(RULE_BITS)
    for rule, standard_row, strict_row in zip(
        FAILING_TEXTS_BY_RULE, standard, strict, strict=False
    ):
        assert rule in strict_row["failed_rules"].split(",") and not strict_row["kept"]
        assert standard_row["kept"] == (rule not in STANDARD_POLICY.rules), rule
    assert [row["failed_bits"] for row in strict[len(FAILING_TEXTS_BY_RULE) :]] == [
        0,
        0,
    ]


def test_resolves_trigram_hash_collisions_by_comparing_words(spark, monkeypatch):
    monkeypatch.setattr(quality, "_START_BITS", 60)
    rng = random.Random(0)
    texts = [" ".join(rng.choices("abcd", k=n_words)) for n_words in range(60)] + [
        "a b " * 50_000
    ]
    result = collect_dicts(with_quality_signals(documents(spark, texts)))
    assert [row["n_repeat_words"] for row in result] == [
        reference_counts(row["text"])[-1] for row in result
    ]


def test_counts_characters_line_endings_and_insults(spark):
    # Synthetic text with several scripts, a combining accent, a replacement character, padded lines and insults.
    text = "Ab ЖЯ 文字 e\u0301 7\ufffd#. \t\r\nso…\nwait... \n Idiot!, idiotic dumb"
    (row,) = collect_dicts(with_quality_signals(documents(spark, [text])))
    assert (
        row["n_letters"],
        row["n_capitals"],
        row["n_symbols"],
        row["n_broken_chars"],
    ) == (30, 4, 1, 1)
    assert (
        row["n_lines"],
        row["n_ellipsis_lines"],
        row["n_finished_lines"],
        row["n_insults"],
    ) == (4, 2, 2, 2)


def test_quality_filter_splits_each_text_once(spark, tiny_dir, capsys):
    keep_passing(read_documents(spark, tiny_dir)).explain()
    plan = capsys.readouterr().out
    assert plan.count("array_remove(") == plan.count("xxhash64(") == 1
    assert "Exchange" not in plan and "Python" not in plan


def test_handles_edge_case_rows(spark):
    docs = with_conflicting_columns(
        documents(
            spark,
            [
                *make_edge_case_rows(),
                (20, "a a a a"),
                (21, "a b c\n \n \na b c\nx a b"),
            ],
        )
    )
    result = collect_dicts(with_quality_signals(docs))
    assert [tuple(row[name] for name in COUNT_COLUMNS) for row in result] == [
        reference_counts(row["text"]) for row in result
    ]
    assert {row["failed_bits"] for row in result if not row["text"]} == {
        RULE_BITS["too_few_words"]
    }
    assert_columns_preserved(result, "n_words", "n_lines", "failed_bits")
    passing_rows = collect_dicts(keep_passing(docs))
    assert Counter(row["doc_id"] for row in passing_rows) == Counter(
        [5, 5, 6, 6, None, 2**63 - 1]
    )
    assert_columns_preserved(passing_rows)


def test_handles_empty_input(spark):
    assert compute_ablations(with_quality_signals(documents(spark, []))).isEmpty()
