"""Rule-based quality filtering: metrics are computed once per text, and policies are bitmasks over the failed rules.

Evaluating another policy or ablating a rule reads only the small metrics table (the ledger), not the corpus.
The rules follow those published for the Gopher and C4 corpora. No Python UDFs are used.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.functions.columns import any_of, sum_of
from chainring.llm.corpus import (
    normalize_whitespace,
    read_documents,
    make_temp_column_name,
    sanitize_text,
    with_struct_fields,
)
from chainring.llm.scratch import stored
from chainring.llm.spans import let, record
from chainring.sources.commits import publish, read_published

# Each rule's failure condition, as SQL over the metrics. A rule's position determines its bit, so only ever append.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_words": "100 * n_repeat_words > 50 * n_words",
    "short_words": "word_chars < 2.5 * n_words",
    "long_words": "word_chars > 12 * n_words",
    "many_symbols": "10 * n_symbols > n_words",
    "few_letters": "100 * n_letters < 60 * word_chars",
    "shouting": "2 * n_capitals > n_letters",
    "mostly_duplicate_lines": "100 * n_dup_lines > 70 * n_lines",
    "bullet_list": "100 * n_bullet_lines > 90 * n_lines",
    "trailing_off": "100 * n_ellipsis_lines > 30 * n_lines",
    "broken_encoding": "100 * n_broken_chars > word_chars",
    "filler_text": "has_filler",
    "many_duplicate_lines": "100 * n_dup_lines > 30 * n_lines",
    "some_repeated_words": "100 * n_repeat_words > 25 * n_words",
    "unfinished_lines": "100 * n_finished_lines < 12 * n_lines",
    "too_many_words": "n_words > 100000",
    "insults": "200 * n_insults > n_words",
}
RULE_BITS = {rule: 1 << position for position, rule in enumerate(RULES)}

_WINDOW_WORDS = 3
# A window key packs the start index into this many low bits and a hash of the window's words into the high bits.
_START_BITS = 32
# Common insults in English, German, French and Spanish.
_INSULTS = """bastard disgusting dumb idiot idiots imbecile jerk loser moron morons pathetic scum stupid worthless
    abschaum arschloch blöd depp dumm dummkopf erbärmlich trottel versager wertlos widerlich
    abruti connard crétin débile dégoûtant imbécile minable ordure salaud stupide
    asqueroso basura escoria estúpido gilipollas idiota imbécil inútil patético tonto""".split()


@dataclass(frozen=True)
class Policy:
    """A named set of rules. A document is kept if it fails none of them."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        """The bitmask of this policy's rules."""
        return sum(RULE_BITS[rule] for rule in set(self.rules))

    def failures(self, failed_bits: Column) -> Column:
        """Mask a document's failure bits to the rules in this policy."""
        return failed_bits.bitwiseAND(self.mask)

    def extended(self, version: str, *rules: str) -> Policy:
        """Return a new version of this policy with additional rules."""
        return Policy(version, (*self.rules, *rules))


BASE_POLICY = Policy("v1", ("too_few_words", "repeated_words"))
STANDARD_POLICY = BASE_POLICY.extended(
    "v2",
    "short_words",
    "long_words",
    "many_symbols",
    "few_letters",
    "shouting",
    "mostly_duplicate_lines",
    "bullet_list",
    "trailing_off",
    "broken_encoding",
    "filler_text",
)
STRICT_POLICY = STANDARD_POLICY.extended(
    "v3",
    "many_duplicate_lines",
    "some_repeated_words",
    "unfinished_lines",
    "too_many_words",
    "insults",
)
POLICIES = {
    policy.version: policy for policy in (BASE_POLICY, STANDARD_POLICY, STRICT_POLICY)
}


def with_quality_signals(docs: DataFrame) -> DataFrame:
    """Add all quality metrics and ``failed_bits``, a bitmask of the rules that the text fails.

    Words are split on ASCII whitespace, and blank lines are ignored. A null or empty text scores 0 on
    every metric and fails only ``too_few_words``. A value exactly at a rule's threshold passes. Null ids,
    duplicate rows, empty tables and extra columns follow the package's conventions.
    """
    metrics_df = _with_metrics(docs)
    failed_bits = sum_of(
        F.when(F.expr(RULES[rule]), bit).otherwise(0).cast("long")
        for rule, bit in RULE_BITS.items()
    )
    return with_struct_fields(metrics_df, record(failed_bits=failed_bits))


def apply_policy(metrics_df: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Add each document's ``kept`` flag, the ``failed_rules`` that reject it, and the ``policy`` version."""
    failures = policy.failures(F.col("failed_bits"))
    names = F.concat_ws(
        ",",
        *(
            F.when(failures.bitwiseAND(bit) != 0, rule)
            for rule, bit in RULE_BITS.items()
        ),
    )
    return with_struct_fields(
        metrics_df,
        record(kept=failures == 0, failed_rules=names, policy=F.lit(policy.version)),
    )


def keep_passing(docs: DataFrame, policy: Policy = STANDARD_POLICY) -> DataFrame:
    """Filter to the rows that pass the policy, returning only the input columns. Requires no shuffle."""
    nested_df = docs.select(F.struct("*").alias("row"), "text")
    return (
        apply_policy(with_quality_signals(nested_df), policy)
        .filter("kept")
        .select("row.*")
    )


def compute_ablations(
    metrics_df: DataFrame, policy: Policy = STANDARD_POLICY
) -> DataFrame:
    """For each rule, count the documents that fail it and those the policy keeps with and without it.

    The metrics are pre-aggregated by failure bitmask, so all rules are evaluated on a few thousand rows at
    most. Empty input returns no rows.
    """
    counts_df = metrics_df.groupBy("failed_bits").agg(
        F.count("*").alias("docs"), F.sum("n_words").alias("words")
    )
    rules = F.array(
        *(
            record(rule=F.lit(rule), bit=F.lit(bit).cast("long"))
            for rule, bit in RULE_BITS.items()
        )
    )
    bit = F.col("bit")
    failures = policy.failures(F.col("failed_bits"))
    fails_rule = F.col("failed_bits").bitwiseAND(bit) != 0
    passes_others = failures.bitwiseAND(F.bitwise_not(bit)) == 0
    cases = {
        "failing": fails_rule,
        "kept_with": passes_others & ~fails_rule,
        "kept_without": passes_others,
    }
    agg_exprs = (
        F.sum(F.when(condition, F.col(unit)).otherwise(0)).alias(f"{unit}_{case}")
        for unit in ("docs", "words")
        for case, condition in cases.items()
    )
    in_policy = (policy.failures(bit) != 0).alias("in_policy")
    return (
        counts_df.select("*", F.inline(rules))
        .groupBy("rule", in_policy)
        .agg(*agg_exprs)
    )


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    policy: str = STANDARD_POLICY.version,
    out: str | None = None,
) -> DataFrame:
    """Compute quality metrics for every document, write them (to ``out``, if given), and apply a policy."""
    metrics_df = with_quality_signals(
        read_documents(spark, data_dir).select("doc_id", "text")
    ).drop("text")
    metrics_df = publish(metrics_df, out) if out else stored(metrics_df, "ledger")
    result_df = apply_policy(metrics_df, POLICIES[policy]).withColumn(
        "base_failed", BASE_POLICY.failures(F.col("failed_bits")) != 0
    )
    leading_cols = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return result_df.select(
        *leading_cols, *(name for name in result_df.columns if name not in leading_cols)
    )


def quality_ablations(
    spark: SparkSession, ledger_dir: str, policy: str = STANDARD_POLICY.version
) -> DataFrame:
    """Compute a policy's per-rule ablations from a published metrics table, without reading the corpus."""
    return compute_ablations(read_published(spark, ledger_dir), POLICIES[policy])


def _with_metrics(docs: DataFrame) -> DataFrame:
    """Add the metric columns. Their inputs are temporary columns, which codegen evaluates once per text."""
    temp_cols = [
        f"{make_temp_column_name(docs)}_{suffix}"
        for suffix in ("text", "words", "lines", "marks", "hashes", "keys", "pairs")
    ]
    text, words, lines, residual_chars, hashes, keys, pairs = temp_cols
    single_line = F.replace(normalize_whitespace(F.col(text)), F.lit("\n"), F.lit(" "))
    tokenized_df = (
        docs.withColumn(text, sanitize_text())
        .withColumn(words, F.array_remove(F.split(single_line, " "), ""))
        .withColumn(
            lines, F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S"))
        )
        .withColumn(residual_chars, F.regexp_replace(text, r"[a-z\s\p{Ll}\p{Lo}]+", ""))
        .withColumn(hashes, F.transform(words, lambda word: F.xxhash64(word)))
        .withColumn(keys, _sorted_window_keys(F.col(hashes)))
        .withColumn(
            pairs,
            F.arrays_zip(
                F.col(keys).alias("key"),
                F.slice(keys, 2, F.size(keys)).alias("next_key"),
            ),
        )
    )
    return with_struct_fields(
        tokenized_df,
        _compute_metrics(*map(F.col, (text, words, lines, residual_chars, pairs))),
    ).drop(*temp_cols)


def _compute_metrics(
    text: Column,
    words: Column,
    lines: Column,
    residual_chars: Column,
    key_pairs: Column,
) -> Column:
    """Build the metrics struct. ``residual_chars`` is the text minus whitespace and lowercase or caseless letters."""

    def build_metrics(word_chars: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": word_chars,
            "n_symbols": F.regexp_count(residual_chars, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words, key_pairs),
            "n_lines": F.size(lines),
            "n_letters": word_chars
            - F.regexp_count(residual_chars, F.lit(r"[^\p{L}\p{M}]")),
            "n_capitals": F.regexp_count(residual_chars, F.lit(r"\p{Lu}")),
            "n_broken_chars": F.regexp_count(residual_chars, F.lit("\ufffd")),
            "n_bullet_lines": F.size(
                F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•‣◦▪]\s"))
            ),
            "n_ellipsis_lines": _count_lines_ending_with(lines, ("...", "…")),
            "n_finished_lines": _count_lines_ending_with(lines, ".!?\"'”»。！？"),
            "n_insults": _count_insults(words),
        }
        has_filler = text.contains("orem ipsum") | text.contains("orem Ipsum")
        return record(
            **{name: count.cast("long") for name, count in counts.items()},
            has_filler=has_filler,
        )

    return let(F.length(F.concat_ws("", words)), build_metrics)


def _count_lines_ending_with(lines: Column, suffixes: Iterable[str]) -> Column:
    """Count lines ending in any suffix, ignoring padding. Trimming scans the whole line, so it runs only if needed."""
    padding = " \t\r"

    def trim_if_padded(line: Column) -> Column:
        return F.when(
            any_of(map(line.endswith, padding)), F.rtrim(line, F.lit(padding))
        ).otherwise(line)

    return F.size(
        F.filter(
            F.transform(lines, trim_if_padded),
            lambda line: any_of(map(line.endswith, suffixes)),
        )
    )


def _count_insults(words: Column) -> Column:
    """Count insults, ignoring trailing punctuation. Only words with a matching prefix are trimmed."""
    variants = [
        variant for word in _INSULTS for variant in (word, word.title(), word.upper())
    ]
    prefix_length = min(map(len, variants))
    prefixes = sorted({variant[:prefix_length] for variant in variants})

    def is_insult(word: Column) -> Column:
        return word.substr(1, prefix_length).isin(prefixes) & F.rtrim(
            word, F.lit(".,;:!?")
        ).isin(variants)

    return F.size(F.filter(words, is_insult))


def _sorted_window_keys(word_hashes: Column) -> Column:
    """Return one key per sliding window of words, sorted so that windows with equal hashes are adjacent."""

    def build_key(first_hash: Column, start: Column) -> Column:
        shifted_hashes = (
            F.shiftright(word_hashes[start + n], n) for n in range(1, _WINDOW_WORDS)
        )
        window_hash = reduce(
            lambda acc, x: acc.bitwiseXOR(x), shifted_hashes, first_hash
        )
        # Spark uses a primitive sort only when the array's elements are non-nullable.
        return F.coalesce(
            F.shiftleft(window_hash, _START_BITS).bitwiseOR(start.cast("long")),
            F.lit(0),
        )

    n_windows = F.greatest(F.size(word_hashes) - (_WINDOW_WORDS - 1), F.lit(0))
    return F.sort_array(F.transform(F.slice(word_hashes, 1, n_windows), build_key))


def _count_repeated_words(words: Column, key_pairs: Column) -> Column:
    """Count the words covered by a window (word n-gram) that occurs more than once.

    ``key_pairs`` pairs each sorted window ``key`` with the ``next_key``. Equal hashes only identify
    candidates; their words are then compared to rule out hash collisions.
    """

    def decode_window(key: Column) -> Column:
        start = key.bitwiseAND(2**_START_BITS - 1).cast("int")
        return record(
            text=F.concat_ws(" ", *(words[start + n] for n in range(_WINDOW_WORDS))),
            start=start,
        )

    def find_duplicate_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (window.text == F.get(windows, i - 1).text) | (
                window.text == F.get(windows, i + 1).text
            )

        return F.sort_array(F.filter(windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(_WINDOW_WORDS)
            ),
        )
        return F.aggregate(new_word_counts, F.lit(0), lambda acc, x: acc + x)

    same_hash_pairs = F.filter(
        key_pairs,
        lambda pair: F.shiftright(pair.key.bitwiseXOR(pair.next_key), _START_BITS) == 0,
    )
    candidate_keys = let(
        same_hash_pairs, lambda pairs: F.array_union(pairs.key, pairs.next_key)
    )
    return let(
        let(
            F.sort_array(F.transform(candidate_keys, decode_window)),
            find_duplicate_starts,
        ),
        count_covered_words,
    )
