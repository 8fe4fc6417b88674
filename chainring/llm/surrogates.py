"""Pseudonymization: replace PII with synthetic values of the same kind and format. No Python UDFs are used.

Mentions that differ only in case or punctuation are one entity. Each entity gets a surrogate derived from
a keyed hash, so it is consistent across the corpus and cannot be traced back without the key. Candidates are
checked for collisions with all original values and each other, so distinct entities stay distinct.
"""

from __future__ import annotations

import hashlib
import hmac
import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chainring.llm.corpus import (
    document_key,
    read_documents,
    sanitize_text,
    join_document_results,
)
from chainring.llm.pii_patterns import (
    FULL_NAME_PATTERN,
    GIVEN_NAMES,
    IDENTIFIER_PATTERNS,
    LETTERS_BY_SCRIPT,
    STEM_AND_SUFFIX_PATTERN,
)
from chainring.llm.scratch import stored
from chainring.llm.spans import find_all, let, record, replace_spans
from chainring.operators.frames import union_all
from chainring.operators.joins import compute_salt, salted_join

log = logging.getLogger(__name__)

SECRET_KEY_CONF = "spark.chainring.surrogates.secret"
_DEV_SECRET_KEY = "for trial runs only"

# After this many failed attempts, a format is considered saturated and surrogates grow by one character.
DRAWS_PER_FORMAT = 4
_MAX_DRAWS = 64
_MIN_STEM_LENGTH = 4
_NATIONAL_DIGITS = 10

_ENTITY_KEYS = ["kind", "canonical"]
_GIVEN_NAME_POOLS = [names.lower().split() for names in GIVEN_NAMES.values()]
_GIVEN_NAME_PATTERN = (
    "^(?:" + "|".join(name for pool in _GIVEN_NAME_POOLS for name in pool) + ")$"
)


def replace_personal_data(docs: DataFrame, secret_key: str) -> DataFrame:
    """Replace the PII in ``text``, and add the ``replacements`` (kind and surrogate) and their count.

    - Email addresses keep their punctuation, case, script and top-level domain.
    - Phone numbers keep their format and country code, card numbers their first digit and a valid check
      digit, social security numbers their format, and IPv4 addresses the width of each octet.
    - A given name maps to another of the same gender and script, and a surname to a synthetic one with the same
      script and gendered suffix. If a document contains a full name, standalone uses of its parts are replaced too.

    No two entities share a surrogate, and no surrogate equals an original value in the corpus; given names,
    which are only permuted, are exempt from the latter. When two entities collide, the one that sorts
    first keeps the value. Null texts and texts without PII are returned unchanged. Null ids, duplicate
    rows, empty tables and extra columns follow the package's conventions. Mentions are written to the shared
    folder, and a digest of the key appears in query plans, so treat both as being as sensitive as the corpus.
    """
    mentions_df = stored(find_mentions(docs), "mentions")
    surrogates_df = assign_surrogates(
        mentions_df.select(*_ENTITY_KEYS).distinct(), secret_key
    )
    edit_struct = record(
        byte_start=F.col("byte_end") - F.octet_length("text"),
        byte_end=F.col("byte_end"),
        kind=F.col("kind"),
        replacement=_format_like_mention(),
    )
    joined_df = salted_join(
        mentions_df, surrogates_df, _ENTITY_KEYS, compute_salt("document")
    )
    edits_df = joined_df.groupBy("document").agg(
        F.sort_array(F.collect_set(edit_struct)).alias("edits")
    )

    def apply_edits(result: Column) -> Column:
        edits = F.coalesce(result.edits, F.array())
        return record(
            text=F.when(result.isNull(), F.col("text")).otherwise(
                replace_spans(sanitize_text(), result.edits)
            ),
            n_replacements=F.size(edits).cast("long"),
            replacements=F.transform(
                edits, lambda edit: record(kind=edit.kind, surrogate=edit.replacement)
            ),
        )

    return join_document_results(docs, edits_df, apply_edits)


def find_mentions(docs: DataFrame) -> DataFrame:
    """Return each PII mention's ``document`` key, ``text``, ``byte_end``, entity ``kind`` and ``canonical`` form."""
    identifier_pattern = "|".join(IDENTIFIER_PATTERNS.values())

    def match_mentions(text: Column, full_names: Column) -> Column:
        names = F.array_join(
            F.array_distinct(F.split(F.array_join(full_names, " "), " ")), "|"
        )
        name_pattern = F.when(
            F.size(full_names) > 0,
            F.format_string(r"(?<!\p{L})(?:%s)(?!\p{L}|-\p{Lu})", names),
        )
        matches = find_all(
            text,
            F.concat_ws("|", F.lit(identifier_pattern), name_pattern),
            byte_end=F.octet_length,
        )
        return F.when((F.size(full_names) > 0) | text.rlike("[@0-9]"), matches)

    def extract_mentions(text: Column) -> Column:
        return let(
            F.regexp_extract_all(text, F.lit(FULL_NAME_PATTERN), 1),
            lambda full_names: match_mentions(text, full_names),
        )

    mentions_df = docs.select(
        document_key().alias("document"),
        F.inline(let(sanitize_text(), extract_mentions)),
    )
    text = F.col("text")
    kind_cases = (
        F.when(text.rlike(f"^(?:{pattern})$"), kind)
        for kind, pattern in IDENTIFIER_PATTERNS.items()
    )
    kind = F.coalesce(
        *kind_cases,
        F.when(F.lower(text).rlike(_GIVEN_NAME_PATTERN), "given_name").otherwise(
            "surname"
        ),
    )
    canonical = _switch_on_kind(
        otherwise=F.lower(text),
        surname=F.regexp_extract(F.lower(text), STEM_AND_SUFFIX_PATTERN, 1),
        card=_extract_digits(text),
        ssn=_extract_digits(text),
        phone=F.right(
            _extract_digits(F.regexp_replace(text, r"^\+\d{1,3}(?=\D)", "")),
            F.lit(_NATIONAL_DIGITS),
        ),
    )
    return mentions_df.withColumn("kind", kind).withColumn("canonical", canonical)


def assign_surrogates(entities_df: DataFrame, secret_key: str) -> DataFrame:
    """Assign a ``surrogate`` to each distinct ``kind`` and ``canonical`` form, retrying on collisions."""
    pending_df = stored(entities_df, "entities")
    originals_df = pending_df.filter(F.col("kind") != "given_name").select(
        "kind", F.col("canonical").alias("surrogate")
    )
    # Values already in use have a null canonical form, so they rank ahead of any candidate with the same value.
    is_first = (
        F.row_number().over(
            Window.partitionBy("kind", "surrogate").orderBy("canonical")
        )
        == 1
    )
    collides_with_given_name = (F.col("kind") == "surname") & F.col("surrogate").rlike(
        _GIVEN_NAME_PATTERN
    )
    assigned_dfs: list[DataFrame] = []
    for attempt in range(_MAX_DRAWS):
        candidates_df = pending_df.select(
            *_ENTITY_KEYS, _generate_surrogate(secret_key, attempt).alias("surrogate")
        )
        combined_df = union_all(
            [
                candidates_df,
                originals_df,
                *(df.drop("canonical") for df in assigned_dfs),
            ]
        )
        checked_df = combined_df.withColumn(
            "won", is_first & ~collides_with_given_name
        ).filter(F.isnotnull("canonical"))
        checked_df = stored(checked_df, "claims")
        assigned_dfs.append(checked_df.filter("won").drop("won"))
        pending_df = checked_df.filter(~F.col("won"))
        if pending_df.isEmpty():
            return union_all(assigned_dfs)
    raise RuntimeError(
        f"The corpus leaves no free surrogates of kind {pending_df.first().kind}."
    )


def pseudonymize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every document's text with its PII replaced by surrogates.

    The key is read from ``spark.chainring.surrogates.secret`` and defaults to a public key for trial runs only.
    """
    secret_key = spark.conf.get(SECRET_KEY_CONF, _DEV_SECRET_KEY)
    if secret_key == _DEV_SECRET_KEY:
        log.warning(
            "%s is not set, so anyone can test guesses against these surrogates.",
            SECRET_KEY_CONF,
        )
    return replace_personal_data(read_documents(spark, data_dir), secret_key).select(
        "doc_id", "text", "n_replacements"
    )


def _generate_surrogate(secret_key: str, attempt: int) -> Column:
    """Generate an entity's candidate surrogate, in canonical form, for the given attempt."""
    canonical = F.col("canonical")
    seed = F.sha2(
        F.concat_ws(
            "\0",
            F.lit(hashlib.sha256(secret_key.encode()).hexdigest()),
            F.lit(attempt),
            *_ENTITY_KEYS,
        ),
        384,
    )
    extra_length = attempt // DRAWS_PER_FORMAT

    def generate_from_seed(seed: Column) -> Column:
        pick_char = partial(_pick_character, seed)
        fill_template = partial(_generate_from_template, seed)
        first_char = F.left(canonical, F.lit(1))
        tld = F.substring_index(canonical, ".", -1)
        remaining_digits = fill_template(
            F.repeat(F.lit("0"), F.length(canonical) - 1 + extra_length)
        )
        stem_length = (
            F.greatest(F.length(canonical), F.lit(_MIN_STEM_LENGTH)) + extra_length
        )
        email_template = F.concat(
            F.lit("0" * extra_length),
            F.left(canonical, F.length(canonical) - F.length(tld)),
        )
        return _switch_on_kind(
            otherwise=fill_template(F.rpad(canonical, stem_length, first_char)),
            given_name=_build_given_name_map(secret_key)[canonical],
            email=F.concat(fill_template(email_template), tld),
            phone=F.concat(
                F.when(first_char == "0", first_char).otherwise(
                    pick_char("23456789", -1)
                ),
                remaining_digits,
            ),
            ssn=F.concat(pick_char("123457", -1), remaining_digits),
            card=let(
                F.concat(first_char, F.substr(remaining_digits, F.lit(2))),
                _append_luhn_digit,
            ),
            ip=_generate_ip_address(seed, canonical, same_widths=not extra_length),
        )

    return let(seed, generate_from_seed)


def _pick_character(seed: Column, choices: str, place: Column | int) -> Column:
    return F.substring(
        F.lit(choices),
        F.pmod(F.xxhash64(seed, F.lit(place)), len(choices)).cast("int") + 1,
        1,
    )


def _generate_from_template(seed: Column, template: Column) -> Column:
    """Randomize digits and letters, keeping the script. Vowels and consonants alternate, ending in a consonant."""

    def generate_char(char: Column, place: Column) -> Column:
        is_consonant = (F.length(template) - place) % 2 == 1
        letters = {
            script: F.when(
                is_consonant, _pick_character(seed, consonants, place)
            ).otherwise(_pick_character(seed, vowels, place))
            for script, (consonants, vowels) in LETTERS_BY_SCRIPT.items()
        }
        by_class = {
            "N": _pick_character(seed, "0123456789", place),
            **letters,
            "L": letters["Latin"],
        }
        return F.coalesce(
            *(
                F.when(char.rlike(rf"\p{{Is{name}}}"), replacement)
                for name, replacement in by_class.items()
            ),
            char,
        )

    return _map_characters(template, generate_char)


def _generate_ip_address(seed: Column, address: Column, same_widths: bool) -> Column:
    def generate_octet(octet: Column, place: Column) -> Column:
        hash_value = F.xxhash64(seed, place)
        width_idx = F.length(octet) - 1
        if same_widths:
            return F.lit([1, 10, 100])[width_idx] + F.pmod(
                hash_value, F.lit([9, 90, 124])[width_idx]
            )
        return 1 + F.pmod(hash_value, 254)

    return F.concat_ws(
        ".", F.transform(F.split(address, r"\."), generate_octet).cast("array<string>")
    )


def _build_given_name_map(secret_key: str) -> Column:
    """Map each given name to another of the same gender and script, using a keyed cyclic permutation."""
    cycles = [
        sorted(
            pool,
            key=lambda name: hmac.digest(secret_key.encode(), name.encode(), "sha256"),
        )
        for pool in _GIVEN_NAME_POOLS
    ]
    entries = (
        f"{cycle[i - 1]}:{name}" for cycle in cycles for i, name in enumerate(cycle)
    )
    return F.str_to_map(F.lit(",".join(entries)))


def _append_luhn_digit(digits: Column) -> Column:
    """Append the Luhn check digit to ``digits``."""

    def apply_weight(digit: Column, idx_from_right: Column) -> Column:
        value = digit.cast("int")
        return (
            F.when(idx_from_right % 2 == 1, value)
            .when(value > 4, 2 * value - 9)
            .otherwise(2 * value)
        )

    total = F.aggregate(
        F.transform(F.split(F.reverse(digits), ""), apply_weight),
        F.lit(0),
        lambda acc, x: acc + x,
    )
    return F.concat(digits, F.pmod(-total, 10))


def _format_like_mention() -> Column:
    """Format the entity's ``surrogate`` to match the mention's ``text``."""
    text = F.col("text")
    surrogate = F.col("surrogate")
    n_replaced = F.length("canonical")

    def replace_digit(char: Column, place: Column) -> Column:
        digit_pos = n_replaced - F.length(_extract_digits(F.substr(text, place + 2)))
        return F.when(
            char.rlike(r"\d") & (digit_pos > 0), F.substring(surrogate, digit_pos, 1)
        ).otherwise(char)

    def match_case(char: Column, place: Column) -> Column:
        return F.when(
            F.substring(text, place + 1, 1).rlike(r"\p{Lu}"), F.upper(char)
        ).otherwise(char)

    number = F.concat(
        _map_characters(text, replace_digit), F.substr(surrogate, n_replaced + 1)
    )
    suffix = _switch_on_kind(
        otherwise=F.lit(""), surname=F.regexp_extract(text, STEM_AND_SUFFIX_PATTERN, 2)
    )
    word = F.concat(_map_characters(surrogate, match_case), suffix)
    return F.when(F.col("kind").isin("phone", "card", "ssn"), number).otherwise(word)


def _switch_on_kind(otherwise: Column, **cases: Column) -> Column:
    return F.coalesce(
        *(F.when(F.col("kind") == kind, value) for kind, value in cases.items()),
        otherwise,
    )


def _extract_digits(text: Column) -> Column:
    return F.regexp_replace(text, r"\D", "")


def _map_characters(text: Column, func: Callable[[Column, Column], Column]) -> Column:
    return F.array_join(F.transform(F.split(text, ""), func), "")
