"""Detect license statements using ordered signature rules, without shuffles or Python UDFs."""

from __future__ import annotations

import json
import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chainring.llm.corpus import read_documents, sanitize_text, with_struct_fields
from chainring.llm.license_signatures import SIGNATURES, Signature
from chainring.llm.spans import find_all, let, record, prefix_scan

_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_RULES_TYPE = """ARRAY<STRUCT<rule INT, label STRING, keyword STRING, pattern STRING, priority INT, confidence DOUBLE,
    is_base BOOLEAN>>"""


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Add columns describing the licenses mentioned or quoted in each document.

    A-Z are lowercased, and text is tokenized into runs of ASCII letters, digits and non-ASCII characters.
    A signature is evaluated only if its keyword is one of the tokens. A detection is suppressed by any
    overlapping detection of higher priority, or by one of equal priority that contains it. For identical
    spans of equal priority, the earlier signature takes precedence.

    - ``detections``: unsuppressed detections, each with ``label``, ``confidence`` and word offsets ``start`` and
      ``end`` (zero-based, end-exclusive). ``score`` is their maximum confidence, or 0 if there are none.
    - ``n_base``, ``first_word``, ``last_word``, ``base_labels``: the number of base phrase matches, including
      suppressed ones, their minimum and maximum start offsets (null if there are none), and their labels.
    - ``labels``: the labels of the detections and base phrases, deduplicated, sorted and comma-separated.

    Null or empty text has ``n_words`` 0 and no labels. Null IDs, duplicate rows, empty tables and extra
    columns follow the package conventions.
    """
    rule_dicts = [
        signature._asdict()
        | {"rule": rule_id, "pattern": f"(?<![^ ])(?:{signature.pattern})(?![^ ])"}
        for rule_id, signature in enumerate(signatures)
    ]
    rules = F.from_json(F.lit(json.dumps(rule_dicts)), _RULES_TYPE)
    keywords = F.split(
        F.lit(" ".join(sorted({signature.keyword for signature in signatures}))), " "
    )

    def scan_words(words: Column) -> Column:
        def prefilter_rules(matched_keywords: Column) -> Column:
            return F.filter(
                rules, lambda rule: F.array_contains(matched_keywords, rule.keyword)
            )

        scan_input = record(
            text=F.concat_ws(" ", words),
            rules=let(F.array_intersect(words, keywords), prefilter_rules),
        )
        raw_detections = let(
            scan_input,
            lambda args: F.flatten(
                F.transform(args.rules, lambda rule: _find_detections(args.text, rule))
            ),
        )
        return let(
            F.sort_array(raw_detections),
            lambda detections: _summarize_detections(F.size(words), detections),
        )

    lowercase_text = F.translate(
        sanitize_text(), string.ascii_uppercase, string.ascii_lowercase
    )
    return with_struct_fields(
        docs,
        let(F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0), scan_words),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the licenses it mentions or quotes."""
    return scan_licenses(read_documents(spark, data_dir).select("doc_id", "text")).drop(
        "text", "detections"
    )


def _find_detections(text: Column, rule: Column) -> Column:
    def count_spaces(segment: Column) -> Column:
        return F.octet_length(segment) - F.octet_length(F.replace(segment, F.lit(" ")))

    def build_detection(match: Column) -> Column:
        rule_fields = {
            name: rule[name]
            for name in ("rule", "label", "priority", "confidence", "is_base")
        }
        return record(
            start=match.last_word - count_spaces(match.text),
            end=match.last_word + 1,
            **rule_fields,
        )

    return F.transform(
        find_all(text, rule.pattern, last_word=count_spaces), build_detection
    )


def _suppresses(detection: Column, other: Column) -> Column:
    overlaps = (detection.start < other.end) & (other.start < detection.end)
    contains = (detection.start <= other.start) & (other.end <= detection.end)
    wins_tiebreak = (detection.end - detection.start > other.end - other.start) | (
        detection.rule < other.rule
    )
    return F.when(
        detection.priority == other.priority, contains & wins_tiebreak
    ).otherwise(overlaps & (detection.priority > other.priority))


def _drop_suppressed(detections: Column) -> Column:
    """Drop suppressed and unlabeled detections from a sorted array, comparing only within overlap groups."""

    def find_group_starts(running_max_end: Column) -> Column:
        starts = F.transform(
            detections,
            lambda detection, i: F.when(
                (i == 0) | (detection.start >= F.get(running_max_end, i - 1)), i
            ),
        )
        return F.filter(starts, lambda start: start.isNotNull())

    def resolve_overlaps(group: Column) -> Column:
        return F.filter(
            group,
            lambda detection: detection.label.isNotNull()
            & ~F.exists(group, lambda other: _suppresses(other, detection)),
        )

    def resolve_groups(starts: Column) -> Column:
        def resolve_group_at(start: Column, group_index: Column) -> Column:
            end = F.coalesce(F.get(starts, group_index + 1), F.size(detections))
            return let(F.slice(detections, start + 1, end - start), resolve_overlaps)

        return F.flatten(F.transform(starts, resolve_group_at))

    return let(
        let(prefix_scan(detections.end, F.greatest), find_group_starts), resolve_groups
    )


def _summarize_detections(n_words: Column, detections: Column) -> Column:
    def format_labels(labels: Column) -> Column:
        return F.concat_ws(",", F.sort_array(F.array_distinct(labels)))

    def build_summary(base_matches: Column, unsuppressed: Column) -> Column:
        return record(
            n_words=n_words.cast("long"),
            n_base=F.size(base_matches).cast("long"),
            first_word=F.array_min(base_matches.start).cast("long"),
            last_word=F.array_max(base_matches.start).cast("long"),
            base_labels=format_labels(base_matches.label),
            labels=format_labels(F.concat(base_matches.label, unsuppressed.label)),
            score=F.coalesce(F.array_max(unsuppressed.confidence), F.lit(0.0)),
            detections=F.transform(
                unsuppressed,
                lambda detection: detection.dropFields("rule", "priority", "is_base"),
            ),
        )

    summary_input = record(
        base=F.filter(detections, lambda detection: detection.is_base),
        remaining=_drop_suppressed(detections),
    )
    return let(summary_input, lambda args: build_summary(args.base, args.remaining))
