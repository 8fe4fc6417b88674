"""Test finding and replacing text spans with column expressions."""

import re
from itertools import accumulate

from pyspark.sql import functions as F

from chainring.llm.corpus import sanitize_text
from chainring.llm.spans import find_all, replace_spans, prefix_scan
from chainring.operators.frames import create_small_df
from tests.llm.corpora import documents, collect_dicts


def test_prefix_scan_sums_arrays_of_varying_length(spark):
    arrays = [list(range(3, 3 + size)) for size in range(19)]
    df = create_small_df(
        spark, [{"values": values} for values in arrays], "values ARRAY<INT>"
    )
    result = collect_dicts(df.select(prefix_scan(F.col("values")).alias("sums")))
    assert [row["sums"] for row in result] == [
        list(accumulate(values)) for values in arrays
    ]


def test_find_all_returns_code_point_and_byte_offsets(spark):
    texts = ["", "none", "12", "1😀22é333", "é" + "7 " * 30_000]
    matches = find_all(
        F.col("text"), F.lit(r"\d+"), end=F.length, byte_end=F.octet_length
    )
    for text, row in zip(
        texts,
        collect_dicts(documents(spark, texts).select(matches.alias("found"))),
        strict=True,
    ):
        match_pairs = zip(
            re.finditer(r"\d+", text), re.finditer(rb"\d+", text.encode()), strict=True
        )
        assert row["found"] == [
            {"text": match[0], "end": match.end(), "byte_end": byte_match.end()}
            for match, byte_match in match_pairs
        ]


def test_replace_spans_merges_overlapping_edits(spark):
    cases = {"éabcdef": [], "<abc>": [(0, 2, "<"), (5, 8, ">")]}
    cases["é12"] = [(2, 5, "1"), (3, 4, "x"), (4, 7, "y"), (7, 8, "2")]
    schema = "edits ARRAY<STRUCT<byte_start INT, byte_end INT, replacement STRING>>"
    df = create_small_df(spark, [{"edits": edits} for edits in cases.values()], schema)
    replaced_df = df.select(
        replace_spans(F.lit("éabcdef"), F.col("edits")).alias("text")
    )
    assert [row["text"] for row in collect_dicts(replaced_df)] == list(cases)


def test_invalid_utf8_is_read_as_replacement_characters(spark):
    # The text is deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(F.lit(b"a\xffb").cast("string").alias("text"))
    assert invalid_df.select(sanitize_text()).first()[0] == "a\ufffdb"
