"""Test that each pipeline stage affects the packed sequences. The credential in this file is fake test data."""

import numpy as np
import pytest

import corpus_pipeline
from chainring.llm.licenses import scan_licenses
from chainring.llm.quality import keep_passing
from chainring.llm.scratch import stored
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    make_edge_case_rows,
    generate_prose,
    collect_dicts,
    with_conflicting_columns,
)


def test_every_stage_takes_effect(spark, tmp_path, library_tokenizer):
    footer = generate_prose(99, 12)
    texts = [
        f"{generate_prose(0, 80)}\n{footer}",
        "Too short.",
        generate_prose(2, 80).upper(),
        f"{generate_prose(3, 80)}\n{footer} again",
        f"{generate_prose(0, 80)}\n{footer}",
        generate_prose(5, 80),
        generate_prose(5, 80).replace("\n", " "),
        f"{generate_prose(7, 80)} password=madeUp4TheTest",
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    chunks = collect_dicts(corpus_pipeline.run(spark, str(tmp_path)))
    expected = {
        0: texts[0],
        3: generate_prose(3, 80),
        5: texts[5],
        7: f"{generate_prose(7, 80)} password=[SECRET]",
    }
    actual = {
        chunk["doc_id"]: np.frombuffer(chunk["token_ids"], "<u4").tolist()
        for chunk in chunks
    }
    assert actual == {
        doc_id: [*library_tokenizer.encode(text).ids, 0]
        for doc_id, text in expected.items()
    }
    assert {chunk["sequence_id"] for chunk in chunks} == {0}


@pytest.mark.parametrize(
    "name, n_rows",
    [
        ("quality_rules", 6),
        ("line_dedup", 11),
        ("simhash_near_dedup", 8),
        ("secret_scan", 11),
    ],
)
def test_stage_preserves_columns_on_edge_case_rows(spark, name, n_rows):
    stage_fn = dict(corpus_pipeline.STAGES)[name]
    docs = with_conflicting_columns(documents(spark, make_edge_case_rows()))
    result = stored(stage_fn(spark, docs, ""), name)
    assert result.dtypes == docs.dtypes
    rows = collect_dicts(result)
    assert len(rows) == n_rows
    assert all(
        row["n_chars"] == (None if row["text"] is None else len(row["text"]))
        for row in rows
    )
    assert_columns_preserved(rows)


@pytest.mark.parametrize("operator", [keep_passing, scan_licenses])
def test_row_wise_operators_avoid_shuffles_and_python_udfs(
    spark, tiny_dir, capsys, operator
):
    operator(spark.read.parquet(f"{tiny_dir}/documents.parquet")).explain()
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "EvalPython" not in plan
