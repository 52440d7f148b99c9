"""Test that each pipeline stage affects the final output. The documents and the email address are synthetic."""

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from sliceworks.llm.jobs import PACKING_VOCABULARY, resolve_vocabulary_path
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    make_docs_with_edge_case_ids,
    generate_text,
)
from tests.support import SimulatedCrash

CLEAN = generate_text(1, 60)
PRIVATE = f"{generate_text(2, 60)} someone@mail.example"
TEXTS = [
    CLEAN,
    CLEAN.title(),
    LONG_TEXT,
    f"{LONG_TEXT} indeed",
    PRIVATE,
    "buy### " * 40,
    *EDGE_CASE_TEXTS,
]


def test_pipeline_chains_stages_and_resumes_after_crash(
    spark, tmp_path, work, monkeypatch
):
    def failing_stage(spark, docs, sf_dir):
        raise SimulatedCrash

    documents(TEXTS).write.parquet(f"{tmp_path}/documents.parquet")
    *filter_stages, packing_stage = corpus_pipeline.STAGES
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [*filter_stages, ("packing", failing_stage)]
    )
    with pytest.raises(SimulatedCrash):
        corpus_pipeline.run(spark, str(tmp_path), work)
    doc_ids_per_stage = [
        sorted(row.doc_id for row in spark.read.parquet(f"{work}/{name}").collect())
        for name, _ in filter_stages
    ]
    assert doc_ids_per_stage == [[0, 1, 2, 3, 4], [1, 2, 3, 4], [1, 2, 4], [1, 2, 4]]

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [*((name, failing_stage) for name, _ in filter_stages), packing_stage],
    )
    chunks = corpus_pipeline.run(spark, str(tmp_path), work).collect()
    masked_token_ids = (
        Tokenizer.from_file(resolve_vocabulary_path(PACKING_VOCABULARY))
        .encode(f"{generate_text(2, 60)} [EMAIL]")
        .ids
    )
    assert [
        np.frombuffer(chunk.ids, "<u4").tolist()
        for chunk in chunks
        if chunk.doc_id == 4
    ] == [masked_token_ids + [2]]
    assert {chunk.doc_id for chunk in chunks} == {1, 2, 4}


@pytest.mark.parametrize(("stage_no", "n_rows"), list(enumerate([4, 2, 2, 5, 2])))
def test_stage_handles_edge_case_ids_and_empty_input(spark, stage_no, n_rows):
    (name, stage), docs = corpus_pipeline.STAGES[
        stage_no
    ], make_docs_with_edge_case_ids(CLEAN, PRIVATE)
    result = stage(spark, docs, "unused")
    assert len(result.collect()) == n_rows and (
        name == "packing" or result.columns == docs.columns
    )
    assert stage(spark, docs.limit(0), "unused").isEmpty()


@pytest.mark.parametrize("stage_no", [0, 1, 3])
def test_extra_columns_of_any_type_pass_through(spark, stage_no):
    extra_exprs = [
        "TIMESTAMP '2024-03-10 12:00'",
        "map('k', array(1, NULL))",
        "1.50BD",
        "X'00ff'",
        "NULL",
    ]
    docs = documents([CLEAN, CLEAN], [1, 1]).selectExpr(
        "*", *(f"{expr} AS x{i}" for i, expr in enumerate(extra_exprs))
    )
    _, stage = corpus_pipeline.STAGES[stage_no]
    assert stage(spark, docs, "unused").first() == docs.first()
