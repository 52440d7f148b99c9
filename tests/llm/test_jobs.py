"""Integration tests that run the jobs on the sample corpus."""

import hashlib
import os
import zlib
from pathlib import Path

import duckdb
import pytest
from pyspark.sql.functions import avg, col

from sliceworks.llm import jobs
from sliceworks.llm.documents import read_documents, read_labels
from sliceworks.plans import get_reference_sql
from tests.llm.test_pii import reference_regex_search
from tests.llm.test_simhash import fingerprint
from tests.support import assert_rows_equal


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    """Return a directory of the sample corpus with extra nulls injected into every column except ``doc_id``."""
    source_dir = Path(os.environ["TEST_DATA_DIR"], "sf0.01")
    output_dir = tmp_path_factory.mktemp("corpus")
    for table, columns in {
        "documents": "text lang source n_chars",
        "labels": "quality toxic",
    }.items():
        null_exprs = ", ".join(
            f"if(hash(doc_id || '{c}') % 80 = 0, NULL, {c}) AS {c}"
            for c in columns.split()
        )
        relation = duckdb.sql(
            f"SELECT * REPLACE ({null_exprs}) FROM '{source_dir}/{table}.parquet'"
        )
        relation.write_parquet(f"{output_dir}/{table}.parquet")
    return str(output_dir)


@pytest.fixture(scope="module")
def texts(spark, corpus_dir):
    return {
        row.doc_id: row.text or ""
        for row in read_documents(spark, corpus_dir).collect()
    }


@pytest.mark.parametrize("job", [jobs.exact_copy_groups, jobs.quality_verdicts])
def test_job_matches_reference_sql(spark, corpus_dir, job):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{corpus_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(get_reference_sql(job))
        result = job(spark, corpus_dir)
        assert result.columns == expected.columns
        assert_rows_equal(result, expected.fetchall())


def test_quality_policy_agrees_with_labels(spark, corpus_dir):
    results_df = jobs.quality_verdicts(spark, corpus_dir).join(
        read_labels(spark, corpus_dir), "doc_id"
    )
    assert results_df.filter("NOT base_failed AND kept <> (quality = 1)").isEmpty()
    assert (
        jobs.quality_ablations(spark, corpus_dir)
        .filter("rule = 'symbols'")
        .first()
        .n_decided
        > 0
    )


def test_toxicity_accuracy_and_recall_on_held_out_documents(spark, corpus_dir):
    scores_df = jobs.toxicity_scores(spark, corpus_dir).join(
        read_labels(spark, corpus_dir), "doc_id"
    )
    rows = scores_df.filter("held_out AND toxic IS NOT NULL").collect()
    assert sum(row.predicted == row.toxic for row in rows) >= 0.93 * len(rows)
    assert (
        sum(row.predicted * row.toxic for row in rows)
        >= 0.6 * sum(row.toxic for row in rows)
        > 0
    )


def test_language_accuracy_on_held_out_documents(spark, corpus_dir):
    predictions_df = jobs.language_predictions(spark, corpus_dir).join(
        read_documents(spark, corpus_dir), "doc_id"
    )
    is_correct = (col("lang") == col("lang_pred")).cast("int")
    assert (
        predictions_df.filter("held_out AND text IS NOT NULL")
        .agg(avg(is_correct))
        .first()[0]
        >= 0.99
    )


def test_encoding_round_trips_every_document(spark, corpus_dir, texts):
    assert_rows_equal(
        jobs.piece_encoding(spark, corpus_dir).groupBy("round_trip").count(),
        [(True, len(texts))],
    )


def test_fingerprints_are_reported_in_hex(spark, corpus_dir, texts):
    fingerprints_df = jobs.near_copy_components(spark, corpus_dir).drop("component_id")
    assert_rows_equal(
        fingerprints_df,
        [(doc_id, f"{fingerprint(text):016x}") for doc_id, text in texts.items()],
    )


def test_pii_digest_covers_only_regex_matches(spark, corpus_dir, texts):
    for row in jobs.personal_data_spans(spark, corpus_dir).collect():
        spans = reference_regex_search(texts[row.doc_id])
        serialized_spans = [":".join(map(str, span)) for span in spans]
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("email", "ip", "card", "phone")
        )
        assert [
            span for span in row.spans.split(",") if span in serialized_spans
        ] == serialized_spans


def test_removed_bytes_are_accounted_for(spark, corpus_dir, texts):
    seen = set()
    for row in sorted(jobs.repeated_passages(spark, corpus_dir).collect()):
        data = texts[row.doc_id].encode()
        assert row.n_bytes == len(data) and (row.n_spans == 0) == (
            row.kept_sha256 == hashlib.sha256(data).hexdigest()
        )
        assert (
            data not in seen
            or len(data) < 100
            or (row.n_removed, row.n_spans) == (len(data), 1)
        )
        seen.add(data)


def test_packed_sequences_are_nearly_full(spark, corpus_dir, texts):
    chunks = jobs.packing_plan(spark, corpus_dir).collect()
    assert sum(chunk.length for chunk in chunks) > 0.99 * 4096 * len(
        {chunk.sequence_id for chunk in chunks}
    )
    assert {chunk.ids_crc32 for chunk in chunks if not texts[chunk.doc_id]} == {
        zlib.crc32(b"\x02\0\0\0")
    }


def test_shard_sizes_are_balanced(spark, corpus_dir, texts):
    rows = jobs.shard_assignment(spark, corpus_dir).collect()
    sizes = [sum(row.size for row in rows if row.shard == shard) for shard in range(8)]
    assert max(sizes) < 1.15 * min(sizes)
    assert {row.doc_id: row.text_crc32 for row in rows} == {
        doc_id: zlib.crc32(text.encode()) for doc_id, text in texts.items()
    }
