"""Test that shards contain every document exactly once, in order, and that the manifest detects corruption."""

from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq

from sliceworks.llm.shard_files import find_corrupt_shards, write_shards
from sliceworks.workspace import store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    make_docs_with_edge_case_ids,
    generate_text,
)
from tests.support import assert_rows_equal


def read_shard(output_dir, shard):
    return pq.read_table(
        sorted(Path(output_dir, "documents", f"shard={shard}").glob("part-*")),
        partitioning=None,
    )


def test_part_files_preserve_slot_order_and_corruption_is_detected(spark, work):
    texts = [*EDGE_CASE_TEXTS, *(generate_text(n, 30) for n in range(200))]
    manifest = sorted(write_shards(documents(texts), work, n_shards=2).collect())
    stored_texts = {}
    for entry in manifest:
        rows = read_shard(work, entry.shard).to_pylist()
        assert [row["slot"] for row in rows] == list(range(entry.n_docs))
        assert sum(len((row["text"] or "").encode()) for row in rows) == entry.n_bytes
        stored_texts |= {row["doc_id"]: row["text"] for row in rows}
    assert stored_texts == dict(enumerate(texts)) and sum(
        entry.n_docs for entry in manifest
    ) == len(texts)
    assert find_corrupt_shards(spark, work).isEmpty()

    # Simulate corruption that leaves all row counts and byte sizes unchanged.
    original_table = read_shard(work, 1)
    corrupted_table = original_table.set_column(
        1, "text", pc.ascii_upper(original_table["text"])
    )
    store(spark.createDataFrame(corrupted_table), f"{work}/documents/shard=1")
    assert_rows_equal(find_corrupt_shards(spark, work).select("shard"), [(1,)])


def test_handles_edge_case_ids_and_conflicting_columns(spark, work):
    write_shards(make_docs_with_edge_case_ids("one", "three"), work)
    stored_df = spark.read.parquet(f"{work}/documents").select(
        "doc_id", "text", "size", "`a.b`", "shard", "slot"
    )
    assert_rows_equal(
        stored_df,
        [(1, "one", "extra", "extra", 0, 0), (2, "three", "extra", "extra", 0, 1)],
    )


def test_empty_input_writes_empty_manifest(spark, work):
    assert (
        write_shards(documents([]), work).isEmpty()
        and find_corrupt_shards(spark, work).isEmpty()
    )
