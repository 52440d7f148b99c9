"""Tests that shards are balanced by byte size, clustered by metadata, and independent of input partitioning."""

import random
from collections import Counter, defaultdict

from pyspark.sql.functions import col, when

from sliceworks.llm.documents import DOCUMENTS_SCHEMA
from sliceworks.llm.sharding import assign_shards
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    make_docs_with_edge_case_ids,
    generate_text,
)
from tests.support import assert_rows_equal, day, make_df


def corpus():
    """Build a skewed corpus: a third of the rows share one text and half share one source. Other texts occur twice."""
    rng = random.Random(2)
    texts = (
        [generate_text(n // 2, 5 + n // 2 % 20) for n in range(1000)]
        + [generate_text(-1, 15) + "!"] * 500
        + [None, ""]
    )
    langs = ["en", "de", None]
    sources = ["hot", "hot", "hot", "a", "b", None]
    rows = [
        (n, text, rng.choice(langs), rng.choice(sources), rng.randrange(99))
        for n, text in enumerate(texts)
    ]
    return make_df(DOCUMENTS_SCHEMA, rows)


def test_shards_are_balanced_and_small_duplicate_groups_are_colocated():
    rows = sorted(assign_shards(corpus().repartition(3), n_shards=6).collect())
    shard_sizes = Counter()
    slots_by_shard = defaultdict(list)
    for row in rows:
        shard_sizes[row.shard] += row.size
        slots_by_shard[row.shard].append(row.slot)
    assert [row.doc_id for row in rows] == list(range(1502)) and sorted(
        shard_sizes
    ) == list(range(6))
    assert max(shard_sizes.values()) - min(shard_sizes.values()) <= 4 * max(
        row.size for row in rows
    )
    assert all(slots == list(range(len(slots))) for slots in slots_by_shard.values())
    assert all(rows[n].shard == rows[n + 1].shard for n in range(0, 1000, 2))
    assert sorted(assign_shards(corpus().repartition(5), n_shards=6).collect()) == rows


def test_nodes_split_at_weighted_median_of_widest_dimension():
    # Rows with x = 0 hold as many bytes as the other three x values combined. After splitting on x, y is widest.
    cells = [(x, y) for x in range(4) for y in range(4)]
    rows = [
        (4 * x + y, f"{x}{y}".ljust(8 if x == 0 else 2), x, day(y + 1))
        for x, y in cells
    ]
    shards_df = assign_shards(
        make_df("doc_id int, text string, x int, y date", rows),
        18,
        dimensions=["x", "y"],
    )
    assert_rows_equal(
        shards_df.select("doc_id", "shard"),
        [(4 * x + y, 2 * (x > 0) + (y > 1)) for x, y in cells],
    )


def test_oversized_text_gets_own_shard_and_null_or_nan_coordinates_sort_first():
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT]
    weight = when(col("doc_id") == 0, float("nan")).when(
        col("doc_id") > 1, col("doc_id")
    )
    shards_df = assign_shards(
        documents(texts).withColumn("weight", weight), n_shards=2, dimensions=["weight"]
    )
    expected = [
        (n, len((text or "").encode()) + 1, int(text == LONG_TEXT))
        for n, text in enumerate(texts)
    ]
    assert_rows_equal(shards_df.drop("slot"), expected)


def test_handles_edge_case_ids_and_empty_input():
    shards_df = assign_shards(
        make_docs_with_edge_case_ids("one", "three"), keep=["a.b", "rank", "shard"]
    )
    assert_rows_equal(
        shards_df, [(1, "extra", "extra", 4, 0, 0), (2, "extra", "extra", 6, 0, 1)]
    )
    assert assign_shards(documents([]), n_shards=8).isEmpty()
