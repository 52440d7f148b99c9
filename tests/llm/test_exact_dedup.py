"""Test exact deduplication against a dictionary-based reference implementation."""

import hashlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from sliceworks.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    make_docs_with_edge_case_ids,
    generate_text,
)
from tests.support import assert_rows_equal

TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(n % 40, 5) for n in range(100)),
    *["a third of all rows"] * 60,
    *("Same É", "sAME É", "same é", "same É ", "PLAIN", "plain"),
    *(LONG_TEXT, LONG_TEXT.upper(), LONG_TEXT + "."),
]


@pytest.mark.parametrize(
    ("choose", "chosen", "hash_bits"),
    [(F.min, min, 128), (F.max, max, 4)],
    ids=["smallest", "largest_with_collisions"],
)
def test_duplicate_groups_match_reference(choose, chosen, hash_bits):
    groups = defaultdict(list)
    for doc_id, text in enumerate(TEXTS):
        groups[(text or "").encode().lower()].append(doc_id)
    expected = [
        (
            doc_id,
            chosen(ids),
            len(ids),
            doc_id == chosen(ids),
            hashlib.sha256(content).hexdigest(),
        )
        for content, ids in groups.items()
        for doc_id in ids
    ]
    assert_rows_equal(
        find_exact_duplicates(documents(TEXTS), choose=choose, hash_bits=hash_bits),
        expected,
    )


def test_deduplicates_ids_and_preserves_columns():
    docs = make_docs_with_edge_case_ids("first", "second")
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "kept"),
        [(1, "first", "extra"), (2, "second", "extra")],
    )


def test_empty_input_returns_no_rows():
    assert drop_exact_duplicates(documents([])).isEmpty()
