"""Tests for SimHash fingerprints and pivot-based similarity search against brute-force reference implementations."""

import random

import numpy as np
import pytest
import xxhash

from sliceworks.llm import pivots
from sliceworks.llm.pivots import hamming_similarity_join, find_similar_pairs
from sliceworks.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    make_docs_with_edge_case_ids,
    generate_text,
)
from tests.support import assert_rows_equal, make_df


def fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[n : n + 3] for n in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_close_pairs(fingerprints, max_distance):
    return np.argwhere(
        np.triu(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance, 1
        )
    )


def make_clustered_fingerprints():
    """Generate random fingerprints with a few near-duplicates each, plus one dense cluster."""
    rng, fingerprints = random.Random(7), set()
    for n_variants, n_bits in [(3, 64)] * 700 + [(1500, 14)]:
        centre = rng.getrandbits(64)
        flip_masks = (
            sum(1 << bit for bit in rng.sample(range(n_bits), rng.randint(0, 4)))
            for _ in range(n_variants)
        )
        fingerprints |= {centre ^ mask for mask in flip_masks}
    return np.array(sorted(fingerprints), np.uint64)


@pytest.mark.parametrize("max_distance", [0, 1, 2, 5])
def test_find_similar_pairs_matches_brute_force(max_distance):
    fingerprints = make_clustered_fingerprints()
    assert (
        find_similar_pairs(fingerprints, max_distance).T.tolist()
        == brute_force_close_pairs(fingerprints, max_distance).tolist()
    )


def test_pivot_filter_prunes_most_candidate_pairs(monkeypatch):
    fingerprints = pivots.generate_pivots(20_000, seed=9)
    original_filter = pivots._survivors
    counts = []

    def counting_filter(table, rows, columns, max_distance):
        left, right = original_filter(table, rows, columns, max_distance)
        counts.append((len(rows) * len(columns), len(left)))
        return left, right

    monkeypatch.setattr(pivots, "_survivors", counting_filter)
    find_similar_pairs(fingerprints, 2)
    n_compared, n_verified = np.sum(counts, axis=0)
    assert n_compared < len(fingerprints) ** 2 / 10 and n_verified < 100


@pytest.mark.parametrize(
    ("max_distance", "cell_rows"), [(2, 200), (3, 10**6)], ids=["cut_again", "cut_once"]
)
def test_hamming_similarity_join_matches_brute_force(max_distance, cell_rows):
    fingerprints = make_clustered_fingerprints()
    fingerprints_df = make_df(
        "node bigint, fingerprint bigint",
        enumerate(fingerprints.view(np.int64).tolist()),
    )
    expected = map(tuple, brute_force_close_pairs(fingerprints, max_distance).tolist())
    assert_rows_equal(
        hamming_similarity_join(fingerprints_df, max_distance, cell_rows), expected
    )


def test_components_include_transitive_near_duplicates():
    words = generate_text(3, 900).split()
    sliding_windows = [" ".join(words[n : n + 600]) for n in range(0, 300, 3)]
    texts = [
        *EDGE_CASE_TEXTS,
        *sliding_windows,
        *["Copy of a COPY"] * 50,
        "copy\tof a\n\ncopy",
        LONG_TEXT,
        LONG_TEXT + " more",
    ]
    fingerprints = np.array([fingerprint(text) for text in texts], np.uint64)
    component_ids = np.arange(len(texts))
    for pair in brute_force_close_pairs(fingerprints, 2):
        component_ids[component_ids == component_ids[pair].max()] = component_ids[
            pair
        ].min()
    assert (np.bitwise_count(fingerprints ^ fingerprints[component_ids]) > 2).any()
    expected = zip(
        range(len(texts)), fingerprints.view(np.int64).tolist(), component_ids.tolist()
    )
    assert_rows_equal(find_near_duplicates(documents(texts)), expected)


def test_deduplication_keeps_one_document_per_group_and_preserves_columns():
    docs_df = make_docs_with_edge_case_ids(
        "The Same Words here", "the same  words here"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert_rows_equal(deduplicated_df.select("doc_id", "component_id"), [(1, "extra")])


def test_empty_input_has_no_components():
    assert find_near_duplicates(documents([])).isEmpty()
