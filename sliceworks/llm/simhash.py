"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sliceworks.llm.batches import Columns, map_texts
from sliceworks.llm.documents import deduplicate_by_id, filter_by_ids
from sliceworks.llm.pivots import MAX_CELL_ROWS, hamming_similarity_join
from sliceworks.operators.graphs import connected_groups
from sliceworks.operators.joins import skew_join
from sliceworks.workspace import materialize

SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 2
HASH_SEED = 42

_SHINGLES_PER_CHUNK = 1 << 15


def compute_fingerprints(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Return the ``doc_id`` and 64-bit SimHash ``fingerprint`` of each row.

    Texts are tokenized on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set in the
    XXH64 hash of more than half of the shingles, so a tie gives 0. A text with fewer than ``shingle_words`` words
    forms a single shingle, and a null text or one without words has the fingerprint 0.
    """

    def fingerprint_batch(texts: pa.StringArray) -> Columns:
        shingles_by_doc = (
            _iter_shingles(text, shingle_words)
            for text in texts.cast(pa.binary()).to_pylist()
        )
        return [
            np.concatenate([_compute_simhash(shingles) for shingles in shingles_by_doc])
        ]

    return map_texts(docs, fingerprint_batch, "fingerprint bigint")


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    cell_rows: int = MAX_CELL_ROWS,
) -> DataFrame:
    """Return each ``doc_id`` with its ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Two fingerprints are connected if they differ in at most ``max_distance`` bits, with no false negatives. They
    are deduplicated first, so any number of identical fingerprints adds only one row to the similarity join.

    Texts are never truncated; see :func:`compute_fingerprints` for null, empty and short ones. Rows with a null
    or duplicate id are handled by :func:`~sliceworks.llm.documents.deduplicate_by_id`. Other columns are ignored,
    and an empty input returns no rows.
    """
    fingerprints = materialize(
        compute_fingerprints(
            deduplicate_by_id(docs.select("doc_id", "text")), shingle_words
        )
    )
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    groups = connected_groups(
        nodes, hamming_similarity_join(nodes, max_distance, cell_rows)
    )
    components = nodes.join(groups, "node").select(
        "fingerprint", col("group_id").alias("component_id")
    )
    return skew_join(fingerprints, components, ["fingerprint"]).select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`find_near_duplicates` component, with columns unchanged."""
    components = find_near_duplicates(docs, shingle_words, max_distance)
    return filter_by_ids(
        deduplicate_by_id(docs), components.filter("doc_id = component_id")
    )


def _iter_shingles(text: bytes, size: int) -> Iterator[bytes]:
    words = text.lower().split()
    return map(
        b" ".join,
        zip(*(islice(words, offset, None) for offset in range(min(size, len(words))))),
    )


def _compute_simhash(shingles: Iterator[bytes]) -> np.ndarray:
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts, n_hashes = np.zeros(64, np.int64), 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), np.uint64)):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_hashes += len(chunk)
    return np.packbits(2 * bit_counts > n_hashes).view(np.int64)
