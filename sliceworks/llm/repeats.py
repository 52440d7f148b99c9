"""Exact substring deduplication, using suffix arrays that each fit in one task.

A window is any substring of ``min_length`` bytes. A single suffix array over the corpus would shuffle many times
the corpus size, so the windows are first partitioned into buckets such that equal windows are colocated:

1. Every run of windows has an anchor (:mod:`sliceworks.llm.anchors`). If an anchor occurs only once, its
   windows are unique and are excluded from further processing.
2. All runs of any other anchor go to a bucket keyed by one block of text that contains it. Duplicates of a passage
   map to the same block, so they are shuffled as contiguous segments rather than as overlapping windows.
3. Each task builds the suffix array of a few buckets, and from it the longest-previous-factor array. A window
   whose factor reaches ``min_length`` duplicates an earlier one. Matches are decided by bytes, never by hashes.
4. An oversized bucket is split into parts. The first occurrences within each part go through another pass, with
   each window as its own anchor, until all remaining windows have been compared.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import batched, chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    floor,
    isnotnull,
    isnull,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sliceworks.llm.anchors import find_anchor_runs
from sliceworks.llm.batches import (
    Columns,
    to_byte_buffer,
    from_byte_buffer,
    map_slices,
    lengths_to_offsets,
    concat_ranges,
)
from sliceworks.llm.documents import (
    deduplicate_by_id,
    apply_text_updates,
    row_as_struct,
    text_or_empty,
)
from sliceworks.llm.suffix_arrays import SuffixArray, longest_previous_factors
from sliceworks.operators.joins import skew_join
from sliceworks.parallel import get_default_parallelism
from sliceworks.workspace import ScratchScope, materialize

MIN_REPEAT_BYTES = 100

CHUNK_BYTES = 1 << 18
"""Size above which a bucket is split. A suffix array needs about 120 times its input size in memory."""


def find_duplicate_substrings(
    docs: DataFrame, min_length: int = MIN_REPEAT_BYTES, part_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return each ``doc_id`` with the byte ranges ``removed`` from its UTF-8 text and the bytes that are ``kept``.

    A byte is removed if it is covered by a substring of ``min_length`` bytes that also starts earlier: in a
    document with a smaller id, or at a lower offset in the same one, overlapping or not. The first occurrence of
    a passage is therefore kept. Substrings never span documents. ``removed`` holds maximal ranges with an
    exclusive ``end``, which may split a multi-byte character.

    A null text is treated as empty, and texts are never truncated. Rows with a null or duplicate id are
    handled by :func:`~sliceworks.llm.documents.deduplicate_by_id`. Other columns are ignored, and an empty input
    returns no rows.
    """
    texts = _select_text_bytes(deduplicate_by_id(docs.select("doc_id", "text")))
    spans = _collect_duplicate_spans(texts, min_length, part_bytes)
    texts_with_spans = texts.join(spans, "doc_id", "left").select(
        "doc_id", "spans", "data"
    )
    return map_slices(
        texts_with_spans,
        _remove_spans,
        "doc_id bigint, removed array<struct<start: bigint, end: bigint>>, kept binary",
    )


def drop_duplicate_substrings(
    docs: DataFrame, min_length: int = MIN_REPEAT_BYTES, part_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Remove the passages found by :func:`find_duplicate_substrings`, returning documents any operator can consume.

    A character is removed only if all of its bytes are, so texts remain valid UTF-8. A fully duplicated document
    is left with an empty text. ``n_chars`` is updated if present; everything else, including null texts, is unchanged.
    """
    docs = deduplicate_by_id(docs)
    spans = _collect_duplicate_spans(_select_text_bytes(docs), min_length, part_bytes)
    docs_with_spans = docs.select("doc_id", row_as_struct(docs)).join(
        spans, "doc_id", "left"
    )
    data = when(isnotnull("spans"), col("row.text").cast("binary")).otherwise(lit(b""))
    schema = docs_with_spans.select(
        "row", lit(None).cast("string").alias("shortened")
    ).schema
    text_updates = map_slices(
        docs_with_spans.select("row", "spans", data.alias("data")),
        _remove_spans_from_rows,
        schema,
    )
    return apply_text_updates(text_updates, col("shortened"))


def _select_text_bytes(docs: DataFrame) -> DataFrame:
    return docs.select(
        col("doc_id").cast("long"), text_or_empty().cast("binary").alias("data")
    )


def _collect_duplicate_spans(
    texts: DataFrame, min_length: int, part_bytes: int
) -> DataFrame:
    """Return each ``doc_id`` that contains duplicate substrings, with their ``spans`` sorted by start offset."""
    if part_bytes < 8 * min_length:
        raise ValueError("part_bytes must be at least eight times min_length")
    duplicate_ranges = _find_duplicate_ranges(texts, min_length, part_bytes)
    return duplicate_ranges.groupBy("doc_id").agg(
        sort_array(collect_list(struct("start", "end"))).alias("spans")
    )


def _find_duplicate_ranges(texts: DataFrame, window: int, part_bytes: int) -> DataFrame:
    """Return the ``start`` to ``end`` ranges of each ``doc_id`` covered by duplicate windows. Ranges may overlap."""
    segments = texts.select("doc_id", lit(0).cast("long").alias("origin"), "data")
    duplicate_ranges = []
    with ScratchScope(texts.sparkSession) as scratch:
        for pass_number in count():
            dedup_pass = _DedupPass(pass_number, window, part_bytes)
            fragments = scratch.table(dedup_pass.route(segments, scratch))
            ranges, n_unresolved = scratch.counted_table(
                dedup_pass.judge(fragments), isnotnull("data")
            )
            scratch.release(fragments)
            duplicate_ranges.append(ranges.filter(isnull("data")).drop("data"))
            if not n_unresolved:
                return materialize(reduce(DataFrame.union, duplicate_ranges))
            segments = ranges.filter(isnotnull("data")).select(
                "doc_id", col("start").alias("origin"), "data"
            )


@dataclass(frozen=True)
class _DedupPass:
    """One deduplication pass over text segments, each holding the ``data`` of a ``doc_id`` from offset ``origin``."""

    number: int
    window: int
    part_bytes: int

    @property
    def anchor_length(self) -> int:
        """Anchor size in bytes: a third of a window in the first pass, and a full window in later passes.

        A third of a window rarely matches by chance and still yields long runs.
        """
        return self.window if self.number else -(-self.window // 3)

    @property
    def block(self) -> int:
        """Windows per block, the unit that keys a bucket. Later passes use so few that each part shrinks to a quarter."""
        return (
            self.part_bytes // (4 * self.window)
            if self.number
            else max(self.part_bytes // 32, 1)
        )

    def route(self, segments: DataFrame, scratch: ScratchScope) -> DataFrame:
        """Extract the fragments of each segment that may be duplicated, and assign each to a ``bucket``."""
        run_schema = "anchor bigint, recurs boolean, doc_id bigint, origin bigint, start bigint, n_windows bigint"
        runs = scratch.table(map_slices(segments, self._runs, run_schema))
        block_hash = xxhash64("doc_id", floor(col("start") / self.block))
        repeated_anchors = (
            runs.groupBy("anchor")
            .agg(
                F.min(block_hash).alias("bucket"),
                F.sum(col("recurs").cast("int") + 1).alias("n_uses"),
            )
            .filter("n_uses > 1")
        )
        runs_by_segment = scratch.table(
            skew_join(runs, repeated_anchors, ["anchor"])
            .groupBy("doc_id", "origin")
            .agg(
                sort_array(collect_list(struct("start", "n_windows", "bucket"))).alias(
                    "runs"
                )
            )
        )
        scratch.release(runs)
        segments_with_runs = segments.join(
            runs_by_segment, ["doc_id", "origin"]
        ).select("doc_id", "origin", "runs", "data")
        return map_slices(
            segments_with_runs,
            self._pieces,
            "bucket bigint, doc_id bigint, start bigint, data binary",
        )

    def judge(self, fragments: DataFrame) -> DataFrame:
        """Return duplicate ranges, with null ``data``, and unresolved ranges, with their ``data``.

        Unresolved ranges come from split buckets and must still be compared with the rest of their bucket.
        """
        n_bytes = F.sum(octet_length("data"))
        n_arrays = 1 + 2 * (fragments.agg(n_bytes).first()[0] or 0) // self.part_bytes
        part_counts = fragments.groupBy("bucket").agg(
            ceil(n_bytes / self.part_bytes).alias("n_parts")
        )
        salt = pmod(xxhash64("doc_id", "start", lit(self.number)), "n_parts")
        assigned = skew_join(
            fragments, part_counts.filter("n_parts > 1"), ["bucket"], "left"
        ).select(
            pmod(xxhash64("bucket", salt), lit(n_arrays)).alias("array"),
            isnotnull("n_parts").alias("is_split"),
            "doc_id",
            "start",
            "data",
        )
        grouped = assigned.repartition(
            get_default_parallelism(fragments.sparkSession), "array"
        ).groupBy("array")
        return grouped.applyInArrow(
            lambda rows: self._verdicts(rows),
            "doc_id bigint, start bigint, end bigint, data binary",
        )

    def _runs(
        self, doc_ids: pa.Array, origins: pa.Array, segments: pa.BinaryArray
    ) -> Columns:
        data, offsets = to_byte_buffer(segments)
        n_windows = np.maximum(np.diff(offsets) - self.window + 1, 0)
        n_blocks = -(-n_windows // self.block)
        block_starts = np.repeat(offsets[:-1], n_blocks) + self.block * concat_ranges(
            np.zeros_like(n_blocks), n_blocks
        )
        stops = offsets[:-1] + n_windows
        runs = find_anchor_runs(
            data, np.concatenate([block_starts, stops]), self.window, self.anchor_length
        )
        segment_idx = np.searchsorted(offsets, runs.first, "right") - 1
        origin = origins.to_numpy()[segment_idx]
        start = origin + runs.first - offsets[segment_idx]
        columns = [
            runs.anchor.view(np.int64),
            runs.recurs,
            doc_ids.to_numpy()[segment_idx],
            origin,
            start,
            runs.n_windows,
        ]
        within_segment = runs.first < stops[segment_idx]
        return [column[within_segment] for column in columns]

    def _pieces(
        self,
        doc_ids: pa.Array,
        origins: pa.Array,
        runs: pa.ListArray,
        segments: pa.BinaryArray,
    ) -> Columns:
        """Merge adjacent runs that share a block and a bucket into fragments, and extract their bytes."""
        segment_idx = np.repeat(np.arange(len(runs)), runs.value_lengths().to_numpy())
        start, n_windows, bucket = (
            field.to_numpy() for field in runs.flatten().flatten()
        )
        data, offsets = to_byte_buffer(segments)
        segment_pos = start - origins.to_numpy()[segment_idx]
        buffer_pos = offsets[segment_idx] + segment_pos
        can_merge = (
            (np.diff(buffer_pos) == n_windows[:-1])
            & (bucket[1:] == bucket[:-1])
            & (segment_pos[1:] % self.block != 0)
        )
        first_run = np.concatenate([[0], np.flatnonzero(~can_merge) + 1])
        lengths = np.add.reduceat(n_windows, first_run) + self.window - 1
        return [
            bucket[first_run],
            doc_ids.take(segment_idx[first_run]),
            start[first_run],
            _extract_substrings(data, buffer_pos[first_run], lengths),
        ]

    def _verdicts(self, fragments: pa.Table) -> pa.Table:
        fragments = fragments.sort_by([("doc_id", "ascending"), ("start", "ascending")])
        data, offsets = to_byte_buffer(fragments["data"].combine_chunks())
        is_window = np.zeros(len(data), bool)
        is_window[concat_ranges(offsets[:-1], np.diff(offsets) - self.window + 1)] = (
            True
        )

        # The fragments are sorted in corpus order, so a lower buffer position means an earlier occurrence.
        suffix_array = SuffixArray(data, self.window)
        positions = suffix_array.order[is_window[suffix_array.order]]
        lcp = suffix_array.common_prefixes(positions[:-1], positions[1:])
        is_duplicate = np.zeros(len(data), bool)
        is_duplicate[positions] = (
            longest_previous_factors(positions, lcp, self.window) > 0
        )

        transitions = (
            np.flatnonzero(
                (is_duplicate[1:] != is_duplicate[:-1])
                | (is_window[1:] != is_window[:-1])
            )
            + 1
        )
        bounds = np.union1d(transitions, offsets)
        buffer_pos = bounds[:-1]
        lengths = np.diff(bounds) + self.window - 1
        fragment_idx = np.searchsorted(offsets, buffer_pos, "right") - 1
        is_unresolved = (
            is_window[buffer_pos]
            & ~is_duplicate[buffer_pos]
            & fragments["is_split"].to_numpy()[fragment_idx]
        )
        start = (
            fragments["start"].to_numpy()[fragment_idx]
            + buffer_pos
            - offsets[fragment_idx]
        )
        unresolved_data = _extract_substrings(
            data, buffer_pos, lengths * is_unresolved
        ).take(pa.array(np.arange(len(buffer_pos)), mask=~is_unresolved))
        ranges = {
            "doc_id": fragments["doc_id"].take(fragment_idx),
            "start": start,
            "end": start + lengths,
            "data": unresolved_data,
        }
        return pa.table(ranges).filter(is_unresolved | is_duplicate[buffer_pos])


def _extract_substrings(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray
) -> pa.BinaryArray:
    return from_byte_buffer(
        data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
    )


def _remove_spans(
    doc_ids: pa.Array, spans: pa.ListArray, texts: pa.BinaryArray
) -> Columns:
    removed = [_merge_spans(doc_spans or ()) for doc_spans in spans.to_pylist()]
    return [
        doc_ids,
        removed,
        list(map(_remove_byte_ranges, texts.to_pylist(), removed)),
    ]


def _remove_spans_from_rows(
    rows: pa.Array, spans: pa.ListArray, texts: pa.BinaryArray
) -> Columns:
    def remove_from_text(text: bytes, doc_spans: list[dict[str, int]]) -> str:
        return _remove_byte_ranges(
            text,
            [_align_to_char_boundaries(text, *run) for run in _merge_spans(doc_spans)],
        ).decode(errors="replace")

    return [
        rows,
        [
            doc_spans and remove_from_text(text, doc_spans)
            for text, doc_spans in zip(texts.to_pylist(), spans.to_pylist())
        ],
    ]


def _merge_spans(spans: Iterable[dict[str, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent spans. The input must be sorted by start offset."""
    merged = []
    for span in spans:
        if merged and span["start"] <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(merged[-1][1], span["end"])
        else:
            merged.append((span["start"], span["end"]))
    return merged


def _remove_byte_ranges(text: bytes, runs: list[tuple[int, int]]) -> bytes:
    bounds = [0, *chain.from_iterable(runs), len(text)]
    return b"".join(text[start:end] for start, end in batched(bounds, 2))


def _align_to_char_boundaries(text: bytes, start: int, end: int) -> tuple[int, int]:
    """Shrink a byte range until both ends fall on UTF-8 character boundaries."""
    while start < end and text[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(text) and text[end] & 0xC0 == 0x80:
        end -= 1
    return start, end
