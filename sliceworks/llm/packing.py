"""Pack documents into training sequences with little padding, splitting only those longer than one sequence."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    transform,
    when,
)

from sliceworks.llm.batches import lengths_to_offsets
from sliceworks.llm.cutting_stock import cutting_plan, bucket_lengths
from sliceworks.llm.documents import deduplicate_by_id
from sliceworks.llm.tokens import TOKEN_ID_DTYPE, tokenize_into_chunks
from sliceworks.operators.serial import assign_sequential_ids
from sliceworks.workspace import materialize

MAX_SEQUENCE_TOKENS = 4096
N_LENGTH_BUCKETS = 256


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    max_tokens: int = MAX_SEQUENCE_TOKENS,
) -> DataFrame:
    """The :func:`~sliceworks.llm.tokens.token_pieces` of all documents, each with ``sequence_id`` and ``offset``.

    A null or empty text is the single token ``end_id``, and a long one is as many pieces as it needs. Pieces of
    equal length are placed in the order of their ids. Rows with a null or repeated id are treated as
    :func:`~sliceworks.llm.documents.identified` says. Other columns are ignored, and an empty table gives no rows.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text"))
    return assign_chunks_to_sequences(
        tokenize_into_chunks(texts, tokenizer_path, max_tokens, end_id), max_tokens
    )


def assign_chunks_to_sequences(
    chunks: DataFrame,
    max_tokens: int = MAX_SEQUENCE_TOKENS,
    n_classes: int = N_LENGTH_BUCKETS,
) -> DataFrame:
    """Assign each chunk, keyed by ``doc_id`` and ``start``, a ``sequence_id`` and ``offset`` based on its ``length``.

    Only the length histogram, at most ``max_tokens`` rows, is collected to the driver. The packing plan built
    from it maps chunks to sequences by their rank in length order. Both added columns start at 0, leave no gaps
    and overwrite existing columns of the same name.
    """
    chunks = materialize(chunks.drop("sequence_id", "offset"))
    histogram = sorted(chunks.groupBy("length").count().collect())
    if not histogram:
        return chunks.withColumns(
            {name: lit(0).cast("long") for name in ("sequence_id", "offset")}
        )
    lengths, counts = np.array(histogram).T
    if lengths[0] < 1 or lengths[-1] > max_tokens:
        raise ValueError(f"pieces must have from 1 to {max_tokens} tokens")
    widths, demand = bucket_lengths(lengths, counts, n_classes)
    slot_ranges = chunks.sparkSession.createDataFrame(
        _build_slot_ranges(cutting_plan(widths, demand, max_tokens), lengths, counts)
    )

    ranked = assign_sequential_ids(
        chunks.select("length", "doc_id", "start"),
        ["length", "doc_id", "start"],
        0,
        "rank",
    )
    # Safe to broadcast: the row count is bounded by the distinct lengths plus the entries in the plan's patterns.
    assigned = ranked.join(broadcast(slot_ranges), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    assigned = assigned.withColumn(
        "sequence_id", expr("first_sequence + (rank - first_rank) DIV per_sequence")
    )
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(desc("rank"))
    )
    positions = assigned.select(
        "doc_id",
        "start",
        "sequence_id",
        (cumulative_length - col("length")).alias("offset"),
    )
    return chunks.join(positions, ["doc_id", "start"])


def assemble_sequences(
    assigned_chunks: DataFrame, pad_id: int, max_tokens: int = MAX_SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per ``sequence_id`` with ``n_tokens``, padded ``ids``, and ``pieces`` for attention masking.

    A sequence is padded to ``max_tokens`` unless its length is a power of two, which already batches efficiently.
    """
    sorted_chunks = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = assigned_chunks.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_chunks.alias("parts")
    )
    ids = aggregate("parts", lit(b""), lambda acc, chunk: concat(acc, chunk["ids"]))
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens"))
        .otherwise(max_tokens)
        .cast("int")
    )
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return sequences.select(
        "sequence_id",
        "n_tokens",
        rpad(ids, padded_length * TOKEN_ID_DTYPE.itemsize, padding).alias("ids"),
        transform("parts", lambda chunk: chunk.dropFields("ids")).alias("pieces"),
    )


def _build_slot_ranges(
    plan: list[tuple[np.ndarray, int]], lengths: np.ndarray, counts: np.ndarray
) -> pa.Table:
    """Return the rank range that fills each length bucket's slots in each pattern, with one row per length in it."""
    patterns, pattern_counts = map(np.array, zip(*plan))
    bucket_idx, pattern_idx = np.nonzero(patterns.T)
    slots_per_sequence = patterns[pattern_idx, bucket_idx]
    rank_bounds = lengths_to_offsets(slots_per_sequence * pattern_counts[pattern_idx])
    length_bounds = lengths_to_offsets(counts)
    breakpoints = np.union1d(rank_bounds, length_bounds)[:-1]
    range_idx = np.searchsorted(rank_bounds, breakpoints, "right") - 1
    return pa.table(
        {
            "length": lengths[np.searchsorted(length_bounds, breakpoints, "right") - 1],
            "first_rank": rank_bounds[range_idx],
            "end_rank": rank_bounds[range_idx + 1],
            "per_sequence": slots_per_sequence[range_idx],
            "first_sequence": lengths_to_offsets(pattern_counts)[
                pattern_idx[range_idx]
            ],
        }
    )
