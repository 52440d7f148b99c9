"""Partition documents into size-balanced shards with similar metadata, using the leaves of a k-d tree."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from itertools import groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    expr,
    floor,
    isnull,
    lit,
    octet_length,
    shiftleft,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    NumericType,
    TimestampNTZType,
    TimestampType,
)

from sliceworks.llm.documents import deduplicate_by_id, named, text_or_empty
from sliceworks.operators.joins import skew_join
from sliceworks.operators.serial import assign_sequential_ids
from sliceworks.workspace import ScratchScope

TARGET_SHARD_BYTES = 1 << 30
SHARD_DIMENSIONS = ("lang", "source", "n_chars")

# Duplicate texts are colocated as long as they fill at most this fraction of a shard.
_MAX_GROUP_SHARE = 0.25
# Histogram rows collected per iteration of the median search, unless the per-node minimum requires more.
_HISTOGRAM_BINS = 4096
_MIN_BINS_PER_NODE = 16
# A sort key is a quantized coordinate followed by a tiebreaker hash.
_COORDINATE_BITS = 30
_TIEBREAK_BITS = 32


def assign_shards(
    docs: DataFrame,
    target_bytes: int = TARGET_SHARD_BYTES,
    n_shards: int | None = None,
    dimensions: Sequence[str] = SHARD_DIMENSIONS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return each ``doc_id`` with its ``size``, ``shard``, ``slot`` and the ``keep`` columns.

    The size is the UTF-8 byte length of the text plus one, and the slot is the position within the shard, ordered
    by id. The shard count is ``n_shards`` if given, and is otherwise derived from ``target_bytes``. Each tree node
    is split at the exact weighted median of its widest dimension, relative to the corpus range; a node with an odd
    number of leaves is split proportionally.

    Ties on a dimension are broken by a hash, so even a single source is distributed evenly. Duplicate texts take
    the coordinates of their smallest id and share a shard, unless they would fill over a quarter of one. Texts are
    never split, so very long ones can leave shards skewed or empty. A null text is treated as empty, and a null
    coordinate sorts first. Rows with a null or duplicate id are handled by
    :func:`~sliceworks.llm.documents.deduplicate_by_id`. Other columns are ignored, an output column overwrites a
    ``keep`` column of the same name, and an empty input returns no rows.
    """
    coordinates = [
        _to_coordinate(named(name), docs.schema[name].dataType) for name in dimensions
    ]
    passthrough_columns = [
        name for name in keep if name.lower() not in ("doc_id", "size", "shard", "slot")
    ]
    doc_metadata = deduplicate_by_id(docs).select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        xxhash64(text_or_empty()).alias("text_hash"),
        array(*coordinates).alias("point"),
        struct("doc_id", *map(named, passthrough_columns)).alias("carried"),
    )
    with ScratchScope(docs.sparkSession) as scratch:
        doc_metadata = scratch.table(doc_metadata)
        total_bytes = doc_metadata.agg(F.sum("size")).first()[0] or 0
        n_shards = n_shards or max(-(-total_bytes // target_bytes), 1)
        points = scratch.table(
            _colocate_duplicates(
                doc_metadata, _MAX_GROUP_SHARE * total_bytes / n_shards
            )
        )
        ranked = assign_sequential_ids(
            _build_kd_tree(points, n_shards, len(dimensions), scratch),
            ["shard", "doc_id"],
            0,
            "rank",
        )
    # Small enough to broadcast: one row per shard.
    first_ranks = broadcast(
        ranked.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    )
    slot = col("rank") - col("first_rank")
    return ranked.join(first_ranks, "shard").select(
        "carried.*", "size", "shard", slot.alias("slot")
    )


def _to_coordinate(value: Column, data_type: DataType) -> Column:
    """Map a column to a coordinate. Numeric, boolean and temporal values keep their order; other values are hashed."""
    if isinstance(data_type, DateType | TimestampType | TimestampNTZType):
        return value.cast("timestamp").cast("double")
    if isinstance(data_type, NumericType | BooleanType):
        return when(F.abs(value.cast("double")) < 1e300, value.cast("double"))
    return when(value.isNotNull(), F.hash(value.cast("string")).cast("double"))


def _colocate_duplicates(doc_metadata: DataFrame, max_group_bytes: float) -> DataFrame:
    """Give duplicate texts the same ``point`` and ``tie`` so that no split can separate them."""
    groups = doc_metadata.groupBy("text_hash").agg(
        F.min("doc_id").alias("doc_id"), F.sum("size").alias("group_bytes")
    )
    representatives = groups.filter(col("group_bytes") <= max_group_bytes).join(
        doc_metadata.drop("text_hash"), "doc_id"
    )
    shared_points = representatives.filter("group_bytes > size").select(
        "text_hash", col("point").alias("shared_point")
    )
    tiebreaker = when(isnull("shared_point"), xxhash64("doc_id")).otherwise(
        col("text_hash")
    )
    return skew_join(doc_metadata, shared_points, ["text_hash"], "left").select(
        "doc_id",
        "size",
        "carried",
        coalesce("shared_point", "point").alias("point"),
        shiftrightunsigned(tiebreaker, 64 - _TIEBREAK_BITS).alias("tie"),
        lit(0).alias("shard"),
    )


@dataclass
class _SplitSearch:
    """State of the split-point search for the node whose leaves start at ``shard``.

    The last key of the left child lies between ``first_key`` and ``last_key``, ``wanted`` bytes into that range.
    """

    shard: int
    right_shard: int
    dimension: int
    low: float
    width: float
    wanted: float
    first_key: int = 0
    last_key: int = (1 << _COORDINATE_BITS + _TIEBREAK_BITS) - 1
    is_settled: bool = False

    def narrow(self, bins: Sequence[Row]) -> None:
        """Narrow the key range to the bin containing the target byte offset.

        Once a single key remains, it is assigned to the side that minimizes the imbalance.
        """
        for bin_row in bins:
            if self.wanted <= bin_row.size or bin_row is bins[-1]:
                break
            self.wanted -= bin_row.size
        self.first_key, self.last_key = bin_row.first_key, bin_row.last_key
        self.is_settled = self.first_key == self.last_key
        if self.is_settled and 2 * self.wanted < bin_row.size:
            self.last_key -= 1


def _build_kd_tree(
    points: DataFrame, n_shards: int, n_dimensions: int, scratch: ScratchScope
) -> DataFrame:
    """Build the tree one level at a time. A node's id is its first ``shard``, so a leaf's id is its shard number."""
    leaf_counts, scales = {0: n_shards}, None
    while any(n > 1 for n in leaf_counts.values()):
        splits, child_leaf_counts = [], {}
        for node in _collect_node_bounds(points, n_dimensions):
            widths = [
                (high or 0) - (low or 0) for low, high in zip(node.lows, node.highs)
            ]
            scales = scales or [width or 1 for width in widths]
            if (n := leaf_counts.get(node.shard, 1)) > 1:
                widest_dim = max(
                    range(n_dimensions), key=lambda d: widths[d] / scales[d]
                )
                low, width, n_left = (
                    node.lows[widest_dim] or 0.0,
                    widths[widest_dim] or 1.0,
                    n // 2,
                )
                splits.append(
                    _SplitSearch(
                        node.shard,
                        node.shard + n_left,
                        widest_dim,
                        low,
                        width,
                        node.size * n_left / n,
                    )
                )
                child_leaf_counts |= {
                    node.shard: n_left,
                    node.shard + n_left: n - n_left,
                }
        if not splits:
            break
        _find_medians(points, splits)
        child_shard = when(col("key") > col("last_key"), col("right_shard")).otherwise(
            col("shard")
        )
        previous_points = points
        points = scratch.table(
            _with_split_keys(points, splits)
            .withColumn("shard", child_shard.cast("int"))
            .select(*points.columns)
        )
        scratch.release(previous_points)
        leaf_counts = child_leaf_counts
    return points


def _collect_node_bounds(points: DataFrame, n_dimensions: int) -> list[Row]:
    """Collect one row per node with its total bytes and its min and max on every dimension."""
    axes = [col("point")[dimension] for dimension in range(n_dimensions)]
    lows = array(*map(F.min, axes)).alias("lows")
    highs = array(*map(F.max, axes)).alias("highs")
    return (
        points.groupBy("shard").agg(F.sum("size").alias("size"), lows, highs).collect()
    )


def _find_medians(points: DataFrame, splits: Sequence[_SplitSearch]) -> None:
    """Narrow each split in place to a single key, using byte-weighted histograms to avoid shuffling documents."""
    while pending_splits := {
        split.shard: split for split in splits if not split.is_settled
    }:
        n_bins = max(_HISTOGRAM_BINS // len(pending_splits), _MIN_BINS_PER_NODE)
        histogram = (
            _with_split_keys(points, list(pending_splits.values()))
            .filter("key BETWEEN first_key AND last_key")
            .groupBy(
                "shard",
                expr(
                    f"(key - first_key) DIV ((last_key - first_key) DIV {n_bins} + 1)"
                ),
            )
            .agg(
                F.sum("size").alias("size"),
                F.min("key").alias("first_key"),
                F.max("key").alias("last_key"),
            )
        )
        for shard, bins in groupby(
            sorted(histogram.collect()), key=lambda bin_row: bin_row.shard
        ):
            pending_splits[shard].narrow(list(bins))


def _with_split_keys(points: DataFrame, splits: Sequence[_SplitSearch]) -> DataFrame:
    """Join each point to its node's split and add its sort ``key``. Splits are broadcast, being fewer than shards."""
    splits_df = points.sparkSession.createDataFrame(
        pa.Table.from_pylist([asdict(split) for split in splits])
    )
    normalized = (col("point")[col("dimension").cast("int")] - col("low")) / col(
        "width"
    )
    quantized = floor(coalesce(normalized, lit(0)) * ((1 << _COORDINATE_BITS) - 1))
    key = shiftleft(quantized, _TIEBREAK_BITS) + col("tie")
    return points.join(broadcast(splits_df), "shard", "left").withColumn("key", key)
