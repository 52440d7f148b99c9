"""Hamming-distance similarity self-join on 64-bit fingerprints, using pivot-based filtering.

A pivot is a fixed reference fingerprint, and a fingerprint's distance to it is one of its coordinates. By the
triangle inequality, the difference in any coordinate is a lower bound on the Hamming distance between two
fingerprints. This allows two kinds of pruning, neither of which produces false negatives:

* Partitioning: a set is split in two along a coordinate, with an overlap as wide as the distance threshold.
  Pairs across the split are never generated. Spark splits until a cell fits in a task, which then splits further.
* Filtering: the remaining pairs are pruned by their largest coordinate difference, and the candidates are verified.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import combinations_with_replacement, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    col,
    explode,
    floor,
    lit,
    median,
    sequence,
    xxhash64,
)

from sliceworks.operators.joins import skew_join
from sliceworks.parallel import get_default_parallelism
from sliceworks.workspace import ScratchScope, materialize

N_PIVOTS = 64

MAX_CELL_ROWS = 500_000
"""Number of distinct fingerprints that a task processes at a time. Their pivot distance table takes 32 MB."""

_SPLITS_PER_SHUFFLE = 4
_TILE_ROWS = 256
# Number of pivots compared for a whole tile at once. The rest are only compared for the remaining candidate pairs.
_TILE_PIVOTS = 8
# A split must reduce the work to at most this fraction; otherwise it would only duplicate rows.
_MAX_SPLIT_COST_RATIO = 0.9


def generate_pivots(n_pivots: int, seed: int = 0) -> np.ndarray:
    """Generate random pivots that are deterministic for a given seed."""
    return np.random.default_rng(seed).integers(0, 1 << 64, n_pivots, np.uint64)


def hamming_similarity_join(
    points: DataFrame, max_distance: int, cell_rows: int = MAX_CELL_ROWS
) -> DataFrame:
    """Return all pairs of ``node`` ids whose ``fingerprint`` values differ in at most ``max_distance`` bits.

    Each pair is an edge with ``source`` less than ``target``. The fingerprints must be distinct, which bounds
    the degree of each node by the size of a Hamming ball.
    """

    def find_edges_in_cell(cell: pa.Table) -> pa.Table:
        pairs = find_similar_pairs(
            cell["fingerprint"].to_numpy().view(np.uint64), max_distance
        )
        source, target = np.sort(cell["node"].to_numpy()[pairs], axis=0)
        return pa.table({"source": source, "target": target})

    spark = points.sparkSession
    with ScratchScope(spark) as scratch:
        cells = _partition_into_cells(
            points.select(col("node").cast("long"), "fingerprint"),
            max_distance,
            cell_rows,
            scratch,
        )
        # The rows are small but expensive to process, so repartition explicitly to prevent size-based coalescing.
        grouped_cells = cells.repartition(
            get_default_parallelism(spark), "cell"
        ).groupBy("cell")
        return materialize(
            grouped_cells.applyInArrow(
                find_edges_in_cell, "source bigint, target bigint"
            ).distinct()
        )


def _partition_into_cells(
    points: DataFrame, max_distance: int, cell_rows: int, scratch: ScratchScope
) -> DataFrame:
    """Partition the points into overlapping cells so that every pair within ``max_distance`` shares a ``cell``."""
    # Regardless of the data, half of the bits are expected to differ from a random pivot.
    root_columns = {
        "cell": lit(0),
        "medians": lit([32] * _SPLITS_PER_SHUFFLE),
        "parent_rows": lit(float("inf")),
    }
    pending_points = points.withColumns(root_columns)
    finished_cells = []
    for step in count(1):
        cells = scratch.table(
            _split_cells(pending_points, _pivot_distances(step), max_distance)
        )
        cell_stats = cells.groupBy("cell", "parent_rows").agg(
            F.count("*").alias("n_rows"),
            array(*map(median, _pivot_distances(step + 1))).alias("medians"),
        )
        needs_split = col("n_rows").between(
            cell_rows + 1, _MAX_SPLIT_COST_RATIO * col("parent_rows")
        )
        oversized_cells, n_oversized = scratch.counted_table(
            cell_stats.filter(needs_split).select(
                "cell", "medians", col("n_rows").alias("parent_rows")
            )
        )
        cells = cells.drop("parent_rows")
        if not n_oversized:
            return reduce(DataFrame.unionByName, finished_cells, cells)
        finished_cells.append(skew_join(cells, oversized_cells, ["cell"], "left_anti"))
        pending_points = skew_join(cells, oversized_cells, ["cell"])


def _pivot_distances(step: int) -> list[Column]:
    pivots = generate_pivots(_SPLITS_PER_SHUFFLE, seed=step).view(np.int64)
    return [
        bit_count(col("fingerprint").bitwiseXOR(pivot)) for pivot in pivots.tolist()
    ]


def _split_cells(
    points: DataFrame, coordinates: list[Column], max_distance: int
) -> DataFrame:
    """Split each cell at each of its ``medians``, replicating points in the overlap to both sides."""
    for index, coordinate in enumerate(coordinates):
        near_max = floor(col("medians")[index]) + (max_distance - 1) // 2
        sides = sequence(
            (coordinate > near_max).cast("int"),
            (coordinate > near_max - max_distance).cast("int"),
        )
        points = points.withColumn("side", explode(sides)).withColumn(
            "cell", xxhash64("cell", "side")
        )
    return points.select("cell", "node", "fingerprint", "parent_rows")


def find_similar_pairs(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the indices of all fingerprint pairs within ``max_distance`` in one cell, with shape ``(2, n_pairs)``."""
    table = np.stack(
        [np.bitwise_count(fingerprints ^ pivot) for pivot in generate_pivots(N_PIVOTS)]
    )
    table = table.view(np.int8)
    encoded_pairs = [np.empty(0, np.int64)]
    for leaf in _iter_leaf_cells(table, max_distance):
        tiles = np.split(leaf, range(_TILE_ROWS, len(leaf), _TILE_ROWS))
        for rows, columns in combinations_with_replacement(tiles, 2):
            left, right = _survivors(table, rows, columns, max_distance)
            is_match = (
                np.bitwise_count(fingerprints[left] ^ fingerprints[right])
                <= max_distance
            )
            encoded_pairs.append((left * len(fingerprints) + right)[is_match])
    return np.stack(
        np.divmod(np.unique(np.concatenate(encoded_pairs)), len(fingerprints))
    )


def _iter_leaf_cells(table: np.ndarray, max_distance: int) -> Iterator[np.ndarray]:
    """Yield leaf cells by splitting on successive pivots, each at the threshold that leaves the fewest pairs."""
    stack = [(np.arange(table.shape[1]), _TILE_PIVOTS)]
    while stack:
        rows, pivot = stack.pop()
        if len(rows) <= _TILE_ROWS or pivot == len(table):
            yield rows
            continue
        distances = table[pivot, rows]
        cumulative_counts = np.cumsum(
            np.bincount(distances, minlength=65 + max_distance)
        )
        split_costs = (
            cumulative_counts[max_distance:] ** 2
            + (len(rows) - cumulative_counts[:65]) ** 2
        )
        threshold = int(split_costs.argmin())
        sides = [
            rows[distances <= threshold + max_distance],
            rows[distances > threshold],
        ]
        should_split = split_costs[threshold] <= _MAX_SPLIT_COST_RATIO * len(rows) ** 2
        stack += [(side, pivot + 1) for side in (sides if should_split else [rows])]


def _survivors(
    table: np.ndarray, rows: np.ndarray, columns: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the candidate pairs, with row < column, in which no coordinate differs by more than ``max_distance``."""
    lower_bound = np.zeros((len(rows), len(columns)), np.int8)
    for distances in table[:_TILE_PIVOTS]:
        np.maximum(
            lower_bound,
            np.abs(distances[rows, None] - distances[columns]),
            out=lower_bound,
        )
    row_idx, column_idx = np.divmod(
        np.flatnonzero(lower_bound <= max_distance), len(columns)
    )
    is_ordered = rows[row_idx] < columns[column_idx]
    left = rows[row_idx[is_ordered]]
    right = columns[column_idx[is_ordered]]
    is_candidate = np.abs(table[:, left] - table[:, right]).max(axis=0) <= max_distance
    return left[is_candidate], right[is_candidate]
