"""Distributed algorithms for a single graph of any size, given as edges from ``source`` to ``target``.

The number of iterations is logarithmic in the length of the longest path. Each iteration is materialized to
shared storage, which truncates the query plan and limits recomputation after executor loss to one iteration.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, xxhash64

from sliceworks.operators.joins import pair_join, skew_join
from sliceworks.workspace import ScratchScope, materialize


def shortest_hops(edges: DataFrame) -> DataFrame:
    """Return the minimum ``hops`` for every ``source`` and ``target`` pair connected by a path.

    Uses path doubling: once all distances up to ``k`` are known, each remaining distance up to ``2k``
    is a path of exactly ``k`` hops followed by a known path.
    """
    with ScratchScope(edges.sparkSession) as scratch:
        distances, n_frontier = scratch.counted_table(
            edges.select("source", "target", lit(1).alias("hops")).distinct()
        )
        max_hops = 1
        while n_frontier:
            frontier = distances.filter(col("hops") == max_hops).select(
                "source", col("target").alias("via")
            )
            extensions = distances.select(
                col("source").alias("via"),
                "target",
                (col("hops") + max_hops).alias("hops"),
            )
            paths = distances.unionByName(
                pair_join(frontier, extensions, ["via"]).drop("via")
            )
            shortest = paths.groupBy("source", "target").agg(
                F.min("hops").alias("hops")
            )
            previous_distances, max_hops = distances, 2 * max_hops
            distances, n_frontier = scratch.counted_table(
                shortest, col("hops") == max_hops
            )
            scratch.release(previous_distances)
        return materialize(distances)


def connected_groups(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the minimum node (``group_id``) and ``group_size`` of its weakly connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node is replaced by the lowest-hash node in
    its neighbourhood until no edges remain. The edge count shrinks geometrically, and a high-degree node costs only
    a partially aggregated minimum.
    """
    edges = edges.filter(col("source") != col("target"))
    node_type = edges.schema["source"].dataType.simpleString()
    local_root_schema = f"node {node_type}, leader {node_type}, rank bigint"
    with ScratchScope(edges.sparkSession) as scratch:
        contractions, n_edges = [], 1
        while n_edges:
            ranks = {
                f"{endpoint}_rank": xxhash64(lit(len(contractions)), endpoint)
                for endpoint in ("source", "target")
            }
            local_roots = edges.withColumns(ranks).mapInArrow(
                _find_local_roots, local_root_schema
            )
            roots = scratch.table(
                local_roots.groupBy("node").agg(
                    min_by("leader", "rank").alias("leader")
                )
            )
            contractions.append(roots)
            contracted = _replace_with_root(
                _replace_with_root(edges, "source", roots), "target", roots
            )
            edges, n_edges = scratch.counted_table(
                contracted.filter("source <> target").distinct()
            )

        # Compose the contractions from last (smallest) to first to keep the total work linear.
        roots = contractions.pop()
        for contraction in reversed(contractions):
            roots = _replace_with_root(contraction, "leader", roots)
        roots = materialize(roots)
    members = _replace_with_root(
        nodes.select("node", col("node").alias("leader")), "leader", roots
    )
    components = members.groupBy("leader").agg(
        F.min("node").alias("group_id"), count("*").alias("group_size")
    )
    return skew_join(members, components, ["leader"]).select(
        "node", "group_id", "group_size"
    )


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-ranked node in its connected component within each batch of edges."""
    for edges in batches:
        endpoints = pa.concat_arrays([edges["source"], edges["target"]])
        ranks = pa.concat_arrays([edges["source_rank"], edges["target_rank"]])
        nodes = (
            pa.table({"node": endpoints, "rank": ranks})
            .group_by(["node", "rank"])
            .aggregate([])
            .sort_by("rank")
        )
        source, target = pc.index_in(endpoints, nodes["node"]).to_numpy().reshape(2, -1)
        root_indices = np.arange(len(nodes))
        while (root_indices[source] != root_indices[target]).any():
            lower, higher = np.sort(
                [root_indices[source], root_indices[target]], axis=0
            )
            np.minimum.at(root_indices, higher, lower)
            while (root_indices != root_indices[root_indices]).any():
                root_indices = root_indices[root_indices]
        roots = nodes.take(root_indices)
        yield from pa.table(
            {"node": nodes["node"], "leader": roots["node"], "rank": roots["rank"]}
        ).to_batches()


def _replace_with_root(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmatched nodes unchanged."""
    joined = df.join(roots.toDF(column, "_leader"), column, "left")
    return joined.withColumn(column, coalesce("_leader", column)).select(*df.columns)
