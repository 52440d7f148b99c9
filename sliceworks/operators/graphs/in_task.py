"""In-memory algorithms for graphs already verified to be small.

Each graph is packed into one row, and a Spark task processes a whole Arrow batch of such rows as one
disconnected graph. The functions mirror those in :mod:`sliceworks.operators.graphs.by_joins`.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
)

from sliceworks.parallel import repartition_evenly

_SOURCES_PER_GROUP = 64


class _GraphBatch(NamedTuple):
    """Flattened nodes, edges as two arrays of node indices, each node's row index, and each row's source group."""

    nodes: pa.StructArray
    parent: np.ndarray
    child: np.ndarray
    owner: np.ndarray
    shares: np.ndarray

    def names(self, indices: Sequence[int]) -> pa.Array:
        return self.nodes.field("task_id").take(np.asarray(indices, np.int64))


def finish_times(nodes: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Return each node's ``cost`` and ``finish``, the highest total cost of a path ending at it.

    ``finish`` is null on or downstream of a cycle.
    """

    def process_batch(batch: _GraphBatch) -> Iterator[tuple]:
        cost = batch.nodes.field("cost").to_numpy()
        finish, is_blocked = _topological_sweep(batch.parent, batch.child, cost)
        yield np.arange(len(cost)), pa.array(cost), pa.array(finish, mask=is_blocked)

    return _map_graph_batches(nodes, graph, process_batch, "cost bigint, finish bigint")


def descendants(nodes: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Return the nodes reachable from each node flagged ``is_source``."""

    def process_batch(batch: _GraphBatch) -> Iterator[tuple]:
        return (
            (reached, batch.names(origins))
            for reached, origins in _multi_source_search(batch)
        )

    return _map_graph_batches(
        nodes, graph, process_batch, "source_id string", by_sources=True
    )


def descendant_counts(nodes: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Count each ``is_source`` node's descendants (``n_reached``) and those flagged ``is_marked`` (``n_marked``).

    A source does not count itself, and sources that reach no other node are omitted.
    """

    def process_batch(batch: _GraphBatch) -> Iterator[tuple]:
        is_marked = np.asarray(batch.nodes.field("is_marked"))
        n_reached, n_marked = np.zeros((2, len(is_marked)), np.int64)
        for reached, origins in _multi_source_search(batch):
            np.add.at(n_reached, origins[reached != origins], 1)
            np.add.at(n_marked, origins[(reached != origins) & is_marked[reached]], 1)
        sources = np.flatnonzero(n_reached)
        yield sources, pa.array(n_reached[sources]), pa.array(n_marked[sources])

    return _map_graph_batches(
        nodes,
        graph,
        process_batch,
        "n_reached bigint, n_marked bigint",
        by_sources=True,
    )


def cycles(nodes: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Return the nodes on a cycle, labelled with the minimum ``task_id`` in their strongly connected component.

    Uses Kosaraju's algorithm.
    """

    def process_batch(batch: _GraphBatch) -> Iterator[tuple]:
        _, is_blocked = _topological_sweep(
            batch.parent, batch.child, np.zeros(len(batch.nodes), np.int64)
        )
        parent = batch.parent[is_blocked[batch.parent]]
        child = batch.child[is_blocked[batch.parent]]
        children = _build_adjacency_list(parent, child)
        parents = _build_adjacency_list(child, parent)
        assigned, members, labels = set(), [], []
        for node in reversed(_dfs_postorder(children, list(children), set())):
            component = _dfs_postorder(parents, [node], assigned)
            if len(component) > 1 or (component and node in parents[node]):
                members += component
                labels += [pc.min(batch.names(component)).as_py()] * len(component)
        yield members, pa.array(labels, pa.string())

    return _map_graph_batches(nodes, graph, process_batch, "cycle_id string")


def _map_graph_batches(
    nodes: DataFrame,
    graph: Sequence[str],
    process_batch: Callable[[_GraphBatch], Iterator[tuple]],
    added_schema: str,
    by_sources: bool = False,
) -> DataFrame:
    """Apply ``process_batch``, which yields node indices and one array per column in ``added_schema``.

    With ``by_sources``, each graph is replicated once per group of sources and distributed across Spark tasks.
    """

    def process_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            row_indices = record_batch["nodes"].value_parent_indices().to_numpy()
            batch = _build_graph_batch(
                record_batch["nodes"].flatten(),
                row_indices,
                record_batch["share"].to_numpy(),
            )
            for node_indices, *columns in process_batch(batch):
                keys = [
                    record_batch[name].take(
                        row_indices[np.asarray(node_indices, np.int64)]
                    )
                    for name in graph
                ]
                yield pa.RecordBatch.from_arrays(
                    [*keys, batch.names(node_indices), *columns], output_columns
                )

    output_columns = [
        *graph,
        "task_id",
        *(column.split()[0] for column in added_schema.split(",")),
    ]
    node_list = collect_list(
        struct(*(name for name in nodes.columns if name not in graph))
    )
    if by_sources:
        n_source_groups = ceil(count_if("is_source") / _SOURCES_PER_GROUP).alias(
            "n_shares"
        )
        packed = (
            nodes.groupBy(*graph)
            .agg(sort_array(node_list).alias("nodes"), n_source_groups)
            .filter("n_shares > 0")
        )
        packed = repartition_evenly(
            packed.withColumn("share", explode(sequence(lit(0), col("n_shares") - 1)))
        )
    else:
        packed = nodes.groupBy(*graph).agg(
            node_list.alias("nodes"), lit(0).alias("share")
        )
    return packed.mapInArrow(
        process_partition,
        f"{nodes.select(*graph, 'task_id').schema.toDDL()}, {added_schema}",
    )


def _multi_source_search(batch: _GraphBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield reached nodes and their sources. A bitmask with one bit per source lets one traversal cover a group."""
    sources = np.flatnonzero(batch.nodes.field("is_source"))
    source_rows = batch.owner[sources]
    source_groups, bits = np.divmod(
        np.arange(len(sources)) - np.searchsorted(source_rows, source_rows),
        _SOURCES_PER_GROUP,
    )
    sources, source_rows, bits = (
        values[source_groups == batch.shares[source_rows]]
        for values in (sources, source_rows, bits)
    )
    source_masks = {
        source: 1 << bit for source, bit in zip(sources.tolist(), bits.tolist())
    }

    children = _build_adjacency_list(batch.parent, batch.child)
    masks = [0] * len(batch.nodes)
    # Reverse postorder visits parents before children, so only cycles cause a node to be revisited.
    queue = deque(reversed(_dfs_postorder(children, list(source_masks), set())))
    queued = set(queue)
    while queue:
        queued.remove(node := queue.popleft())
        propagated_mask = masks[node] | source_masks.get(node, 0)
        for child in children[node]:
            if propagated_mask & ~masks[child] and child not in queued:
                queue.append(child)
                queued.add(child)
            masks[child] |= propagated_mask

    masks = np.array(masks, np.uint64)
    for bit in np.unique(bits).tolist():
        reached = np.flatnonzero(masks >> bit & 1)
        yield reached, sources[bits == bit][
            np.searchsorted(source_rows[bits == bit], batch.owner[reached])
        ]


def _build_graph_batch(
    nodes: pa.StructArray, row_indices: np.ndarray, source_groups: np.ndarray
) -> _GraphBatch:
    """Resolve parent IDs to node indices within the same graph, dropping undefined parents."""
    parent_ids = nodes.field("parents")
    child = parent_ids.value_parent_indices().to_numpy()
    encoded_ids = pa.concat_arrays(
        [nodes.field("task_id"), parent_ids.flatten()]
    ).dictionary_encode()
    keys = (
        np.concatenate([row_indices, row_indices[child]]) * len(encoded_ids.dictionary)
        + encoded_ids.indices.to_numpy()
    )
    parent = (
        pc.index_in(keys[len(nodes) :], pa.array(keys[: len(nodes)]))
        .fill_null(-1)
        .to_numpy()
    )
    return _GraphBatch(
        nodes, parent[parent >= 0], child[parent >= 0], row_indices, source_groups
    )


def _topological_sweep(
    parent: np.ndarray, child: np.ndarray, cost: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Process nodes by topological level. Return their finish times and a mask of the nodes blocked by a cycle."""
    finish = cost.copy()
    while True:
        is_blocked = np.zeros(len(cost), bool)
        is_blocked[child] = True
        is_parent_ready = ~is_blocked[parent]
        if not is_parent_ready.any():
            return finish, is_blocked
        np.maximum.at(
            finish,
            child[is_parent_ready],
            finish[parent[is_parent_ready]] + cost[child[is_parent_ready]],
        )
        parent = parent[~is_parent_ready]
        child = child[~is_parent_ready]


def _build_adjacency_list(
    sources: np.ndarray, targets: np.ndarray
) -> dict[int, list[int]]:
    neighbours = defaultdict(list)
    for source, target in zip(sources.tolist(), targets.tolist()):
        neighbours[source].append(target)
    return neighbours


def _dfs_postorder(
    neighbours: dict[int, list[int]], start_nodes: list[int], visited: set[int]
) -> list[int]:
    """Return the unvisited nodes in depth-first postorder from ``start_nodes``, adding them to ``visited``."""
    postorder, stack = [], [(None, iter(start_nodes))]
    while stack:
        next_node = next((node for node in stack[-1][1] if node not in visited), None)
        if next_node is None:
            postorder.append(stack.pop()[0])
        else:
            visited.add(next_node)
            stack.append((next_node, iter(neighbours[next_node])))
    return postorder[:-1]
