"""Distributed algorithms for graphs of any size, implemented as iterative joins.

``nodes`` has the ``graph`` key columns, ``task_id`` and a ``parents`` array. Each iteration is materialized to
shared storage, which truncates the query plan and limits recomputation after executor loss to one iteration.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, explode, least, lit, struct

from sliceworks.operators.graphs.paths import longest_paths
from sliceworks.workspace import ScratchScope, materialize, materialize_and_count


def _build_edges(nodes: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Build an edge from each defined ``task_id`` to every ``next_id`` that lists it as a parent."""
    declared_edges = nodes.select(
        *graph, col("task_id").alias("next_id"), explode("parents").alias("task_id")
    )
    return materialize(declared_edges.join(nodes, [*graph, "task_id"], "left_semi"))


def _follow_edges(df: DataFrame, edges: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Propagate each row along every outgoing edge of its ``task_id``."""
    joined = df.join(edges.select(*graph, "task_id", "next_id"), [*graph, "task_id"])
    return joined.withColumn("task_id", col("next_id")).select(*df.columns)


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.withColumns({"task_id": col("next_id"), "next_id": col("task_id")})


def _find_reachable(
    sources: DataFrame, edges: DataFrame, graph: Sequence[str]
) -> DataFrame:
    """Find the nodes reachable from each source in one or more hops, using breadth-first search."""
    frontier = sources.select(*graph, "task_id", col("task_id").alias("source_id"))
    visited = frontier.limit(0)
    while True:
        unvisited = (
            _follow_edges(frontier, edges, graph)
            .distinct()
            .join(visited, visited.columns, "left_anti")
        )
        frontier, n_new = materialize_and_count(unvisited)
        if not n_new:
            return visited
        visited = visited.unionByName(frontier)


def finish_times(nodes: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Return each node's ``cost`` and ``finish``, the highest total cost of a path ending at it.

    ``finish`` is null on or downstream of a cycle.
    """
    nodes = materialize(nodes)
    node_key = struct(*graph, "task_id")
    costs = nodes.select(node_key.alias("node"), "cost")
    child_key = struct(*graph, col("next_id").alias("task_id"))
    edges = _build_edges(nodes, graph).select(
        child_key.alias("node"), node_key.alias("parent")
    )
    paths = (
        edges.join(costs, "node")
        .unionByName(costs, allowMissingColumns=True)
        .withColumnRenamed("cost", "length")
    )
    return costs.join(longest_paths(paths), "node").select(
        "node.*", "cost", col("length").alias("finish")
    )


def descendants(nodes: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Return the nodes reachable from each node flagged ``is_source``."""
    nodes = materialize(nodes)
    return _find_reachable(nodes.filter("is_source"), _build_edges(nodes, graph), graph)


def descendant_counts(nodes: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Count each ``is_source`` node's descendants (``n_reached``) and those flagged ``is_marked`` (``n_marked``).

    A source does not count itself, and sources that reach no other node are omitted.
    """
    nodes = materialize(nodes)
    reachable = _find_reachable(
        nodes.filter("is_source"), _build_edges(nodes, graph), graph
    ).filter("task_id <> source_id")
    by_source = reachable.join(nodes, [*graph, "task_id"]).groupBy(
        *graph, col("source_id").alias("task_id")
    )
    return by_source.agg(
        count("*").alias("n_reached"), count_if("is_marked").alias("n_marked")
    )


def cycles(nodes: DataFrame, graph: Sequence[str]) -> DataFrame:
    """Return the nodes on a cycle, labelled with the minimum ``task_id`` in their strongly connected component.

    Each node is coloured with the minimum ID among itself and its ancestors. A node that keeps its own colour
    is a root, and forms a component with the nodes of that colour that reach it. These components are removed
    and the process repeats on the remaining graph.
    """
    node_key = [*graph, "task_id"]
    cycle_nodes = nodes.select(*node_key, col("task_id").alias("source_id")).limit(0)
    edges = _build_edges(nodes, graph)
    with ScratchScope(nodes.sparkSession) as scratch:
        while (edges := _trim_acyclic_edges(edges, graph, scratch)) is not None:
            colours = _find_min_ancestors(edges, graph, scratch)
            next_colours = colours.withColumnRenamed("task_id", "next_id")
            edges = scratch.table(
                edges.join(colours, node_key).join(
                    next_colours, [*graph, "next_id", "colour"]
                )
            )
            roots = colours.filter(col("colour") == col("task_id"))
            members = _find_reachable(roots, _reverse_edges(edges), graph)
            cycle_nodes = cycle_nodes.unionByName(members)
            edges = edges.drop("colour").join(
                members.select(*node_key).union(roots.select(*node_key)),
                node_key,
                "left_anti",
            )
    return cycle_nodes.withColumnRenamed("source_id", "cycle_id")


def _trim_acyclic_edges(
    edges: DataFrame, graph: Sequence[str], scratch: ScratchScope
) -> DataFrame | None:
    """Drop edges with no predecessor or no successor until convergence. Return None if no edges remain."""
    n_previous = None
    while True:
        previous_edges = edges
        reversed_edges = _reverse_edges(edges)
        with_predecessor = edges.join(reversed_edges, [*graph, "task_id"], "left_semi")
        edges, n_remaining = scratch.counted_table(
            with_predecessor.join(reversed_edges, [*graph, "next_id"], "left_semi")
        )
        scratch.release(previous_edges)
        if n_remaining in (0, n_previous):
            return edges if n_remaining else None
        n_previous = n_remaining


def _find_min_ancestors(
    edges: DataFrame, graph: Sequence[str], scratch: ScratchScope
) -> DataFrame:
    """Compute each node's ``colour``, the minimum ID among itself and its ancestors, by label propagation."""
    node_key = [*graph, "task_id"]
    colours = edges.select(
        *node_key, col("task_id").alias("colour"), lit(True).alias("changed")
    ).distinct()
    n_changed = 1
    while n_changed:
        messages = _follow_edges(
            colours.filter("changed").select(*node_key, col("colour").alias("offer")),
            edges,
            graph,
        )
        previous_colours = colours
        by_node = colours.unionByName(messages, allowMissingColumns=True).groupBy(
            *node_key
        )
        updated_colours = by_node.agg(
            least(F.min("colour"), F.min("offer")).alias("colour"),
            (F.min("offer") < F.min("colour")).alias("changed"),
        )
        colours, n_changed = scratch.counted_table(updated_colours, col("changed"))
        scratch.release(previous_colours)
    return colours.drop("changed")
