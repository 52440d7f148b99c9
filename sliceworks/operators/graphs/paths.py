"""Longest and shortest paths in a graph of any size, by bypassing nodes.

The graph is a table of ways into a ``node``. A way has a ``length`` and either comes from a ``parent`` or, if that
is null, is already complete. Each step completes the ways out of nodes that have no parent left, and leads the
ways out of a node with a single parent back to that parent. So a chain halves in every step, branches that meet
again merge into one way, and only the ways that are still open are written again.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    count,
    expr,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from sliceworks.operators.joins import skew_join
from sliceworks.workspace import ScratchScope, materialize

_PATH_COLUMNS = ("node", "parent", "length", "hops")

_PathAggregator = Callable[[Column | str], Column]


def longest_paths(ways: DataFrame) -> DataFrame:
    """Each ``node`` with the greatest ``length`` of a path into it; null on or behind a cycle.

    Every node must have a complete way, which is the path of that node alone.
    """
    with ScratchScope(ways.sparkSession) as scratch:
        ways, n_nodes = scratch.counted_table(
            ways.withColumn("hops", lit(1).cast("long")), isnull("parent")
        )
        # A way with more hops than there are nodes passes through a cycle, and is left as it is.
        may_bypass = (col("via") != col("parent")) & (col("hops") <= n_nodes)
        ends = _relax_until_converged(
            ways, F.max, may_bypass, bool_or("moved"), scratch
        )
        return materialize(
            ends.select(
                "node", when(col("n_parents") == 0, col("known")).alias("length")
            )
        )


def shortest_paths(ways: DataFrame) -> DataFrame:
    """Each ``node`` that a path from a complete way reaches, with the least ``length`` of one. Cycles do no harm."""
    with ScratchScope(ways.sparkSession) as scratch:
        ways = scratch.table(ways.withColumn("hops", lit(0)))
        shortest_before = F.min(when(~col("is_offer"), col("length")))
        improves = bool_or("is_offer") & ~F.min("length").eqNullSafe(shortest_before)
        ends = _relax_until_converged(
            ways, F.min, col("via") != col("parent"), improves, scratch
        )
        return materialize(ends.select("node", col("known").alias("length")).dropna())


def _relax_until_converged(
    ways: DataFrame,
    best: _PathAggregator,
    may_bypass: Column,
    is_progress: Column,
    scratch: ScratchScope,
) -> DataFrame:
    """Take steps until no way ``is_progress``, and return what is then ``known`` of every node."""
    finished, n_progress = [], 1
    while n_progress:
        ends = _summarize_paths_by_node(ways, best)
        merged = [
            best("length").alias("length"),
            F.max("hops").alias("hops"),
            is_progress.alias("progress"),
        ]
        shortened = (
            _bypass(ways, ends, may_bypass).groupBy("node", "parent").agg(*merged)
        )
        # The nodes that this step finishes are stored with the ways that it leaves open, in a single job.
        state, n_progress = scratch.counted_table(
            shortened.unionByName(
                ends.filter("n_parents = 0"), allowMissingColumns=True
            ),
            col("progress"),
        )
        finished.append(state.filter("n_parents = 0").select(*ends.columns))
        ways = state.filter(isnull("n_parents")).select(*_PATH_COLUMNS)
    return (
        reduce(DataFrame.union, finished, _summarize_paths_by_node(ways, best))
        .select("node", "known", "n_parents")
        .distinct()
    )


def _summarize_paths_by_node(ways: DataFrame, best: _PathAggregator) -> DataFrame:
    """For each node: its best complete way as ``known``, its number of parents, and the way ``via`` an only one."""
    is_open = isnotnull("parent")
    return ways.groupBy("node").agg(
        best(when(~is_open, col("length"))).alias("known"),
        count("parent").alias("n_parents"),
        F.max("parent").alias("via"),
        F.max(when(is_open, col("length"))).alias("via_length"),
        F.max(when(is_open, col("hops"))).alias("via_hops"),
    )


def _bypass(ways: DataFrame, ends: DataFrame, may_bypass: Column) -> DataFrame:
    """The next ways. Each open way offers what is known of its parent, and then ends, skips that parent or stays."""

    def way(**changes: Column | bool) -> Column:
        same = {name: col(name) for name in _PATH_COLUMNS} | {
            "is_offer": False,
            "moved": False,
        }
        return struct(
            *(lit(value).alias(name) for name, value in (same | changes).items())
        )

    complete = lit(None).cast(ways.schema["parent"].dataType)
    known = col("known")
    is_free = col("n_parents") == 0
    is_bypassed = (col("n_parents") == 1) & may_bypass
    offer = way(
        parent=complete, length=col("length") + known, is_offer=True, moved=is_free
    )
    bypass = way(
        parent=col("via"),
        length=expr("length + via_length"),
        hops=expr("hops + via_hops"),
        moved=True,
    )
    # A finished parent stays for another step, since a way that skips its child now leads to it.
    finished_parent = way(node=col("parent"), parent=complete, length=known)
    rest = when(is_free, finished_parent).when(is_bypassed, bypass).otherwise(way())
    from_parents = skew_join(ways, ends.withColumnRenamed("node", "parent"), ["parent"])
    so_far = way(parent=complete, length=known, hops=col("via_hops"))
    carried = ends.filter("n_parents > 0 AND known IS NOT NULL").select(
        inline(array(so_far))
    )
    following = array_compact(array(when(known.isNotNull(), offer), rest))
    return from_parents.select(inline(following)).union(carried)
