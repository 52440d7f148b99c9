"""Operations on the task dependency graphs of all workflows."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    col,
    explode,
    greatest,
    lit,
    size,
)

from sliceworks.operators.graphs import by_joins, in_task
from sliceworks.operators.history import RUN_KEY, TASK_KEY, TASK_RUN_KEY
from sliceworks.operators.joins import expand_definitions_by_run, skew_join
from sliceworks.workspace import materialize

IN_TASK_LIMIT = 100_000
"""Maximum number of tasks plus upstream references packed into one row, which amounts to a few megabytes."""

Algorithm = Callable[[DataFrame, Sequence[str]], DataFrame]


def _upstream_names() -> Column:
    """Return the distinct non-null values of ``upstream_task_ids``, or an empty array if it is null."""
    return array_distinct(array_compact(coalesce("upstream_task_ids", array())))


def upstream_links(dag_tasks: DataFrame, *columns: str) -> DataFrame:
    """Return one row per task and ``upstream_task_id`` with the given columns, including undefined upstream tasks."""
    return dag_tasks.select(
        *TASK_KEY, *columns, explode(_upstream_names()).alias("upstream_task_id")
    )


class TaskGraphs:
    """Task dependency graphs, one per workflow. References to undefined upstream tasks are ignored.

    Nearly all workflows are small, and iterating over all of them once per level would be wasteful, so
    the strategy depends on graph size. A workflow with at most ``in_task_limit`` tasks plus upstream
    references is processed inside a Spark task after a single shuffle. Larger workflows use iterative
    joins across the cluster. Both strategies are exact and have no depth limit.
    """

    def __init__(self, dag_tasks: DataFrame, in_task_limit: int = IN_TASK_LIMIT):
        self.tasks = dag_tasks.select(*TASK_KEY, _upstream_names().alias("parents"))
        sizes = self.tasks.groupBy("dag_id").agg(
            F.sum(size("parents") + 1).alias("size")
        )
        large_dags = sizes.filter(col("size") > in_task_limit).select("dag_id")
        self._large = None if large_dags.isEmpty() else materialize(large_dags)

    def levels(self) -> DataFrame:
        """Return each task's zero-based topological ``level``; null on or downstream of a cycle."""
        nodes = self.tasks.withColumn("cost", lit(1).cast("long"))
        finish_times = self._solve(
            nodes, ["dag_id"], in_task.finish_times, by_joins.finish_times
        )
        return finish_times.select(
            *TASK_KEY, (col("finish") - 1).cast("int").alias("level")
        )

    def finish_times(self, costs: DataFrame) -> DataFrame:
        """Return each task's earliest ``finish`` for each run in ``costs``, constrained only by its dependencies.

        ``costs`` has at most one ``cost`` per run and task; missing or negative costs are treated as 0.
        ``finish`` is null on or downstream of a cycle.
        """
        nodes = expand_definitions_by_run(self.tasks, costs).join(
            costs, TASK_RUN_KEY, "left"
        )
        nodes = nodes.withColumn("cost", greatest("cost", lit(0)).cast("long"))
        return self._solve(nodes, RUN_KEY, in_task.finish_times, by_joins.finish_times)

    def descendants(self, sources: DataFrame) -> DataFrame:
        """Return each ``task_id`` that transitively depends on a task in ``sources``, identified by ``source_id``.

        A source is its own descendant only if it is on a cycle.
        """
        source_flags = sources.select(
            *TASK_KEY, lit(True).alias("is_source")
        ).distinct()
        nodes = self.tasks.join(source_flags, TASK_KEY, "left").fillna(
            {"is_source": False}
        )
        return self._solve(nodes, ["dag_id"], in_task.descendants, by_joins.descendants)

    def descendant_counts(self, flags: DataFrame) -> DataFrame:
        """Count the other tasks that transitively depend on each ``is_source`` task in a run.

        ``flags`` has at most one row per run and task. ``n_reached`` is the total and ``n_marked`` counts those
        flagged ``is_marked`` in that run. Sources without dependents are omitted.
        """
        nodes = expand_definitions_by_run(self.tasks, flags.filter("is_source")).join(
            flags, TASK_RUN_KEY, "left"
        )
        nodes = nodes.fillna({"is_source": False, "is_marked": False})
        return self._solve(
            nodes, RUN_KEY, in_task.descendant_counts, by_joins.descendant_counts
        )

    def cycles(self) -> DataFrame:
        """Return the tasks on a cycle with ``cycle_id``, the minimum ID in their strongly connected component."""
        return self._solve(self.tasks, ["dag_id"], in_task.cycles, by_joins.cycles)

    def _solve(
        self,
        nodes: DataFrame,
        graph_key: Sequence[str],
        local_algorithm: Algorithm,
        distributed_algorithm: Algorithm,
    ) -> DataFrame:
        if self._large is None:
            return local_algorithm(nodes, graph_key)
        local_results = local_algorithm(
            skew_join(nodes, self._large, ["dag_id"], "left_anti"), graph_key
        )
        return local_results.unionByName(
            distributed_algorithm(
                skew_join(nodes, self._large, ["dag_id"], "left_semi"), graph_key
            )
        )
