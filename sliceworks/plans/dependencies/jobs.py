"""Jobs that analyze task dependencies within a workflow and dependencies between workflows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sliceworks.functions import is_true
from sliceworks.functions.states import FAILED, SKIPPED, SUCCESS
from sliceworks.operators.definitions import find_dangling_references
from sliceworks.operators.dependencies import (
    compute_blast_radius,
    find_branch_skipped_tasks,
    compute_critical_paths,
    find_stale_tasks,
    compute_start_delays,
    get_triggered_run_outcomes,
)
from sliceworks.operators.graphs import TaskGraphs, WorkflowLinks, shortest_hops
from sliceworks.operators.history import TASK_RUN_KEY, get_latest_attempts
from sliceworks.operators.joins import with_group_size
from sliceworks.sources.inputs import read_input
from sliceworks.workspace import materialize


def task_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each task's topological level and the number of tasks that can run in parallel at that level.

    Returns one row per task. ``level`` is 0 for a task with no dependencies, and otherwise the maximum upstream
    level plus one. ``level`` and ``level_width`` are null for tasks in or downstream of a cycle, which can never run.
    """
    return with_group_size(
        materialize(_load_task_graphs(spark, data_dir).levels()),
        ["dag_id", "level"],
        "level_width",
    )


def dependency_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tasks that are part of a dependency cycle. A valid workflow has none.

    Returns one row per task in a cycle. Tasks in the same strongly connected component share a ``cycle_id`` (their
    minimum task ID) and a ``cycle_size``. Tasks that are only upstream or downstream of a cycle are excluded.
    """
    return with_group_size(
        materialize(_load_task_graphs(spark, data_dir).cycles()),
        ["dag_id", "cycle_id"],
        "cycle_size",
    )


def failure_blast_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the downstream tasks of each failed task, and how many of them never ran.

    Returns one row per run and task whose latest attempt failed. Sort by ``n_never_ran`` to decide which failure
    to fix first.
    """
    return compute_blast_radius(
        _load_task_graphs(spark, data_dir),
        read_input(spark, data_dir, "task_instances"),
    )


def stale_task_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan a targeted backfill of successful tasks whose inputs were later rebuilt, and their downstream tasks.

    Returns one row per run and stale task, following dependencies within and across workflows on the same logical
    date. ``hops`` is 0 if a direct input is newer, and otherwise the distance from the nearest such task.
    """
    return find_stale_tasks(
        read_input(spark, data_dir, "dag_tasks"),
        read_input(spark, data_dir, "task_instances"),
    )


def run_critical_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's critical path, which is its minimum duration given unlimited workers.

    Returns one row per run, with that duration as ``critical_us`` and the last task on the path. The closer
    ``critical_us`` is to ``total_us`` (the sum of all task durations), the less the run gains from more workers.
    """
    return compute_critical_paths(
        _load_task_graphs(spark, data_dir),
        read_input(spark, data_dir, "task_instances"),
    )


def branch_cutoff_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tasks that each branch decision should have skipped, and flag those that ran anyway.

    Returns one row per run, branch task and excluded task, with the ``state`` of the excluded task's latest
    attempt. ``ran_anyway`` is true if that state is neither null nor ``skipped``.
    """
    expected_skips = find_branch_skipped_tasks(
        _load_task_graphs(spark, data_dir), read_input(spark, data_dir, "passed_values")
    )
    latest_states = get_latest_attempts(
        read_input(spark, data_dir, "task_instances"), "state"
    )
    ran_anyway = is_true(col("state") != SKIPPED).alias("ran_anyway")
    return expected_skips.join(latest_states, TASK_RUN_KEY, "left").select(
        *expected_skips.columns, "state", ran_anyway
    )


def task_start_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each task's scheduling delay, from the end of its upstream tasks to its own start.

    Returns one row per run and started task that has upstream tasks. A negative ``delay_s`` means the task started
    before an upstream task ended. If ``n_unfinished`` is nonzero, the task also did not wait for all its upstream
    tasks, so no positive delay is reported.
    """
    return compute_start_delays(
        read_input(spark, data_dir, "dag_tasks"),
        read_input(spark, data_dir, "task_instances"),
    )


def definition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List dangling references in task definitions, which the other jobs silently ignore.

    Returns one row per task, ``problem`` and unresolved name. Checks upstream tasks, trigger rules, awaited tasks,
    triggered workflows, settings and placeholders.
    """
    return find_dangling_references(
        read_input(spark, data_dir, "dag_tasks"),
        read_input(spark, data_dir, "dags"),
        read_input(spark, data_dir, "global_variables"),
    )


def triggered_run_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    allowed: Sequence[str] = (SUCCESS,),
    failed: Sequence[str] = (FAILED,),
) -> DataFrame:
    """Report whether each run triggered by a controller completed, failed or is still pending.

    Returns one row per run and successful trigger task. The triggered run is the target workflow's run on the same
    logical date. ``allowed`` and ``failed`` list the statuses that are treated as terminal.
    """
    task_instances = read_input(spark, data_dir, "task_instances")
    return get_triggered_run_outcomes(
        read_input(spark, data_dir, "dag_tasks"), task_instances, allowed, failed
    )


def trigger_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every workflow that a controller triggers, directly or transitively, with its distance.

    This shows the impact of starting or pausing a workflow. ``hops`` is the length of the shortest trigger path to
    the target. A workflow is its own target only if it is part of a trigger cycle.
    """
    edges = (
        read_input(spark, data_dir, "dag_tasks")
        .select("dag_id", "trigger_dag_id")
        .dropna()
    )
    return shortest_hops(edges.toDF("source", "target")).toDF(
        "dag_id", "target_dag_id", "hops"
    )


def dag_dependency_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group workflows connected by triggers or waits, which must be backfilled or migrated together.

    Returns one row per workflow, with ``group_id`` (the minimum ID in its connected component) and ``group_size``.
    Links to workflows that are not in the catalog are ignored.
    """
    return WorkflowLinks(
        read_input(spark, data_dir, "dags"), read_input(spark, data_dir, "dag_tasks")
    ).groups()


def dag_backfill_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort linked workflows topologically, so that each is backfilled after its dependencies.

    Returns one row per workflow, with a zero-based ``step``. A workflow comes after any other that it waits for or
    is triggered by. ``step`` is null for workflows in or downstream of a cycle, where no valid order exists.
    """
    return WorkflowLinks(
        read_input(spark, data_dir, "dags"), read_input(spark, data_dir, "dag_tasks")
    ).steps()


def _load_task_graphs(spark: SparkSession, data_dir: str) -> TaskGraphs:
    return TaskGraphs(read_input(spark, data_dir, "dag_tasks"))
