"""Per-run analysis of task dependencies, based on the attempt log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    col,
    collect_set,
    count_if,
    date_from_unix_date,
    explode,
    isnotnull,
    lit,
    max_by,
    min_by,
    shiftright,
    struct,
    unix_date,
    when,
)

from sliceworks.functions import is_true
from sliceworks.functions.states import FAILED, TERMINAL_STATES, SUCCESS, in_state
from sliceworks.functions.times import MICROS_PER_SECOND, micros_between
from sliceworks.operators.graphs import TaskGraphs, upstream_links
from sliceworks.operators.graphs.paths import shortest_paths
from sliceworks.operators.history import (
    ATTEMPT_ORDER,
    RUN_KEY,
    TASK_KEY,
    TASK_RUN_KEY,
    get_latest_attempts,
    evaluate_trigger_rules,
    is_rule_satisfied,
    summarize_runs,
)
from sliceworks.operators.joins import expand_definitions_by_run, skew_join
from sliceworks.operators.readiness import (
    AWAITED_TASK_KEY,
    rename_to_awaited_columns,
    get_external_task_sensors,
)
from sliceworks.operators.serial import assign_sequential_ids
from sliceworks.operators.values import CHOSEN_BRANCH, get_latest_pushes
from sliceworks.workspace import ScratchScope, materialize


def evaluate_task_triggers(dag_tasks: DataFrame, attempt_log: DataFrame) -> DataFrame:
    """Evaluate all trigger rules against each task's upstream states in each run.

    ``fires`` is the result of the task's configured rule. Tasks without an attempt are included, since an
    unsatisfied rule explains why they never ran.
    """
    upstream_states = get_latest_attempts(attempt_log, "state").withColumnRenamed(
        "task_id", "upstream_task_id"
    )
    edges = expand_definitions_by_run(
        upstream_links(dag_tasks, "trigger_rule"), attempt_log
    )
    rule_results = evaluate_trigger_rules(
        skew_join(edges, upstream_states, [*RUN_KEY, "upstream_task_id"], "left"),
        [*TASK_RUN_KEY, "trigger_rule"],
    )
    return rule_results.withColumn("fires", is_rule_satisfied("trigger_rule")).drop(
        "trigger_rule", "dummy"
    )


def compute_blast_radius(graphs: TaskGraphs, attempt_log: DataFrame) -> DataFrame:
    """Count the downstream tasks of each task whose latest attempt in a run failed.

    ``n_downstream`` is the total and ``n_never_ran`` counts those without an attempt. Counts are aggregated
    during graph traversal to avoid producing a row per descendant.
    """
    flags = materialize(
        get_latest_attempts(attempt_log, "state").select(
            *TASK_RUN_KEY, in_state(FAILED).alias("is_source")
        )
    )
    counts = graphs.descendant_counts(flags.withColumn("is_marked", lit(True)))
    failures = (
        flags.filter("is_source")
        .join(counts, TASK_RUN_KEY, "left")
        .fillna(0, ["n_reached", "n_marked"])
    )
    n_never_ran = (col("n_reached") - col("n_marked")).alias("n_never_ran")
    return failures.select(
        *TASK_RUN_KEY, col("n_reached").alias("n_downstream"), n_never_ran
    )


def find_stale_tasks(dag_tasks: DataFrame, attempt_log: DataFrame) -> DataFrame:
    """Return the successful tasks in each run whose direct or transitive inputs have since been rebuilt.

    ``hops`` is 0 if a successful direct upstream task, in any workflow, started later than the task itself.
    Otherwise it is the shortest distance to such a directly stale task, traversing only successful tasks.
    """
    # Traverse on numeric IDs, since string names would dominate the shuffle size.
    task_numbers = assign_sequential_ids(
        dag_tasks.select(*TASK_KEY).distinct(), TASK_KEY, column="task_no"
    )
    succeeded = get_latest_attempts(attempt_log, "state", "start_ts").filter(
        in_state(SUCCESS)
    )
    numbered_attempts = skew_join(
        succeeded, _with_upstream_ids(task_numbers, dag_tasks), TASK_KEY
    )
    with ScratchScope(attempt_log.sparkSession) as scratch:
        task_runs = scratch.table(
            numbered_attempts.select(
                "task_no", "dt", "start_ts", "inputs", "is_sensor", "dag_hash"
            )
        )
        parents = task_runs.select(
            _encode_node_id("task_no").alias("parent"),
            col("start_ts").alias("parent_start"),
        )
        inputs = task_runs.withColumn("input_no", explode("inputs")).withColumn(
            "parent", _encode_node_id("input_no")
        )
        is_outdated = is_true(col("parent_start") > col("start_ts"))
        paths = scratch.table(
            skew_join(inputs, parents, ["parent"]).select(
                _encode_node_id("task_no").alias("node"),
                when(~is_outdated, col("parent")).alias("parent"),
                (~is_outdated).cast("long").alias("length"),
                _encode_node_id("dag_hash").alias("run"),
                (is_outdated | col("is_sensor")).alias("is_entry"),
            )
        )
        scratch.release(task_runs)
        # Only runs with an outdated task or a sensor can be stale. Runs with colliding hashes are searched together.
        candidate_runs = paths.filter("is_entry").select("run").distinct()
        stale_nodes = shortest_paths(
            skew_join(paths, candidate_runs, ["run"], "left_semi").drop(
                "run", "is_entry"
            )
        )
    stale_tasks = stale_nodes.select(
        *_decode_node_id("node"), col("length").cast("int").alias("hops")
    )
    return skew_join(stale_tasks, task_numbers, ["task_no"]).select(
        *TASK_RUN_KEY, "hops"
    )


def _with_upstream_ids(task_numbers: DataFrame, dag_tasks: DataFrame) -> DataFrame:
    """Add ``inputs``, the numeric IDs of defined upstream tasks, and ``is_sensor``, true if any is in another workflow."""
    internal_edges = (
        upstream_links(dag_tasks)
        .select(*TASK_KEY, "dag_id", "upstream_task_id")
        .toDF(*TASK_KEY, *AWAITED_TASK_KEY)
    )
    upstream_numbers = rename_to_awaited_columns(task_numbers).withColumnRenamed(
        "task_no", "input_no"
    )
    resolved_edges = skew_join(
        internal_edges.unionByName(get_external_task_sensors(dag_tasks)),
        upstream_numbers,
        AWAITED_TASK_KEY,
    )
    inputs = resolved_edges.groupBy(*TASK_KEY).agg(
        collect_set("input_no").alias("inputs"),
        bool_or(col("awaited_dag_id") != col("dag_id")).alias("is_sensor"),
    )
    return task_numbers.join(inputs, TASK_KEY, "left").withColumn(
        "dag_hash", F.hash("dag_id")
    )


def _encode_node_id(id_col: str) -> Column:
    """Pack a 32-bit ID and ``dt`` into a single bigint."""
    return col(id_col).cast("long") * (1 << 32) + (
        unix_date("dt").cast("long") + (1 << 31)
    )


def _decode_node_id(node_col: str) -> tuple[Column, Column]:
    """Unpack ``task_no`` and ``dt`` from an ID built by :func:`_encode_node_id`."""
    epoch_days = col(node_col).bitwiseAND((1 << 32) - 1) - (1 << 31)
    return shiftright(node_col, 32).alias("task_no"), date_from_unix_date(
        epoch_days.cast("int")
    ).alias("dt")


def compute_critical_paths(graphs: TaskGraphs, attempt_log: DataFrame) -> DataFrame:
    """Return each run's critical path duration, the last task on that path, and the total task duration.

    A task's cost is the duration of its latest attempt. Tasks on or downstream of a cycle are excluded.
    """
    costs = get_latest_attempts(
        attempt_log, micros_between("start_ts", "end_ts").alias("cost")
    ).select(*TASK_RUN_KEY, "cost")
    by_run = graphs.finish_times(costs).dropna(subset="finish").groupBy(*RUN_KEY)
    return by_run.agg(
        F.max("finish").alias("critical_us"),
        min_by("task_id", struct(-col("finish"), "task_id")).alias("last_task_id"),
        F.sum("cost").alias("total_us"),
    )


def find_branch_skipped_tasks(
    graphs: TaskGraphs, pushed_values: DataFrame
) -> DataFrame:
    """Return each ``task_id`` skipped by the latest decision of a ``branch_task_id`` in a run.

    A task is skipped if it is downstream of the branch task, but is neither the chosen task nor downstream
    of it. A decision that does not name a direct downstream task selects no branch.
    """
    branch_options = graphs.tasks.select(
        "dag_id",
        explode("parents").alias("branch_task_id"),
        col("task_id").alias("pushed_value"),
        col("task_id").alias("chosen"),
    )
    decisions = materialize(
        get_latest_pushes(pushed_values, CHOSEN_BRANCH, TASK_RUN_KEY)
        .withColumnRenamed("task_id", "branch_task_id")
        .join(branch_options, ["dag_id", "branch_task_id", "pushed_value"], "left")
        .select(*RUN_KEY, struct("branch_task_id", "chosen").alias("choice"))
    )
    # Many runs make the same choice, so deduplicate choices before traversing the graph.
    source_ids = array_compact(array("choice.branch_task_id", "choice.chosen"))
    sources = (
        decisions.select("dag_id", "choice")
        .distinct()
        .withColumn("task_id", explode(source_ids))
    )
    is_on_chosen_branch = is_true(
        col("choice.chosen").isin(col("source_id"), col("task_id"))
    )
    skipped_tasks = (
        graphs.descendants(sources)
        .transform(
            skew_join,
            sources.withColumnRenamed("task_id", "source_id"),
            ["dag_id", "source_id"],
        )
        .groupBy("dag_id", "choice", "task_id")
        .agg(bool_or(is_on_chosen_branch).alias("kept"))
        .filter(~col("kept"))
    )
    return expand_definitions_by_run(
        skipped_tasks, decisions, ["dag_id", "choice"]
    ).select(*RUN_KEY, "choice.branch_task_id", "task_id")


def compute_start_delays(dag_tasks: DataFrame, attempt_log: DataFrame) -> DataFrame:
    """Compute the delay between each task's latest upstream end time (``ready_at``) and its first start.

    ``n_unfinished`` counts the defined upstream tasks that never ran or have not ended in a terminal state.
    ``delay_s`` is negative if the task started before ``ready_at``; otherwise it is null while any upstream task
    is unfinished. Tasks that never started or have no upstream tasks are excluded.
    """
    has_ended = max_by(
        in_state(*TERMINAL_STATES) & isnotnull("end_ts"), struct(*ATTEMPT_ORDER)
    ).alias("has_ended")
    task_spans = materialize(
        attempt_log.groupBy(*TASK_RUN_KEY).agg(
            F.min("start_ts").alias("first_start"),
            F.max("end_ts").alias("last_end"),
            has_ended,
        )
    )
    upstream_key = ["dag_id", "upstream_task_id"]
    edges = skew_join(
        upstream_links(dag_tasks),
        dag_tasks.select(*TASK_KEY).toDF(*upstream_key),
        upstream_key,
        "left_semi",
    )
    started = skew_join(
        task_spans.select(*TASK_RUN_KEY, "first_start").dropna(), edges, TASK_KEY
    )
    upstream_ends = task_spans.drop("first_start").withColumnRenamed(
        "task_id", "upstream_task_id"
    )
    ready_times = (
        skew_join(started, upstream_ends, [*upstream_key, "dt"], "left")
        .groupBy(*TASK_RUN_KEY, "first_start")
        .agg(
            F.max("last_end").alias("ready_at"),
            count_if(~is_true(col("has_ended"))).alias("n_unfinished"),
        )
    )
    delay = micros_between("ready_at", "first_start") / MICROS_PER_SECOND
    known_delay = when((delay < 0) | (col("n_unfinished") == 0), delay).alias("delay_s")
    return ready_times.select(
        *TASK_RUN_KEY, "ready_at", "first_start", "n_unfinished", known_delay
    )


def get_triggered_run_outcomes(
    dag_tasks: DataFrame,
    attempt_log: DataFrame,
    allowed_states: Sequence[str],
    failed_states: Sequence[str],
) -> DataFrame:
    """Return the ``outcome`` of the run launched by each successful trigger task.

    The outcome is ``failed`` if ``target_status`` is in ``failed_states``, ``completed`` if it is in
    ``allowed_states``, ``never_started`` if the target has no attempt on that date, and ``waiting`` otherwise.
    """
    triggers = dag_tasks.select(
        *TASK_KEY, col("trigger_dag_id").alias("target_dag_id")
    ).dropna()
    successful_triggers = get_latest_attempts(
        skew_join(attempt_log, triggers, TASK_KEY), "state", "target_dag_id"
    ).filter(in_state(SUCCESS))
    target_attempts = skew_join(
        attempt_log,
        triggers.select("target_dag_id").distinct().toDF("dag_id"),
        ["dag_id"],
        "left_semi",
    )
    target_statuses = (
        summarize_runs(target_attempts)
        .select(*RUN_KEY, "status")
        .toDF("target_dag_id", "dt", "target_status")
    )
    outcome = (
        when(col("target_status").isNull(), "never_started")
        .when(col("target_status").isin(*failed_states), "failed")
        .when(col("target_status").isin(*allowed_states), "completed")
        .otherwise("waiting")
    )
    triggered_runs = skew_join(
        successful_triggers, target_statuses, ["target_dag_id", "dt"], "left"
    )
    return triggered_runs.select(
        *TASK_RUN_KEY, "target_dag_id", "target_status", outcome.alias("outcome")
    )
