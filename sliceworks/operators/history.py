"""Task and run states, run statistics and trigger rule evaluation, derived from the attempt log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    max_by,
    struct,
    try_divide,
    when,
)

from sliceworks.functions import ColumnOrName
from sliceworks.functions.states import (
    FAILED,
    FAILURE_STATES,
    TERMINAL_STATES,
    RUNNING,
    SUCCESS,
    in_state,
)
from sliceworks.functions.times import MICROS_PER_SECOND, micros_between, start_of_day
from sliceworks.operators.latest import get_latest_records
from sliceworks.operators.routing import union_branches

RUN_KEY = ["dag_id", "dt"]
TASK_KEY = ["dag_id", "task_id"]
TASK_RUN_KEY = ["dag_id", "dt", "task_id"]
ATTEMPT_ORDER = ["try_number", "attempt_id"]

# Trigger rules as SQL predicates over the number of upstream tasks in each state.
TRIGGER_RULES = {
    "all_success": "n_success = n_upstream",
    "all_failed": "n_failed = n_upstream",
    "all_done": "n_success + n_failed = n_upstream",
    "one_success": "n_success >= 1",
    "one_failed": "n_failed >= 1",
    "none_failed": "n_failed = 0",
    "none_skipped": "n_skipped = 0",
    "dummy": "true",
}
DEFAULT_TRIGGER_RULE = "all_success"


def deduplicate_attempts(attempt_log: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Select ``attempt_id`` and the given columns, and deduplicate. Only these columns are shuffled."""
    return attempt_log.select("attempt_id", *columns).distinct()


def get_latest_attempts(attempt_log: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the given columns of each task's latest attempt in each run."""
    return get_latest_records(
        attempt_log.select(*TASK_RUN_KEY, *ATTEMPT_ORDER, *columns),
        TASK_RUN_KEY,
        ATTEMPT_ORDER,
    )


def latest_state() -> Column:
    """Return an aggregate expression for the state of a task's latest attempt."""
    return max_by("state", struct(*ATTEMPT_ORDER))


def run_status() -> Column:
    """Aggregate task states into a run status: running until all finish, then failed if any failed, else success."""
    return (
        when(bool_or(~in_state(*TERMINAL_STATES)), RUNNING)
        .when(bool_or(in_state(FAILED)), FAILED)
        .otherwise(SUCCESS)
    )


def _state_counts() -> list[Column]:
    return [count_if(in_state(state)).alias(f"n_{state}") for state in TERMINAL_STATES]


def summarize_runs(attempt_log: DataFrame) -> DataFrame:
    """Return each run's task counts by latest state, its status, and the time span of all its attempts."""
    tasks = attempt_log.groupBy(*TASK_RUN_KEY).agg(
        latest_state().alias("state"),
        F.min("start_ts").alias("start_ts"),
        F.max("end_ts").alias("end_ts"),
    )
    return tasks.groupBy(*RUN_KEY).agg(
        count("*").alias("n_tasks"),
        *_state_counts(),
        count_if(~in_state(*TERMINAL_STATES)).alias("n_unfinished"),
        run_status().alias("status"),
        F.min("start_ts").alias("first_start"),
        F.max("end_ts").alias("last_end"),
    )


def with_prev_success(runs: DataFrame, keys: Sequence[str] = ("dag_id",)) -> DataFrame:
    """Add ``prev_success_dt``. The input must have one row per key and day, and a ``status`` column."""
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("dt")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    success_dt = when(col("status") == SUCCESS, col("dt"))
    return runs.withColumn("prev_success_dt", F.max(success_dt).over(preceding_window))


def compute_run_stats(attempt_log: DataFrame) -> DataFrame:
    """Compute attempt, retry and failure counts, duration and landing time by task, by workflow and overall.

    Landing time is measured from midnight of the logical date to the end of an attempt. Negative
    durations are excluded. ID columns that are rolled up at a given ``level`` are set to ``*``.
    """
    duration = micros_between("start_ts", "end_ts")
    # Microseconds are summed as doubles, because a large log would overflow a bigint.
    attempts = deduplicate_attempts(
        attempt_log,
        *TASK_KEY,
        (col("try_number") > 1).alias("is_retry"),
        in_state(*FAILURE_STATES).alias("is_failure"),
        when(duration >= 0, duration).cast("double").alias("duration"),
        micros_between(start_of_day("dt"), "end_ts").cast("double").alias("landing"),
    )
    per_task = attempts.groupBy(*TASK_KEY).agg(
        count("*").alias("n_attempts"),
        count_if("is_retry").alias("n_retries"),
        count_if("is_failure").alias("n_failures"),
        count("duration").alias("n_timed"),
        F.sum("duration").alias("duration"),
        F.max("duration").alias("longest"),
        count("landing").alias("n_landed"),
        F.sum("landing").alias("landing"),
    )
    metrics = [
        *(
            coalesce(F.sum(name), lit(0)).alias(name)
            for name in ("n_attempts", "n_retries", "n_failures")
        ),
        (try_divide(F.sum("duration"), F.sum("n_timed")) / MICROS_PER_SECOND).alias(
            "avg_duration_s"
        ),
        (F.max("longest") / MICROS_PER_SECOND).alias("max_duration_s"),
        (try_divide(F.sum("landing"), F.sum("n_landed")) / MICROS_PER_SECOND).alias(
            "avg_landing_s"
        ),
    ]
    # Unlike a rollup, three aggregations over one shared shuffle produce the overall row even for an empty log.
    levels = {"task": TASK_KEY, "dag": ["dag_id"], "all": []}
    stats = {
        level: per_task.groupBy(*keys).agg(*metrics) for level, keys in levels.items()
    }
    return union_branches(stats, "level").fillna("*", TASK_KEY)


def evaluate_trigger_rules(upstream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Evaluate every trigger rule for each group of upstream ``state`` rows.

    The rules do not wait for unfinished tasks, so ``settled`` indicates whether all have finished.
    """
    counts = upstream.groupBy(*keys).agg(
        count("*").alias("n_upstream"), *_state_counts()
    )
    conditions = {
        **TRIGGER_RULES,
        "settled": "n_success + n_failed + n_skipped = n_upstream",
    }
    return counts.withColumns(
        {name: expr(condition) for name, condition in conditions.items()}
    )


def is_rule_satisfied(rule: ColumnOrName) -> Column:
    """Return the :func:`evaluate_trigger_rules` result for the rule named in a column, or null if it is unknown."""
    rule_name = coalesce(rule, lit(DEFAULT_TRIGGER_RULE))
    return coalesce(
        *(
            when(rule_name == known_rule, col(known_rule))
            for known_rule in TRIGGER_RULES
        )
    )
