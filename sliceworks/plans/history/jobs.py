"""Reports and audits on the attempt log. Duplicate rows are counted once."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count_distinct, count_if, lit, struct

from sliceworks.functions.states import FAILED, FAILURE_STATES, UP_FOR_RETRY, in_state
from sliceworks.operators import history
from sliceworks.operators.callables import run_sql
from sliceworks.operators.dependencies import evaluate_task_triggers
from sliceworks.operators.history import (
    RUN_KEY,
    TASK_KEY,
    TASK_RUN_KEY,
    deduplicate_attempts,
)
from sliceworks.operators.joins import skew_join
from sliceworks.operators.policies import (
    audit_depends_on_past,
    audit_retries,
    find_overdue_attempts,
)
from sliceworks.plans.defaults import AS_OF
from sliceworks.sources.inputs import read_input

DEFAULT_HISTORY_QUERY = """
    SELECT task_id, count(DISTINCT attempt_id) AS n_attempts, max(try_number) AS max_try, max(end_ts) AS last_end
    FROM IDENTIFIER(:table)
    WHERE dt = CAST(:ds AS DATE) AND dag_id = :dag_id
    GROUP BY task_id"""
DEFAULT_QUERY_PARAMETERS = {
    "table": "task_instances",
    "ds": "2024-02-29",
    "dag_id": "warehouse_shard_sync",
}

# Typical timeout, in seconds, after which an unresponsive task is considered dead.
STALL_GRACE_S = 300


def run_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each run with its task counts by latest state, overall status and time span.

    Returns one row per run. ``status`` is ``running`` if any task is unfinished, otherwise ``failed`` if any task
    failed, and otherwise ``success``. Only tasks with at least one attempt are counted.
    """
    return history.summarize_runs(read_input(spark, data_dir, "task_instances"))


def run_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report attempts, retries, failures, duration and landing time by task, by workflow and overall.

    ``level`` is the row's aggregation level, and rolled-up IDs are ``*``. Landing time is measured from midnight
    of the logical date to the end of an attempt, so it shows how stale results are when they arrive.
    """
    return history.compute_run_stats(read_input(spark, data_dir, "task_instances"))


def previous_successful_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find, for each run, the logical date of its workflow's previous successful run.

    That date is the watermark for an incremental load. Returns one row per run, with its own ``status``;
    ``prev_success_dt`` is null if no earlier run succeeded.
    """
    return history.with_prev_success(
        run_rollup(spark, data_dir).select(*RUN_KEY, "status")
    )


def trigger_rule_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the trigger rules against each task's upstream states, to explain why it did or did not run.

    Returns one row per run and task that declares upstream tasks, with upstream counts by latest state. ``fires``
    is the result of the task's own rule (null if unknown). ``settled`` is true once all upstream tasks have finished.
    """
    return evaluate_task_triggers(
        read_input(spark, data_dir, "dag_tasks"),
        read_input(spark, data_dir, "task_instances"),
    )


def retry_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each retried task against its workflow's retry limit and delay, and report whether it recovered.

    Returns one row per run and task with multiple attempts. ``too_many`` flags tasks that exceeded the limit, and
    ``n_early`` counts retries that started before the delay elapsed. A workflow without a policy defaults to zero
    retries and a five-minute delay.
    """
    return audit_retries(
        read_input(spark, data_dir, "task_instances"),
        read_input(spark, data_dir, "dags"),
    )


def depends_on_past_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each ``depends_on_past`` task against its own state in the workflow's previous run.

    Returns one row per run and attempted task. The previous run is the most recent earlier run with any attempt.
    ``allowed`` is true if there is no previous run, or if the task succeeded or was skipped in it.
    """
    task_instances = read_input(spark, data_dir, "task_instances")
    return audit_depends_on_past(task_instances, read_input(spark, data_dir, "dags"))


def stalled_attempts(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    grace_s: int = STALL_GRACE_S,
) -> DataFrame:
    """Find attempts that have been running for so long that their worker has probably died.

    Returns one row per latest attempt that, at ``as_of``, has run ``grace_s`` past its task's longest successful one.
    """
    return find_overdue_attempts(
        read_input(spark, data_dir, "task_instances"), as_of, grace_s
    )


def owner_failure_digest(
    spark: SparkSession, data_dir: str, *, unowned: str = "unowned"
) -> DataFrame:
    """Aggregate failures and retries by owner and logical date, so they can be sent as a single notification.

    The digest includes the most recently logged failure.
    """
    failures = read_input(spark, data_dir, "task_instances").filter(
        in_state(*FAILURE_STATES)
    )
    attempts = deduplicate_attempts(
        failures, *TASK_RUN_KEY, "state", "logged_at", "message"
    )
    attempts_with_owner = skew_join(
        attempts,
        read_input(spark, data_dir, "dags").select("dag_id", "owner"),
        ["dag_id"],
        "left",
    )
    latest_failure = F.max(struct("logged_at", "attempt_id", *TASK_KEY, "message"))
    return attempts_with_owner.groupBy(
        coalesce("owner", lit(unowned)).alias("owner"), "dt"
    ).agg(
        count_distinct("dag_id").alias("n_workflows"),
        count_if(in_state(FAILED)).alias("n_failed"),
        count_if(in_state(UP_FOR_RETRY)).alias("n_retried"),
        *(
            latest_failure[name].alias(f"last_{name}")
            for name in (*TASK_KEY, "message")
        ),
    )


def adhoc_history_query(
    spark: SparkSession,
    data_dir: str,
    *,
    statement: str = DEFAULT_HISTORY_QUERY,
    parameters: Mapping[str, Any] = DEFAULT_QUERY_PARAMETERS,
    tables: Sequence[str] = ("task_instances",),
) -> DataFrame:
    """Run a parameterized query over input tables. Named parameters are bound as values, never interpolated.

    The statement can reference the given ``tables``, and fails if a parameter is unbound. The default query
    summarizes the attempts of each task in one run.
    """
    return run_sql(
        spark,
        statement,
        parameters,
        {name: read_input(spark, data_dir, name) for name in tables},
    )
