"""Audits of the attempt log for retry policy violations, ``depends_on_past`` violations and overdue attempts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lit,
    struct,
)

from sliceworks.functions import is_true
from sliceworks.functions.states import (
    RUNNING,
    SKIPPED,
    SUCCESS,
    UP_FOR_RETRY,
    in_state,
)
from sliceworks.functions.times import (
    MICROS_PER_SECOND,
    timestamp_literal,
    micros_between,
    add_seconds,
)
from sliceworks.operators.history import (
    ATTEMPT_ORDER,
    RUN_KEY,
    TASK_KEY,
    TASK_RUN_KEY,
    get_latest_attempts,
    latest_state,
)
from sliceworks.operators.joins import skew_join
from sliceworks.operators.running import (
    Accumulator,
    running_max,
    apply_running_aggregates,
)
from sliceworks.workspace import materialize

# Used for workflows that do not define a retry policy.
DEFAULT_RETRY_POLICY = {"retries": 0, "retry_delay_s": 300}


def audit_retries(attempt_log: DataFrame, dags: DataFrame) -> DataFrame:
    """For each task retried in a run, report whether it was retried too often or too early, and whether it recovered."""
    previous_attempt = running_max(struct(*ATTEMPT_ORDER, "state", "end_ts"))
    is_early_retry = (col("previous.state") == UP_FOR_RETRY) & (
        col("start_ts") < add_seconds("previous.end_ts", col("retry_delay_s"))
    )

    def find_retries(attempts: DataFrame, accumulate: Accumulator) -> DataFrame:
        return accumulate(
            attempts.distinct(), TASK_RUN_KEY, ATTEMPT_ORDER, previous=previous_attempt
        ).dropna(subset="previous")

    return (
        apply_running_aggregates(
            attempt_log.select(
                *TASK_RUN_KEY, *ATTEMPT_ORDER, "state", "start_ts", "end_ts"
            ),
            TASK_RUN_KEY,
            find_retries,
        )
        .transform(
            skew_join, dags.select("dag_id", *DEFAULT_RETRY_POLICY), ["dag_id"], "left"
        )
        .fillna(DEFAULT_RETRY_POLICY)
        .groupBy(*TASK_RUN_KEY)
        .agg(
            (count("*") + 1).alias("n_attempts"),
            bool_or(col("try_number") > col("retries").cast("long") + 1).alias(
                "too_many"
            ),
            count_if(is_early_retry).alias("n_early"),
            latest_state().eqNullSafe(SUCCESS).alias("recovered"),
        )
    )


def audit_depends_on_past(attempt_log: DataFrame, dags: DataFrame) -> DataFrame:
    """For workflows with ``depends_on_past``, check whether each task succeeded or was skipped in the previous run."""
    dependent_attempts = skew_join(
        attempt_log, dags.filter("depends_on_past"), ["dag_id"], "left_semi"
    )
    latest_attempts = materialize(get_latest_attempts(dependent_attempts, "state"))
    # One row per workflow and day, so the window partition size is bounded by the number of days.
    dag_window = Window.partitionBy("dag_id").orderBy("dt")
    runs = (
        latest_attempts.select(*RUN_KEY)
        .distinct()
        .withColumn("prev_dt", lag("dt").over(dag_window))
    )
    prev_states = latest_attempts.select(*TASK_RUN_KEY, "state").toDF(
        "dag_id", "prev_dt", "task_id", "prev_state"
    )
    is_allowed = col("prev_dt").isNull() | is_true(
        col("prev_state").isin(SUCCESS, SKIPPED)
    )
    return (
        skew_join(latest_attempts, runs, RUN_KEY)
        .join(prev_states, ["dag_id", "prev_dt", "task_id"], "left")
        .select(*TASK_RUN_KEY, "prev_dt", "prev_state", is_allowed.alias("allowed"))
    )


def find_overdue_attempts(
    attempt_log: DataFrame, as_of: datetime, grace_s: int
) -> DataFrame:
    """Return the latest attempts still running more than ``grace_s`` beyond their task's longest successful duration.

    For a task that never succeeded, ``longest_success_s`` is null and only the grace period applies.
    """
    duration = micros_between("start_ts", "end_ts")
    max_durations = (
        attempt_log.filter(in_state(SUCCESS) & (duration >= 0))
        .groupBy(*TASK_KEY)
        .agg(F.max(duration).alias("longest_us"))
    )
    running_us = micros_between("start_ts", timestamp_literal(as_of))
    return (
        get_latest_attempts(attempt_log, "state", "start_ts", "hostname")
        .filter(in_state(RUNNING))
        .join(max_durations, TASK_KEY, "left")
        .filter(
            running_us > coalesce("longest_us", lit(0)) + grace_s * MICROS_PER_SECOND
        )
        .select(
            "attempt_id",
            *TASK_RUN_KEY,
            "hostname",
            (running_us / MICROS_PER_SECOND).alias("running_s"),
            (col("longest_us") / MICROS_PER_SECOND).alias("longest_success_s"),
        )
    )
