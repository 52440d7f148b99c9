"""Outcomes of launch requests and their effect on the target runs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    ceil,
    coalesce,
    col,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    min_by,
    struct,
    when,
)

from sliceworks.functions.states import RUNNING
from sliceworks.functions.times import MICROS_PER_SECOND, micros_between
from sliceworks.operators.history import RUN_KEY, summarize_runs
from sliceworks.operators.joins import skew_join
from sliceworks.operators.readiness import poke_interval

CREATED = "created"
RESET = "reset"
RUN_EXISTS = "run_exists"
UNKNOWN_TARGET = "unknown_target"

LAUNCH_ORDER = ["launched_at", "launch_id"]


def resolve_launch_targets(launches: DataFrame) -> DataFrame:
    """Set ``dag_id`` and ``dt`` to each launch's target run. A null ``target_dt`` defaults to the launcher's ``dt``."""
    return launches.withColumns(
        {"dag_id": col("target_dag_id"), "dt": coalesce("target_dt", "dt")}
    )


def with_launch_outcomes(
    requests: DataFrame, existing_runs: DataFrame, dags: DataFrame
) -> DataFrame:
    """Add the ``outcome`` that each request would have if the requests were applied sequentially in launch order.

    Only the first request for a missing run creates it, and all others depend only on ``reset_run``. One ``min_by``
    per run therefore determines every outcome, without iterating over a run's requests in a single task.
    """
    first_requests = requests.groupBy(*RUN_KEY).agg(
        min_by("launch_id", struct(*LAUNCH_ORDER)).alias("creator_id")
    )
    known_dags = dags.select("dag_id", lit(True).alias("is_known"))
    outcome = (
        when(isnull("is_known"), UNKNOWN_TARGET)
        .when(col("launch_id") == col("creator_id"), CREATED)
        .when(col("reset_run"), RESET)
        .otherwise(RUN_EXISTS)
    )
    return (
        skew_join(
            requests,
            first_requests.join(existing_runs, RUN_KEY, "left_anti"),
            RUN_KEY,
            "left",
        )
        .transform(skew_join, known_dags, ["dag_id"], "left")
        .select(*requests.columns, outcome.alias("outcome"))
    )


def apply_launch_outcomes(outcomes: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the state of each requested run after applying all ``outcomes``, ordered by ``load_no``, then launch order.

    A run that no launch created or reset keeps its ``conf`` from ``runs``.
    """
    outcome = col("outcome")
    applied_launch = when(
        outcome.isin(CREATED, RESET), struct("load_no", *LAUNCH_ORDER, "conf")
    )
    per_run = (
        outcomes.filter(outcome != UNKNOWN_TARGET)
        .groupBy(*RUN_KEY)
        .agg(
            F.max(applied_launch).alias("last"),
            bool_or(outcome == CREATED).alias("created"),
            count_if(outcome == RESET).alias("n_resets"),
            count_if(outcome == RUN_EXISTS).alias("n_refused"),
        )
    )
    conf = when(isnull("last"), col("conf")).otherwise(col("last.conf")).alias("conf")
    with_stored_conf = per_run.join(runs.select(*RUN_KEY, "conf"), RUN_KEY, "left")
    return with_stored_conf.select(
        *RUN_KEY, conf, "last.launch_id", "created", "n_resets", "n_refused"
    )


def evaluate_launch_waits(
    launches: DataFrame,
    attempt_log: DataFrame,
    allowed_states: Sequence[str],
    failed_states: Sequence[str],
) -> DataFrame:
    """Return the target run's ``status``, the wait ``outcome`` and ``n_pokes`` for each launch that waits for completion.

    A launch's own state lists override ``allowed_states`` and ``failed_states``, and a state in both counts as failed.
    The launch pokes immediately and then after each full poke interval, until the run has ended.
    """

    def status_in(states_column: str, default_states: Sequence[str]) -> Column:
        return array_contains(
            coalesce(states_column, lit(list(default_states))), col("status")
        )

    waiting_launches = resolve_launch_targets(launches.filter("wait_for_completion"))
    target_runs = summarize_runs(
        skew_join(
            attempt_log,
            waiting_launches.select(*RUN_KEY).distinct(),
            RUN_KEY,
            "left_semi",
        )
    )
    outcome = (
        when(isnull("status"), "never_started")
        .when(status_in("failed_states", failed_states), "failed")
        .when(status_in("allowed_states", allowed_states), "completed")
        .otherwise("waiting")
    )
    has_ended = (
        outcome.isin("failed", "completed")
        & (col("status") != RUNNING)
        & isnotnull("last_end")
    )
    waited_s = (
        greatest(micros_between("launched_at", "last_end"), lit(0)) / MICROS_PER_SECOND
    )
    n_pokes = when(has_ended, ceil(waited_s / poke_interval()) + 1)
    joined = skew_join(waiting_launches, target_runs, RUN_KEY, "left")
    return joined.select(
        "launch_id",
        *RUN_KEY,
        "status",
        outcome.alias("outcome"),
        n_pokes.alias("n_pokes"),
    )
