"""Batch jobs that evaluate, for all sensor waits at once, whether each dependency was ready in time."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, when

from sliceworks.functions.responses import response_check
from sliceworks.functions.states import FAILED, SUCCESS, in_state
from sliceworks.operators import readiness
from sliceworks.operators.history import RUN_KEY, TASK_KEY, deduplicate_attempts
from sliceworks.operators.intervals import filter_daily_workflows, build_interval_spine
from sliceworks.operators.launches import evaluate_launch_waits
from sliceworks.plans.defaults import AS_OF
from sliceworks.plans.stores import source_store
from sliceworks.sources.files import fail_on_error
from sliceworks.sources.inputs import read_input
from sliceworks.sources.objects import OBJECT_KEY_COLUMNS
from sliceworks.workspace import resolve_work_folder


def http_sensor_outcomes(
    spark: SparkSession, data_dir: str, *, needle: str = "rates"
) -> DataFrame:
    """Find the first response that passes the response check within the timeout of each HTTP sensor wait.

    Returns one row per wait, with an ``outcome`` of ``success`` or ``timed_out``. A response passes if it has a
    success status and contains ``needle``. ``n_polls`` counts all responses within the timeout.
    """
    waits = readiness.get_waits_with_deadline(
        read_input(spark, data_dir, "sensor_waits"), "http"
    )
    responses = read_input(spark, data_dir, "feed_responses")
    outcome = (
        when(isnull("passed_at"), "timed_out").otherwise("success").alias("outcome")
    )
    poll_results = readiness.with_first_passing_poll(
        waits, responses, response_check(needle)
    )
    return poll_results.select(
        "wait_id", outcome, "response_id", "passed_at", "n_polls"
    )


def file_sensor_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each file or object sensor wait by whether the file already existed, was on time, late or missing.

    Returns one row per wait. Many ``late`` outcomes suggest the timeout is too short, and many ``missing`` ones
    suggest a wrong object key. ``arrived_at`` is the first write during the wait, regardless of the outcome.
    """
    waits = readiness.get_waits_with_deadline(
        read_input(spark, data_dir, "sensor_waits"), "file", "object"
    )
    return readiness.classify_file_waits(
        waits, read_input(spark, data_dir, "stored_objects"), OBJECT_KEY_COLUMNS
    )


def sensor_poke_cost(
    spark: SparkSession, data_dir: str, *, needle: str = "rates"
) -> DataFrame:
    """Aggregate wait time and poke count per sensor, to identify sensors that should release their slot.

    Returns one row per sensor task and wait kind. A sensor pokes when it starts and after each full interval,
    until it succeeds or times out.
    """
    waits = read_input(spark, data_dir, "sensor_waits")
    http_waits = readiness.get_waits_with_deadline(waits, "http")
    http_results = readiness.with_first_passing_poll(
        http_waits,
        read_input(spark, data_dir, "feed_responses"),
        response_check(needle),
    ).withColumnRenamed("passed_at", "ready_at")

    file_waits = readiness.get_waits_with_deadline(waits, "file", "object")
    outcomes = readiness.classify_file_waits(
        file_waits, read_input(spark, data_dir, "stored_objects"), OBJECT_KEY_COLUMNS
    )
    ready_at = when(col("outcome") == "already_there", col("started_at")).otherwise(
        col("arrived_at")
    )
    file_results = file_waits.join(outcomes, "wait_id").withColumn("ready_at", ready_at)
    return readiness.summarize_poke_cost(
        http_results.unionByName(file_results, allowMissingColumns=True),
        [*TASK_KEY, "kind"],
    )


def sensor_slot_time(
    spark: SparkSession, data_dir: str, *, needle: str = "rates"
) -> DataFrame:
    """Aggregate sensor wait time by pool, to identify pools whose slots are occupied by waiting sensors.

    Returns one row per ``pool`` with sensor waits; sensors without a pool are grouped under null. A sensor
    releases its slot between pokes only if its mode is exactly ``reschedule``. Its wait time then counts toward
    ``released_s``, and otherwise toward ``held_s``.
    """
    is_reschedule = col("sensor_mode").eqNullSafe("reschedule")
    settings = read_input(spark, data_dir, "task_settings")
    sensors = sensor_poke_cost(spark, data_dir, needle=needle).join(
        settings, TASK_KEY, "left"
    )
    return sensors.groupBy("pool").agg(
        F.sum("n_waits").alias("n_waits"),
        F.sum(when(is_reschedule, 0).otherwise(col("waited_s"))).alias("held_s"),
        F.sum(when(is_reschedule, col("waited_s")).otherwise(0)).alias("released_s"),
    )


def launch_wait_outcomes(
    spark: SparkSession,
    data_dir: str,
    *,
    allowed: Sequence[str] = (SUCCESS,),
    failed: Sequence[str] = (FAILED,),
) -> DataFrame:
    """Report the wait status and poke count of each launch that waits for its target run.

    Returns one row per such launch, with the target run as ``dag_id`` and ``dt``. The ``outcome`` is
    ``never_started``, ``failed``, ``completed`` or ``waiting``. A launch that is ``waiting`` for a finished run
    is configured with the wrong states and will wait indefinitely.
    """
    launches = read_input(spark, data_dir, "run_launches")
    attempts = read_input(spark, data_dir, "task_instances")
    return evaluate_launch_waits(launches, attempts, allowed, failed)


def expected_objects_present(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    store_dir: str | None = None,
) -> DataFrame:
    """Check whether each file expected by a sensor exists in the object store. A lookup error fails the job.

    Returns one row per expected bucket and key, with the number of waits that reference it. An empty file counts
    as ``present``; a directory does not.
    """
    object_store = source_store(
        spark, data_dir, resolve_work_folder(spark, work_dir), store_dir
    )
    waits = read_input(spark, data_dir, "sensor_waits").dropna(
        subset=OBJECT_KEY_COLUMNS
    )
    return fail_on_error(
        object_store.objects_present(
            waits.groupBy(*OBJECT_KEY_COLUMNS).agg(count("*").alias("n_waits"))
        )
    )


def external_task_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether all of each run's upstream tasks in other workflows succeeded for the same date.

    Returns one row per run of a workflow that has external task sensors. A run is ``ready`` when ``n_met`` equals
    ``n_sensors``. Only the latest attempt of each upstream task is considered.
    """
    return readiness.check_upstream_readiness(
        read_input(spark, data_dir, "dag_runs"),
        readiness.get_external_task_sensors(read_input(spark, data_dir, "dag_tasks")),
        read_input(spark, data_dir, "task_instances"),
    )


def task_group_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the external task groups that each run's sensors wait for succeeded for the same date.

    Returns one row per run and task group sensor, with the group's tasks broken down by latest attempt state. A
    group is ``ready`` if it is non-empty and all its tasks succeeded; ``ready_at`` is when the last was logged.
    """
    return readiness.check_task_group_readiness(
        read_input(spark, data_dir, "dag_runs"),
        read_input(spark, data_dir, "task_settings"),
        read_input(spark, data_dir, "task_instances"),
    )


def slice_ready(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF, min_rows: int = 1
) -> DataFrame:
    """Check whether each daily workflow has enough successful attempts for each completed day.

    Returns one row per workflow and day since its start date, including days with no attempts. A partition is
    ``ready`` if ``n_rows`` is at least ``min_rows``.
    """
    expected_partitions = build_interval_spine(
        filter_daily_workflows(read_input(spark, data_dir, "dags")), as_of
    ).select(*RUN_KEY)
    attempts = deduplicate_attempts(
        read_input(spark, data_dir, "task_instances"), *RUN_KEY, "state"
    )
    return readiness.check_partition_readiness(
        attempts, expected_partitions, in_state(SUCCESS), min_rows
    )
