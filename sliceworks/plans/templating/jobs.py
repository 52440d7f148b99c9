"""Jobs that resolve date macros, variables and command templates so that tasks need not hard-code them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from sliceworks.functions.macros import ds_format
from sliceworks.functions.times import days_ago
from sliceworks.operators.columns import date_macros, interval_bounds, with_parsed_json
from sliceworks.operators.history import (
    RUN_KEY,
    TASK_KEY,
    with_prev_success,
    summarize_runs,
)
from sliceworks.operators.joins import skew_join
from sliceworks.operators.templates import (
    all_macros,
    fill_placeholders,
    render_commands,
)
from sliceworks.operators.values import lookup_variables
from sliceworks.sources.inputs import read_input

RUN_OPTIONS_SCHEMA = "reason string, full boolean"


def render_task_commands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each command template for each run, substituting date macros, the workflow ID and global variables.

    Returns one row per run and task with a command, showing what it would execute. Unresolved placeholders are
    left unchanged and counted in ``n_unresolved``.
    """
    return render_commands(
        read_input(spark, data_dir, "dag_tasks"),
        read_input(spark, data_dir, "dag_runs"),
        read_input(spark, data_dir, "global_variables"),
    )


def render_launch_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the ``conf`` that each launch passes to its target, using the parent run's macros.

    Returns one row per launch. Supports the standard date macros, the data interval bounds, ``execution_date``
    and ``prev_execution_date`` (the date of the workflow's previous successful run). Other placeholders are left
    unchanged and counted in ``n_unresolved``.
    """
    launches = read_input(spark, data_dir, "run_launches").select(
        "launch_id", *RUN_KEY, "conf"
    )
    parent_runs = launches.select(*RUN_KEY).distinct()
    attempts = read_input(spark, data_dir, "task_instances")
    statuses = summarize_runs(
        skew_join(
            attempts, launches.select("dag_id").distinct(), ["dag_id"], "left_semi"
        )
    )
    runs = with_prev_success(parent_runs.join(statuses, RUN_KEY, "full")).select(
        *RUN_KEY, "prev_success_dt"
    )
    rendered = fill_placeholders(
        skew_join(launches, runs, RUN_KEY), "conf", all_macros()
    )
    return rendered.select("launch_id", "rendered", "n_unresolved")


def run_date_macros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the date macros and daily interval bounds of each run record from its request time.

    Returns one row per record. ``prev_ds`` and ``next_ds`` are the adjacent calendar days, whether or not they
    have runs.
    """
    return (
        read_input(spark, data_dir, "dag_runs")
        .select("run_id", "requested_at")
        .transform(date_macros, "requested_at")
        .transform(interval_bounds, "requested_at")
        .withColumn("two_days_ago", days_ago(2, "requested_at"))
        .drop("requested_at")
    )


def reformat_run_stamps(
    spark: SparkSession,
    data_dir: str,
    *,
    input_pattern: str = "%Y%m%dT%H%M%S",
    output_pattern: str = "%Y-%m-%d-%H-%M",
) -> DataFrame:
    """Convert each run's timestamp string from ``input_pattern`` to ``output_pattern``, or to null if invalid.

    Returns one row per record. The patterns may use ``%Y``, ``%m``, ``%d``, ``%H``, ``%M`` and ``%S``.
    """
    formatted = ds_format("run_stamp", input_pattern, output_pattern).alias("formatted")
    return read_input(spark, data_dir, "dag_runs").select(
        "run_id", "run_stamp", formatted
    )


def lookup_task_variables(
    spark: SparkSession, data_dir: str, *, default: str = "unset"
) -> DataFrame:
    """Look up the global variable that each task reads, falling back to ``default`` if it does not exist.

    Returns one row per task. ``found`` distinguishes a null or empty variable from a missing one.
    """
    tasks = read_input(spark, data_dir, "dag_tasks").select(*TASK_KEY, "variable_key")
    return lookup_variables(
        tasks, read_input(spark, data_dir, "global_variables"), default=default
    )


def run_conf_options(
    spark: SparkSession, data_dir: str, *, schema: str = RUN_OPTIONS_SCHEMA
) -> DataFrame:
    """Parse each run's JSON ``conf`` and flag whether it is ``valid`` for ``schema``.

    Runs with a null or blank ``conf`` are excluded, and missing options are null.
    """
    runs = read_input(spark, data_dir, "dag_runs").filter("trim(conf) <> ''")
    return with_parsed_json(runs, "conf", schema).select(
        "run_id", isnotnull("document").alias("valid"), "document.*"
    )
