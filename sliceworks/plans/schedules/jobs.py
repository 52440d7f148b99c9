"""Jobs that find due, missing and triggered runs, and that backfill past days."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, isnull, lit

from sliceworks.functions.states import FAILURE_STATES, in_state
from sliceworks.functions.times import start_of_day, add_seconds
from sliceworks.operators.history import RUN_KEY, TASK_RUN_KEY, deduplicate_attempts
from sliceworks.operators.intervals import (
    filter_daily_workflows,
    filter_latest_intervals,
    find_missing_intervals,
    find_missing_ranges,
    find_pending_downstream_runs,
    get_ledger_keys,
)
from sliceworks.operators.latest import get_latest_records
from sliceworks.operators.launches import (
    CREATED,
    LAUNCH_ORDER,
    RUN_EXISTS,
    UNKNOWN_TARGET,
    with_launch_outcomes,
    apply_launch_outcomes,
    resolve_launch_targets,
)
from sliceworks.operators.routing import filter_weekdays
from sliceworks.plans.defaults import AS_OF, FIRST_DAY
from sliceworks.plans.ledger.tables import REQUEST_ORDER, create_key_ledger
from sliceworks.sources.backfill import backfill
from sliceworks.sources.inputs import read_input
from sliceworks.sources.interval_loads import IntervalLoader
from sliceworks.sources.loads import LoadTable
from sliceworks.sources.slices import partition_by_day, partition_by_month
from sliceworks.sources.tables import create_table
from sliceworks.workspace import materialize, store, resolve_work_folder


def ledger_catchup(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    as_of: datetime = AS_OF,
) -> DataFrame:
    """Append every closed daily interval that is due but missing to the ledger, and return the new intervals.

    Returns one row per workflow and day, with the interval bounds. A workflow is due every day from its start date,
    or only on the last closed day if catch-up is disabled. The job is idempotent: a rerun returns no rows.
    """
    work_path = resolve_work_folder(spark, work_dir)
    ledger = create_key_ledger(spark, f"{work_path}/ledger")
    ledger.insert_missing(get_ledger_keys(read_input(spark, data_dir, "dag_runs")))
    workflows = filter_daily_workflows(read_input(spark, data_dir, "dags"))
    missing_intervals = store(
        find_missing_intervals(ledger.scan(), workflows, as_of),
        f"{work_path}/caught_up",
    )
    ledger.append(missing_intervals)
    return missing_intervals


def interval_catchup_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    start: datetime = datetime.combine(FIRST_DAY, time()),
    every_s: int = 3600,
    as_of: Sequence[datetime] = (datetime(2024, 3, 1, 0, 30), datetime(2024, 4, 1, 1)),
    catchup: Sequence[bool] = (False, True),
) -> DataFrame:
    """Load the topic's messages in intervals of ``every_s`` seconds, recording each interval once, even if empty.

    Runs one pass per ``as_of`` and ``catchup`` pair. A pass loads all unrecorded closed intervals, or only the
    latest closed interval if catch-up is disabled. Returns one row per recorded interval, with the time of the
    pass that loaded it and its counts of stored messages, distinct keys and deletes.
    """
    messages = read_input(spark, data_dir, "topic_messages")
    output_path = f"{resolve_work_folder(spark, work_dir)}/messages"
    loader = IntervalLoader(
        messages,
        output_path,
        "sent_at",
        ["message_id"],
        start,
        timedelta(seconds=every_s),
    )
    for run_time, catchup_enabled in zip(as_of, catchup, strict=True):
        loader.run(run_time, catchup_enabled)
    metrics = {
        "n_messages": count("*"),
        "n_keys": count_distinct("message_key"),
        "n_deletes": count_if(isnull("payload")),
    }
    counts = (
        loader.rows.scan()
        .groupBy("data_interval_start")
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
    )
    return (
        loader.ledger.scan()
        .drop("dag_id")
        .join(counts, "data_interval_start", "left")
        .fillna(0, list(metrics))
    )


def backfill_ranges(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Merge the ledger's gaps into the fewest date ranges to backfill, for active daily workflows.

    Returns one row per contiguous range of missing days between a workflow's start date and the last closed day.
    ``first_dt`` and ``last_dt`` are both inclusive.
    """
    workflows = filter_daily_workflows(read_input(spark, data_dir, "dags")).filter(
        ~col("retired")
    )
    return find_missing_ranges(
        get_ledger_keys(read_input(spark, data_dir, "dag_runs")), workflows, as_of
    )


def backfill_daily_summary(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    first_day: date = date(2024, 2, 25),
    last_day: date = date(2024, 3, 5),
    summarized_after_hours: int = 48,
) -> DataFrame:
    """Recompute a date range of the daily summary table to include late-arriving attempts.

    The initial load of each day uses only attempts logged within ``summarized_after_hours`` of the start of that day.
    Returns the full summary, in which days outside the range keep their initial values.
    """
    schema = (
        "dt date, dag_id string, n_attempts bigint, n_tasks bigint, n_failed bigint"
    )
    path = f"{resolve_work_folder(spark, work_dir)}/daily_summary"
    summary_table = create_table(
        spark, path, schema, ["dt", "dag_id"], partition_by_day()
    )
    log = read_input(spark, data_dir, "task_instances")
    is_on_time = col("logged_at") < add_seconds(
        start_of_day("dt"), summarized_after_hours * 3600
    )
    summary_table.fill_once(_build_daily_summary(log.filter(is_on_time)))
    backfill(summary_table, log, _build_daily_summary, first_day, last_day)
    return summary_table.scan()


def _build_daily_summary(log: DataFrame) -> DataFrame:
    attempts = deduplicate_attempts(
        log, *TASK_RUN_KEY, in_state(*FAILURE_STATES).alias("failed")
    )
    return attempts.groupBy("dt", "dag_id").agg(
        count("*").alias("n_attempts"),
        count_distinct("task_id").alias("n_tasks"),
        count_if("failed").alias("n_failed"),
    )


def latest_closed_interval(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return only the run records for each workflow's latest closed day, as when catch-up is disabled.

    A day is closed if it has ended by ``as_of``. Repeated requests for that day are not deduplicated, and records
    with a null date or workflow are dropped.
    """
    requests = read_input(spark, data_dir, "dag_runs").select(
        "run_id", "dag_id", "dt", "run_type"
    )
    return filter_latest_intervals(requests, ["dag_id"], as_of)


def weekday_controller_trigger(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    reset: bool = False,
) -> DataFrame:
    """List the target runs triggered by controllers' weekday runs, and request those that do not exist yet.

    Returns one row per target and date, with the number of triggering controllers and the ``action``, ``create`` or
    ``skip``. Each run to create is inserted into ``run_requests`` once. With ``reset``, existing runs are
    requested as well.
    """
    ledger = get_ledger_keys(read_input(spark, data_dir, "dag_runs"))
    tasks = read_input(spark, data_dir, "dag_tasks")
    trigger_edges = tasks.select(
        "dag_id", col("trigger_dag_id").alias("target_dag_id")
    ).dropna()
    target_runs = find_pending_downstream_runs(
        filter_weekdays(ledger), trigger_edges, ledger, reset
    )

    path = f"{resolve_work_folder(spark, work_dir)}/run_requests"
    requests_table = create_table(
        spark,
        path,
        "target_dag_id string, dt date",
        ["target_dag_id", "dt"],
        partition_by_month(),
    )
    requests_table.insert_missing(target_runs.filter("action = 'create'"))
    return target_runs


def launch_target_runs(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Apply launches, each with its own options and logical date, to the runs table, and return the table.

    The table is seeded with the non-triggered runs. A launch creates a missing run, resets an existing run if
    ``reset_run`` is set, and is otherwise rejected. Each run has the last applied ``conf`` and ``launch_id``. Rejected
    launches and launches of unknown workflows are written to ``quarantine`` with their ``outcome``.

    Outcomes are persisted before the table is updated, and a launch with a stored outcome is never reprocessed.
    """
    work_path = resolve_work_folder(spark, work_dir)
    schema = "dag_id string, dt date, conf string, launch_id bigint, created boolean, n_resets bigint, n_refused bigint"
    runs_table = create_table(
        spark, f"{work_path}/runs", schema, RUN_KEY, partition_by_month()
    )
    non_triggered_runs = (
        read_input(spark, data_dir, "dag_runs")
        .dropna(subset=RUN_KEY)
        .filter("run_type IS DISTINCT FROM 'triggered'")
    )
    default_columns = {
        "launch_id": lit(None),
        "created": lit(False),
        "n_resets": lit(0),
        "n_refused": lit(0),
    }
    runs_table.fill_once(
        get_latest_records(
            non_triggered_runs.select(*RUN_KEY, *REQUEST_ORDER, "conf"),
            RUN_KEY,
            REQUEST_ORDER,
        ).withColumns(default_columns)
    )

    launches = resolve_launch_targets(read_input(spark, data_dir, "run_launches"))
    launches = launches.select(*RUN_KEY, *LAUNCH_ORDER, "conf", "reset_run")
    outcomes_table = LoadTable(
        spark,
        f"{work_path}/outcomes",
        f"{launches.schema.toDDL()}, outcome string, load_no int",
    )
    processed_launches = outcomes_table.scan()
    load_no = outcomes_table.next_load()
    existing_runs = (
        runs_table.scan()
        .select(*RUN_KEY)
        .union(processed_launches.filter(col("outcome") == CREATED).select(*RUN_KEY))
    )
    pending_launches = launches.join(processed_launches, "launch_id", "left_anti")
    new_outcomes = with_launch_outcomes(
        pending_launches, existing_runs, read_input(spark, data_dir, "dags")
    )
    outcomes_table.append(load_no, new_outcomes.withColumn("load_no", lit(load_no)))

    store(
        outcomes_table.scan().filter(col("outcome").isin(RUN_EXISTS, UNKNOWN_TARGET)),
        f"{work_path}/quarantine",
    )
    runs_table.upsert_by_key(
        materialize(apply_launch_outcomes(outcomes_table.scan(), runs_table.scan()))
    )
    return runs_table.scan()
