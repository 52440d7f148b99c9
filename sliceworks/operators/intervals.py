"""Schedule intervals as DataFrames: due intervals, missing intervals and pending downstream runs.

Window functions here run over the distinct days of one workflow, so partition size is bounded by the
number of days, regardless of how many rows the workflow has.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    desc,
    explode,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from sliceworks.functions.times import (
    epoch_micros,
    floor_to_multiple,
    from_epoch_micros,
    timestamp_literal,
    last_complete_day,
    to_micros,
)
from sliceworks.operators.joins import expand_definitions_by_run, skew_join

# Schedule expressions that mean once a day, at midnight.
DAILY_SCHEDULES = ("0 0 * * *", "@daily", "1 day")


def filter_daily_workflows(dags: DataFrame) -> DataFrame:
    """Return the workflows that have a daily schedule and a non-null ``start_date``."""
    return dags.filter(
        col("schedule_interval").isin(*DAILY_SCHEDULES) & col("start_date").isNotNull()
    )


def get_ledger_keys(requests: DataFrame) -> DataFrame:
    """Return the ledger keys: the distinct requested ``(dt, dag_id)`` pairs in which neither column is null."""
    return (
        requests.select("dt", "dag_id")
        .filter("dt IS NOT NULL AND dag_id IS NOT NULL")
        .distinct()
    )


def build_interval_spine(
    workflows: DataFrame,
    as_of: datetime,
    interval: timedelta = timedelta(days=1),
    catchup: Column | bool = True,
) -> DataFrame:
    """Generate one row per workflow and interval, from its ``start_date`` to the last interval complete by ``as_of``.

    The start may be a date or a timestamp. Where ``catchup`` is false, only the latest complete interval is due.
    """
    step_us = to_micros(interval)
    first_start = epoch_micros(col("start_date").cast("timestamp_ntz"))
    last_start = (
        first_start
        + floor_to_multiple(
            epoch_micros(timestamp_literal(as_of)) - first_start, step_us
        )
        - step_us
    )
    starts = sequence(
        when(lit(catchup), first_start).otherwise(last_start),
        last_start,
        lit(step_us).cast("long"),
    )
    due_intervals = workflows.filter(first_start <= last_start).select(
        "dag_id", explode(starts).alias("start_us")
    )
    return due_intervals.select(
        "dag_id",
        from_epoch_micros("start_us").cast("date").alias("dt"),
        from_epoch_micros("start_us").alias("data_interval_start"),
        from_epoch_micros(col("start_us") + step_us).alias("data_interval_end"),
    )


def find_missing_intervals(
    ledger: DataFrame,
    workflows: DataFrame,
    as_of: datetime,
    interval: timedelta = timedelta(days=1),
) -> DataFrame:
    """Return the intervals that are due but not in the ledger. A null ``catchup`` is treated as true.

    Intervals are matched on ``data_interval_start``, or on ``dt`` if the ledger has no such column.
    """
    due_intervals = build_interval_spine(
        workflows, as_of, interval, coalesce("catchup", lit(True))
    )
    interval_key = (
        "data_interval_start" if "data_interval_start" in ledger.columns else "dt"
    )
    return due_intervals.join(ledger, ["dag_id", interval_key], "left_anti")


def find_missing_ranges(
    ledger: DataFrame, workflows: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the contiguous ranges of complete days missing from the ledger since each workflow's ``start_date``.

    Each gap is derived from the recorded days on either side of it, so missing days are never generated.
    """
    last_day = last_complete_day(as_of)
    start_sentinels = workflows.select(
        "dag_id", date_sub("start_date", 1).alias("dt"), "start_date"
    )
    boundaries = ledger.select("dag_id", "dt").unionByName(
        start_sentinels, allowMissingColumns=True
    )
    dag_window = Window.partitionBy("dag_id").orderBy("dt")
    start_date = F.max("start_date").over(
        dag_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        boundaries.select(
            "dag_id",
            date_add("dt", 1).alias("first_dt"),
            least(date_sub(lead("dt").over(dag_window), 1), last_day).alias("last_dt"),
            start_date.alias("start_date"),
        )
        .filter(col("first_dt").between(col("start_date"), col("last_dt")))
        .select(
            "dag_id",
            "first_dt",
            "last_dt",
            (datediff("last_dt", "first_dt") + 1).alias("n_days"),
        )
    )


def filter_latest_intervals(
    df: DataFrame, keys: Sequence[str], as_of: datetime, n: int = 1
) -> DataFrame:
    """Keep all rows from each key's latest ``n`` complete days. Rows with a null key are dropped."""
    complete_df = df.filter(col("dt") <= last_complete_day(as_of))
    day_rank = row_number().over(Window.partitionBy(*keys).orderBy(desc("dt")))
    latest_days = (
        complete_df.select(*keys, "dt")
        .distinct()
        .withColumn("_place", day_rank)
        .filter(col("_place") <= n)
    )
    return skew_join(complete_df, latest_days, [*keys, "dt"], "left_semi").select(
        *df.columns
    )


def find_pending_downstream_runs(
    completed_runs: DataFrame,
    dependencies: DataFrame,
    existing_runs: DataFrame,
    reset: bool = False,
) -> DataFrame:
    """Return the target workflow runs triggered by the ``completed_runs`` of their controllers.

    ``dependencies`` maps ``dag_id`` to ``target_dag_id``, and ``existing_runs`` must be unique on ``(dag_id, dt)``.
    The ``action`` is ``skip`` if the run already exists and ``reset`` is false, and ``create`` otherwise.
    """
    triggers = expand_definitions_by_run(dependencies.distinct(), completed_runs)
    target_runs = triggers.groupBy("target_dag_id", "dt").agg(
        count("*").alias("n_controllers")
    )
    if reset:
        return target_runs.withColumn("action", lit("create"))
    skipped_runs = existing_runs.select(
        col("dag_id").alias("target_dag_id"), "dt", lit("skip").alias("action")
    )
    return target_runs.join(skipped_runs, ["target_dag_id", "dt"], "left").fillna(
        {"action": "create"}
    )
