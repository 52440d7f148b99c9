"""Table maintenance jobs: deletes, upserts and partition overwrites. The input tables are never modified."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, expr, lit

from sliceworks.functions.macros import format_date
from sliceworks.operators.history import (
    ATTEMPT_ORDER,
    TASK_RUN_KEY,
    deduplicate_attempts,
)
from sliceworks.operators.routing import union_branches, split_by_time, filter_weekdays
from sliceworks.parallel import run_concurrently
from sliceworks.plans.defaults import THREE_BATCH_CUTOFFS
from sliceworks.sources.backfill import backfill
from sliceworks.sources.inputs import SCHEMAS, read_input
from sliceworks.sources.slices import partition_by_day, partition_by_month
from sliceworks.sources.tables import create_table
from sliceworks.workspace import resolve_work_folder

HISTORY_TABLES = ("dag_runs", "task_instances", "passed_values")


def history_delete_where(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    conditions: Sequence[str] = ("state = 'skipped'", "dt < DATE '2024-02-08'"),
) -> DataFrame:
    """Write the attempts partitioned by day, delete rows that match any SQL condition, and return the rest.

    As in SQL, a condition that evaluates to null does not delete the row. Only partitions with matching rows are
    rewritten.
    """
    schema = "attempt_id bigint, dag_id string, dt date, task_id string, state string"
    table = create_table(
        spark,
        f"{resolve_work_folder(spark, work_dir)}/attempts",
        schema,
        slicing=partition_by_day(),
    )
    table.fill_once(
        deduplicate_attempts(
            read_input(spark, data_dir, "task_instances"), *TASK_RUN_KEY, "state"
        )
    )
    for condition in conditions:
        table.delete_where(expr(condition))
    return table.scan()


def purge_retired_dags(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Delete retired workflows from copies of the history tables, and return row counts before and after.

    Returns one row per table and day ``ds``, which is ``none`` for rows without a date. A workflow has rows on
    nearly every day, so the copies are partitioned by month.
    """
    work_path = resolve_work_folder(spark, work_dir)
    retired_dags = (
        read_input(spark, data_dir, "dags").filter("retired").select("dag_id")
    )

    def count_rows_by_day(df: DataFrame, count_column: str) -> DataFrame:
        return df.groupBy(coalesce(format_date("dt"), lit("none")).alias("ds")).agg(
            count("*").alias(count_column)
        )

    def purge_table(table_name: str) -> DataFrame:
        source_df = read_input(spark, data_dir, table_name)
        table = create_table(
            spark,
            f"{work_path}/{table_name}",
            SCHEMAS[table_name],
            slicing=partition_by_month(),
        )
        table.fill_once(source_df, clustered=True)
        table.delete_matching(retired_dags)
        counts_before = count_rows_by_day(source_df, "rows_before")
        counts_after = count_rows_by_day(table.scan(), "rows_after")
        return counts_before.join(counts_after, "ds", "left").fillna({"rows_after": 0})

    row_counts = run_concurrently(
        spark, *(partial(purge_table, table_name) for table_name in HISTORY_TABLES)
    )
    return union_branches(dict(zip(HISTORY_TABLES, row_counts)), "table_name")


def task_state_upsert(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cuts: Sequence[date] = THREE_BATCH_CUTOFFS,
) -> DataFrame:
    """Upsert batches of the attempt log into a table of each task's latest attempt, and return the table.

    A late-arriving older attempt never overwrites a newer one, so batches may be replayed or reordered.
    """
    schema = """
        dag_id string, dt date, task_id string, attempt_id bigint, try_number int, state string,
        end_ts timestamp_ntz"""
    table = create_table(
        spark,
        f"{resolve_work_folder(spark, work_dir)}/task_states",
        schema,
        TASK_RUN_KEY,
        partition_by_day(),
    )
    for batch_df in split_by_time(
        read_input(spark, data_dir, "task_instances"), "logged_at", cuts
    ):
        table.merge_latest(batch_df, ATTEMPT_ORDER)
    return table.scan()


def overwrite_day_slices(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    first_day: date = date(2024, 3, 1),
    last_day: date = date(2024, 3, 7),
) -> DataFrame:
    """Write trainee records partitioned by day, overwrite a date range with corrected rows, and return the table.

    The correction keeps the first row per person and weekday, so weekend partitions in the range become empty.
    """

    def deduplicate_weekday_rows(df: DataFrame) -> DataFrame:
        return (
            filter_weekdays(df)
            .groupBy("dt", "name", "location", "age")
            .agg(F.min("row_id").alias("row_id"))
        )

    schema = "row_id bigint, dt date, name string, location string, age string"
    table = create_table(
        spark,
        f"{resolve_work_folder(spark, work_dir)}/offered",
        schema,
        slicing=partition_by_day(),
    )
    trainees = read_input(spark, data_dir, "training_rows")
    table.fill_once(trainees)
    backfill(table, trainees, deduplicate_weekday_rows, first_day, last_day)
    return table.scan()
