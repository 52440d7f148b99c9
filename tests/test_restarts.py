"""Tests that restarting a job in the same work directory gives the same result as an uninterrupted run."""

import pytest
from sliceworks.plans.schedules.jobs import ledger_catchup, weekday_controller_trigger
from tests.support import assert_rows_equal, day, task, write_inputs


def test_ledger_catchup_is_idempotent(spark, tiny_dir, work):
    assert not ledger_catchup(spark, tiny_dir, work).isEmpty()
    assert ledger_catchup(spark, tiny_dir, work).isEmpty()
    ledger_df = spark.read.parquet(f"{work}/ledger")
    assert ledger_df.count() == ledger_df.distinct().count()


def test_runs_are_requested_once_and_existing_runs_only_on_reset(spark, tmp_path, work):
    input_dir = write_inputs(
        tmp_path / "data",
        dag_tasks=[task("launch", trigger_dag_id="target")],
        dag_runs=[
            (1, day(1), "d"),
            (2, day(2), "d"),
            (3, day(4), "d"),
            (4, day(4), "target"),
        ],
    )
    weekday_controller_trigger(spark, input_dir, work)
    assert_rows_equal(
        spark.read.parquet(f"{work}/run_requests").select("dt"), [(day(1),)]
    )
    weekday_controller_trigger(spark, input_dir, work, reset=True)
    assert_rows_equal(
        spark.read.parquet(f"{work}/run_requests").select("dt"), [(day(1),), (day(4),)]
    )
