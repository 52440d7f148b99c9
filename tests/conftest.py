"""Shared fixtures for the Spark session and sample tables."""

import os
from pathlib import Path

import duckdb
import pytest

from sliceworks.session import create_local_session

# Maps each table to its row key expression and its nullable columns.
NULLABLE_COLUMNS = {
    "dags": (
        "dag_id",
        "owner schedule_interval start_date catchup depends_on_past retries retry_delay_s",
    ),
    "dag_tasks": (
        "dag_id || task_id",
        "upstream_task_ids trigger_rule waits_for trigger_dag_id command variable_key",
    ),
    "dag_runs": ("run_id", "dt dag_id run_type run_stamp conf"),
    "task_instances": (
        "attempt_id",
        "state queued_at start_ts end_ts pool queue priority_weight hostname message",
    ),
    "slot_pools": ("pool", "description"),
    "global_variables": ("variable_key", "variable_value"),
    "passed_values": ("push_id", "pushed_value"),
    "sensor_waits": ("wait_id", "url bucket object_key poke_interval_s timeout_s"),
    "feed_responses": ("response_id", "wait_id status body error"),
    "stored_objects": ("object_id", ""),
    "training_rows": ("row_id", "name location age"),
    "topic_messages": ("message_id", "message_key payload"),
    "task_settings": (
        "dag_id || task_id",
        "pool sensor_mode task_group waits_for_group",
    ),
    "run_launches": (
        "launch_id",
        "target_dag_id target_dt conf reset_run wait_for_completion allowed_states",
    ),
}


@pytest.fixture(scope="session", autouse=True)
def spark(tmp_path_factory):
    session = create_local_session(
        4,
        {
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # This time zone has a DST gap on 2024-03-10, which must not affect any result.
            "spark.sql.session.timeZone": "America/New_York",
            "spark.driver.memory": "4g",
            # Tests run each plan once, so the optimizing JIT compiler (C2) would never pay off.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        },
    )
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def tiny_dir():
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.001"))


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory):
    """Return a directory of the sample tables with extra nulls injected into every nullable column."""
    source_dir = Path(os.environ["TEST_DATA_DIR"], "sf0.01")
    output_dir = tmp_path_factory.mktemp("tables")
    for table, (key_expr, columns) in NULLABLE_COLUMNS.items():
        null_exprs = ", ".join(
            f"if(hash({key_expr} || '{c}') % 40 = 0, NULL, {c}) AS {c}"
            for c in columns.split()
        )
        projection = f"* REPLACE ({null_exprs})" if null_exprs else "*"
        duckdb.sql(
            f"SELECT {projection} FROM '{source_dir}/{table}.parquet'"
        ).write_parquet(f"{output_dir}/{table}.parquet")
    return str(output_dir)


@pytest.fixture
def work(tmp_path):
    return str(tmp_path / "work")
