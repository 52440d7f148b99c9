"""Schemas and a reader for the raw workflow service tables that the jobs consume.

A run is identified by ``(dag_id, dt)``, where ``dt`` is its logical date. Timestamps are timezone-naive UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    # One row per DAG.
    "dags": """
        dag_id string, owner string, schedule_interval string, start_date date, catchup boolean,
        depends_on_past boolean, retries int, retry_delay_s int, retired boolean, description string""",
    # One row per task in a DAG.
    "dag_tasks": """
        dag_id string, task_id string, task_kind string, upstream_task_ids array<string>,
        trigger_rule string, waits_for struct<dag_id: string, task_id: string>, trigger_dag_id string,
        command string, variable_key string""",
    # One row per request to record a run. Keys may be duplicated or null.
    "dag_runs": """
        run_id bigint, dt date, dag_id string, run_type string, requested_at timestamp_ntz,
        run_stamp string, conf string""",
    # The log of task attempts. Rows with the same attempt_id are duplicates.
    "task_instances": """
        attempt_id bigint, dag_id string, dt date, task_id string, try_number int, state string,
        queued_at timestamp_ntz, start_ts timestamp_ntz, end_ts timestamp_ntz, pool string, queue string,
        priority_weight int, hostname string, message string, logged_at timestamp_ntz""",
    # One row per pool, with its maximum number of concurrent tasks.
    "slot_pools": "pool string, slots int, description string",
    # One row per global variable.
    "global_variables": "variable_key string, variable_value string, description string",
    # One row per value that a task pushed for downstream tasks.
    "passed_values": """
        push_id bigint, dag_id string, dt date, task_id string, value_key string, pushed_value string,
        pushed_at timestamp_ntz""",
    # One row per attempt of a sensor that waits for a feed, a file or an object.
    "sensor_waits": """
        wait_id bigint, dag_id string, dt date, task_id string, kind string, url string, bucket string,
        object_key string, started_at timestamp_ntz, poke_interval_s int, timeout_s int""",
    # One row per recorded GET request to a feed. Rows with the same response_id are duplicates.
    "feed_responses": """
        response_id bigint, wait_id bigint, url string, polled_at timestamp_ntz, status int, body string,
        error string""",
    # One row per object write.
    "stored_objects": """
        object_id bigint, bucket string, object_key string, content binary, landed_at timestamp_ntz""",
    # One row per unvalidated record submitted to the trainee table.
    "training_rows": "row_id bigint, batch_id bigint, dt date, name string, location string, age string",
    # One row per message delivery from the trainee change topic. Rows with the same message_id are duplicates.
    "topic_messages": "message_id bigint, message_key string, payload string, sent_at timestamp_ntz",
    # One row per task that has additional settings.
    "task_settings": """
        dag_id string, task_id string, pool string, sensor_mode string, task_group string,
        waits_for_group struct<dag_id: string, task_group: string, task_id: string>""",
    # One row per request from a trigger task to launch a DAG run.
    "run_launches": """
        launch_id bigint, dag_id string, dt date, task_id string, launched_at timestamp_ntz, target_dag_id string,
        target_dt date, conf string, reset_run boolean, wait_for_completion boolean, poke_interval_s int,
        allowed_states array<string>, failed_states array<string>""",
}

TRAINEE_RECORD_SCHEMA = "name string, location string, age int"
"""Schema of a trainee record in a landed file or a message payload."""


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the file or directory ``<data_dir>/<table_name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        f"{data_dir}/{table_name}.parquet"
    )
