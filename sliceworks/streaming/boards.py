"""A live run status table, maintained from the stream of task attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, struct

from sliceworks.functions.states import FAILED, in_state
from sliceworks.operators.history import (
    ATTEMPT_ORDER,
    RUN_KEY,
    TASK_RUN_KEY,
    run_status,
)
from sliceworks.parallel import run_concurrently
from sliceworks.sources.slices import partition_by_day, partition_by_hash
from sliceworks.sources.tables import create_table
from sliceworks.streaming.sinks import foreach_batch_sink
from sliceworks.workspace import ScratchScope

BUCKETS_PER_DAY = 2

_TASK_STATE_SCHEMA = """
    dag_id string, dt date, task_id string, try_number int, attempt_id bigint, state string,
    logged_at timestamp_ntz"""
_STATE_COLUMNS = [*ATTEMPT_ORDER, "state", "logged_at"]
_RUN_STATUS_SCHEMA = "dag_id string, dt date, n_tasks bigint, n_failed bigint, status string, updated_at timestamp_ntz"


class RunStatusTracker:
    """Tracks each task's latest state and each run's status, updating only the runs in each micro-batch.

    Arbitrarily late data is accepted, so task states cannot expire. They are stored one row per task, in a table
    partitioned by day and hashed by DAG into ``buckets_per_day`` buckets. Only partitions with new rows are read.
    """

    def __init__(
        self,
        attempts_df: DataFrame,
        base_path: str,
        buckets_per_day: int = BUCKETS_PER_DAY,
    ):
        spark = attempts_df.sparkSession
        partition_spec = partition_by_hash(["dag_id"], buckets_per_day, "dt")
        self.states = create_table(
            spark,
            f"{base_path}/task_states",
            _TASK_STATE_SCHEMA,
            TASK_RUN_KEY,
            partition_spec,
        )
        self.table = create_table(
            spark, f"{base_path}/board", _RUN_STATUS_SCHEMA, RUN_KEY, partition_by_day()
        )
        self.writer = foreach_batch_sink(
            attempts_df.select(*self.states.columns), base_path, self._take_in
        )

    def _take_in(self, attempts_df: DataFrame, batch_id: int) -> None:
        self.states.recover()
        with ScratchScope(attempts_df.sparkSession) as scratch:
            tasks_df = scratch.table(
                _get_latest_task_states(
                    attempts_df, self.states.lookup(attempts_df, RUN_KEY)
                )
            )
            changed_df = tasks_df.filter(
                ~struct(*_STATE_COLUMNS).eqNullSafe(col("stored"))
            )
            runs_df = tasks_df.groupBy(*RUN_KEY).agg(
                count("*").alias("n_tasks"),
                count_if(in_state(FAILED)).alias("n_failed"),
                run_status().alias("status"),
                F.max("logged_at").alias("updated_at"),
            )
            run_concurrently(
                tasks_df.sparkSession,
                lambda: self.states.apply_changes(
                    changed_df, may_be_stored=isnotnull("stored")
                ),
                # An interruption between the two writes can leave the tables out of sync, so any run may already exist.
                lambda: self.table.apply_changes(runs_df, may_be_stored=lit(True)),
            )


def _get_latest_task_states(
    attempts_df: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return each task's latest attempt, its maximum ``logged_at``, and its previous state as ``stored``."""
    combined_df = attempts_df.unionByName(
        existing_df.withColumn("stored", struct(*_STATE_COLUMNS)),
        allowMissingColumns=True,
    )
    tasks_df = combined_df.groupBy(*TASK_RUN_KEY).agg(
        F.max(struct(*ATTEMPT_ORDER, "state")).alias("latest"),
        F.max("logged_at").alias("logged_at"),
        F.max("stored").alias("stored"),
    )
    return tasks_df.select(*TASK_RUN_KEY, "latest.*", "logged_at", "stored")
