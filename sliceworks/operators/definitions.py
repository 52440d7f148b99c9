"""Validate references from task definitions to other tasks, DAGs, trigger rules and variables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws

from sliceworks.operators.graphs import upstream_links
from sliceworks.operators.history import TASK_KEY, TRIGGER_RULES
from sliceworks.operators.joins import skew_join
from sliceworks.operators.readiness import AWAITED_TASK_KEY, get_external_task_sensors
from sliceworks.operators.routing import union_branches
from sliceworks.operators.templates import all_macros, tokenize_commands


def find_dangling_references(
    tasks: DataFrame, dags: DataFrame, variables: DataFrame
) -> DataFrame:
    """Return one row per task and distinct unresolved ``reference``, with the error type in ``problem``."""

    def anti_join(df: DataFrame, valid_keys: DataFrame) -> DataFrame:
        return skew_join(df, valid_keys, valid_keys.columns, "left_anti")

    def get_references(column: str) -> DataFrame:
        return tasks.select(*TASK_KEY, col(column).alias("reference")).dropna()

    task_keys = tasks.select(*TASK_KEY)
    upstream_refs = upstream_links(tasks).withColumnRenamed(
        "upstream_task_id", "reference"
    )
    sensor_refs = get_external_task_sensors(tasks).withColumn(
        "reference", concat_ws(".", *AWAITED_TASK_KEY)
    )
    placeholders = tokenize_commands(tasks, variables, all_macros()).withColumnRenamed(
        "placeholder", "reference"
    )
    problems = {
        "undefined_upstream": anti_join(
            upstream_refs, task_keys.toDF("dag_id", "reference")
        ),
        "unknown_trigger_rule": get_references("trigger_rule").filter(
            ~col("reference").isin(*TRIGGER_RULES)
        ),
        "unknown_awaited_task": anti_join(
            sensor_refs, task_keys.toDF(*AWAITED_TASK_KEY)
        ),
        "unknown_target": anti_join(
            get_references("trigger_dag_id"), dags.select("dag_id").toDF("reference")
        ),
        "unknown_variable": anti_join(
            get_references("variable_key"),
            variables.select("variable_key").toDF("reference"),
        ),
        "unresolved_placeholder": placeholders.filter("unresolved"),
    }
    dangling_refs = union_branches(
        {name: df.select(*TASK_KEY, "reference") for name, df in problems.items()},
        "problem",
    )
    return dangling_refs.select(*TASK_KEY, "problem", "reference").distinct()
