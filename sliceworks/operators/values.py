"""Lookups for values passed between tasks and for global variables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from sliceworks.operators.history import RUN_KEY, TASK_RUN_KEY
from sliceworks.operators.joins import skew_join
from sliceworks.operators.latest import get_latest_records

# Keys under which tasks push their return value, their branch decision and the URI of a large dataset.
RETURN_VALUE = "return_value"
CHOSEN_BRANCH = "chosen_branch"
DATA_URI = "data_uri"

_PUSH_ORDER = ["pushed_at", "push_id"]


def get_latest_pushes(
    values: DataFrame, key: str, group_keys: Sequence[str]
) -> DataFrame:
    """Return the latest push under ``key`` for each group, even if the pushed value is null."""
    pushes = values.filter(col("value_key") == key).select(
        *group_keys, *_PUSH_ORDER, "pushed_value"
    )
    return get_latest_records(pushes, group_keys, _PUSH_ORDER).drop("pushed_at")


def pull_values(
    df: DataFrame, values: DataFrame, key: str, from_task: str | None = None
) -> DataFrame:
    """Add ``push_id`` and ``pulled_value`` from the latest push under ``key`` in each row's run.

    ``from_task`` is the column of ``df`` holding the source task ID. If omitted, any task in the run matches.
    """
    group_keys, join_keys = (
        (TASK_RUN_KEY, [*RUN_KEY, from_task]) if from_task else (RUN_KEY, RUN_KEY)
    )
    pushes = get_latest_pushes(values, key, group_keys).toDF(
        *join_keys, "push_id", "pulled_value"
    )
    return skew_join(df, pushes, join_keys, "left").select(
        *df.columns, "push_id", "pulled_value"
    )


def lookup_variables(
    df: DataFrame,
    variables: DataFrame,
    key_column: str = "variable_key",
    default: str | None = None,
) -> DataFrame:
    """Add ``found`` and ``variable_value``. The default applies only to missing keys, not to null values.

    No broadcast hint is used: Spark broadcasts the variables table automatically if it is small enough.
    """
    lookup_df = variables.select(
        col("variable_key").alias("_key"), col("variable_value").alias("_value")
    )
    is_found = col("_key").isNotNull()
    return df.join(lookup_df, col(key_column) == col("_key"), "left").select(
        *df.columns,
        is_found.alias("found"),
        when(is_found, col("_value")).otherwise(lit(default)).alias("variable_value"),
    )
