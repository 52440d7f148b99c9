"""Jobs that route rows to branches, merge branches, and apply user-defined functions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import Any

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from sliceworks.functions.ages import (
    AGE_BANDS,
    MIDDLE,
    MIDDLE_FROM,
    MIDDLE_TO,
    OLD,
    YOUNG,
    age_band,
)
from sliceworks.functions.text import parse_int
from sliceworks.operators.callables import apply_callable, branch_callable
from sliceworks.operators.history import RUN_KEY, deduplicate_attempts
from sliceworks.operators.routing import Rule, union_branches, route_rows
from sliceworks.parallel import run_concurrently
from sliceworks.sources.inputs import read_input
from sliceworks.sources.routes import write_routes
from sliceworks.workspace import store, resolve_work_folder

ATTEMPT_ROUTES = (
    ("alert", "state = 'failed'"),
    ("slow", "end_ts > start_ts + INTERVAL 3600 SECONDS"),
    ("retry", "state = 'up_for_retry' OR try_number > 1"),
)

INVALID = "invalid"
SHIFT_CONTEXT = {"ds": "2024-03-31", "dag_id": "training_shift"}


def age_branch_merge(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Route people to branches by age band, write each branch, and union the results.

    Returns one row per person with a valid age, including their ``branch``. Rows with a null or invalid age are
    written to ``quarantine`` instead, so the two outputs together cover every input row.
    """
    work_path = resolve_work_folder(spark, work_dir)
    people = read_input(spark, data_dir, "training_rows")
    age = parse_int("age")
    routed_df = people.filter(age.isNotNull()).select(
        "row_id", "name", "location", age.alias("age"), age_band(age).alias("branch")
    )
    branches, _ = run_concurrently(
        spark,
        lambda: write_routes(routed_df, f"{work_path}/branches", "branch", AGE_BANDS),
        lambda: store(people.filter(age.isNull()), f"{work_path}/quarantine"),
    )
    return union_branches(branches).select(*routed_df.columns)


def route_attempts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    rules: Sequence[Rule] = ATTEMPT_ROUTES,
    default: str = "archive",
) -> DataFrame:
    """Write each attempt to the first matching route and return the union of the written routes.

    Returns one row per attempt. Each route has its own directory, so an alerting or archiving step reads only
    the rows it needs. A rule is a name and a condition on the attempt log; a null condition does not match.
    """
    labelled_df = route_rows(
        read_input(spark, data_dir, "task_instances"), rules, default
    )
    routed_df = deduplicate_attempts(labelled_df, *RUN_KEY, "route")
    route_names = [*(name for name, _ in rules), default]
    routes = write_routes(
        routed_df,
        f"{resolve_work_folder(spark, work_dir)}/routes",
        "route",
        route_names,
    )
    return union_branches(routes, "route").select(*routed_df.columns)


def fan_in_run_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union run requests, attempts, pushes and waits into one timeline, tagged by branch.

    Returns one row per input row, including duplicates, with its ID as ``source_id`` and its timestamp as
    ``happened_at``. Columns missing from a branch are null.
    """

    def read_branch(
        table: str, id_column: str, time_column: str, *extra_columns: str
    ) -> DataFrame:
        common_columns = col(id_column).alias("source_id"), col(time_column).alias(
            "happened_at"
        )
        return read_input(spark, data_dir, table).select(
            *common_columns, *RUN_KEY, *extra_columns
        )

    return union_branches(
        {
            "run": read_branch("dag_runs", "run_id", "requested_at"),
            "attempt": read_branch(
                "task_instances", "attempt_id", "logged_at", "task_id", "state"
            ),
            "push": read_branch(
                "passed_values", "push_id", "pushed_at", "task_id", "value_key"
            ),
            "wait": read_branch("sensor_waits", "wait_id", "started_at", "task_id"),
        }
    )


def shift_ages(
    people: pd.DataFrame, years: int, *, ds: str, dag_id: str
) -> pd.DataFrame:
    """Add ``years`` to each valid age and tag rows with the run context. An example user-defined function."""
    shifted_ages = (_parse_valid_ages(people["age"]) + years).astype("Int64")
    return people[["row_id", "name"]].assign(
        shifted_age=shifted_ages, ds=ds, dag_id=dag_id
    )


def choose_age_branch(age_text: pd.Series) -> pd.Series:
    """Return the band for each age, or ``invalid``. An example user-defined branching function."""
    age = _parse_valid_ages(age_text)
    conditions = [age.isna(), age < MIDDLE_FROM, age > MIDDLE_TO]
    return pd.Series(np.select(conditions, [INVALID, YOUNG, OLD], MIDDLE))


def _parse_valid_ages(text: pd.Series) -> pd.Series:
    text = text.astype("string")
    ages = (
        text.where(text.str.fullmatch(" *[+-]?[0-9]+ *", na=False), "nan")
        .astype(object)
        .astype(float)
    )
    return ages.where(ages.between(-(2**31), 2**31 - 1))


def apply_user_function(
    spark: SparkSession,
    data_dir: str,
    *,
    function: Callable[..., pd.DataFrame] = shift_ages,
    columns: Sequence[str] = ("row_id", "name", "age"),
    schema: str = "row_id bigint, name string, shifted_age bigint, ds string, dag_id string",
    args: Sequence[Any] = (5,),
    context: Mapping[str, Any] = SHIFT_CONTEXT,
) -> DataFrame:
    """Apply a user-defined function to ``training_rows``, passing it ``args`` and the run context.

    Use this for logic that Spark's built-in functions cannot express. ``function`` receives batches of the
    selected ``columns`` and must return data matching ``schema``. The default increases every valid age.
    """
    people = read_input(spark, data_dir, "training_rows").select(*columns)
    return apply_callable(people, function, schema, args, context)


def branch_by_user_function(
    spark: SparkSession,
    data_dir: str,
    *,
    function: Callable[[pd.Series], pd.Series] = choose_age_branch,
    branches: Sequence[str] = (*AGE_BANDS, INVALID),
) -> DataFrame:
    """Assign each person a branch by applying a user-defined function to the raw age string.

    Returns one row per person, with the result as ``branch``. A result that is not in ``branches`` fails the job,
    so a typo cannot silently drop rows.
    """
    people = read_input(spark, data_dir, "training_rows").select("row_id", "age")
    return branch_callable(people, function, ["age"], branches)
