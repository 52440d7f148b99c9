"""Substitution of ``{{ name }}`` placeholders in task commands. Nothing is evaluated or executed."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    array_size,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    date_add,
    date_sub,
    expr,
    lit,
    map_from_arrays,
    nullif,
    posexplode,
    printf,
    regexp_extract,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    substr,
    try_element_at,
    when,
    zip_with,
)

from sliceworks.functions.macros import (
    MACRO_PATTERNS,
    format_date,
    format_time,
    build_time_macros,
)
from sliceworks.functions.text import replace_text
from sliceworks.functions.times import start_of_day
from sliceworks.operators.history import TASK_KEY, TASK_RUN_KEY
from sliceworks.operators.joins import expand_definitions_by_run
from sliceworks.operators.values import lookup_variables

_PLACEHOLDER_PATTERN = r"\{\{ *+([A-Za-z0-9_.]++) *+\}\}"
_VARIABLE_PREFIX = "var.value."


def run_macros() -> dict[str, Column]:
    """Return the standard macros derived from a run's ``dag_id`` and ``dt``."""
    return {
        **build_time_macros(start_of_day("dt")),
        "prev_ds": format_date(date_sub("dt", 1)),
        "next_ds": format_date(date_add("dt", 1)),
        "dag.dag_id": col("dag_id"),
    }


def all_macros() -> dict[str, Column]:
    """Return :func:`run_macros` plus the daily data interval bounds and the date of the last successful run.

    ``prev_execution_date`` requires the ``prev_success_dt`` column and is null if no earlier run succeeded.
    """
    date_columns = {
        "execution_date": "dt",
        "data_interval_start": "dt",
        "data_interval_end": date_add("dt", 1),
        "prev_execution_date": "prev_success_dt",
    }
    return run_macros() | {
        name: format_time(start_of_day(day), MACRO_PATTERNS["ts"])
        for name, day in date_columns.items()
    }


def fill_placeholders(
    df: DataFrame, column: str, macros: Mapping[str, Column]
) -> DataFrame:
    """Render the template in ``column`` for each row, adding ``rendered`` and ``n_unresolved`` without a shuffle.

    Placeholders that are unknown or resolve to null are left unchanged. Substitution is not recursive.
    """

    def resolve_placeholder(placeholder: Column) -> Column:
        return try_element_at(
            "_macros", regexp_extract(placeholder, _PLACEHOLDER_PATTERN, 1)
        )

    def render_token(text: Column, placeholder: Column) -> Column:
        return concat_ws(
            "", text, coalesce(resolve_placeholder(placeholder), placeholder)
        )

    macro_map = map_from_arrays(lit(list(macros)), array(*macros.values()))
    placeholders = regexp_extract_all(column, lit(_PLACEHOLDER_PATTERN), 0)
    unresolved = F.filter(
        placeholders, lambda placeholder: resolve_placeholder(placeholder).isNull()
    )
    output_columns = {
        "rendered": array_join(
            zip_with(split(column, _PLACEHOLDER_PATTERN), placeholders, render_token),
            "",
        ),
        "n_unresolved": coalesce(array_size(unresolved), lit(0)),
    }
    return (
        df.withColumn("_macros", macro_map).withColumns(output_columns).drop("_macros")
    )


def tokenize_commands(
    tasks: DataFrame, variables: DataFrame, macro_names: Iterable[str]
) -> DataFrame:
    """Split commands into numbered tokens, each with literal ``text`` and the following ``placeholder``, if any.

    A placeholder gets a ``macro_no`` if it names a run macro, or a ``variable_value`` if it names a
    non-null variable. Otherwise it is flagged as ``unresolved``.
    """
    placeholder_name = regexp_extract("placeholder", _PLACEHOLDER_PATTERN, 1)
    tokens = arrays_zip(
        split("command", _PLACEHOLDER_PATTERN).alias("text"),
        regexp_extract_all("command", lit(_PLACEHOLDER_PATTERN), 0).alias(
            "placeholder"
        ),
    )
    variable_key = when(
        placeholder_name.startswith(_VARIABLE_PREFIX),
        substr(placeholder_name, lit(len(_VARIABLE_PREFIX) + 1)),
    )
    macro_no = nullif(array_position(lit(list(macro_names)), placeholder_name), lit(0))
    is_unresolved = expr(
        "placeholder IS NOT NULL AND macro_no IS NULL AND variable_value IS NULL"
    )
    return (
        tasks.filter(col("command").isNotNull())
        .select(*TASK_KEY, posexplode(tokens).alias("piece_no", "piece"))
        .select(*TASK_KEY, "piece_no", "piece.*")
        .withColumns({"variable_key": variable_key, "macro_no": macro_no})
        .transform(lookup_variables, variables)
        .withColumn("unresolved", is_unresolved)
    )


def render_commands(
    tasks: DataFrame,
    runs: DataFrame,
    variables: DataFrame,
    more_macros: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Render each task's command for every run of its DAG, returning ``rendered`` and ``n_unresolved``.

    Variables are substituted once per task to build a format string that takes the run's macros, so the
    per-run rows need no further join or shuffle. Substitution is not recursive, and unresolved
    placeholders are left unchanged.
    """

    def escape_percent(text: Column | str) -> Column:
        return replace_text(text, "%", "%%")

    macros = run_macros() | dict(more_macros or {})
    format_specifier = concat(lit("%"), col("macro_no").cast("string"), lit("$s"))
    replacement = coalesce(
        format_specifier,
        escape_percent(coalesce("variable_value", "placeholder", lit(""))),
    )
    token = struct(
        "piece_no", concat(escape_percent("text"), replacement).alias("format")
    )
    format_strings = (
        tokenize_commands(tasks, variables, macros)
        .groupBy(*TASK_KEY)
        .agg(
            array_join(sort_array(collect_list(token))["format"], "").alias("format"),
            count_if("unresolved").cast("int").alias("n_unresolved"),
        )
    )
    rendered = printf("format", *macros.values())
    return expand_definitions_by_run(format_strings, runs).select(
        *TASK_RUN_KEY, rendered.alias("rendered"), "n_unresolved"
    )
