"""Operators for routing, splitting and unioning rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, weekday, when

from sliceworks.functions.times import timestamp_literal

Rule = tuple[str, Column | str]
"""A route name and its condition, given as a Column or a SQL expression."""


def route_rows(
    df: DataFrame, rules: Sequence[Rule], default: str | None, column: str = "route"
) -> DataFrame:
    """Label each row with the first matching rule. A condition that evaluates to null does not match."""
    matches = [
        when(expr(condition) if isinstance(condition, str) else condition, name)
        for name, condition in rules
    ]
    return df.withColumn(column, coalesce(*matches, lit(default).cast("string")))


def union_branches(
    branches: Mapping[str, DataFrame], column: str = "branch"
) -> DataFrame:
    """Union the branches, tagging each row with its branch name. Missing columns are filled with null."""
    tagged_dfs = (
        df.select(lit(name).alias(column), "*") for name, df in branches.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )


def filter_weekdays(df: DataFrame, date_column: str = "dt") -> DataFrame:
    """Keep the rows dated Monday to Friday."""
    return df.filter(weekday(date_column) < 5)


def split_by_time(
    df: DataFrame, column: str, cutoffs: Sequence[date]
) -> list[DataFrame]:
    """Split rows into consecutive batches at ascending cutoffs. Rows with a null time go in the last batch."""
    batches, remaining_df = [], df
    for cutoff in cutoffs:
        bound = timestamp_literal(cutoff).cast(df.schema[column].dataType)
        batches.append(remaining_df.filter(col(column) < bound))
        remaining_df = df.filter((col(column) >= bound) | col(column).isNull())
    return [*batches, remaining_df]
