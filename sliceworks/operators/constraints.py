"""Validate DataFrames against relational column type and primary key constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    length,
    lit,
    rtrim,
    struct,
    substring,
    when,
)
from pyspark.sql.types import DataType, IntegralType, StructType, VarcharType

from sliceworks.functions.text import is_integer
from sliceworks.operators.joins import skew_join

_VIOLATION_SCHEMA = "struct<column_name:string,reason:string,bad_value:string>"


class ConstraintViolation(ValueError):
    """Raised when rows violate a table's column types or primary key."""


def check_types(df: DataFrame, schema: str) -> DataFrame:
    """Cast the columns in ``schema``, and add a ``fits`` validity flag and a ``violations`` array.

    Each violation has a ``column_name``, a ``bad_value`` and a ``reason``: ``too_long``, ``not_integer``,
    ``out_of_range`` or ``bad_cast``. Nulls are always valid. As in SQL, ``varchar(n)`` counts code points
    and truncates trailing spaces beyond the limit.
    """
    cast_columns = {}
    checks = []
    is_valid = lit(True)
    for field in StructType.fromDDL(schema):
        if df.schema[field.name].dataType == field.dataType:
            continue
        original = col(field.name)
        cast_columns[field.name], reason = _cast_with_reason(original, field.dataType)
        checks.append(
            struct(lit(field.name), reason, original.cast("string")).cast(
                _VIOLATION_SCHEMA
            )
        )
        is_valid &= reason.isNull()
    candidates = (
        when(is_valid, array())
        .otherwise(array(*checks))
        .cast(f"array<{_VIOLATION_SCHEMA}>")
    )
    violations = F.filter(candidates, lambda check: check.reason.isNotNull())
    return df.withColumns({**cast_columns, "fits": is_valid, "violations": violations})


def _cast_with_reason(value: Column, target_type: DataType) -> tuple[Column, Column]:
    """Return the value cast to ``target_type`` and the failure reason, which is null on success."""
    text = value.cast("string")
    if isinstance(target_type, VarcharType):
        too_long = length(rtrim(text)) > target_type.length
        return when(~too_long, substring(text, 1, target_type.length)), when(
            too_long, "too_long"
        )
    if isinstance(target_type, IntegralType):
        number = when(is_integer(text), text.try_cast(target_type))
        reason = when(is_integer(text), "out_of_range").otherwise("not_integer")
        return number, when(text.isNotNull() & number.isNull(), reason)
    converted = value.try_cast(target_type)
    return converted, when(value.isNotNull() & converted.isNull(), "bad_cast")


def has_non_null_key(key_columns: Sequence[str]) -> Column:
    """Return a condition that is true when all key columns are non-null."""
    condition = lit(True)
    for name in key_columns:
        condition &= col(name).isNotNull()
    return condition


def check_primary_key(
    new_df: DataFrame, existing_df: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Add ``key_violation``, the reason a new row violates the primary key, or null if the row is valid.

    Reasons in order of precedence are ``null_key``, ``repeated_in_batch`` (set on every row with the
    duplicate key) and ``already_stored``. Keys in ``existing_df`` must be unique.
    """
    reason = when(col("_uses") > 1, "repeated_in_batch").when(
        col("_stored"), "already_stored"
    )
    violating_keys = (
        new_df.filter(has_non_null_key(key_columns))
        .groupBy(*key_columns)
        .agg(count("*").alias("_uses"))
        .join(
            existing_df.select(*key_columns, lit(True).alias("_stored")),
            list(key_columns),
            "left",
        )
        .select(*key_columns, reason.alias("key_violation"))
        .filter(col("key_violation").isNotNull())
    )
    violation = when(has_non_null_key(key_columns), col("key_violation")).otherwise(
        "null_key"
    )
    return skew_join(new_df, violating_keys, key_columns, "left").select(
        *new_df.columns, violation.alias("key_violation")
    )
