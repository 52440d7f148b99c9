"""Strict JSON parsing against a declared schema.

``from_json`` is lenient: it coerces numbers to strings and strings to decimals, and it ignores trailing
content after the first value. The input is therefore first parsed as a variant, which preserves JSON types.
A variant may store a number as a double, though, so the values and their range checks come from ``from_json``.
"""

from __future__ import annotations

import operator
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    forall,
    from_json,
    is_variant_null,
    lit,
    map_values,
    regexp_replace,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VariantType,
)

from sliceworks.functions import ColumnOrName, as_column, is_true

# Populated by ``from_json`` when a value cannot be converted to its declared type.
_CORRUPT_RECORD_COLUMN = "_misfit"
# Matches a string literal or an exponent longer than five digits. Such exponents are truncated: five digits
# already underflow or overflow any number, and rounding would otherwise expand all the zeros.
_STRING_OR_LARGE_EXPONENT = r'("(?:[^"\\]++|\\.)*+")|([eE][+-]?)0*+([0-9]{5})[0-9]++'


def decode_json(text: ColumnOrName, schema: StructType) -> Column:
    """Parse JSON into a struct, returning null unless the input is exactly one object matching ``schema``.

    Nullable fields may be null or missing, and undeclared fields are ignored. Integers must be
    integer literals, dates must be valid ``YYYY-MM-DD`` dates, and decimals are rounded half up.
    """
    text = as_column(text)
    permissive_schema = StructType(
        [*schema.toNullable(), StructField(_CORRUPT_RECORD_COLUMN, StringType())]
    )
    sanitized_text = regexp_replace(text, _STRING_OR_LARGE_EXPONENT, "$1$2$3")
    parsed_struct = from_json(
        sanitized_text,
        permissive_schema,
        {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    )
    value = _evaluate_once(
        parsed_struct,
        lambda record: when(
            record[_CORRUPT_RECORD_COLUMN].isNull(),
            record.dropFields(_CORRUPT_RECORD_COLUMN),
        ),
    )
    # Detect trailing content by wrapping the input in an array, followed by its own hash as a sentinel.
    # The input cannot contain that hash, so finding it at index 1 proves the input was a single value.
    sentinel = xxhash64(text)
    wrapped_variant = try_parse_json(
        concat(lit("["), text, lit(","), sentinel.cast("string"), lit("]"))
    )

    def value_if_valid(variant: Column) -> Column:
        document = try_variant_get(variant, "$[0]", "variant")
        is_valid = (
            try_variant_get(variant, "$[1]", "long") == sentinel
        ) & _matches_type(document, schema)
        return when(is_valid, value)

    return _evaluate_once(wrapped_variant, value_if_valid)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, binding ``value`` to a lambda variable so it isn't recomputed per reference."""
    return transform(array(value), func)[0]


def _matches_type(value: Column, data_type: DataType, nullable: bool = False) -> Column:
    """Check whether a variant has the JSON type required by ``data_type``."""
    if nullable:
        return value.isNull() | is_variant_null(value) | _matches_type(value, data_type)

    variant_type = schema_of_variant(value)
    match data_type:
        case StructType():
            members = value.try_cast(
                StructType([StructField(f.name, VariantType()) for f in data_type])
            )
            is_match = _evaluate_once(
                members, lambda record: _fields_match_schema(record, data_type)
            )
        case MapType():
            members = map_values(value.try_cast("map<string,variant>"))
            is_match = forall(
                members,
                lambda v: _matches_type(
                    v, data_type.valueType, data_type.valueContainsNull
                ),
            )
        case ArrayType():
            elements = value.try_cast("array<variant>")
            is_match = forall(
                elements,
                lambda v: _matches_type(
                    v, data_type.elementType, data_type.containsNull
                ),
            )
        case StringType():
            is_match = variant_type == "STRING"
        case BooleanType():
            is_match = variant_type == "BOOLEAN"
        case IntegralType():
            is_match = (variant_type == "BIGINT") & value.try_cast(
                data_type
            ).isNotNull()
        case FractionalType():
            is_match = variant_type.rlike("^(BIGINT|DECIMAL|DOUBLE)")
        case DateType():
            date_str = value.try_cast("string")
            is_match = (
                date_str.rlike(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")
                & date_str.try_cast("date").isNotNull()
            )
        case TimestampNTZType():
            is_match = (variant_type == "STRING") & value.try_cast(
                data_type
            ).isNotNull()
        case _:
            raise TypeError(
                f"JSON members cannot be declared as {data_type.simpleString()}"
            )
    return is_true(is_match)


def _fields_match_schema(record: Column, schema: StructType) -> Column:
    checks = (
        _matches_type(record[field.name], field.dataType, field.nullable)
        for field in schema
    )
    return reduce(operator.and_, checks, record.isNotNull())
