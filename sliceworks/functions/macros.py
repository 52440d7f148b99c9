"""Date macros, and timestamp parsing and formatting for years 1 to 9999 with ``strftime``-style patterns."""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, substring, when

from sliceworks.functions import ColumnOrName, as_column

# The format each macro applies to a run's logical time.
MACRO_PATTERNS = {
    "ds": "%Y-%m-%d",
    "ds_nodash": "%Y%m%d",
    "ts": "%Y-%m-%dT%H:%M:%S+00:00",
    "ts_nodash": "%Y%m%dT%H%M%S",
}


class _TimeField(NamedTuple):
    """A field's 1-based position in ``YYYY-MM-DD hh:mm:ss`` and its default when a pattern omits it."""

    start: int
    default: str


_TIME_FIELDS = {
    "%Y": _TimeField(1, "1900"),
    "%m": _TimeField(6, "01"),
    "%d": _TimeField(9, "01"),
    "%H": _TimeField(12, "00"),
    "%M": _TimeField(15, "00"),
    "%S": _TimeField(18, "00"),
}
_STANDARD_PATTERN = "%Y-%m-%d %H:%M:%S"


def _pieces(pattern: str) -> list[str]:
    """Tokenize a pattern into directives and literal text."""
    tokens = [token for token in re.split(r"(%.?)", pattern) if token]
    for token in tokens:
        if token.startswith("%") and token != "%%" and token not in _TIME_FIELDS:
            raise ValueError(
                f"{token!r} in {pattern!r} is not one of {', '.join(_TIME_FIELDS)} and %%"
            )
    return ["%" if token == "%%" else token for token in tokens]


def _token_width(token: str) -> int:
    return len(_TIME_FIELDS[token].default if token in _TIME_FIELDS else token)


def format_time(timestamp: ColumnOrName, pattern: str) -> Column:
    """Format a timestamp with zero-padded fields, dropping fractional seconds.

    Avoids ``date_format``, which converts through the session time zone and shifts times in a DST gap.
    """
    timestamp_str = as_column(timestamp).cast("string")
    parts = (
        (
            substring(timestamp_str, _TIME_FIELDS[t].start, _token_width(t))
            if t in _TIME_FIELDS
            else t
        )
        for t in _pieces(pattern)
    )
    return concat(*map(lit, parts))


def parse_time(text: ColumnOrName, pattern: str) -> Column:
    """Parse a timestamp strictly: fields must be full width, and nothing is trimmed or rolled over.

    Returns null if the input is not a valid timestamp.
    """
    field_values = {
        directive: lit(field.default) for directive, field in _TIME_FIELDS.items()
    }
    regex, start = "", 1
    for token in _pieces(pattern):
        if token in _TIME_FIELDS:
            field_values[token] = substring(text, start, _token_width(token))
        regex += (
            "[0-9]" * _token_width(token) if token in _TIME_FIELDS else re.escape(token)
        )
        start += _token_width(token)
    timestamp_str = concat(
        *(field_values.get(token, lit(token)) for token in _pieces(_STANDARD_PATTERN))
    )
    is_well_formed = as_column(text).rlike(rf"\A{regex}\z") & (
        field_values["%Y"] != "0000"
    )
    return when(is_well_formed, timestamp_str.try_cast("timestamp_ntz"))


def ds_format(text: ColumnOrName, input_pattern: str, output_pattern: str) -> Column:
    """Reformat a date string from one pattern to another, returning null if parsing fails."""
    return format_time(parse_time(text, input_pattern), output_pattern)


def format_date(column: ColumnOrName) -> Column:
    """Format a date or timestamp as ``YYYY-MM-DD``."""
    return as_column(column).cast("date").cast("string")


def build_time_macros(logical_time: ColumnOrName) -> dict[str, Column]:
    """Build the ``ds``, ``ds_nodash``, ``ts`` and ``ts_nodash`` macros for a logical time."""
    return {
        name: format_time(logical_time, pattern)
        for name, pattern in MACRO_PATTERNS.items()
    }
