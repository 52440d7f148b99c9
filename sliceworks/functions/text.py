"""Literal replacement, line splitting and strict integer parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, regexp_replace, replace, when

from sliceworks.functions import ColumnOrName, as_column


def is_integer(text: ColumnOrName) -> Column:
    """Check whether a string is ASCII digits with an optional sign, ignoring surrounding spaces."""
    return as_column(text).rlike(r"\A *+[+-]?[0-9]++ *+\z")


def is_decimal(text: ColumnOrName) -> Column:
    """Check whether a string is an integer with an optional fractional part."""
    return as_column(text).rlike(r"\A *+[+-]?[0-9]++(\.[0-9]++)? *+\z")


def parse_int(text: ColumnOrName) -> Column:
    """Parse a string as an ``int``, returning null if it is malformed or out of range."""
    return when(is_integer(text), as_column(text).try_cast("int"))


def replace_text(text: ColumnOrName, old: str, new: str) -> Column:
    """Replace all occurrences of a literal in a single case-sensitive pass, including inside words."""
    return replace(text, lit(old), lit(new))


def split_lines(text: ColumnOrName) -> Column:
    """Split text into lines on LF, CRLF or CR. The final line terminator is optional."""
    return regexp_extract_all(text, lit(r"(?!\z)([^\r\n]*+)(?:\r\n?|\n|\z)"), 1)


def mask_numbers(text: ColumnOrName) -> Column:
    """Replace each run of ASCII digits with ``#``."""
    return regexp_replace(text, "[0-9]+", "#")
