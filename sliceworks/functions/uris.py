"""Object URIs of the form ``scheme://bucket/key``. Nothing is escaped, decoded or trimmed."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, regexp_extract, substring_index, when

from sliceworks.functions import ColumnOrName, as_column


def build_object_uri(
    bucket: ColumnOrName, key: ColumnOrName, scheme: str = "s3"
) -> Column:
    """Build an object URI from a bucket and key."""
    return concat(lit(f"{scheme}://"), bucket, lit("/"), key)


def split_object_uri(uri: ColumnOrName, scheme: str = "s3") -> dict[str, Column]:
    """Split a URI into ``bucket`` and ``object_key``. Both are null if the URI is malformed."""
    regex = rf"(?s)\A{re.escape(scheme)}://([^/]++)/(.++)\z"
    is_well_formed = as_column(uri).rlike(regex)
    return {
        "bucket": when(is_well_formed, regexp_extract(uri, regex, 1)),
        "object_key": when(is_well_formed, regexp_extract(uri, regex, 2)),
    }


def basename_matches(key: ColumnOrName, pattern: str) -> Column:
    """Check whether a key's basename matches a case-sensitive glob with ``*`` and ``?`` wildcards."""
    regex = re.escape(pattern).replace(r"\*", ".*").replace(r"\?", ".")
    return substring_index(key, "/", -1).rlike(rf"(?s)\A{regex}\z")
