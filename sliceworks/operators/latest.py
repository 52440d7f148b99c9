"""Deduplication to the latest record per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import struct


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the highest ``order_by`` values for each key.

    Uses an aggregate instead of a window, so a hot key is reduced to one row per task before the shuffle.
    """
    payload_columns = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_by, *payload_columns)).alias("_latest")
    )
    return latest_df.select(*keys, "_latest.*").select(*df.columns)
