"""Backfill a range of daily partitions in a single job instead of one job per day."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from sliceworks.sources.tables import Table


def backfill(
    table: Table,
    source_df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
    first_day: date,
    last_day: date,
) -> None:
    """Overwrite the partitions in an inclusive date range with ``transform`` applied to that range's source rows.

    The table must be partitioned by a date column that also exists in ``source_df``. Partitions in the range
    with no output rows become empty and all other partitions are unchanged, so the backfill is idempotent.
    """
    if last_day < first_day:
        raise ValueError(
            f"the range ends on {last_day}, before it starts on {first_day}"
        )
    days = [
        first_day + timedelta(days=offset)
        for offset in range((last_day - first_day).days + 1)
    ]
    in_range_df = source_df.filter(
        col(table.slicing.column).between(first_day, last_day)
    )
    table.overwrite_slices(transform(in_range_df), days)
