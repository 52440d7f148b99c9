"""Skew-aware running aggregates for groups that may be too large for one task.

A window function sorts each group in a single task, which is cheapest for all but the hot groups. Hot
groups are range-partitioned evenly instead: one window runs within each range, another runs over the
per-range totals, and the two results are combined.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from sliceworks.functions import ColumnOrName
from sliceworks.operators.hot_groups import apply_with_skew_handling
from sliceworks.operators.serial import range_partition_with_index
from sliceworks.parallel import get_default_parallelism, get_parallelism_for_rows


class RunningAggregate(NamedTuple):
    """An input column, its aggregate function, and a function that combines two partial results."""

    value: ColumnOrName
    aggregate: Callable[[ColumnOrName], Column]
    combine: Callable[[Column, Column], Column]


def running_sum(value: ColumnOrName) -> RunningAggregate:
    """Define a running sum, which is 0 before the first value."""
    return RunningAggregate(
        value, F.sum, lambda a, b: coalesce(a, lit(0)) + coalesce(b, lit(0))
    )


def running_min(value: ColumnOrName) -> RunningAggregate:
    """Define a running minimum, which is null before the first value."""
    return RunningAggregate(value, F.min, least)


def running_max(value: ColumnOrName) -> RunningAggregate:
    """Define a running maximum, which is null before the first value."""
    return RunningAggregate(value, F.max, greatest)


class Accumulator(Protocol):
    """Adds aggregates over all preceding rows with the same ``keys``, or all following rows if ``backwards``."""

    def __call__(
        self,
        df: DataFrame,
        keys: Sequence[str],
        order_by: Sequence[str],
        backwards: bool = False,
        **columns: RunningAggregate,
    ) -> DataFrame: ...


def apply_running_aggregates(
    df: DataFrame,
    group_keys: Sequence[str],
    transform: Callable[[DataFrame, Accumulator], DataFrame],
    fan_out: int = 1,
) -> DataFrame:
    """Apply a per-group transform, passing it the :class:`Accumulator` suited to the group size.

    Tasks are sized assuming that ``transform`` accumulates up to ``fan_out`` rows per input row.
    """

    def transform_hot_groups(hot_df: DataFrame) -> DataFrame:
        n_ranges = get_parallelism_for_rows(
            hot_df.sparkSession, hot_df.count() * fan_out
        )
        return transform(hot_df, partial(accumulate_in_ranges, n_ranges=n_ranges))

    return apply_with_skew_handling(
        df,
        group_keys,
        lambda cold_df: transform(cold_df, accumulate_whole),
        transform_hot_groups,
        fan_out,
    )


def accumulate_whole(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    backwards: bool = False,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates using a single window. An :class:`Accumulator` for groups that fit in one task."""
    return df.withColumns(
        _build_running_columns(
            columns,
            _preceding_rows_window(keys, order_by, backwards),
            carried=lambda _: lit(None),
        )
    )


def accumulate_in_ranges(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    backwards: bool = False,
    *,
    n_ranges: int | None = None,
    **columns: RunningAggregate,
) -> DataFrame:
    """Add running aggregates using ``n_ranges`` range partitions. An :class:`Accumulator` for groups of any size."""
    n_ranges = n_ranges or get_default_parallelism(df.sparkSession)
    # The hash tiebreaker lets tied rows span ranges. Wrapping the keys in a struct makes the join null-safe.
    hashed_df = df.withColumn("_tie", xxhash64(*df.columns))
    partitioned_df = range_partition_with_index(
        hashed_df, [*keys, *order_by, "_tie"], n_ranges
    ).withColumn("_keys", struct(*keys))
    range_keys = ["_keys", "range_no"]
    preceding_ranges = _preceding_rows_window(["_keys"], ["range_no"], backwards)
    range_totals = partitioned_df.groupBy(*range_keys).agg(
        *(agg.aggregate(agg.value).alias(name) for name, agg in columns.items())
    )
    preceding_totals = range_totals.withColumns(
        {
            name: agg.aggregate(name).over(preceding_ranges)
            for name, agg in columns.items()
        }
    )
    running_columns = _build_running_columns(
        columns, _preceding_rows_window(range_keys, order_by, backwards), carried=col
    )
    return (
        partitioned_df.repartition(n_ranges, *range_keys)
        .join(preceding_totals, range_keys)
        .withColumns(running_columns)
        .select(*df.columns, *columns)
    )


def _preceding_rows_window(
    partition_by: Sequence[str], order_by: Sequence[str], backwards: bool
) -> WindowSpec:
    sort_columns = map(desc if backwards else asc, order_by)
    return (
        Window.partitionBy(*partition_by)
        .orderBy(*sort_columns)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _build_running_columns(
    columns: Mapping[str, RunningAggregate],
    window: WindowSpec,
    carried: Callable[[str], Column],
) -> dict[str, Column]:
    return {
        name: agg.combine(carried(name), agg.aggregate(agg.value).over(window))
        for name, agg in columns.items()
    }
