"""Global ordering and row numbering without a single-partition sort."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    monotonically_increasing_id,
    spark_partition_id,
)

from sliceworks.workspace import materialize

# Number of low bits in which ``monotonically_increasing_id`` stores a row's index within its partition.
_ROW_INDEX_BITS = 33


def row_index_in_partition() -> Column:
    """Return the zero-based index of a row within its partition."""
    return monotonically_increasing_id().bitwiseAND((1 << _ROW_INDEX_BITS) - 1)


def range_partition_with_index(
    df: DataFrame, order_by: Sequence[str], n_ranges: int | None = None
) -> DataFrame:
    """Sort rows into roughly equal range partitions, adding ``range_no`` and the row index within it, ``place``.

    Range boundaries are sampled, so the result is materialized to keep them consistent across reads. If
    ``n_ranges`` is omitted, Spark chooses the number of partitions.
    """
    partitioned_df = (
        df.repartitionByRange(n_ranges, *order_by)
        if n_ranges
        else df.repartitionByRange(*order_by)
    )
    sorted_df = partitioned_df.sortWithinPartitions(*order_by)
    return materialize(
        sorted_df.withColumns(
            {"range_no": spark_partition_id(), "place": row_index_in_partition()}
        )
    )


def assign_sequential_ids(
    df: DataFrame, order_by: Sequence[str], start: int = 1, column: str = "id"
) -> DataFrame:
    """Assign consecutive IDs beginning at ``start``. ``order_by`` should uniquely identify a row.

    Only the partition sizes are collected to the driver, to compute each partition's starting ID.
    """
    indexed_df = range_partition_with_index(df, order_by)
    partition_sizes = dict(indexed_df.groupBy("range_no").count().collect())
    offsets = accumulate(
        (partition_sizes.get(n, 0) for n in range(max(partition_sizes, default=0))),
        initial=start,
    )
    range_start = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[range_no]"
    )
    return indexed_df.select((range_start + col("place")).alias(column), *df.columns)
