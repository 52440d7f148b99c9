"""Skew detection, so that only the few hot groups incur the cost of a plan that splits them across tasks."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit, pmod, xxhash64

from sliceworks.parallel import get_default_parallelism, get_parallelism_for_rows

DataFrameTransform = Callable[[DataFrame], DataFrame]

NEVER_HOT_ROWS = 10_000
"""A group up to this size is not worth splitting, regardless of its share of the rows."""

_BUCKETS_PER_TASK = 16


def apply_with_skew_handling(
    df: DataFrame,
    keys: Sequence[str],
    cold_transform: DataFrameTransform,
    hot_transform: DataFrameTransform,
    fan_out: int = 1,
) -> DataFrame:
    """Apply ``hot_transform`` to the rows of hot groups and ``cold_transform`` to the rest, and union the results.

    ``cold_transform`` receives rows partitioned by ``keys``, so aggregating or sorting within a group needs no
    further shuffle. It never receives a group larger than both ``NEVER_HOT_ROWS`` and half the average rows per
    task. That average is bounded: parallelism scales with the row count and with ``fan_out``, the maximum number
    of rows that the plan generates per input row.

    Hot groups are detected by hashing all groups into a few buckets per task and collecting only the bucket
    sizes. Small groups that share a bucket with a hot group are also treated as hot. ``df`` is evaluated more
    than once, so it should be cheap to compute.
    """
    spark = df.sparkSession
    bucket, bucket_sizes = _count_rows_by_bucket(
        df, keys, get_default_parallelism(spark)
    )
    n_rows = sum(bucket_sizes.values())
    n_tasks = get_parallelism_for_rows(spark, n_rows * fan_out)
    if n_tasks > get_default_parallelism(spark):
        bucket, bucket_sizes = _count_rows_by_bucket(df, keys, n_tasks)
    skew_threshold = max(n_rows / n_tasks / 2, NEVER_HOT_ROWS)
    hot_buckets = [
        bucket_id for bucket_id, size in bucket_sizes.items() if size > skew_threshold
    ]
    if not hot_buckets:
        return cold_transform(df.repartition(n_tasks, *keys))
    cold_rows = df.filter(~bucket.isin(hot_buckets))
    hot_rows = df.filter(bucket.isin(hot_buckets))
    return cold_transform(cold_rows.repartition(n_tasks, *keys)).unionByName(
        hot_transform(hot_rows)
    )


def _count_rows_by_bucket(
    df: DataFrame, keys: Sequence[str], n_tasks: int
) -> tuple[Column, dict[int, int]]:
    """Return the hash bucket expression for ``keys`` and the row count of each bucket."""
    bucket = pmod(xxhash64(*keys), lit(n_tasks * _BUCKETS_PER_TASK))
    return bucket, dict(df.groupBy(bucket).count().collect())
