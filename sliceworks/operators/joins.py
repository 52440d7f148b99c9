"""Joins that stay parallel when the join key is skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    count,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    xxhash64,
)

from sliceworks.parallel import get_default_parallelism

MAX_BROADCAST_BYTES = 32 << 20

_ROWS_PER_SALT_BUCKET = 100
# The rows of a stream cannot be counted in advance, so streams use a fixed number of salt buckets.
_STREAM_PARTS = 8


def skew_join(
    rows: DataFrame, other: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform an equi-join that lets adaptive query execution (AQE) split skewed keys of ``rows`` across tasks.

    AQE splits a skewed join only if both sides come directly from a shuffle and no later step relies on
    its partitioning. That excludes two common cases: joining rows to an aggregate on the same key, and
    grouping after a join. Adding the key's hash to the join keys gives the join its own shuffles. Spark
    then also learns the actual size of ``other``, and broadcasts it if it is small.

    For keys that are skewed on both sides, use :func:`pair_join`.
    """
    key_hash = F.hash(*(col(name).try_cast(rows.schema[name].dataType) for name in on))
    left = rows.withColumn("_key_hash", key_hash)
    right = other.withColumn("_key_hash", key_hash)
    return left.join(right, ["_key_hash", *on], how).drop("_key_hash")


def with_group_size(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Add the row count of each row's group, or null if any grouping key is null.

    Uses an aggregate and a join, because a window would put the whole group in one task.
    """
    group_sizes = rows.groupBy(*keys).agg(count("*").alias(column))
    return skew_join(rows, group_sizes, keys, "left").select(*rows.columns, column)


def expand_definitions_by_run(
    definitions: DataFrame, runs: DataFrame, on: Sequence[str] = ("dag_id",)
) -> DataFrame:
    """Repeat each definition for every distinct ``dt`` on which its workflow has a run.

    Joining definitions to runs directly would fan out a large workflow inside a single task. Instead,
    each definition is joined to an array of its workflow's run dates, whose size is bounded by the number
    of days, and the array is exploded after the definitions have been rebalanced.
    """
    run_dates = runs.groupBy(*on).agg(collect_set("dt").alias("_days"))
    rebalanced = skew_join(definitions, run_dates, on).hint("rebalance")
    return rebalanced.select(*definitions.columns, explode("_days").alias("dt"))


def pair_join(left: DataFrame, right: DataFrame, on: Sequence[str]) -> DataFrame:
    """Perform a salted inner join for keys that are skewed on both sides, balancing tasks by output size.

    AQE sizes tasks by input bytes, so a few thousand rows that produce millions of pairs would stay in one task.
    Here both sides of each key are split into salt buckets, and each pair of buckets is joined under its own
    salted key. A key with few rows has a single pair of buckets. ``left`` may be a streaming DataFrame.
    """

    def count_salt_buckets(rows: DataFrame, side: str) -> DataFrame:
        return rows.groupBy(*on).agg(
            ceil(count("*") / _ROWS_PER_SALT_BUCKET).alias(f"_n{side}")
        )

    def salt_and_replicate(rows: DataFrame, side: str, other_side: str) -> DataFrame:
        salt = pmod(xxhash64(*rows.columns), f"_n{side}").alias(side)
        other_salts = explode(sequence(lit(0), col(f"_n{other_side}") - 1)).alias(
            other_side
        )
        replicated = skew_join(rows, bucket_counts, on).select(
            *rows.columns, salt, other_salts
        )
        return replicated.repartition(
            get_default_parallelism(rows.sparkSession), *salted_key
        )

    salted_key, bucket_counts = [*on, "_left", "_right"], count_salt_buckets(
        right, "_right"
    )
    if left.isStreaming:
        bucket_counts = bucket_counts.withColumn(
            "_n_left", lit(_STREAM_PARTS).cast("long")
        )
    else:
        bucket_counts = bucket_counts.join(count_salt_buckets(left, "_left"), list(on))
    return (
        salt_and_replicate(left, "_left", "_right")
        .join(salt_and_replicate(right, "_right", "_left"), salted_key)
        .drop("_left", "_right")
    )


def estimate_row_bytes(*columns: str) -> Column:
    """Conservatively estimate the per-row size in bytes of the given columns from their JSON encoding."""
    return octet_length(to_json(struct(*columns)))


def can_broadcast(rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Return whether the estimated size of ``rows`` is small enough to broadcast. Triggers a Spark job."""
    return (rows.agg(F.sum(estimate_row_bytes("*"))).first()[0] or 0) <= max_bytes
