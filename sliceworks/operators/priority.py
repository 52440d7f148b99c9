"""Ranking by priority weight and detection of priority inversions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    explode,
    inline,
    lit,
    shiftright,
    struct,
    when,
)

from sliceworks.functions.times import epoch_micros
from sliceworks.operators.running import (
    Accumulator,
    running_sum,
    apply_running_aggregates,
)

_MAX_LISTED_WEIGHTS = 256


def top_by_priority(
    df: DataFrame,
    keys: Sequence[str],
    weight: str,
    slots: Column | int,
    tie_break: Sequence[str],
    descending: bool = False,
) -> DataFrame:
    """Keep each group's first ``slots`` distinct rows, lowest weight first by default, numbered in ``slot_no``.

    Nulls sort last, and ``tie_break`` should uniquely identify a row. Row numbers come from a running count, so
    even a hot group with unlimited slots is never ranked in a single task.
    """
    sort_columns = [
        -col(weight).cast("long") if descending else col(weight),
        *map(col, tie_break),
    ]
    nulls_last_key = struct(
        *(field for column in sort_columns for field in (column.isNull(), column))
    )

    def rank_rows(rows: DataFrame, accumulate: Accumulator) -> DataFrame:
        with_sort_key = rows.distinct().withColumn("_order", nulls_last_key)
        return accumulate(with_sort_key, keys, ["_order"], n_before=running_sum(lit(1)))

    top_rows = apply_running_aggregates(df, keys, rank_rows).filter(
        col("n_before") < slots
    )
    return top_rows.select(
        *df.columns, (col("n_before") + 1).cast("int").alias("slot_no")
    )


def count_priority_inversions(attempt_log: DataFrame) -> DataFrame:
    """For each attempt, count as ``n_overtakers`` the higher-weight attempts in its pool that started while it was queued.

    Uses a sweep line to avoid a self-join. A running count of higher-weight starts is read at the beginning and
    end of each wait, and the difference is the number that started in between.
    """
    started_attempts = attempt_log.dropna(
        subset=["pool", "priority_weight", "start_ts"]
    )
    rank, n_bits = _weight_rank(started_attempts)
    time_columns = epoch_micros("queued_at").alias("queued_us"), epoch_micros(
        "start_ts"
    ).alias("start_us")
    attempt_columns = ["attempt_id", "pool", "priority_weight"]

    def count_inversions(attempts: DataFrame, accumulate: Accumulator) -> DataFrame:
        events = _build_sweep_events(attempts.distinct(), rank, n_bits)
        running_counts = accumulate(
            events,
            ["pool", "line"],
            ["at_us", "n_starts"],
            so_far=running_sum("n_starts"),
        )
        waits = running_counts.filter("sign <> 0").groupBy(*attempt_columns)
        return waits.agg(F.sum(col("sign") * col("so_far")).alias("n_overtakers"))

    # Each attempt emits up to two events per bit of its rank.
    return apply_running_aggregates(
        started_attempts.select(*attempt_columns, *time_columns),
        ["pool"],
        count_inversions,
        fan_out=2 * n_bits,
    ).filter("n_overtakers > 0")


def _build_sweep_events(attempts: DataFrame, rank: Column, n_bits: int) -> DataFrame:
    """Build the sweep-line events at which each attempt increments a running count, or reads one with a ``sign``.

    One weight exceeds another exactly when its rank has a 1 at the highest bit where the two ranks differ.
    So for each bit, attempts are partitioned by their higher bits (the ``line`` column). An attempt increments
    that partition's count if its own bit is 1, and reads the count at both ends of its wait if it is 0.
    """

    def make_event(at_us: Column, n_starts: int, sign: int) -> Column:
        return struct(
            at_us.alias("at_us"),
            lit(n_starts).alias("n_starts"),
            lit(sign).alias("sign"),
        )

    # The leading 1 prevents collisions between prefixes of different lengths.
    prefixes = array(*(shiftright(rank + (1 << n_bits), bit) for bit in range(n_bits)))
    wait_start = col("queued_us") + 1
    start = col("start_us")
    start_events = array(make_event(start, 1, 0))
    wait_events = array(make_event(wait_start, 0, -1), make_event(start, 0, 1))
    events = when(col("prefix").bitwiseAND(1) == 1, start_events).when(
        wait_start < start, wait_events
    )
    with_prefix = attempts.withColumn("prefix", explode(prefixes))
    return with_prefix.select(
        "*", shiftright("prefix", 1).alias("line"), inline(events)
    )


def _weight_rank(attempts: DataFrame) -> tuple[Column, int]:
    """Return a non-negative rank that preserves the order of ``priority_weight``, and its bit width.

    Up to ``_MAX_LISTED_WEIGHTS`` distinct weights are densely ranked. Beyond that, weights are offset to start at 0.
    """
    weight = col("priority_weight").cast("long")
    distinct_weights = attempts.select(weight).distinct()
    sorted_weights = sorted(
        row[0] for row in distinct_weights.limit(_MAX_LISTED_WEIGHTS + 1).collect()
    ) or [0]
    if len(sorted_weights) <= _MAX_LISTED_WEIGHTS:
        return array_position(lit(sorted_weights), weight) - 1, max(
            (len(sorted_weights) - 1).bit_length(), 1
        )
    min_weight, max_weight = attempts.agg(F.min(weight), F.max(weight)).first()
    return weight - min_weight, (max_weight - min_weight).bit_length()
