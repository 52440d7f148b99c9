"""Overlap and concurrency of time spans. Each span is a half-open interval ``[start_us, end_us)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
)

from sliceworks.functions import ColumnOrName
from sliceworks.functions.times import (
    MICROS_PER_DAY,
    epoch_micros,
    floor_to_multiple,
    from_epoch_micros,
)
from sliceworks.operators.running import (
    Accumulator,
    running_sum,
    apply_running_aggregates,
)


def get_attempt_spans(attempts: DataFrame, *columns: ColumnOrName) -> DataFrame:
    """Return the id, span and ``columns`` of each attempt with a positive duration. Does not deduplicate."""
    span_columns = epoch_micros("start_ts").alias("start_us"), epoch_micros(
        "end_ts"
    ).alias("end_us")
    return attempts.filter(col("end_ts") > col("start_ts")).select(
        "attempt_id", *columns, *span_columns
    )


def split_spans(spans: DataFrame, period_length_us: int) -> DataFrame:
    """Explode each span into one row per epoch-aligned, fixed-length period that it overlaps.

    Adds the period start as ``period_us``, and the span clipped to that period as ``from_us`` and ``until_us``.
    """
    first = floor_to_multiple("start_us", period_length_us)
    last = floor_to_multiple(col("end_us") - 1, period_length_us)
    periods = spans.withColumn(
        "period_us", explode(sequence(first, last, lit(period_length_us).cast("long")))
    )
    return periods.withColumns(
        {
            "from_us": greatest("start_us", "period_us"),
            "until_us": least("end_us", col("period_us") + period_length_us),
        }
    )


def compute_peak_concurrency(spans: DataFrame, group_by: Sequence[str]) -> DataFrame:
    """Compute the ``peak`` number of concurrent spans per group and calendar ``day``.

    Uses a running sum over each day's start and end events, ordering ends before starts at the same timestamp.
    Exact duplicate rows are counted once.
    """
    group_keys = [*group_by, "period_us"]
    start_event = struct(col("from_us").alias("at_us"), lit(1).alias("change"))
    end_event = struct(col("until_us").alias("at_us"), lit(-1).alias("change"))

    def compute_peaks(df: DataFrame, accumulate: Accumulator) -> DataFrame:
        events = df.distinct().select("*", inline(array(start_event, end_event)))
        running_counts = accumulate(
            events, group_keys, ["at_us", "change"], n_open=running_sum("change")
        )
        return running_counts.groupBy(*group_keys).agg(F.max("n_open").alias("peak"))

    day = from_epoch_micros("period_us").cast("date").alias("day")
    daily_spans = split_spans(spans, MICROS_PER_DAY).drop("start_us", "end_us")
    return apply_running_aggregates(
        daily_spans, group_keys, compute_peaks, fan_out=2
    ).select(*group_by, day, "peak")
