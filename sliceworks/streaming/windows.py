"""Daily tumbling-window aggregations, each written once after its window closes."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import timestamp_micros, unix_micros, window

from sliceworks.functions.times import (
    MICROS_PER_DAY,
    epoch_micros,
    floor_to_multiple,
    from_epoch_micros,
    timestamp_literal,
    to_micros,
)
from sliceworks.streaming.replay import END_OF_TIME
from sliceworks.streaming.sinks import parquet_sink


class DailyWindow:
    """Aggregates a stream by the day of ``time_column`` and by ``keys``.

    Rows arrive in ``clock_column`` order, and a window closes when that column is ``lateness`` past the
    end of the day. Rows that arrive at or after that point go to a side output for a later backfill.
    Lateness therefore depends only on each row's two timestamps, not on micro-batch boundaries. Rows are
    deduplicated within a day on all other columns, and a row with a null event time only advances the watermark.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        base_path: str,
        *,
        time_column: str,
        clock_column: str,
        lateness: timedelta,
        keys: Sequence[str],
        aggregates: Sequence[Column],
    ):
        self._spark = stream_df.sparkSession
        self._folder = base_path
        window_close_us = (
            floor_to_multiple(epoch_micros(time_column), MICROS_PER_DAY)
            + MICROS_PER_DAY
            + to_micros(lateness)
        )
        is_late = epoch_micros(clock_column) >= window_close_us
        dedup_columns = [
            name
            for name in stream_df.columns
            if name not in (time_column, clock_column)
        ]

        # The window and the watermark use different columns, so the watermark gets a separate input.
        # Its rows advance the watermark and are then filtered out.
        watermark_df = (
            stream_df.select(_to_event_time(clock_column))
            .withWatermark("event_time", f"{to_micros(lateness)} microseconds")
            .filter(
                unix_micros("event_time") > epoch_micros(timestamp_literal(END_OF_TIME))
            )
        )
        on_time_df = stream_df.filter(~is_late).select(
            _to_event_time(time_column), *dedup_columns
        )
        # Deduplicate with groupBy, which unlike dropDuplicates partially aggregates before the shuffle.
        daily_df = (
            watermark_df.unionByName(on_time_df, allowMissingColumns=True)
            .groupBy(window("event_time", "1 day"), *dedup_columns)
            .count()
            .groupBy("window", *keys)
            .agg(*aggregates)
        )
        day = from_epoch_micros(unix_micros("window.start")).cast("date").alias("day")
        self._outputs = {
            "days": daily_df.select(day, "*").drop("window"),
            "late": stream_df.filter(is_late),
        }
        self.writers = [
            parquet_sink(
                output_df, f"{base_path}/{name}", f"{base_path}/progress/{name}"
            )
            for name, output_df in self._outputs.items()
        ]

    def closed_days(self) -> DataFrame:
        """Return the aggregates of all closed windows."""
        return self._read("days")

    def late_rows(self) -> DataFrame:
        """Return the rows that arrived after their window had closed."""
        return self._read("late")

    def _read(self, name: str) -> DataFrame:
        return self._spark.read.schema(self._outputs[name].schema).parquet(
            f"{self._folder}/{name}"
        )


def _to_event_time(column: str) -> Column:
    """Convert a ``timestamp_ntz`` column to the ``timestamp`` type that watermarks require."""
    return timestamp_micros(epoch_micros(column)).alias("event_time")
