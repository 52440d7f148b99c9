"""Incremental loading on a fixed schedule, backfilling all missed intervals in one job."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date

from sliceworks.functions.times import (
    epoch_micros,
    floor_to_multiple,
    from_epoch_micros,
    timestamp_literal,
    to_micros,
)
from sliceworks.operators.intervals import find_missing_intervals
from sliceworks.operators.joins import skew_join
from sliceworks.sources.slices import partition_by_day, partition_by_month
from sliceworks.sources.tables import create_table, ensure_table_definition
from sliceworks.workspace import ScratchScope

_LEDGER_SCHEMA = """
    dag_id string, data_interval_start timestamp_ntz, data_interval_end timestamp_ntz, loaded_as_of timestamp_ntz"""
_INTERVAL_START_COLUMN = "data_interval_start"


class IntervalLoader:
    """Loads ``source`` into the ``rows`` table by intervals of ``time_column``, recording each in ``ledger``.

    Intervals have length ``interval``, are aligned to ``start``, and are end-exclusive. Source rows with the same
    ``key`` are duplicates. The schedule is part of the table definition, since changing it would make intervals overlap.
    """

    def __init__(
        self,
        source: DataFrame,
        base_path: str,
        time_column: str,
        key: Sequence[str],
        start: datetime,
        interval: timedelta,
    ):
        if interval <= timedelta(0):
            raise ValueError("an interval must have a positive length")
        spark = source.sparkSession
        start_us = epoch_micros(timestamp_literal(start))
        interval_start = from_epoch_micros(
            start_us
            + floor_to_multiple(
                epoch_micros(time_column) - start_us, to_micros(interval)
            )
        )
        self._source = source.withColumns(
            {_INTERVAL_START_COLUMN: interval_start, "dt": to_date(time_column)}
        )
        self._time_column = time_column
        self._start = start
        self._every = interval
        ensure_table_definition(
            spark,
            base_path,
            source.schema.toDDL(),
            start=start.isoformat(),
            every_us=to_micros(interval),
        )
        self.rows = create_table(
            spark,
            f"{base_path}/rows",
            self._source.schema.toDDL(),
            ["dt", *key],
            partition_by_day(),
        )
        self.ledger = create_table(
            spark,
            f"{base_path}/ledger",
            _LEDGER_SCHEMA,
            ["dag_id", _INTERVAL_START_COLUMN],
            partition_by_month(_INTERVAL_START_COLUMN),
        )

    def run(self, as_of: datetime, catchup: bool = True) -> None:
        """Load elapsed intervals missing from the ledger. Without ``catchup``, consider only the latest interval.

        Inserts are idempotent and intervals are recorded after their rows are written, so an interrupted run is safe to retry.
        """
        spark = self._source.sparkSession
        schedule_columns = {
            "dag_id": lit("load"),
            "start_date": timestamp_literal(self._start),
            "catchup": lit(catchup),
        }
        schedule_df = spark.range(0, 1, numPartitions=1).withColumns(schedule_columns)
        with ScratchScope(spark) as scratch:
            missing_intervals_df = scratch.table(
                find_missing_intervals(
                    self.ledger.scan(), schedule_df, as_of, self._every
                )
            )
            range_start, range_end = missing_intervals_df.agg(
                F.min(_INTERVAL_START_COLUMN), F.max("data_interval_end")
            ).first()
            if range_start is None:
                return
            in_range_df = self._source.filter(
                col(self._time_column).between(
                    timestamp_literal(range_start), timestamp_literal(range_end)
                )
            )
            incremental_df = skew_join(
                in_range_df,
                missing_intervals_df.select(_INTERVAL_START_COLUMN),
                [_INTERVAL_START_COLUMN],
                "left_semi",
            ).distinct()
            self.rows.insert_missing(scratch.table(incremental_df))
            self.ledger.append(
                missing_intervals_df.withColumn(
                    "loaded_as_of", timestamp_literal(as_of)
                )
            )
