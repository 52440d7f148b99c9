"""Row-wise operators that add or update columns without a shuffle."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit
from pyspark.sql.types import IntegralType, StructType

from sliceworks.functions import ColumnOrName
from sliceworks.functions.json import decode_json
from sliceworks.functions.macros import format_date, build_time_macros
from sliceworks.functions.times import (
    epoch_micros,
    floor_to_multiple,
    from_epoch_micros,
    to_micros,
)


def add_constant(df: DataFrame, column: str, increment: int = 5) -> DataFrame:
    """Add a constant to a numeric column. Integers are widened to ``bigint`` and nulls are preserved."""
    value = col(column)
    if isinstance(df.schema[column].dataType, IntegralType):
        value = value.cast("long")
    return df.withColumn(column, value + increment)


def with_run_metadata(
    df: DataFrame, logical_date: date | ColumnOrName, dag_id: str
) -> DataFrame:
    """Add the logical date as ``ds`` and the DAG id as ``dag_id``."""
    logical_date = lit(logical_date) if isinstance(logical_date, date) else logical_date
    return df.withColumns({"ds": format_date(logical_date), "dag_id": lit(dag_id)})


def date_macros(df: DataFrame, time_column: str) -> DataFrame:
    """Add ``execution_date``, ``ds``, ``ds_nodash``, ``ts`` and ``ts_nodash``, derived from a logical timestamp."""
    return df.withColumns(
        {"execution_date": col(time_column), **build_time_macros(time_column)}
    )


def interval_bounds(
    df: DataFrame, time_column: str, every: timedelta = timedelta(days=1)
) -> DataFrame:
    """Add the half-open schedule interval containing a timestamp, and the previous and next interval start dates."""
    interval_us = to_micros(every)
    start_us = floor_to_multiple(epoch_micros(time_column), interval_us)
    return df.withColumns(
        {
            "data_interval_start": from_epoch_micros(start_us),
            "data_interval_end": from_epoch_micros(start_us + interval_us),
            "prev_ds": format_date(from_epoch_micros(start_us - interval_us)),
            "next_ds": format_date(from_epoch_micros(start_us + interval_us)),
        }
    )


def with_parsed_json(
    df: DataFrame, json_column: ColumnOrName, schema: str
) -> DataFrame:
    """Strictly parse JSON into a ``document`` column, which is null if the input does not match ``schema``."""
    # The explode blocks predicate pushdown, which would otherwise parse the JSON again for downstream filters.
    return df.withColumn(
        "document", explode(array(decode_json(json_column, StructType.fromDDL(schema))))
    )
