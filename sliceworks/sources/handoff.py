"""Pass results between steps: small results by value, large results by storage URI."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from sliceworks import folders
from sliceworks.operators.latest import get_latest_records
from sliceworks.operators.values import DATA_URI
from sliceworks.sources.loads import LoadTable
from sliceworks.workspace import safe_overwrite_writer


def create_value_table(spark: SparkSession, path: str) -> LoadTable:
    """Create the key-value table used to pass values between the steps of a run."""
    return LoadTable(
        spark, path, "push_id bigint, value_key string, pushed_value string"
    )


def push_values(table: LoadTable, values: Mapping[str, Any]) -> None:
    """Append a small set of key-value pairs as strings. A later push of a key supersedes earlier ones."""
    push_id = table.next_load()
    string_values = pa.array(
        [None if value is None else str(value) for value in values.values()],
        pa.string(),
    )
    df = table.spark.createDataFrame(
        pa.table({"value_key": list(values), "pushed_value": string_values})
    )
    table.append(push_id, df.withColumn("push_id", lit(push_id)))


def get_latest_values(pushes: DataFrame) -> DataFrame:
    """Return the ``value_key`` and ``pushed_value`` of the latest push for each key."""
    return get_latest_records(pushes, ["value_key"], ["push_id"]).select(
        "value_key", "pushed_value"
    )


def write_and_push_uri(
    df: DataFrame, uri: str, table: LoadTable, key: str = DATA_URI
) -> None:
    """Write ``df`` as Parquet and push its fully qualified URI under ``key`` only after the write completes."""
    safe_overwrite_writer(df, uri).parquet(uri)
    push_values(table, {key: folders.qualify_path(df.sparkSession, uri)})


def read_from_pushed_uri(pushes: DataFrame, key: str = DATA_URI) -> DataFrame:
    """Read the Parquet dataset at the latest URI pushed under ``key``."""
    spark = pushes.sparkSession
    latest_push = get_latest_values(pushes).filter(col("value_key") == key).first()
    if latest_push is None or not latest_push.pushed_value:
        raise LookupError(f"no pointer was pushed under {key!r}")
    if not folders.exists(spark, latest_push.pushed_value):
        raise FileNotFoundError(
            f"{key!r} points to {latest_push.pushed_value}, which does not exist"
        )
    return spark.read.parquet(latest_push.pushed_value)
