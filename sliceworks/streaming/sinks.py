"""Idempotent streaming sinks: replaying a micro-batch does not change the result."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.streaming import DataStreamWriter

from sliceworks.functions import is_true
from sliceworks.operators.constraints import has_non_null_key
from sliceworks.parallel import run_concurrently
from sliceworks.sources.loads import LoadTable
from sliceworks.sources.tables import Table
from sliceworks.workspace import cached

KEY_BUCKETS = 8
"""Default bucket count for a table whose key has no date. Large tables need more, about one per gigabyte."""

BatchHandler = Callable[[DataFrame, int], object]
"""Writes a micro-batch, given its DataFrame and batch ID. Must be idempotent."""


def parquet_sink(
    stream_df: DataFrame, path: str, checkpoint_path: str
) -> DataStreamWriter:
    """Append to a Parquet directory with exactly-once semantics. Spark readers see only committed batches."""
    return stream_df.writeStream.format("parquet").options(
        path=path, checkpointLocation=checkpoint_path
    )


def foreach_batch_sink(
    stream_df: DataFrame, base_path: str, handler: BatchHandler
) -> DataStreamWriter:
    """Pass each micro-batch to ``handler``, checkpointing to ``<base_path>/progress``."""
    return stream_df.writeStream.foreachBatch(handler).option(
        "checkpointLocation", f"{base_path}/progress"
    )


def validating_sink(
    stream_df: DataFrame, base_path: str, is_valid: Column, handler: BatchHandler
) -> DataStreamWriter:
    """Pass the valid rows of each micro-batch to ``handler`` and write the rest to ``<base_path>/quarantine``."""
    quarantine = LoadTable(
        stream_df.sparkSession, f"{base_path}/quarantine", stream_df.schema.toDDL()
    )

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            run_concurrently(
                batch_df.sparkSession,
                lambda: quarantine.append(
                    batch_id, batch_df.filter(~is_true(is_valid))
                ),
                lambda: handler(batch_df.filter(is_valid), batch_id),
            )

    return foreach_batch_sink(stream_df, base_path, route_batch)


def upsert_sink(
    stream_df: DataFrame, table: Table, order_by: Sequence[str], base_path: str
) -> DataStreamWriter:
    """Upsert into ``table``, keeping the latest record per key by ``order_by`` regardless of arrival order.

    Rows with a null in any key column are quarantined.
    """
    return validating_sink(
        stream_df,
        base_path,
        has_non_null_key(table.key),
        lambda batch_df, _: table.merge_latest(batch_df, order_by),
    )
