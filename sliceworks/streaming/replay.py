"""Replay historical tables as streams to rebuild streaming outputs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from sliceworks.functions.times import timestamp_literal
from sliceworks.operators.routing import split_by_time
from sliceworks.parallel import run_concurrently
from sliceworks.sources.loads import LoadTable
from sliceworks.streaming import run_until_idle

END_OF_TIME = datetime(9999, 12, 31)


def create_end_of_stream_marker(template_df: DataFrame, time_column: str) -> DataFrame:
    """Create a sentinel row that is all null except for a far-future timestamp that closes every window and wait.

    The watermark only advances when rows arrive, so without this row the final windows and waits would stay open.
    """
    columns = (
        (timestamp_literal(END_OF_TIME) if field.name == time_column else lit(None))
        .cast(field.dataType)
        .alias(field.name)
        for field in template_df.schema
    )
    return template_df.sparkSession.range(0, 1, numPartitions=1).select(*columns)


class StreamReplay:
    """Writes historical rows to a directory one batch at a time and exposes that directory as ``stream``."""

    def __init__(self, batches: Sequence[DataFrame], path: str):
        self.deliveries = batches
        spark = batches[0].sparkSession
        schema = batches[0].schema
        self._inbox = LoadTable(spark, path, schema.toDDL())
        self.stream = (
            spark.readStream.schema(schema)
            .option("recursiveFileLookup", True)
            .parquet(path)
        )

    @classmethod
    def in_order(
        cls,
        df: DataFrame,
        time_column: str,
        boundaries: Sequence[date],
        path: str,
        ends: bool = False,
    ) -> StreamReplay:
        """Create a time-ordered replay split at ``boundaries``. If ``ends`` is set, append an end-of-stream marker."""
        *earlier_batches, last_batch = split_by_time(df, time_column, boundaries)
        return cls(
            [
                *earlier_batches,
                (
                    last_batch.union(create_end_of_stream_marker(df, time_column))
                    if ends
                    else last_batch
                ),
            ],
            path,
        )

    def deliver(self, batch_index: int) -> None:
        """Write a batch to the source directory unless it has already been written."""
        self._inbox.append(batch_index, self.deliveries[batch_index])


def run_replays(replays: Sequence[StreamReplay], *writers: DataStreamWriter) -> None:
    """Replay the batches in order. The queries stop after each batch and resume from their checkpoints."""
    for batch_index in range(len(replays[0].deliveries)):
        run_concurrently(
            replays[0].stream.sparkSession,
            *(partial(r.deliver, batch_index) for r in replays),
        )
        run_until_idle(*writers)
