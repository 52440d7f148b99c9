"""Structured Streaming operators.

Operators return a checkpointed ``DataStreamWriter``. Set a trigger and start it to run continuously,
or pass it to :func:`run_until_idle` to process the available input and stop.
"""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter


def run_until_idle(*writers: DataStreamWriter) -> None:
    """Resume streaming queries from their checkpoints, process all available input, and stop them."""
    queries = []
    try:
        for writer in writers:
            queries.append(writer.trigger(availableNow=True).start())
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
