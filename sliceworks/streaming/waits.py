"""Match a stream of waits against a stream of awaited events, using Spark's state store.

Both streams must arrive in event-time order, within a tolerance of ``lateness``; Spark drops rows that are later
than that. The watermark follows the slower stream, and a wait closes when the watermark passes its deadline. A row
with only a timestamp is a heartbeat: it advances the watermark so that an idle stream does not stall the other.

To handle skew, each key's state is salted across a grid of cells. A wait is replicated across one grid row and an
event across one grid column, so each pair meets exactly once and no task holds all waits or all events of a hot
key. A query cannot be resumed with a different grid size.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    timestamp_micros,
    to_json,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from sliceworks.functions.states import SUCCESS, in_state
from sliceworks.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_micros,
    to_micros,
    add_seconds,
)
from sliceworks.operators.joins import pair_join
from sliceworks.operators.readiness import AWAITED_TASK_KEY, rename_to_awaited_columns
from sliceworks.parallel import get_default_parallelism
from sliceworks.sources.loads import LoadTable
from sliceworks.sources.slices import partition_by_day
from sliceworks.sources.tables import create_table, ensure_table_definition
from sliceworks.streaming.sinks import foreach_batch_sink
from sliceworks.workspace import ScratchScope

WATERMARK_DELAY = timedelta(minutes=1)
SALT_GRID_SIZE = 3
STATE_BUCKETS_PER_TASK = 8

# State that a bucket stores for each open wait. Recent arrivals use the same schema, with is_wait set to false.
_BUCKET_STATE_COLUMNS = {
    "file": "string",
    "is_wait": "boolean",
    "wait_id": "bigint",
    "from_us": "bigint",
    "until_us": "bigint",
    "n_arrivals": "bigint",
    "first_us": "bigint",
}
_MAX_TIMESTAMP_US = np.iinfo(np.int64).max


class FileArrivalMatcher:
    """Counts, for each ``wait_id``, the writes to its file between ``started_at`` and ``deadline``, inclusive.

    The ``on`` columns identify a file in both streams. Writes have an ``object_id`` and ``landed_at``. State is
    limited to open waits with their running counts and writes that the watermark has not passed. Salted file keys
    are hashed into ``n_lanes`` state buckets, by default a few per task slot in the cluster.
    """

    def __init__(
        self,
        waits_df: DataFrame,
        writes_df: DataFrame,
        base_path: str,
        on: Sequence[str],
        lateness: timedelta = WATERMARK_DELAY,
        grid_side: int = SALT_GRID_SIZE,
        n_lanes: int | None = None,
    ):
        def to_state_rows(
            salted_df: DataFrame, wait_id: Column, start_column: str, end_column: str
        ) -> DataFrame:
            file_key = to_json(struct(*on, "cell"))
            values = [
                file_key,
                wait_id.isNotNull(),
                coalesce(wait_id, lit(0)),
                epoch_micros(start_column),
                epoch_micros(end_column),
            ]
            columns = zip(
                [*values, lit(0), lit(_MAX_TIMESTAMP_US)], _BUCKET_STATE_COLUMNS.items()
            )
            typed_columns = (
                value.cast(data_type).alias(name)
                for value, (name, data_type) in columns
            )
            return salted_df.select(
                pmod(F.hash(file_key), lit(n_lanes)).alias("lane"),
                "event_time",
                *typed_columns,
            )

        n_lanes = n_lanes or STATE_BUCKETS_PER_TASK * get_default_parallelism(
            waits_df.sparkSession
        )
        waits_df = _with_watermark(
            waits_df, col("started_at"), lateness, "waits"
        ).dropna(subset=["wait_id", "deadline"])
        writes_df = _with_watermark(
            writes_df, col("landed_at"), lateness, "writes"
        ).dropna(subset=list(on))
        combined_df = to_state_rows(
            _replicate_across_grid_row(waits_df, "wait_id", grid_side),
            col("wait_id"),
            "started_at",
            "deadline",
        ).union(
            to_state_rows(
                _replicate_across_grid_column(writes_df, "object_id", grid_side),
                lit(None),
                "landed_at",
                "landed_at",
            )
        )
        counts_df = combined_df.groupBy("lane").applyInPandasWithState(
            _update_bucket_state,
            "wait_id bigint, n_arrivals bigint, first_us bigint",
            ", ".join(
                f"{name} array<{data_type}>"
                for name, data_type in _BUCKET_STATE_COLUMNS.items()
            ),
            "append",
            GroupStateTimeout.EventTimeTimeout,
        )
        schema = "wait_id bigint, n_arrivals bigint, first_arrival timestamp_ntz, timed_out boolean"
        ensure_table_definition(
            waits_df.sparkSession,
            f"{base_path}/layout",
            combined_df.schema.toDDL(),
            grid_side=grid_side,
            n_lanes=n_lanes,
        )
        self._outcomes = LoadTable(
            waits_df.sparkSession, f"{base_path}/outcomes", schema
        )
        self.writer = foreach_batch_sink(counts_df, base_path, self._store)

    def outcomes(self) -> DataFrame:
        """Return one row per closed wait."""
        return self._outcomes.scan()

    def _store(self, counts_df: DataFrame, batch_id: int) -> None:
        """Aggregate and write each wait's counts. The watermark is global, so all its cells close in the same batch."""
        first_us = F.min(when(col("n_arrivals") > 0, col("first_us")))
        waits_df = counts_df.groupBy("wait_id").agg(
            F.sum("n_arrivals").alias("n_arrivals"),
            from_epoch_micros(first_us).alias("first_arrival"),
        )
        self._outcomes.replace(
            batch_id, waits_df.withColumn("timed_out", col("n_arrivals") == 0)
        )


def _update_bucket_state(
    key: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Count new arrivals for all open waits and buffered arrivals for new waits, then emit the expired waits."""
    state_pdf = (
        pd.DataFrame(dict(zip(_BUCKET_STATE_COLUMNS, state.get)))
        if state.exists
        else None
    )
    if not state.hasTimedOut:
        new_pdf = pd.concat(batch[list(_BUCKET_STATE_COLUMNS)] for batch in batches)
        state_pdf = _add_arrival_counts(
            (
                new_pdf
                if state_pdf is None
                else pd.concat([state_pdf, _add_arrival_counts(new_pdf, state_pdf)])
            ),
            new_pdf,
        )
    expiry_ms = (
        np.maximum(state_pdf[["from_us", "until_us"]].max(axis=1), MICROS_PER_SECOND)
        // 1000
    )
    is_expired = (expiry_ms < state.getCurrentWatermarkMs()).to_numpy()
    if is_expired.all():
        state.remove()
    else:
        state.update(
            tuple(values[~is_expired].tolist() for _, values in state_pdf.items())
        )
        state.setTimeoutTimestamp(int(expiry_ms[~is_expired].min()))
    yield state_pdf.loc[
        is_expired & state_pdf.is_wait.to_numpy(), ["wait_id", "n_arrivals", "first_us"]
    ]


def _add_arrival_counts(pdf: pd.DataFrame, events_pdf: pd.DataFrame) -> pd.DataFrame:
    """Add the arrivals in ``events_pdf`` to the counts in ``pdf``, using two binary searches per row to avoid a join."""
    arrivals_pdf = events_pdf[~events_pdf.is_wait]
    file_codes = pd.factorize(np.concatenate([pdf.file, pdf.file, arrivals_pdf.file]))[
        0
    ]
    times, ranks = np.unique(
        np.concatenate([pdf.from_us, pdf.until_us + 1, arrivals_pdf.from_us]),
        return_inverse=True,
    )
    start_keys, end_keys, arrival_keys = np.split(
        file_codes * len(times) + ranks, [len(pdf), 2 * len(pdf)]
    )
    arrival_keys.sort()
    start_idx = arrival_keys.searchsorted(start_keys)
    end_idx = arrival_keys.searchsorted(end_keys)
    first_us = np.where(
        start_idx < end_idx,
        np.append(times[arrival_keys % len(times)], _MAX_TIMESTAMP_US)[start_idx],
        _MAX_TIMESTAMP_US,
    )
    return pdf.assign(
        n_arrivals=pdf.n_arrivals + (end_idx - start_idx).clip(0),
        first_us=np.minimum(pdf.first_us, first_us),
    )


class UpstreamTaskMatcher:
    """Releases each sensor of a requested run as soon as its upstream task has succeeded for the same date.

    ``sensors_df`` is a static DataFrame. A success matches if it was logged any time up to ``timeout_s`` after the
    request, with no lower bound. Waits are therefore evicted from the join state at their deadline, while upstream
    successes are retained indefinitely. Each micro-batch looks up only the successes for its own join keys.
    """

    def __init__(
        self,
        requests_df: DataFrame,
        log_df: DataFrame,
        base_path: str,
        sensors_df: DataFrame,
        timeout_s: int,
        lateness: timedelta = WATERMARK_DELAY,
        grid_side: int = SALT_GRID_SIZE,
    ):
        deadline = add_seconds("requested_at", timeout_s)
        requests_df = _with_watermark(
            requests_df.select("run_id", "dag_id", "dt", "requested_at"),
            deadline,
            lateness,
            "runs",
        )
        waits_df = _replicate_across_grid_row(
            pair_join(requests_df.dropna(), sensors_df, ["dag_id"]), "run_id", grid_side
        ).alias("wait")
        attempts_df = _with_watermark(
            rename_to_awaited_columns(log_df), col("logged_at"), lateness, "attempts"
        )
        successes_df = _replicate_across_grid_column(
            attempts_df.filter(in_state(SUCCESS)), "logged_at", grid_side
        )
        awaited_df = sensors_df.select(
            *AWAITED_TASK_KEY, explode(lit(list(range(grid_side**2)))).alias("cell")
        ).distinct()
        join_keys = [*AWAITED_TASK_KEY, "dt", "cell"]
        successes_df = successes_df.join(
            awaited_df, awaited_df.columns, "left_semi"
        ).select(*join_keys, "logged_at", "event_time")

        key_conditions = [
            col(f"wait.{name}") == col(f"success.{name}") for name in join_keys
        ]
        time_conditions = [
            col("success.event_time") <= col("wait.event_time"),
            col("logged_at") <= deadline,
        ]
        joined_df = waits_df.join(
            successes_df.alias("success"), key_conditions + time_conditions, "left"
        )
        schema = "run_id bigint, task_id string, released_at timestamp_ntz, timed_out boolean, dt date"
        spark = log_df.sparkSession
        ensure_table_definition(
            spark,
            f"{base_path}/layout",
            successes_df.schema.toDDL(),
            grid_side=grid_side,
        )
        self._outcomes = create_table(
            spark,
            f"{base_path}/outcomes",
            schema,
            ["dt", "run_id", "task_id"],
            partition_by_day(),
        )
        matches_df = joined_df.select(
            "run_id", "task_id", "wait.dt", "requested_at", "logged_at"
        )
        self.writer = foreach_batch_sink(matches_df, base_path, self._store)

    def outcomes(self) -> DataFrame:
        """Return one row per wait that was released or has timed out."""
        return self._outcomes.scan().drop("dt")

    def _store(self, matches_df: DataFrame, batch_id: int) -> None:
        """Insert the first outcome of each wait. Later successes and unmatched cells do not overwrite it."""
        released_at = F.min(
            when(isnotnull("logged_at"), greatest("requested_at", "logged_at"))
        )
        waits_df = matches_df.groupBy("run_id", "task_id", "dt").agg(
            released_at.alias("released_at")
        )
        with ScratchScope(matches_df.sparkSession) as scratch:
            self._outcomes.insert_missing(
                scratch.table(waits_df.withColumn("timed_out", isnull("released_at")))
            )


def _with_watermark(
    stream_df: DataFrame, event_time: Column, lateness: timedelta, observation_name: str
) -> DataFrame:
    """Add a watermarked ``event_time`` column and report its maximum in the query progress as ``observation_name``.

    The observation also stops later filters from being pushed below the watermark, so every row advances it.
    Watermarks start at the Unix epoch, so earlier timestamps are clamped to just after it.
    """
    timed_df = stream_df.withColumn(
        "event_time",
        timestamp_micros(greatest(epoch_micros(event_time), lit(MICROS_PER_SECOND))),
    )
    return timed_df.withWatermark(
        "event_time", f"{to_micros(lateness)} microseconds"
    ).observe(observation_name, F.max("event_time"))


def _replicate_across_grid_row(
    df: DataFrame, hash_column: str, grid_side: int
) -> DataFrame:
    first_cell = pmod(F.hash(hash_column), lit(grid_side)) * grid_side
    return df.withColumn(
        "cell", explode(sequence(first_cell, first_cell + grid_side - 1))
    )


def _replicate_across_grid_column(
    df: DataFrame, hash_column: str, grid_side: int
) -> DataFrame:
    first_cell = pmod(F.hash(hash_column), lit(grid_side))
    return df.withColumn(
        "cell",
        explode(sequence(first_cell, lit(grid_side * grid_side - 1), lit(grid_side))),
    )
