"""Tests for streaming output between input batches. Queries are stopped and restarted after each batch."""

import os
from datetime import timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import count

from sliceworks import folders
from sliceworks.operators.readiness import get_external_task_sensors
from sliceworks.sources.inputs import TRAINEE_RECORD_SCHEMA
from sliceworks.sources.slices import partition_by_day
from sliceworks.sources.tables import create_table
from sliceworks.streaming import run_until_idle
from sliceworks.streaming.boards import RunStatusTracker
from sliceworks.streaming.files import LandingZone, read_file_stream
from sliceworks.streaming.replay import END_OF_TIME, StreamReplay, run_replays
from sliceworks.streaming.sinks import parquet_sink, upsert_sink
from sliceworks.streaming.topics import CdcTable
from sliceworks.streaming.waits import FileArrivalMatcher, UpstreamTaskMatcher
from sliceworks.streaming.windows import DailyWindow
from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    make_timestamp,
    attempt,
    day,
    make_df,
    count_shuffled_rows,
    task,
)


def create_replay(work_dir, name, schema, *batches):
    return StreamReplay(
        [make_df(schema, rows) for rows in batches], f"{work_dir}/{name}"
    )


def step(batch_index, replays, *writers):
    for replay in replays:
        replay.deliver(batch_index)
    run_until_idle(*writers)


def test_daily_window_emits_once_after_closing_and_quarantines_late_rows(work):
    on_time_row = (1, make_timestamp(5), make_timestamp(9))
    future_row = (2, make_timestamp(on=30), make_timestamp(10))
    boundary_row = (3, make_timestamp(), make_timestamp(-0.000001, on=3))
    late_row = (4, make_timestamp(), make_timestamp(on=3))
    replay = create_replay(
        work,
        "log",
        "n int, started timestamp_ntz, logged timestamp_ntz",
        [on_time_row, on_time_row, future_row, (5, None, make_timestamp(-1, on=3))],
        [boundary_row, boundary_row, late_row],
        [(6, make_timestamp(on=2), make_timestamp(1, on=3)), (None, None, END_OF_TIME)],
    )
    time_options = {
        "time_column": "started",
        "clock_column": "logged",
        "lateness": timedelta(days=1),
    }
    window = DailyWindow(
        replay.stream, work, keys=[], aggregates=[count("*").alias("n")], **time_options
    )
    expected_by_batch = [[], [(day(1), 2)], [(day(1), 2), (day(2), 1), (day(30), 1)]]
    for batch_index, expected in enumerate(expected_by_batch):
        step(batch_index, [replay], *window.writers)
        assert_rows_equal(window.closed_days(), expected)
    assert_rows_equal(window.late_rows(), [late_row])


WAITS_SCHEMA = (
    "wait_id bigint, k string, started_at timestamp_ntz, deadline timestamp_ntz"
)
WRITES_SCHEMA = "object_id bigint, k string, landed_at timestamp_ntz"


def read_state_store(spark, work_dir, **options):
    return (
        spark.read.format("statestore").options(**options).load(f"{work_dir}/progress")
    )


def test_wait_stays_open_until_watermark_passes_deadline(spark, work):
    first_waits = [
        (1, "a", make_timestamp(-5), make_timestamp(10)),
        (2, "a", make_timestamp(1), make_timestamp(9)),
        (3, None, make_timestamp(), make_timestamp(99)),
        (None, None, make_timestamp(10)),
    ]
    waits = create_replay(
        work,
        "waits",
        WAITS_SCHEMA,
        first_waits,
        [],
        [(4, "a", make_timestamp(10), make_timestamp(10)), (None, None, END_OF_TIME)],
    )
    first_arrivals = [(1, "a", make_timestamp()), (2, "a", make_timestamp(10))]
    arrivals = create_replay(
        work,
        "writes",
        WRITES_SCHEMA,
        first_arrivals,
        [(3, "a", make_timestamp(10))],
        [(None, None, END_OF_TIME)],
    )
    matcher = FileArrivalMatcher(
        waits.stream, arrivals.stream, work, ["k"], timedelta(seconds=0.5)
    )
    step(0, [waits, arrivals], matcher.writer)
    assert_rows_equal(matcher.outcomes(), [(2, 0, None, True)])
    step(1, [waits, arrivals], matcher.writer)
    step(2, [waits, arrivals], matcher.writer)
    assert_rows_equal(
        matcher.outcomes(),
        [
            (1, 3, make_timestamp(), False),
            (2, 0, None, True),
            (3, 0, None, True),
            (4, 2, make_timestamp(10), False),
        ],
    )
    assert read_state_store(spark, work).isEmpty()


def test_hot_key_state_is_sharded_and_stays_bounded_over_ten_batches(spark, work):
    minutes_by_hour = [range(60 * hour, 60 * hour + 60) for hour in range(10)]
    waits = create_replay(
        work,
        "waits",
        WAITS_SCHEMA,
        *(
            [
                (n, "hot", make_timestamp(60 * n), make_timestamp(60 * n + 600))
                for n in minutes
            ]
            for minutes in minutes_by_hour
        ),
    )
    arrivals = create_replay(
        work,
        "writes",
        WRITES_SCHEMA,
        *(
            [(n, "hot", make_timestamp(60 * n)) for n in minutes]
            for minutes in minutes_by_hour
        ),
    )
    matcher = FileArrivalMatcher(
        waits.stream, arrivals.stream, work, ["k"], grid_side=3
    )
    run_replays([waits, arrivals], matcher.writer)
    assert_rows_equal(
        matcher.outcomes(), [(n, 11, make_timestamp(60 * n), False) for n in range(588)]
    )
    # Twelve open waits and two recent arrivals remain in state, each replicated to three grid cells.
    state_sizes = [
        len(row.value.groupState.file)
        for row in read_state_store(spark, work).collect()
    ]
    assert sum(state_sizes) == 3 * (12 + 2) and len(state_sizes) > 5


def test_run_matches_upstream_success_from_earlier_or_later_batch(spark, work):
    def make_request(run_id, day_number, seconds):
        return {
            "run_id": run_id,
            "dag_id": "waiter",
            "dt": day(day_number),
            "requested_at": make_timestamp(seconds),
        }

    requests = create_replay(
        work,
        "requests",
        "dag_runs",
        [make_request(1, 2, 10), make_request(2, 2, 9)],
        [make_request(3, 1, 500)],
        [],
    )
    successes = [
        attempt(2, dt=day(2), logged_at=make_timestamp(70)),
        attempt(3, logged_at=make_timestamp(501)),
    ]
    attempts = create_replay(
        work,
        "log",
        "task_instances",
        [attempt(1)],
        successes,
        [attempt(4, logged_at=make_timestamp(502))],
    )
    sensors_df = get_external_task_sensors(
        make_df("dag_tasks", [task("gate", dag_id="waiter", waits_for=("d", "t"))])
    )
    matcher = UpstreamTaskMatcher(
        requests.stream, attempts.stream, work, sensors_df, timeout_s=60
    )
    step(0, [requests, attempts], matcher.writer)
    assert matcher.outcomes().isEmpty()
    expected = [
        (1, "gate", make_timestamp(70), False),
        (2, "gate", None, True),
        (3, "gate", make_timestamp(500), False),
    ]
    for batch_index in (1, 2):
        step(batch_index, [requests, attempts], matcher.writer)
        assert_rows_equal(matcher.outcomes(), expected)
    assert_rows_equal(
        read_state_store(spark, work, joinSide="left")
        .select("value.run_id")
        .distinct(),
        [(3,)],
    )


def test_newer_attempt_reopens_run_and_stale_attempt_does_not_change_status(work):
    first_batch = [attempt(1), attempt(5, dt=day(2), try_number=2)]
    second_batch = [
        attempt(2, state="running", try_number=2),
        attempt(4, state="failed", dt=day(2), logged_at=make_timestamp(9)),
    ]
    replay = create_replay(work, "log", "task_instances", first_batch, second_batch)
    tracker = RunStatusTracker(replay.stream, work)
    step(0, [replay], tracker.writer)
    assert_rows_equal(tracker.table.scan().select("status"), [("success",)] * 2)
    step(1, [replay], tracker.writer)
    assert_rows_equal(
        tracker.table.scan(),
        [
            ("d", day(1), 1, 0, "running", make_timestamp()),
            ("d", day(2), 1, 0, "success", make_timestamp(9)),
        ],
    )


def test_stale_message_does_not_restore_deleted_key(spark, work):
    # The truncated payload is synthetic test data.
    first_batch = [
        (1, "gone", None, make_timestamp(9)),
        (2, "kept", '{"name":"a","age":1}', make_timestamp()),
        (3, None, "{}", make_timestamp()),
    ]
    second_batch = [
        (4, "gone", '{"age":2}', make_timestamp(8)),
        (5, "kept", '{"age":3}', make_timestamp()),
        (6, "kept", '{"age', make_timestamp(9)),
    ]
    messages = create_replay(work, "topic", "topic_messages", first_batch, second_batch)
    table = CdcTable(messages.stream, work, TRAINEE_RECORD_SCHEMA)
    run_replays([messages], table.writer)
    assert_rows_equal(table.scan(), [("kept", 5, None, None, 3)])
    assert_rows_equal(
        spark.read.parquet(f"{work}/quarantine/load-*").select("message_id"),
        [(3,), (6,)],
    )


def test_single_row_upsert_rewrites_only_one_bucket(spark, work):
    first_batch = [(n, str(n), '{"age":1}', make_timestamp()) for n in range(100)]
    second_batch = [(100, "7", '{"age":2}', make_timestamp())]
    messages = create_replay(work, "topic", "topic_messages", first_batch, second_batch)
    table = CdcTable(messages.stream, work, TRAINEE_RECORD_SCHEMA)
    step(0, [messages], table.writer)
    files_before = set(Path(work, "rows").glob("*=*/part-*"))
    step(1, [messages], table.writer)
    stored_df = spark.read.parquet(f"{work}/rows").select("message_key", "age")
    assert_rows_equal(stored_df, [(str(n), 1 + (n == 7)) for n in range(100)])
    assert len({path.parent for path in files_before if not path.exists()}) == 1


def test_status_tracker_shuffles_only_affected_runs_and_keeps_one_state_per_task(
    spark, work
):
    history = [attempt(n, str(n), dag_id=f"other{n % 50}") for n in range(5000)]
    retry_batches = (
        [attempt(-n, str(n), try_number=try_number) for n in range(3)]
        for try_number in range(1, 11)
    )
    replay = create_replay(work, "log", "task_instances", history, *retry_batches)
    tracker = RunStatusTracker(replay.stream, work)
    scratch_dir = Path(spark.conf.get("spark.checkpoint.dir"), "sliceworks/scratch")
    step(0, [replay], tracker.writer)
    scratch_before = set(scratch_dir.iterdir())
    for batch_index in range(1, 11):
        assert (
            count_shuffled_rows(lambda: step(batch_index, [replay], tracker.writer))
            < 50
        )
    assert (
        tracker.states.scan().count() == 5003
        and set(scratch_dir.iterdir()) <= scratch_before
    )


@pytest.mark.parametrize("interrupted", ["task_states", "board"])
def test_status_tracker_recovers_from_crash_during_table_overwrite(
    spark, work, monkeypatch, interrupted
):
    first_batch = [attempt(1, "a"), attempt(2, "b")]
    second_batch = [attempt(3, "b", try_number=2), attempt(4, "c")]
    replay = create_replay(work, "log", "task_instances", first_batch, second_batch)
    original_move_files = folders.move_files
    tracker = RunStatusTracker(replay.stream, work)
    step(0, [replay], tracker.writer)

    def move_files_or_crash(session, source, destination, pattern):
        if destination.startswith(f"{work}/{interrupted}/"):
            raise SimulatedCrash
        original_move_files(session, source, destination, pattern)

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(folders, "move_files", move_files_or_crash)
        step(1, [replay], tracker.writer)
    run_until_idle(tracker.writer)
    assert_rows_equal(
        tracker.states.scan().select("task_id", "attempt_id"),
        [("a", 1), ("b", 3), ("c", 4)],
    )
    assert_rows_equal(tracker.table.scan().select("n_tasks"), [(3,)])


def test_upsert_sink_is_idempotent_on_full_replay(spark, work):
    schema = "dt date, k string, version int"
    replay = create_replay(
        work,
        "rows",
        schema,
        [(day(1), "a", 2), (None, "a", 1)],
        [(day(1), "a", 1), (day(1), "", 1)] * 2,
    )
    table = create_table(
        spark, f"{work}/table", schema, ["dt", "k"], partition_by_day()
    )
    for checkpoint_name in ("first", "again"):
        run_replays(
            [replay],
            upsert_sink(replay.stream, table, ["version"], f"{work}/{checkpoint_name}"),
        )
        assert_rows_equal(table.scan(), [(day(1), "a", 2), (day(1), "", 1)])


def test_file_is_ingested_once_regardless_of_modification_time(spark, work):
    lines_df = read_file_stream(spark, f"{work}/landing", "value string", "text")
    writer = parquet_sink(lines_df, f"{work}/lines", f"{work}/progress")
    for name, mtime in [("new", 2e9), ("old", 1e9), ("new", 3e9)]:
        file_path = Path(work, "landing", name)
        file_path.write_text("line")
        os.utime(file_path, (mtime, mtime))
        run_until_idle(writer)
    assert_rows_equal(
        spark.read.parquet(f"{work}/lines"), [("new", "line"), ("old", "line")]
    )


def test_landing_zone_starts_streams_only_for_days_with_new_files(spark, work):
    landing_zone = LandingZone(spark, f"{work}/landing", f"{work}/receipts")
    started_dates = []

    def create_writer(dt):
        started_dates.append(dt)
        lines_df = read_file_stream(
            spark,
            landing_zone.folder(dt),
            "value string",
            "text",
            maxFilesPerTrigger="1",
        )
        return parquet_sink(lines_df, f"{work}/lines/{dt}", f"{work}/progress/{dt}")

    for day_number, file_names in [(1, "ab"), (2, "c"), (1, "d")]:
        os.makedirs(landing_zone.folder(day(day_number)), exist_ok=True)
        for name in file_names:
            Path(landing_zone.folder(day(day_number)), name).write_text("line")
        landing_zone.take_in(create_writer)
    assert started_dates == [day(1), day(2), day(1)]
    assert_rows_equal(
        spark.read.parquet(f"{work}/lines/*").select("file_name"), zip("abcd")
    )
