"""Streaming jobs that replay historical data.

Each job replays its input tables in batches split at the ``cuts`` dates. The stream stops after every
batch and resumes from its checkpoint. To run on live data, pass any other streaming source to the same
:mod:`sliceworks.streaming` operators.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    substring_index,
)
from pyspark.sql.streaming import DataStreamWriter

from sliceworks.functions.responses import is_success_status
from sliceworks.functions.states import FAILURE_STATES, in_state
from sliceworks.operators.history import ATTEMPT_ORDER, TASK_RUN_KEY
from sliceworks.operators.rates import (
    POLL_ORDER,
    QUOTE_SCHEMA,
    SERIES_KEY,
    explode_rates,
    parse_rate_documents,
)
from sliceworks.operators.readiness import get_external_task_sensors, wait_deadline
from sliceworks.operators.routing import split_by_time
from sliceworks.plans.defaults import FIRST_DAY, THREE_BATCH_CUTOFFS, TWO_BATCH_CUTOFFS
from sliceworks.plans.ledger.tables import REQUEST_ORDER, create_request_ledger
from sliceworks.sources.files import write_files
from sliceworks.sources.inputs import TRAINEE_RECORD_SCHEMA, read_input
from sliceworks.sources.landed import decode_json_lines
from sliceworks.sources.loads import LoadTable
from sliceworks.sources.objects import OBJECT_KEY_COLUMNS
from sliceworks.sources.slices import partition_by_hash
from sliceworks.sources.tables import create_table
from sliceworks.streaming import run_until_idle
from sliceworks.streaming.boards import BUCKETS_PER_DAY, RunStatusTracker
from sliceworks.streaming.files import LandingZone, read_file_stream
from sliceworks.streaming.replay import StreamReplay, run_replays
from sliceworks.streaming.sinks import KEY_BUCKETS, validating_sink, upsert_sink
from sliceworks.streaming.topics import (
    CdcTable,
    FolderTopic,
    Topic,
    decode_messages,
    encode_messages,
)
from sliceworks.streaming.waits import (
    SALT_GRID_SIZE,
    FileArrivalMatcher,
    UpstreamTaskMatcher,
)
from sliceworks.streaming.windows import DailyWindow
from sliceworks.workspace import resolve_work_folder


def stream_file_arrivals(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cuts: Sequence[date] = TWO_BATCH_CUTOFFS,
) -> DataFrame:
    """Ingest each new JSON Lines file of trainee records from a landing zone exactly once.

    Each recorded write is replayed as a file named after its ``object_id``, in the directory for its batch's
    start date. Malformed lines are quarantined next to that day's checkpoint.
    """
    work_path = resolve_work_folder(spark, work_dir)
    table = LoadTable(
        spark, f"{work_path}/trainees", f"object_id bigint, {TRAINEE_RECORD_SCHEMA}"
    )
    landing_zone = LandingZone(spark, f"{work_path}/landing", f"{work_path}/receipts")

    def build_writer(day: date) -> DataStreamWriter:
        lines = read_file_stream(
            spark,
            landing_zone.folder(day),
            "record string",
            "text",
            "*.jsonl",
            lineSep="\n",
        )
        lines = lines.withColumn(
            "object_id", substring_index("file_name", ".", 1).cast("long")
        )
        return validating_sink(
            decode_json_lines(lines, TRAINEE_RECORD_SCHEMA),
            f"{work_path}/days/{day}",
            isnull("problem"),
            lambda batch_df, batch_id: table.append(
                int(f"{day:%Y%m%d}{batch_id:09}"), batch_df
            ),
        )

    writes = read_input(spark, data_dir, "stored_objects").filter(
        col("object_key").endswith(".jsonl")
    )
    for day, file_batch in zip(
        [FIRST_DAY, *cuts], split_by_time(writes, "landed_at", cuts)
    ):
        path = concat(
            lit(f"{landing_zone.folder(day)}/"),
            col("object_id").cast("string"),
            lit(".jsonl"),
        )
        write_files(file_batch.withColumn("path", path))
        landing_zone.take_in(build_writer)
    return table.scan()


def stream_daily_window(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cuts: Sequence[date] = TWO_BATCH_CUTOFFS,
    lateness_hours: int = 24,
) -> DataFrame:
    """Count attempts per pool in daily windows on start time, emitting each window once it closes.

    Returns one row per day and pool; attempts without a pool are grouped under ``none``. A window closes
    ``lateness_hours`` after it ends. Attempts logged from then on are stored in ``late`` for backfilling.
    """
    work_path = resolve_work_folder(spark, work_dir)
    task_instances = read_input(spark, data_dir, "task_instances")
    attempts = task_instances.select(
        "attempt_id", "pool", "state", "start_ts", "logged_at"
    )
    replay = StreamReplay.in_order(
        attempts, "logged_at", cuts, f"{work_path}/log", ends=True
    )
    window = DailyWindow(
        replay.stream.fillna({"pool": "none"})
        .withColumn("failed", in_state(*FAILURE_STATES))
        .drop("state"),
        work_path,
        time_column="start_ts",
        clock_column="logged_at",
        lateness=timedelta(hours=lateness_hours),
        keys=["pool"],
        aggregates=[
            count("*").alias("n_attempts"),
            count_if("failed").alias("n_failures"),
        ],
    )
    run_replays([replay], *window.writers)
    return window.closed_days()


def stream_ledger(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cuts: Sequence[date] = THREE_BATCH_CUTOFFS,
) -> DataFrame:
    """Upsert the stream of run requests into the run ledger, keeping one row per key.

    The latest request for each key is kept regardless of arrival order. Requests with a null key are quarantined.
    """
    batches = split_by_time(
        read_input(spark, data_dir, "dag_runs"), "requested_at", cuts
    )
    return replay_into_ledger(batches, resolve_work_folder(spark, work_dir))


def replay_into_ledger(batches: Sequence[DataFrame], work_path: str) -> DataFrame:
    """Stream batches of run requests, possibly duplicated or out of order, into the ledger under ``work_path``."""
    ledger = create_request_ledger(batches[0].sparkSession, f"{work_path}/ledger")
    replay = StreamReplay(batches, f"{work_path}/requests")
    run_replays([replay], upsert_sink(replay.stream, ledger, REQUEST_ORDER, work_path))
    return ledger.scan()


def stream_wait_for_objects(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cuts: Sequence[date] = TWO_BATCH_CUTOFFS,
    grid_side: int = SALT_GRID_SIZE,
    n_lanes: int | None = None,
) -> DataFrame:
    """Join the stream of file sensor waits to the stream of object writes, and report waits that timed out.

    Emits one row per wait once its deadline has passed, with the number of writes to its file during the wait
    and the first such write. Writes before the wait started are ignored.
    """
    work_path = resolve_work_folder(spark, work_dir)
    object_metadata = read_input(spark, data_dir, "stored_objects").drop("content")
    wait_replay = StreamReplay.in_order(
        read_input(spark, data_dir, "sensor_waits"),
        "started_at",
        cuts,
        f"{work_path}/waits",
        ends=True,
    )
    write_replay = StreamReplay.in_order(
        object_metadata, "landed_at", cuts, f"{work_path}/writes", ends=True
    )
    file_waits = wait_replay.stream.withColumn(
        "deadline", wait_deadline("file", "object")
    )
    matcher = FileArrivalMatcher(
        file_waits,
        write_replay.stream,
        work_path,
        OBJECT_KEY_COLUMNS,
        grid_side=grid_side,
        n_lanes=n_lanes,
    )
    run_replays([wait_replay, write_replay], matcher.writer)
    return matcher.outcomes()


def stream_wait_upstream(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cuts: Sequence[date] = TWO_BATCH_CUTOFFS,
    timeout_s: int = 3600,
    grid_side: int = SALT_GRID_SIZE,
) -> DataFrame:
    """Release each requested run when its upstream task in another workflow succeeds, or mark it as timed out.

    Returns one row per request and sensor task. ``released_at`` is the later of the request time and the first
    upstream success, or null if the upstream task did not succeed within ``timeout_s``.
    """
    work_path = resolve_work_folder(spark, work_dir)
    attempts = read_input(spark, data_dir, "task_instances").select(
        *TASK_RUN_KEY, "state", "logged_at"
    )
    runs = read_input(spark, data_dir, "dag_runs")
    request_replay = StreamReplay.in_order(
        runs, "requested_at", cuts, f"{work_path}/requests", ends=True
    )
    attempt_replay = StreamReplay.in_order(
        attempts, "logged_at", cuts, f"{work_path}/log", ends=True
    )
    sensors = get_external_task_sensors(read_input(spark, data_dir, "dag_tasks"))
    matcher = UpstreamTaskMatcher(
        request_replay.stream,
        attempt_replay.stream,
        work_path,
        sensors,
        timeout_s,
        grid_side=grid_side,
    )
    run_replays([request_replay, attempt_replay], matcher.writer)
    return matcher.outcomes()


def stream_topic_produce(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cuts: Sequence[date] = TWO_BATCH_CUTOFFS,
    topic: Topic | None = None,
) -> DataFrame:
    """Publish trainee records as keyed JSON messages, then consume them and return the decoded records.

    If no ``topic`` is given, a file-backed topic in the work directory is used.
    """
    work_path = resolve_work_folder(spark, work_dir)
    topic = topic or FolderTopic(f"{work_path}/topic")
    trainees = read_input(spark, data_dir, "training_rows").drop("batch_id")
    replay = StreamReplay.in_order(trainees, "dt", cuts, f"{work_path}/offered")
    producer = topic.producer(
        encode_messages(replay.stream, "row_id"), f"{work_path}/producer/progress"
    )

    schema = "dt date, name string, location string, age string"
    table = LoadTable(spark, f"{work_path}/consumed", f"message_key string, {schema}")
    consumer = validating_sink(
        decode_messages(topic.consumer(spark), schema),
        f"{work_path}/consumer",
        isnotnull("document"),
        lambda batch_df, batch_id: table.append(
            batch_id, batch_df.select("message_key", "document.*")
        ),
    )
    for batch_index in range(len(replay.deliveries)):
        replay.deliver(batch_index)
        run_until_idle(producer)
        run_until_idle(consumer)
    return table.scan()


def stream_topic_merge(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cuts: Sequence[date] = TWO_BATCH_CUTOFFS,
    n_buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Apply the topic's CDC events (inserts, updates and deletes) to a trainee table, and return the table.

    Returns one row per key whose latest valid message is not a delete, regardless of arrival order. Messages
    with a missing key or malformed payload are quarantined.
    """
    work_path = resolve_work_folder(spark, work_dir)
    replay = StreamReplay.in_order(
        read_input(spark, data_dir, "topic_messages"),
        "sent_at",
        cuts,
        f"{work_path}/topic",
    )
    trainee_table = CdcTable(replay.stream, work_path, TRAINEE_RECORD_SCHEMA, n_buckets)
    run_replays([replay], trainee_table.writer)
    return trainee_table.scan()


def stream_run_status(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cuts: Sequence[date] = THREE_BATCH_CUTOFFS,
    buckets_per_day: int = BUCKETS_PER_DAY,
) -> DataFrame:
    """Maintain a run status table from the stream of task attempts, and return the table.

    Returns one row per run, with its tasks, failed tasks and ``updated_at`` time. Late attempts are never
    dropped, and a retry reopens a finished run.
    """
    work_path = resolve_work_folder(spark, work_dir)
    attempts = read_input(spark, data_dir, "task_instances").select(
        *TASK_RUN_KEY, *ATTEMPT_ORDER, "state", "logged_at"
    )
    replay = StreamReplay.in_order(attempts, "logged_at", cuts, f"{work_path}/log")
    tracker = RunStatusTracker(replay.stream, work_path, buckets_per_day)
    run_replays([replay], tracker.writer)
    return tracker.table.scan()


def stream_latest_rates(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    cuts: Sequence[date] = TWO_BATCH_CUTOFFS,
    n_buckets: int = KEY_BUCKETS,
) -> DataFrame:
    """Upsert the latest rate for each feed and currency from the stream of feed responses.

    Returns one row per feed, base and currency, taken from the last poll of its latest rate date. A currency
    missing from newer documents keeps its previous rate. Successful responses that are not valid rate documents
    are quarantined.
    """
    work_path = resolve_work_folder(spark, work_dir)
    rates_table = create_table(
        spark,
        f"{work_path}/rates",
        QUOTE_SCHEMA,
        SERIES_KEY,
        partition_by_hash(SERIES_KEY, n_buckets),
    )
    responses = read_input(spark, data_dir, "feed_responses")
    replay = StreamReplay.in_order(
        responses, "polled_at", cuts, f"{work_path}/responses"
    )
    writer = validating_sink(
        parse_rate_documents(replay.stream.filter(is_success_status())),
        work_path,
        isnotnull("document"),
        lambda batch_df, _: rates_table.merge_latest(
            explode_rates(batch_df), ["rate_date", *POLL_ORDER]
        ),
    )
    run_replays([replay], writer)
    return rates_table.scan().drop("polled_at")
