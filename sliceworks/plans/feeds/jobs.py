"""Jobs that fetch and validate exchange-rate feeds and parse their documents into rate tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    row_number,
    sort_array,
    struct,
)

from sliceworks.functions import is_true
from sliceworks.functions.responses import response_check, is_success_status
from sliceworks.functions.times import add_seconds
from sliceworks.operators.history import RUN_KEY
from sliceworks.operators.joins import skew_join
from sliceworks.operators.latest import get_latest_records
from sliceworks.operators.rates import (
    POLL_ORDER,
    QUOTE_SCHEMA,
    SERIES_KEY,
    explode_rates,
    forward_fill_daily,
    find_outages,
    parse_rate_documents,
)
from sliceworks.operators.readiness import get_first_arrivals
from sliceworks.parallel import run_concurrently, get_default_parallelism
from sliceworks.sources.http import HttpResult, HttpClient, fetch_urls, replay_client
from sliceworks.sources.inputs import read_input
from sliceworks.sources.objects import OBJECT_KEY_COLUMNS
from sliceworks.sources.slices import partition_by_day
from sliceworks.sources.tables import create_table
from sliceworks.workspace import materialize, store, resolve_work_folder


def forex_feed_gate(
    spark: SparkSession, data_dir: str, *, timeout_s: int = 600
) -> DataFrame:
    """Check whether each run's feed returned rates and its file landed before the deadline.

    Returns one row per run with an HTTP or file wait. ``ready`` is true if both ``feed_ok`` and ``file_ok`` are.
    Each wait times out after ``timeout_s``. A file may land before its wait starts, but a response must arrive
    during the wait. A run with no wait of a given kind fails the corresponding check.
    """
    waits = read_input(spark, data_dir, "sensor_waits").filter(
        "kind IN ('http', 'file')"
    )
    deadline = add_seconds("started_at", timeout_s)
    ok_responses = (
        read_input(spark, data_dir, "feed_responses")
        .filter(response_check())
        .select("wait_id", "polled_at")
    )
    feed_ok = col("polled_at").between(col("started_at"), deadline).alias("feed_ok")
    feed_checks = skew_join(
        ok_responses, waits.filter("kind = 'http'"), ["wait_id"]
    ).select(*RUN_KEY, feed_ok)

    first_arrivals = get_first_arrivals(
        read_input(spark, data_dir, "stored_objects"), OBJECT_KEY_COLUMNS
    )
    file_ok = ((col("kind") == "file") & (col("first_landed_at") <= deadline)).alias(
        "file_ok"
    )
    file_checks = skew_join(waits, first_arrivals, OBJECT_KEY_COLUMNS, "left").select(
        *RUN_KEY, file_ok
    )
    return (
        feed_checks.unionByName(file_checks, allowMissingColumns=True)
        .groupBy(*RUN_KEY)
        .agg(
            *(is_true(bool_or(check)).alias(check) for check in ("feed_ok", "file_ok"))
        )
        .withColumn("ready", col("feed_ok") & col("file_ok"))
    )


def forex_rates_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert quotes into the rate table from responses that pass the check and whose run's file has landed.

    The table has one row per feed, date, base and currency, holding the rate from the latest poll. Responses that
    pass the check but are not valid rate documents are written to ``quarantine``. Returns the stored rates.
    """
    work_path = resolve_work_folder(spark, work_dir)
    waits = read_input(spark, data_dir, "sensor_waits")
    landed_keys = (
        read_input(spark, data_dir, "stored_objects")
        .select(*OBJECT_KEY_COLUMNS)
        .distinct()
    )
    runs_with_file = (
        skew_join(
            waits.filter("kind = 'file'"), landed_keys, OBJECT_KEY_COLUMNS, "left_semi"
        )
        .select(*RUN_KEY)
        .distinct()
    )
    eligible_waits = skew_join(waits, runs_with_file, RUN_KEY, "left_semi")
    ok_responses = read_input(spark, data_dir, "feed_responses").filter(
        response_check()
    )
    parsed = materialize(
        parse_rate_documents(
            skew_join(ok_responses, eligible_waits, ["wait_id"], "left_semi")
        )
    )

    key_columns = ["url", "rate_date", "base", "currency"]
    rates_table = create_table(
        spark,
        f"{work_path}/rates",
        QUOTE_SCHEMA,
        key_columns,
        partition_by_day("rate_date"),
    )
    run_concurrently(
        spark,
        lambda: rates_table.merge_latest(explode_rates(parsed), POLL_ORDER),
        lambda: store(
            parsed.filter("document IS NULL").drop("document").distinct(),
            f"{work_path}/quarantine",
        ),
    )
    return rates_table.scan().select(*key_columns, "rate", "response_id")


def rates_daily_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily rate series per feed and currency, forward-filling weekends and missing days.

    This lets other tables equi-join to rates on date. Returns one row per series and ``day``, from the first quote
    through the last. ``quoted_on`` is the date of the effective quote, and the rate comes from the latest poll for
    that date.
    """
    parsed = parse_rate_documents(
        read_input(spark, data_dir, "feed_responses").filter(is_success_status())
    )
    return forward_fill_daily(
        get_latest_records(
            explode_rates(parsed), [*SERIES_KEY, "rate_date"], POLL_ORDER
        )
    )


def feed_outages(
    spark: SparkSession, data_dir: str, *, needle: str = "rates"
) -> DataFrame:
    """Group each feed's consecutive failed polls into outages, with their recovery times.

    Returns one row per outage, identified by its first response. A poll fails unless it has a success status and
    contains ``needle``. ``recovered_at`` is null for an ongoing outage.
    """
    return find_outages(
        read_input(spark, data_dir, "feed_responses"), response_check(needle)
    )


def fetch_urls_with_retries(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    client: HttpClient = replay_client,
    retries: int = 5,
    timeout: float = 30.0,
    retry_delay: float = 1.0,
    max_in_flight: int | None = None,
) -> DataFrame:
    """GET the URL of every HTTP wait with retries, and store the final response for each.

    Returns one row per wait, with the number of ``tries``. Retries stop at the first success status, and failures
    are returned as ordinary rows. The default client replays each wait's recorded responses with no delay; pass
    ``web_client`` to make real requests, with ``retry_delay`` seconds between tries.
    """
    waits = read_input(spark, data_dir, "sensor_waits")
    requests = waits.filter("kind = 'http' AND url IS NOT NULL").select(
        "wait_id", "url"
    )
    if client is replay_client:
        recorded_responses = _get_recorded_responses(
            read_input(spark, data_dir, "feed_responses"), retries + 1
        )
        requests = requests.join(recorded_responses, "wait_id", "left")
    return fetch_urls(
        requests,
        f"{resolve_work_folder(spark, work_dir)}/answers",
        client,
        retries=retries,
        timeout=timeout,
        retry_delay=0.0 if client is replay_client else retry_delay,
        max_in_flight=max_in_flight or get_default_parallelism(spark),
        drop=["recorded"],
    )


def _get_recorded_responses(responses: DataFrame, max_tries: int) -> DataFrame:
    """Collect the first ``max_tries`` responses of each wait into an array, in poll order."""
    try_no = row_number().over(Window.partitionBy("wait_id").orderBy(*POLL_ORDER))
    return (
        responses.select("wait_id", *POLL_ORDER, *HttpResult._fields)
        .distinct()
        .withColumn("try_no", try_no)
        .filter(col("try_no") <= max_tries)
        .groupBy("wait_id")
        .agg(
            sort_array(collect_list(struct("try_no", *HttpResult._fields))).alias(
                "recorded"
            )
        )
    )
