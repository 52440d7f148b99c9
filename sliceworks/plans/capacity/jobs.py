"""Jobs that measure pool, DAG and worker utilization and audit task priorities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count_if, expr, lit, when

from sliceworks.functions.times import (
    MICROS_PER_HOUR,
    MICROS_PER_SECOND,
    from_epoch_micros,
    micros_between,
)
from sliceworks.operators import priority
from sliceworks.operators.concurrency import (
    get_attempt_spans,
    compute_peak_concurrency,
    split_spans,
)
from sliceworks.operators.history import RUN_KEY
from sliceworks.operators.joins import skew_join
from sliceworks.operators.routing import union_branches
from sliceworks.sources.inputs import read_input
from sliceworks.workspace import materialize

# Default concurrency limits.
MAX_TOTAL_TASKS = 32
MAX_TASKS_PER_DAG = 16
MAX_RUNS_PER_DAG = 16
MAX_TASKS_PER_WORKER = 16

DEFAULT_QUEUE = "default"


def pool_peak_concurrency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pool's daily peak of concurrent attempts and flag peaks that exceed its slot count.

    Returns one row per pool and calendar day with activity. An attempt holds a slot from its start (inclusive) to
    its end (exclusive), on every day it spans. ``slots`` and ``over_limit`` are null for an unknown pool.
    """
    attempts = read_input(spark, data_dir, "task_instances").filter("pool IS NOT NULL")
    pools = read_input(spark, data_dir, "slot_pools").select("pool", "slots")
    peaks = compute_peak_concurrency(get_attempt_spans(attempts, "pool"), ["pool"])
    return peaks.join(pools, "pool", "left").withColumn(
        "over_limit", col("peak") > col("slots")
    )


def dag_limit_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    max_tasks: int = MAX_TASKS_PER_DAG,
    max_runs: int = MAX_RUNS_PER_DAG,
) -> DataFrame:
    """Check each DAG's daily peaks of running attempts and active runs against their limits.

    Returns one row per DAG and calendar day with an active run. A run is active from the start of its first
    attempt to the end of its last, including idle gaps, so ``peak_tasks`` can be 0.
    """
    attempt_spans = get_attempt_spans(
        read_input(spark, data_dir, "task_instances"), *RUN_KEY
    )
    run_spans = attempt_spans.groupBy(*RUN_KEY).agg(
        F.min("start_us").alias("start_us"), F.max("end_us").alias("end_us")
    )
    measures = {
        "peak_tasks": attempt_spans.drop("dt"),
        "peak_runs": materialize(run_spans),
    }
    peaks = compute_peak_concurrency(
        union_branches(measures, "measure"), ["dag_id", "measure"]
    )
    peak_columns = (
        F.max(when(col("measure") == m, col("peak")).otherwise(0)).alias(m)
        for m in measures
    )
    limit_flags = {
        "tasks_over": col("peak_tasks") > max_tasks,
        "runs_over": col("peak_runs") > max_runs,
    }
    return peaks.groupBy("dag_id", "day").agg(*peak_columns).withColumns(limit_flags)


def worker_limit_audit(
    spark: SparkSession,
    data_dir: str,
    *,
    per_worker: int = MAX_TASKS_PER_WORKER,
    in_all: int = MAX_TOTAL_TASKS,
) -> DataFrame:
    """Check daily peak concurrency against the per-worker (``worker``) and cluster-wide (``all``) limits.

    Attempts without a ``hostname`` count only towards the cluster-wide peak.
    """
    attempt_spans = get_attempt_spans(
        read_input(spark, data_dir, "task_instances"), "hostname"
    )
    scopes = {
        "worker": attempt_spans.filter("hostname IS NOT NULL"),
        "all": attempt_spans.drop("hostname"),
    }
    peaks = compute_peak_concurrency(
        union_branches(scopes, "scope"), ["scope", "hostname"]
    )
    slots = when(col("scope") == "all", in_all).otherwise(per_worker)
    return peaks.withColumns({"slots": slots, "over_limit": col("peak") > slots})


def worker_queue_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report busy time and average queue wait per worker, queue and hour.

    This shows which queues need more workers, and when. ``busy_s`` sums each attempt's overlap with the hour.
    ``n_started`` and ``avg_wait_s`` cover the attempts that started in that hour; null and negative waits are
    excluded from the average.
    """
    wait_us = micros_between("queued_at", "start_ts")
    spans = get_attempt_spans(
        read_input(spark, data_dir, "task_instances").filter("hostname IS NOT NULL"),
        "hostname",
        coalesce("queue", lit(DEFAULT_QUEUE)).alias("queue"),
        when(wait_us >= 0, wait_us).alias("wait_us"),
    )
    starts_in_hour = col("from_us") == col("start_us")
    hour_start = from_epoch_micros("period_us").alias("hour_start")
    hourly_groups = split_spans(spans.distinct(), MICROS_PER_HOUR).groupBy(
        "hostname", "queue", hour_start
    )
    return hourly_groups.agg(
        (F.sum(expr("double(until_us - from_us)")) / MICROS_PER_SECOND).alias("busy_s"),
        count_if(starts_in_hour).alias("n_started"),
        (avg(when(starts_in_hour, col("wait_us"))) / MICROS_PER_SECOND).alias(
            "avg_wait_s"
        ),
    )


def top_by_priority(
    spark: SparkSession, data_dir: str, *, descending: bool = False
) -> DataFrame:
    """Return the top ``slots`` attempts per pool and logical date, lowest priority weight first by default.

    These are the attempts that should have received the first slots, ranked by ``slot_no``. Ties are broken by
    ``queued_at`` and then ``attempt_id``. Attempts in unknown pools are excluded.
    """
    task_instances = read_input(spark, data_dir, "task_instances")
    pools = (
        read_input(spark, data_dir, "slot_pools")
        .select("pool", "slots")
        .filter("slots > 0")
    )
    attempts = skew_join(
        task_instances.select(
            "attempt_id", "pool", "dt", "priority_weight", "queued_at"
        ),
        pools,
        ["pool"],
    )
    top_attempts = priority.top_by_priority(
        attempts,
        ["pool", "dt"],
        "priority_weight",
        col("slots"),
        ["queued_at", "attempt_id"],
        descending,
    )
    return top_attempts.select("attempt_id", "pool", "dt", "priority_weight", "slot_no")


def priority_inversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the attempts that stayed queued in a pool while lower-priority attempts started.

    Returns one row per affected attempt, with ``n_overtakers``. A large result means that the priority weights
    are not having their intended effect.
    """
    return priority.count_priority_inversions(
        read_input(spark, data_dir, "task_instances")
    )
