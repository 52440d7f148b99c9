"""Sensor checks evaluated in bulk with joins instead of being polled individually by a scheduler."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from sliceworks.functions.states import FAILED, SUCCESS, in_state
from sliceworks.functions.times import (
    MICROS_PER_SECOND,
    epoch_micros,
    micros_between,
    add_seconds,
)
from sliceworks.operators.history import (
    RUN_KEY,
    TASK_KEY,
    TASK_RUN_KEY,
    get_latest_attempts,
)
from sliceworks.operators.joins import expand_definitions_by_run, skew_join
from sliceworks.operators.rates import POLL_ORDER
from sliceworks.operators.running import (
    Accumulator,
    running_min,
    running_sum,
    apply_running_aggregates,
)

# Default timeout in seconds for each sensor kind.
DEFAULT_TIMEOUTS = {"http": 500, "file": 600, "object": 30}
# Poke interval in seconds, used when a sensor's interval is null or not positive.
DEFAULT_POKE_INTERVAL_S = 60

AWAITED_TASK_KEY = ["awaited_dag_id", "awaited_task_id"]


def get_waits_with_deadline(waits: DataFrame, *kinds: str) -> DataFrame:
    """Filter sensor waits to the given kinds and add an inclusive ``deadline``."""
    return waits.filter(col("kind").isin(*kinds)).withColumn(
        "deadline", wait_deadline(*kinds)
    )


def wait_deadline(*kinds: str) -> Column:
    """Return the inclusive deadline of a sensor wait, or null if its kind is not in ``kinds``."""
    timeouts = (
        when(col("kind") == kind, coalesce("timeout_s", lit(DEFAULT_TIMEOUTS[kind])))
        for kind in kinds
    )
    return add_seconds("started_at", coalesce(*timeouts))


def arrived_within(
    waits: DataFrame, arrivals: DataFrame, on: Sequence[str], arrived_at: str
) -> DataFrame:
    """Add ``n_arrivals`` and ``first_arrival`` for arrivals between ``started_at`` and ``deadline``, inclusive.

    The rows of ``waits`` must be unique. Null keys in ``on`` never match.

    This avoids a range join, so the cost stays linear even when a key has many waits and many arrivals.
    A running sum counts the arrivals at or after each boundary of a wait, and the two counts are subtracted.
    """
    start_us = epoch_micros("started_at")
    boundaries = array(
        struct(start_us.alias("at_us"), lit(1).alias("sign")),
        struct(
            greatest(epoch_micros("deadline") + 1, start_us).alias("at_us"),
            lit(-1).alias("sign"),
        ),
    )
    events = arrivals.select(
        *on, col(arrived_at).alias("arrival"), epoch_micros(arrived_at).alias("at_us")
    ).dropna()
    running_aggs = {
        "n_ahead": running_sum(isnotnull("arrival").cast("int")),
        "next_arrival": running_min("arrival"),
    }
    on_time_arrival = when(col("next_arrival") <= col("deadline"), col("next_arrival"))

    def count_arrivals(timeline: DataFrame, accumulate: Accumulator) -> DataFrame:
        # Boundary rows have a null arrival, so arrivals with the same timestamp count as later rows.
        boundary_counts = accumulate(
            timeline, on, ["at_us", "arrival"], backwards=True, **running_aggs
        ).filter("sign IS NOT NULL")
        return boundary_counts.groupBy(*waits.columns).agg(
            F.sum(col("sign") * col("n_ahead")).alias("n_arrivals"),
            F.min(on_time_arrival).alias("first_arrival"),
        )

    return apply_running_aggregates(
        waits.select("*", inline(boundaries)).unionByName(
            events, allowMissingColumns=True
        ),
        on,
        count_arrivals,
    )


def get_first_arrivals(writes: DataFrame, on: Sequence[str]) -> DataFrame:
    """Return the earliest write time of each file as ``first_landed_at``."""
    return writes.groupBy(*on).agg(F.min("landed_at").alias("first_landed_at"))


def classify_file_waits(
    waits: DataFrame, writes: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Return the ``outcome`` of each ``wait_id`` and ``arrived_at``, the file's first write during the wait.

    Outcomes are checked in order: ``already_there``, ``arrived``, ``late``, ``missing``.
    """
    outcome = (
        when(col("first_landed_at") < col("started_at"), "already_there")
        .when(col("first_arrival").isNotNull(), "arrived")
        .when(col("first_landed_at").isNotNull(), "late")
        .otherwise("missing")
    )
    return (
        waits.select("wait_id", *on, "started_at", "deadline")
        .transform(arrived_within, writes, on, "landed_at")
        .transform(skew_join, get_first_arrivals(writes, on), on, "left")
        .select(
            "wait_id",
            outcome.alias("outcome"),
            col("first_arrival").alias("arrived_at"),
        )
    )


def with_first_passing_poll(
    waits: DataFrame, responses: DataFrame, passes: Column
) -> DataFrame:
    """Add each wait's poll count up to the deadline (``n_polls``) and the first poll that satisfies ``passes``.

    That poll is returned as ``response_id`` and ``passed_at``, both null if the wait timed out.
    """
    polls = responses.select("wait_id", *POLL_ORDER, passes.alias("passes")).distinct()
    first_passing_poll = F.min(when(col("passes"), struct(*POLL_ORDER)))
    poll_stats = (
        skew_join(polls, waits.select("wait_id", "started_at", "deadline"), ["wait_id"])
        .filter("polled_at BETWEEN started_at AND deadline")
        .groupBy("wait_id")
        .agg(
            first_passing_poll["response_id"].alias("response_id"),
            first_passing_poll["polled_at"].alias("passed_at"),
            count("*").alias("n_polls"),
        )
    )
    return waits.join(poll_stats, "wait_id", "left").fillna({"n_polls": 0})


def poke_interval() -> Column:
    """Return a wait's poke interval in seconds, using the default if it is null or not positive."""
    return when(col("poke_interval_s") > 0, col("poke_interval_s")).otherwise(
        DEFAULT_POKE_INTERVAL_S
    )


def summarize_poke_cost(waits: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate waits, timeouts, pokes and seconds waited per group. A null ``ready_at`` indicates a timeout."""
    waited_us = greatest(
        micros_between("started_at", coalesce("ready_at", "deadline")), lit(0)
    )
    return waits.groupBy(*by).agg(
        count("*").alias("n_waits"),
        count_if(isnull("ready_at")).alias("n_timed_out"),
        F.sum(floor(waited_us / MICROS_PER_SECOND / poke_interval()) + 1).alias(
            "n_pokes"
        ),
        F.sum(waited_us / MICROS_PER_SECOND).alias("waited_s"),
    )


def get_external_task_sensors(tasks: DataFrame) -> DataFrame:
    """Return the tasks that wait for a task in another DAG, with the upstream DAG and task IDs."""
    return tasks.filter(col("waits_for.dag_id").isNotNull()).select(
        "dag_id",
        "task_id",
        col("waits_for.dag_id").alias("awaited_dag_id"),
        col("waits_for.task_id").alias("awaited_task_id"),
    )


def rename_to_awaited_columns(attempts: DataFrame) -> DataFrame:
    """Rename ``dag_id`` and ``task_id`` to the ``awaited_*`` join keys used by sensors."""
    return attempts.withColumnsRenamed(
        {"dag_id": "awaited_dag_id", "task_id": "awaited_task_id"}
    )


def check_upstream_readiness(
    runs: DataFrame,
    sensors: DataFrame,
    attempts: DataFrame,
    allowed: Sequence[str] = (SUCCESS,),
) -> DataFrame:
    """For each run with sensors, count the sensors whose upstream task is in an allowed state on that date.

    Only the latest attempt is considered; earlier successes are ignored.
    """
    upstream_tasks = sensors.select(*AWAITED_TASK_KEY).distinct().toDF(*TASK_KEY)
    latest_attempts = get_latest_attempts(
        skew_join(attempts, upstream_tasks, TASK_KEY, "left_semi"), "state"
    )
    ready_tasks = rename_to_awaited_columns(
        latest_attempts.filter(in_state(*allowed))
    ).select(*AWAITED_TASK_KEY, "dt", "state")
    return (
        skew_join(
            expand_definitions_by_run(sensors, runs),
            ready_tasks,
            [*AWAITED_TASK_KEY, "dt"],
            "left",
        )
        .groupBy(*RUN_KEY)
        .agg(count("*").alias("n_sensors"), count("state").alias("n_met"))
        .withColumn("ready", col("n_met") == col("n_sensors"))
    )


def check_task_group_readiness(
    runs: DataFrame, settings: DataFrame, attempts: DataFrame
) -> DataFrame:
    """For each run and task group sensor, count the group's members by their latest state on that date.

    Each group is aggregated once per date before joining to its sensors, which avoids a many-to-many join.
    """

    def build_target_key(task_id: Column) -> Column:
        return struct("dag_id", "task_group", task_id.alias("task_id"))

    # A null task_id means "the whole group". Wrapping the key in a struct makes the join null-safe.
    sensors = settings.select(*TASK_KEY, col("waits_for_group").alias("target")).filter(
        "target.dag_id IS NOT NULL"
    )
    target_keys = array(
        build_target_key(col("task_id")), build_target_key(lit(None).cast("string"))
    )
    task_targets = settings.dropna(subset="task_group").select(
        *TASK_KEY, explode(target_keys).alias("target")
    )
    members = skew_join(
        task_targets, sensors.select("target").distinct(), ["target"], "left_semi"
    )
    group_sizes = members.groupBy("target").agg(count("*").alias("n_members"))
    latest_attempts = get_latest_attempts(
        skew_join(attempts, members.select(*TASK_KEY), TASK_KEY, "left_semi"),
        "state",
        "logged_at",
    )
    state_counts = (
        skew_join(latest_attempts, members, TASK_KEY)
        .groupBy("target", "dt")
        .agg(
            count_if(in_state(SUCCESS)).alias("n_success"),
            count_if(in_state(FAILED)).alias("n_failed"),
            F.max("logged_at").alias("ready_at"),
        )
    )
    count_columns = ["n_members", "n_success", "n_failed"]
    is_ready = expr("n_members > 0 AND n_success = n_members")
    return (
        expand_definitions_by_run(
            skew_join(sensors, group_sizes, ["target"], "left"), runs
        )
        .transform(skew_join, state_counts, ["target", "dt"], "left")
        .fillna(0, count_columns)
        .select(
            *TASK_RUN_KEY,
            *count_columns,
            is_ready.alias("ready"),
            when(is_ready, col("ready_at")).alias("ready_at"),
        )
    )


def check_partition_readiness(
    df: DataFrame, partitions: DataFrame, predicate: Column, min_rows: int = 1
) -> DataFrame:
    """Count rows matching ``predicate`` per expected partition. All columns of ``partitions`` form the key."""
    counts = (
        df.filter(predicate)
        .groupBy(*partitions.columns)
        .agg(count("*").alias("n_rows"))
    )
    partition_counts = partitions.join(counts, partitions.columns, "left").fillna(
        {"n_rows": 0}
    )
    return partition_counts.withColumn("ready", col("n_rows") >= min_rows)
