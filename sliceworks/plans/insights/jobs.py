"""Jobs that compute approximate statistics on the attempt log and train models to predict task behavior."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    exp,
    isnotnull,
    least,
    lit,
    log,
    struct,
    substring_index,
    weekday,
)

from sliceworks.functions.states import FAILURE_STATES, SUCCESS, in_state
from sliceworks.functions.text import mask_numbers
from sliceworks.functions.times import MICROS_PER_SECOND, micros_between
from sliceworks.operators.effects import EffectsModel, Factor, fit_effects
from sliceworks.operators.history import TASK_KEY, TASK_RUN_KEY, deduplicate_attempts
from sliceworks.operators.joins import skew_join
from sliceworks.operators.messages import extract_cause_templates
from sliceworks.operators.profiles import (
    find_frequent_values,
    profile_columns,
    approx_quantiles,
)
from sliceworks.sources.inputs import read_input
from sliceworks.workspace import materialize, resolve_work_folder

PROFILED_COLUMNS = (
    "attempt_id",
    "dag_id",
    "task_id",
    "state",
    "pool",
    "hostname",
    "message",
)
QUANTILES = {"p50_us": 0.5, "p95_us": 0.95, "p99_us": 0.99}

LAST_TRAINING_DAY = date(2024, 3, 17)
DURATION_FACTORS = (
    Factor(["task_kind", "weekday"], prior=5),
    Factor(["hostname"], prior=50),
    Factor(TASK_KEY, prior=0.2),
)
FAILURE_FACTORS = (
    Factor(["task_kind"], prior=20),
    Factor(["hostname"], prior=20),
    Factor(["dag_id"], prior=10),
    Factor(TASK_KEY, prior=1),
)


def duration_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail durations of each workflow's successful attempts, in microseconds.

    Returns one row per workflow with successful attempts. ``n_attempts`` is exact, and each estimate is an observed
    duration with a rank error of at most 0.05 percent.
    """
    successes = read_input(spark, data_dir, "task_instances").filter(in_state(SUCCESS))
    duration = micros_between("start_ts", "end_ts").alias("duration")
    attempts = deduplicate_attempts(
        successes.filter("end_ts >= start_ts"), "dag_id", duration
    )
    return attempts.groupBy("dag_id").agg(
        count("*").alias("n_attempts"), *approx_quantiles("duration", **QUANTILES)
    )


def history_column_profile(
    spark: SparkSession, data_dir: str, *, columns: Sequence[str] = PROFILED_COLUMNS
) -> DataFrame:
    """Profile the log's main columns with row, null and approximate distinct counts, per day and overall.

    A day with anomalous counts suggests a logging problem. Returns one row per column and ``ds``, which is a date
    or ``all``. Rows are not deduplicated.
    """
    return profile_columns(read_input(spark, data_dir, "task_instances"), columns)


def frequent_failure_messages(
    spark: SparkSession, data_dir: str, *, min_percent: float = 1
) -> DataFrame:
    """Find the most frequent failure message patterns, ignoring numbers.

    A message's ``pattern`` is its first line with each number replaced by ``#``. Returns one row per pattern that
    accounts for at least ``min_percent`` of the failed attempts with a message.
    """
    pattern = mask_numbers(substring_index("message", "\n", 1)).alias("pattern")
    attempts = deduplicate_attempts(
        _read_failures_with_message(spark, data_dir), pattern
    )
    return find_frequent_values(attempts, "pattern", min_percent).withColumnRenamed(
        "count", "approx_count"
    )


def failure_message_groups(
    spark: SparkSession, data_dir: str, *, min_variants: int = 3
) -> DataFrame:
    """Cluster failure messages by cause, and return one example per group.

    A group's ``template`` uses ``#`` for numbers and ``<*>`` for variable tokens. Its
    example is the message with the lowest ``attempt_id``.
    """
    failures = _read_failures_with_message(spark, data_dir)
    message_stats = materialize(
        deduplicate_attempts(failures, "dag_id", "message", "logged_at")
        .groupBy(mask_numbers("message").alias("text"), "dag_id")
        .agg(
            count("*").alias("n_attempts"),
            F.min("logged_at").alias("first_seen"),
            F.max("logged_at").alias("last_seen"),
            F.min(struct("attempt_id", "message")).alias("example"),
        )
    )
    templates = extract_cause_templates(
        message_stats.select("text").distinct(), min_variants
    )
    groups = skew_join(message_stats, templates, ["text"]).groupBy("template")
    return groups.agg(
        F.sum("n_attempts").alias("n_attempts"),
        count_distinct("dag_id").alias("n_workflows"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.min("example")["attempt_id"].alias("example_attempt_id"),
        F.min("example")["message"].alias("example_message"),
    )


def task_duration_forecast(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    learn_through: date = LAST_TRAINING_DAY,
) -> DataFrame:
    """Train a duration model on earlier runs, and predict the durations of successful attempts in later runs.

    The forecasts help set timeouts and size pools. Returns one row per attempt after ``learn_through``, with
    ``predicted_s`` and ``actual_s``. The saved model fits log duration with effects for task kind by weekday,
    worker and task.
    """
    successes = read_input(spark, data_dir, "task_instances").filter(in_state(SUCCESS))
    actual_duration = (micros_between("start_ts", "end_ts") / MICROS_PER_SECOND).alias(
        "actual_s"
    )
    attempts = _build_attempt_features(
        spark, data_dir, successes.filter("end_ts > start_ts"), actual_duration
    )

    model_path = f"{resolve_work_folder(spark, work_dir)}/model"
    is_training = col("dt") <= learn_through
    fit_effects(
        attempts.filter(is_training).withColumn("log_s", log("actual_s")),
        "log_s",
        DURATION_FACTORS,
        model_path,
    )
    forecasts = EffectsModel.load(spark, model_path).predict(
        attempts.filter(~is_training)
    )
    return forecasts.select(
        "attempt_id", "actual_s", exp("estimate").alias("predicted_s")
    )


def task_failure_risk(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    learn_through: date = LAST_TRAINING_DAY,
) -> DataFrame:
    """Train a failure-rate model on first attempts in earlier runs, and score first attempts in later runs.

    High scores indicate tasks that need retries or attention. Returns one row per first attempt after
    ``learn_through``, with its ``risk`` from 0 to 1 and the ``failed`` label. The saved model scales the overall
    failure rate by task kind, worker, workflow and task.
    """
    first_attempts = read_input(spark, data_dir, "task_instances").filter(
        "try_number = 1"
    )
    failed = in_state(*FAILURE_STATES).alias("failed")
    attempts = _build_attempt_features(
        spark,
        data_dir,
        first_attempts.filter(in_state(SUCCESS, *FAILURE_STATES)),
        failed,
    )

    model_path = f"{resolve_work_folder(spark, work_dir)}/model"
    is_training = col("dt") <= learn_through
    fit_effects(
        attempts.filter(is_training), "failed", FAILURE_FACTORS, model_path, rates=True
    )
    scores = EffectsModel.load(spark, model_path).predict(attempts.filter(~is_training))
    return scores.select(
        "attempt_id", "failed", least("estimate", lit(1.0)).alias("risk")
    )


def _read_failures_with_message(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_input(spark, data_dir, "task_instances").filter(
        in_state(*FAILURE_STATES) & isnotnull("message")
    )


def _build_attempt_features(
    spark: SparkSession, data_dir: str, task_instances: DataFrame, label: Column
) -> DataFrame:
    """Return each attempt's label and features, using only features known at start time to avoid leakage."""
    task_kinds = read_input(spark, data_dir, "dag_tasks").select(*TASK_KEY, "task_kind")
    attempts = deduplicate_attempts(task_instances, *TASK_RUN_KEY, "hostname", label)
    return attempts.join(task_kinds, TASK_KEY, "left").withColumn(
        "weekday", weekday("dt")
    )
