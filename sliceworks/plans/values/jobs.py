"""Jobs for values passed between tasks, including large results passed by URI."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnull,
    lit,
    octet_length,
    when,
)

from sliceworks.functions.states import FAILED, FAILURE_STATES, in_state
from sliceworks.functions.uris import split_object_uri
from sliceworks.operators.graphs.tasks import upstream_links
from sliceworks.operators.history import (
    RUN_KEY,
    TASK_KEY,
    TASK_RUN_KEY,
    deduplicate_attempts,
)
from sliceworks.operators.joins import expand_definitions_by_run
from sliceworks.operators.values import (
    DATA_URI,
    RETURN_VALUE,
    get_latest_pushes,
    pull_values,
)
from sliceworks.plans.stores import source_store
from sliceworks.sources.files import copy_objects, fail_on_error
from sliceworks.sources.handoff import (
    get_latest_values,
    write_and_push_uri,
    push_values,
    read_from_pushed_uri,
    create_value_table,
)
from sliceworks.sources.inputs import read_input
from sliceworks.sources.objects import OBJECT_KEY_COLUMNS, ObjectStore
from sliceworks.workspace import observe_metrics, store, resolve_work_folder

# The lowest size limit for a single passed value among the common metadata databases.
MAX_VALUE_BYTES = 64 * 1024


def pull_upstream_values(
    spark: SparkSession, data_dir: str, *, key: str = RETURN_VALUE
) -> DataFrame:
    """For each attempted task, pull the latest value pushed by each direct upstream task in the same run.

    Returns one row per run, task and upstream task. ``push_id`` distinguishes a pushed null from a missing push.
    """
    attempts = read_input(spark, data_dir, "task_instances")
    pulls = expand_definitions_by_run(
        upstream_links(read_input(spark, data_dir, "dag_tasks")), attempts, TASK_KEY
    )
    pulls = pulls.select(*TASK_RUN_KEY, "upstream_task_id")
    return pull_values(
        pulls, read_input(spark, data_dir, "passed_values"), key, "upstream_task_id"
    )


def large_object_handoff(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    store_dir: str | None = None,
) -> DataFrame:
    """Pull each run's object URI and download the object, reporting malformed URIs and missing objects.

    Returns one row per run that pushed a URI, with a ``status`` of ``downloaded``, ``missing`` or ``bad_uri``.
    Downloads include their size and MD5 checksum. An object referenced by multiple runs is downloaded once.
    """
    work_path = resolve_work_folder(spark, work_dir)
    object_store = source_store(spark, data_dir, work_path, store_dir)
    pushes = get_latest_pushes(
        read_input(spark, data_dir, "passed_values"), DATA_URI, RUN_KEY
    )
    parsed_uris = pushes.withColumns(split_object_uri("pushed_value"))

    object_keys = parsed_uris.select(*OBJECT_KEY_COLUMNS).dropna().distinct()
    manifest = object_store.manifest(
        object_keys, ObjectStore.create(spark, f"{work_path}/downloads")
    )
    downloads = fail_on_error(
        copy_objects(manifest, f"{work_path}/results", overwrite=True)
    )
    status = (
        when(col("bucket").isNull(), "bad_uri")
        .when(col("status") == "copied", "downloaded")
        .otherwise("missing")
    )
    resolved = parsed_uris.join(downloads, OBJECT_KEY_COLUMNS, "left")
    return resolved.select(
        *RUN_KEY, status.alias("status"), *OBJECT_KEY_COLUMNS, "size_bytes", "md5"
    )


def result_handoff(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the failed attempts to storage, push their URI, and read them back from that URI.

    Steps use this pattern for results that are too large to pass by value. The URI is pushed only after the
    write completes.
    """
    work_path = resolve_work_folder(spark, work_dir)
    failures = read_input(spark, data_dir, "task_instances").filter(
        in_state(*FAILURE_STATES)
    )
    value_table = create_value_table(spark, f"{work_path}/passed_values")
    write_and_push_uri(
        deduplicate_attempts(failures, *TASK_RUN_KEY, "state", "message"),
        f"{work_path}/failures",
        value_table,
    )
    return read_from_pushed_uri(value_table.scan())


def write_with_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the attempt log to a table, and push the metrics observed during the write.

    Returns one row per metric, with its value as a string. The metrics describe exactly the rows written and
    require no second scan.
    """
    work_path = resolve_work_folder(spark, work_dir)
    metrics = observe_metrics(
        read_input(spark, data_dir, "task_instances"),
        lambda df: store(df, f"{work_path}/attempts"),
        n_rows=count("*"),
        n_failed=count_if(in_state(FAILED)),
        n_null_state=count_if(isnull("state")),
        max_try=F.max("try_number"),
        min_dt=F.min("dt").cast("string"),
        max_dt=F.max("dt").cast("string"),
    )
    value_table = create_value_table(spark, f"{work_path}/passed_values")
    push_values(value_table, metrics)
    return get_latest_values(value_table.scan()).toDF("metric_key", "metric_value")


def passed_value_size_audit(
    spark: SparkSession, data_dir: str, *, limit: int = MAX_VALUE_BYTES
) -> DataFrame:
    """Aggregate pushed value sizes by task and key, to identify values that should be passed by URI.

    Returns one row per task and key across all runs. Sizes are in UTF-8 bytes, and ``n_oversize`` counts the
    pushes larger than ``limit``.
    """
    size_bytes = coalesce(octet_length("pushed_value"), lit(0)).cast("long")
    grouped_pushes = read_input(spark, data_dir, "passed_values").groupBy(
        *TASK_KEY, "value_key"
    )
    return grouped_pushes.agg(
        count("*").alias("n_pushes"),
        F.sum(size_bytes).alias("total_bytes"),
        F.max(size_bytes).alias("max_bytes"),
        count_if(size_bytes > limit).alias("n_oversize"),
    )
