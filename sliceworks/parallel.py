"""Parallelism helpers for cases where Spark's default partition sizing underutilizes the cluster."""

from __future__ import annotations

import math
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from sliceworks.session import is_single_process

MAX_CONCURRENT_STEPS = 8

ROWS_PER_TASK = 500_000
"""Number of narrow rows that can be sorted and grouped in a few hundred megabytes of memory."""


def get_default_parallelism(spark: SparkSession) -> int:
    """Return a task count that saturates the cluster, which may scale up to one core per shuffle partition."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_single_process(spark)
        else max(cores, int(spark.conf.get("spark.sql.shuffle.partitions")))
    )


def get_parallelism_for_rows(spark: SparkSession, n_rows: int) -> int:
    """Return the default parallelism, increased if needed to stay within ``ROWS_PER_TASK`` rows per task.

    Spark sizes tasks by compressed bytes, which greatly underestimates the in-memory size of the rows.
    """
    return max(get_default_parallelism(spark), math.ceil(n_rows / ROWS_PER_TASK))


def repartition_evenly(df: DataFrame) -> DataFrame:
    """Repartition evenly before expensive per-row work, such as reading a file or parsing a document.

    Spark sizes tasks by input bytes, which do not reflect the cost of that work.
    """
    return df.repartition(get_default_parallelism(df.sparkSession))


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]
