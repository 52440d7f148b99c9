"""Table definitions for the run ledger."""

from __future__ import annotations

from pyspark.sql import SparkSession

from sliceworks.sources.slices import partition_by_day, partition_by_month
from sliceworks.sources.tables import Table, create_table

LEDGER_KEY = ["dt", "dag_id"]
REQUEST_ORDER = ["requested_at", "run_id"]


def create_request_ledger(spark: SparkSession, path: str) -> Table:
    """Create the ledger with one request per key, partitioned by day because loads rewrite recent days."""
    schema = "dt date, dag_id string, run_id bigint, run_type string, requested_at timestamp_ntz"
    return create_table(spark, path, schema, LEDGER_KEY, partition_by_day())


def create_key_ledger(spark: SparkSession, path: str) -> Table:
    """Create the key-only ledger, partitioned by month because catch-up writes few rows spread over years."""
    return create_table(
        spark, path, "dt date, dag_id string", LEDGER_KEY, partition_by_month()
    )
