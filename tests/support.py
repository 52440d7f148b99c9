"""Helpers for building test inputs and asserting on results."""

import io
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime, timedelta
from itertools import takewhile
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sliceworks.sources.inputs import SCHEMAS


class SimulatedCrash(Exception):
    """Raised to simulate a process crash in the middle of a job."""


def day(n: int) -> date:
    """Return day ``n`` of March 2024. Day 1 is a Friday and day 0 is February 29."""
    return date(2024, 2, 29) + timedelta(days=n)


def make_timestamp(seconds: float = 0, on: int = 1) -> datetime:
    """Return the timestamp ``seconds`` after the start of day ``on`` of March 2024."""
    return datetime(2024, 2, 29) + timedelta(days=on, seconds=seconds)


def _to_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [r if isinstance(r, dict) else dict(zip(arrow_schema.names, r)) for r in rows],
        arrow_schema,
    )


def make_df(schema: str, rows: Iterable[tuple | dict] = ()) -> DataFrame:
    """Create a DataFrame from rows. ``schema`` is a DDL string or an input table name. Omitted columns are null."""
    schema = SCHEMAS.get(schema, schema)
    return SparkSession.active().createDataFrame(_to_arrow_table(schema, rows), schema)


def write_inputs(data_dir: Path, **tables: Iterable[tuple | dict]) -> str:
    """Write all input tables as Parquet and return the directory path. Omitted tables are written empty."""
    data_dir.mkdir(exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _to_arrow_table(schema, tables.get(name, ())), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def attempt(
    attempt_id: int, task_id: str = "t", state: str | None = "success", **columns: Any
) -> dict:
    """Build a ``task_instances`` row for one task attempt."""
    required = {
        "attempt_id": attempt_id,
        "dag_id": "d",
        "dt": day(1),
        "try_number": 1,
        "logged_at": make_timestamp(),
    }
    return {**required, "task_id": task_id, "state": state, **columns}


def task(task_id: str, *upstream: str | None, **columns: Any) -> dict:
    """Build a ``dag_tasks`` row for one task definition."""
    return {
        "dag_id": "d",
        "task_id": task_id,
        "task_kind": "sql",
        "upstream_task_ids": list(upstream),
        **columns,
    }


def writes(files: Mapping[str, bytes], bucket: str = "b") -> list[tuple]:
    """Build one ``stored_objects`` write record per file."""
    return [
        (n, bucket, key, content, make_timestamp(n))
        for n, (key, content) in enumerate(files.items())
    ]


def evaluate_column(
    column: Column, values: Sequence[Any], data_type: str = "string"
) -> list[Any]:
    """Evaluate an expression over column ``v`` for each value and return the results in input order."""
    results = (
        make_df(f"n int, v {data_type}", enumerate(values))
        .repartition(1)
        .select("n", column)
        .collect()
    )
    return [result for _, result in sorted(results, key=lambda row: row.n)]


def assert_column_maps(
    column: Column, expected: Mapping[Any, Any], data_type: str = "string"
) -> None:
    assert (
        dict(zip(expected, evaluate_column(column, list(expected), data_type)))
        == expected
    )


def assert_rows_equal(df: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that ``df`` has the expected rows, ignoring order and comparing floats with a relative tolerance."""

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    actual = sorted(map(tuple, df.collect()), key=sort_key)
    expected = sorted(expected, key=sort_key)
    for row, expected_row in zip(actual, expected):
        assert row == tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in expected_row
        )
    assert len(actual) == len(expected)


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(query)
        assert df.columns == expected.columns
        assert_rows_equal(df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan. After an action, this is the final adaptive query execution (AQE) plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of shuffle records that Spark wrote."""
    spark = SparkSession.active()
    jvm_context = spark.sparkContext._jsc.sc()

    def iter_stages() -> Iterator[Any]:
        """Yield stages from the status store, most recent first."""
        jvm_context.listenerBus().waitUntilEmpty()
        empty_quantiles = spark.sparkContext._gateway.new_array(spark._jvm.double, 0)
        stage_iterator = (
            jvm_context.statusStore()
            .stageList(None, False, False, empty_quantiles, None)
            .iterator()
        )
        while stage_iterator.hasNext():
            yield stage_iterator.next()

    baseline_stage_id = next(iter_stages()).stageId()
    action()
    return sum(
        stage.shuffleWriteRecords()
        for stage in takewhile(lambda s: s.stageId() > baseline_stage_id, iter_stages())
    )


@contextmanager
def sql_settings(**values: Any) -> Iterator[None]:
    """Temporarily override ``spark.sql`` settings. Underscores in keyword names are converted to dots."""
    conf = SparkSession.active().conf
    overrides = {
        f"spark.sql.{name.replace('_', '.')}": value for name, value in values.items()
    }
    original_values = {name: conf.get(name) for name in overrides}
    try:
        for name, value in overrides.items():
            conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            conf.set(name, value)


@contextmanager
def started_together(
    request: pytest.FixtureRequest, check: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Submit ``check(name)`` to a thread pool for every selected test that uses the requesting fixture.

    Jobs on small tables mostly wait on Spark, so running several concurrently takes little longer than running one.
    """
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(check, name) for name in names}
        pool.shutdown(cancel_futures=True)
