"""Run user-defined Python functions or SQL on DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from typing import Any

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pandas_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def apply_callable(
    df: DataFrame,
    func: Callable[..., pd.DataFrame],
    schema: str,
    args: Sequence[Any] = (),
    context: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Call ``func(batch, *args, **context)`` on each batch of rows and concatenate the results.

    Batches are Arrow-backed pandas DataFrames, so nullable integers keep their precision. The job fails if
    the output columns or types do not match ``schema``.
    """
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            output = func(
                batch.to_pandas(types_mapper=pd.ArrowDtype), *args, **(context or {})
            )
            yield from _cast_to_schema(
                pa.Table.from_pandas(output, preserve_index=False), arrow_schema
            ).to_batches()

    return df.mapInArrow(process_batches, spark_schema)


def _cast_to_schema(output: pa.Table, schema: pa.Schema) -> pa.Table:
    """Cast a callable's output to ``schema``, raising ``TypeError`` if the columns differ or the cast is lossy."""
    if sorted(output.column_names) != sorted(schema.names):
        raise TypeError(
            f"the output has columns {output.column_names}, but {schema.names} are declared"
        )
    try:
        pa.unify_schemas([schema, output.schema], promote_options="permissive")
        return output.select(schema.names).cast(schema)
    except pa.ArrowException as error:
        raise TypeError(
            f"the output does not match the declared schema: {error}"
        ) from error


def branch_callable(
    df: DataFrame,
    func: Callable[..., pd.Series],
    input_columns: Sequence[str],
    branches: Sequence[str],
    output_column: str = "branch",
) -> DataFrame:
    """Assign each row to a branch by calling ``func`` with one pandas Series per input column.

    If a returned value is not in ``branches``, the job fails with an error that includes the value.
    """

    @pandas_udf("string")
    def choose_branch(*values: pd.Series) -> pd.Series:
        branch_names = pd.Series(func(*values))
        undeclared = branch_names[~branch_names.isin(branches)]
        if len(undeclared):
            raise ValueError(
                f"{undeclared.iloc[0]!r} is not one of the declared branches {list(branches)}"
            )
        return branch_names

    return df.withColumn(output_column, choose_branch(*input_columns))


def run_sql(
    spark: SparkSession,
    statement: str,
    parameters: Mapping[str, Any],
    tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Register ``tables`` as temporary views and run a SQL statement with bound ``:name`` parameters.

    Use ``IDENTIFIER(:name)`` to parameterize a table or column name. Spark raises an error if any
    parameter is unbound.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(statement, args=dict(parameters))
