"""A partitioned Parquet directory with partition-level reads and overwrites.

A partition ("slice" in the API) is usually one day. This extends Spark's dynamic partition overwrite in two ways:
partitions left with no rows are truncated, and a partition can be safely overwritten with rows derived from it.
"""

from __future__ import annotations

import json
import secrets
from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, collect_set, expr, lit
from pyspark.sql.types import (
    DateType,
    IntegerType,
    IntegralType,
    StructField,
    StructType,
)

from sliceworks import folders
from sliceworks.parallel import run_concurrently, get_default_parallelism
from sliceworks.workspace import create_empty_df, observe_metrics

PartitionValue = date | int | str | None
"""A value of the partition column, or its string representation."""

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class PartitionSpec:
    """Defines partitioning by an existing column, or by an ``int`` column derived from a SQL expression."""

    column: str
    expression: str | None = None


def partition_by_day(column: str = "dt") -> PartitionSpec:
    """Partition by a date column. Filters on that column benefit from partition pruning."""
    return PartitionSpec(column)


def partition_by_month(column: str = "dt") -> PartitionSpec:
    """Partition by month, for data with few rows per day."""
    return PartitionSpec("month", f"year({column}) * 100 + month({column})")


def partition_by_hash(
    columns: Sequence[str], n_buckets: int, day_column: str | None = None
) -> PartitionSpec:
    """Partition into hash buckets of the key columns, within each day if ``day_column`` is given.

    Updates rewrite only the buckets containing their keys, so use enough buckets that each is quick to rewrite.
    """
    bucket_expr = f"pmod(hash({', '.join(columns)}), {n_buckets})"
    return PartitionSpec(
        "bucket_no",
        (
            f"unix_date({day_column}) * {n_buckets} + {bucket_expr}"
            if day_column
            else bucket_expr
        ),
    )


UNPARTITIONED = PartitionSpec("slice", "0")
"""A single partition, for tables that are only fully overwritten or appended to."""


def _partition_names(partitions: Collection[PartitionValue]) -> set[str]:
    return {_NULL_PARTITION if value is None else str(value) for value in partitions}


class PartitionedFolder:
    """A partitioned dataset at ``path``. Any ``labelled_df`` argument must include the partition column."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, slicing: PartitionSpec
    ):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._slicing = slicing
        derived_fields = (
            [StructField(slicing.column, IntegerType())] if slicing.expression else []
        )
        self._layout = StructType([*schema, *derived_fields])
        if not isinstance(
            self._layout[slicing.column].dataType, DateType | IntegralType
        ):
            raise TypeError(
                f"the slice column {slicing.column} must be a date or an integer"
            )
        self._name = coalesce(col(slicing.column).cast("string"), lit(_NULL_PARTITION))
        self._pending_note = f"{path}/_pending.json"

    def slices(self) -> set[str]:
        """List the partitions that have a directory."""
        prefix = f"{self._slicing.column}="
        names = folders.list_dir(self._spark, self._path)
        return {name.removeprefix(prefix) for name in names if name.startswith(prefix)}

    def slices_of(self, labelled_df: DataFrame) -> set[str]:
        """Return the distinct partitions in ``labelled_df``."""
        return {name for (name,) in labelled_df.select(self._name).distinct().collect()}

    def sizes_of(self, labelled_df: DataFrame, row_size: Column) -> dict[str, int]:
        """Return the sum of ``row_size`` for each partition in ``labelled_df``."""
        return dict(labelled_df.groupBy(self._name).agg(F.sum(row_size)).collect())

    def is_in(self, partitions: Collection[PartitionValue]) -> Column:
        """Return a predicate matching rows in ``partitions``. Filtering on it prunes all other partitions."""
        return self._name.isin(*_partition_names(partitions))

    def label(self, df: DataFrame, *extra_columns: Column) -> DataFrame:
        """Select and cast ``df`` to the storage schema, adding any ``extra_columns`` and the partition column."""
        typed_df = df.select(
            *(col(field.name).cast(field.dataType) for field in self._schema),
            *extra_columns,
        )
        column = self._slicing.column
        expression = self._slicing.expression
        return typed_df.withColumn(column, expr(expression)) if expression else typed_df

    def group(self, labelled_df: DataFrame) -> DataFrame:
        """Rebalance rows to avoid small files. Spark splits large partitions and coalesces small ones."""
        return (
            labelled_df
            if self._slicing == UNPARTITIONED
            else labelled_df.hint("rebalance", self._slicing.column)
        )

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read all or selected partitions, including the partition column. Skips file listing for unselected ones."""
        paths = (
            [self._path]
            if partitions is None
            else [
                self._folder(name)
                for name in _partition_names(partitions) & self.slices()
            ]
        )
        if not paths:
            return create_empty_df(self._spark, self._layout)
        return (
            self._spark.read.schema(self._layout)
            .option("basePath", self._path)
            .parquet(*paths)
        )

    def append(self, labelled_df: DataFrame) -> set[str]:
        """Append rows and return the partitions written to."""
        return self._write(labelled_df, "append")

    def overwrite(
        self, labelled_df: DataFrame, partitions: Collection[PartitionValue] = ()
    ) -> None:
        """Overwrite the partitions present in ``labelled_df``, and truncate any others listed in ``partitions``."""
        if stale_partitions := _partition_names(partitions) - self._write(
            labelled_df, "overwrite"
        ):
            self.empty(stale_partitions)

    def empty(self, partitions: Collection[PartitionValue]) -> None:
        """Truncate partitions in one job. Spark only overwrites those it writes to, so each gets a hidden placeholder file."""
        if names := sorted(_partition_names(partitions) & self.slices()):
            placeholders_df = self._spark.range(
                len(names),
                numPartitions=min(len(names), get_default_parallelism(self._spark)),
            ).select(
                lit(names)[col("id").cast("int")].alias(self._slicing.column),
                lit("").alias("_note"),
            )
            self._writer(placeholders_df, "overwrite").option(
                "mapreduce.output.basename", "_replaced"
            ).text(self._path)

    def rewrite(self, labelled_df: DataFrame, partitions: set[str]) -> None:
        """Overwrite ``partitions`` with rows derived from them. Rows for any other partition are appended.

        Rows are written once, to a staging directory, and a pending-commit manifest is saved before the partitions
        are truncated and the staged files moved in. :meth:`finish_rewrite` can recover from any crash without data loss.
        """
        if not partitions:
            self.append(labelled_df)
            return
        staging_dir = folders.TempDirectory(self._spark, f"{self._path}/_staged")
        labelled_df.write.mode("append").partitionBy(self._slicing.column).parquet(
            staging_dir.path
        )
        manifest_json = json.dumps(
            {"staged": staging_dir.path, "slices": sorted(partitions)}
        )
        folders.write_text_file(self._spark, self._pending_note, manifest_json)
        self.finish_rewrite()
        staging_dir.remove()

    def finish_rewrite(self) -> None:
        """Commit any pending rewrite by moving its remaining staged files into place."""
        spark = self._spark
        try:
            manifest = json.loads(folders.read_text_file(spark, self._pending_note))
        except json.JSONDecodeError:
            # The manifest is empty or partially written, so no partition has been modified.
            return
        staging_path = manifest["staged"]
        if not folders.exists(spark, f"{staging_path}/_emptied"):
            self.empty(manifest["slices"])
            folders.write_text_file(spark, f"{staging_path}/_emptied")
        partition_dirs = (
            name
            for name in folders.list_dir(spark, staging_path)
            if name.startswith(f"{self._slicing.column}=")
        )
        move_tasks = (
            partial(
                folders.move_files,
                spark,
                f"{staging_path}/{name}",
                f"{self._path}/{name}",
                "part-*",
            )
            for name in partition_dirs
        )
        run_concurrently(spark, *move_tasks)
        folders.write_text_file(spark, self._pending_note, "")

    def _write(self, labelled_df: DataFrame, mode: str) -> set[str]:
        def write_parquet(df: DataFrame) -> None:
            self._writer(df, mode).parquet(self._path)

        return set(
            observe_metrics(labelled_df, write_parquet, filled=collect_set(self._name))[
                "filled"
            ]
        )

    def _writer(self, labelled_df: DataFrame, mode: str) -> DataFrameWriter:
        writer = labelled_df.write.mode(mode).option(
            "partitionOverwriteMode", "dynamic"
        )
        # Use a random attempt ID: reusing one would also commit completed task output left by a killed write.
        writer.option("mapreduce.job.application.attempt.id", secrets.randbits(31))
        return writer.partitionBy(self._slicing.column)

    def _folder(self, partition_name: str) -> str:
        return f"{self._path}/{self._slicing.column}={partition_name}"
