"""Shared storage for job outputs and for intermediate results that must survive executor loss."""

from __future__ import annotations

import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql.functions import count_if, lit
from pyspark.sql.types import StructType

from sliceworks import folders
from sliceworks.session import is_single_process

_log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Matches the entries Spark creates in a complete or partially written output directory.
_SPARK_OUTPUT_GLOB = "{_SUCCESS,_temporary,part-*,*=*,.*.crc}"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. Only a local session may leave it unset."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_single_process(spark):
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="sliceworks-"))
    return context.getCheckpointDir()


def resolve_work_folder(spark: SparkSession, work_dir: str | None) -> str:
    """Return a job's working directory: ``work_dir`` if given, so the job can resume, or a new shared path."""
    folder = folders.qualify_path(
        spark,
        work_dir or f"{get_shared_folder(spark)}/sliceworks/jobs/{uuid.uuid4().hex}",
    )
    _log.info("working in %s", folder)
    return folder


def safe_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return an overwrite-mode writer, raising ``FileExistsError`` if ``path`` contains anything but Spark output."""
    spark = df.sparkSession
    if folders.count_entries(spark, path) > folders.count_entries(
        spark, path, _SPARK_OUTPUT_GLOB
    ):
        raise FileExistsError(f"{path} holds files that are not an earlier output")
    return df.write.mode("overwrite").option("partitionOverwriteMode", "static")


def store(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet, overwriting any previous output, and read it back."""
    safe_overwrite_writer(df, path).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage and read it back, so that executor loss triggers no recomputation.

    The files are kept until the application exits. Use :class:`ScratchScope` for short-lived results.
    """
    return _write_scratch(df, _get_scratch_folder(df.sparkSession))


def materialize_and_count(
    df: DataFrame, where: Column | None = None
) -> tuple[DataFrame, int]:
    """Materialize ``df`` and count its rows in the same pass. If given, ``where`` filters only the count."""
    return _materialize_with_observed_count(materialize, df, where)


class ScratchScope:
    """Context manager that cleans up the intermediate tables and shuffle files created within it.

    By default, Spark keeps shuffle files until garbage collection finds them unreferenced, so a multi-step
    job would need enough disk space for the shuffle files of all its steps at once.
    """

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folders: dict[DataFrame, folders.TempDirectory] = {}
        self._owns_setting = False

    def __enter__(self) -> ScratchScope:
        self._owns_setting = (
            self._spark.conf.get(_SHUFFLE_CLEANUP_SETTING, None) is None
        )
        if self._owns_setting:
            self._spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
        return self

    def __exit__(self, *error: object) -> None:
        if self._owns_setting:
            self._spark.conf.unset(_SHUFFLE_CLEANUP_SETTING)
        self.release(*self._folders)

    def table(self, df: DataFrame) -> DataFrame:
        """Like :func:`materialize`, but the result is readable only until it is released or the scope exits."""
        folder = _get_scratch_folder(self._spark)
        materialized_df = _write_scratch(df, folder)
        self._folders[materialized_df] = folder
        return materialized_df

    def counted_table(
        self, df: DataFrame, where: Column | None = None
    ) -> tuple[DataFrame, int]:
        """Like :meth:`table`, but also return the row count. If given, ``where`` filters only the count."""
        return _materialize_with_observed_count(self.table, df, where)

    def release(self, *tables: DataFrame) -> None:
        """Delete the given scratch tables immediately, ignoring DataFrames that this scope does not own."""
        for table in tables:
            if folder := self._folders.pop(table, None):
                folder.remove()


def _get_scratch_folder(spark: SparkSession) -> folders.TempDirectory:
    folder = folders.TempDirectory(
        spark, f"{get_shared_folder(spark)}/sliceworks/scratch"
    )
    folder.remove_at_exit()
    return folder


def _write_scratch(df: DataFrame, folder: folders.TempDirectory) -> DataFrame:
    df.write.mode("append").parquet(folder.path)
    return df.sparkSession.read.schema(df.schema).parquet(folder.path)


def _materialize_with_observed_count(
    materialize_fn: Callable[[DataFrame], DataFrame],
    df: DataFrame,
    where: Column | None,
) -> tuple[DataFrame, int]:
    observation = Observation()
    count_expr = count_if(lit(True) if where is None else where).alias("n")
    return materialize_fn(df.observe(observation, count_expr)), observation.get["n"]


def observe_metrics(
    df: DataFrame, write_fn: Callable[[DataFrame], Any], **metrics: Column
) -> dict[str, Any]:
    """Call ``write_fn`` on ``df`` and return the aggregate metrics observed during the write."""
    observation = Observation()
    write_fn(
        df.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        )
    )
    return observation.get


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for reuse across actions and unpersist it on exit. Lost blocks are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as an empty relation."""
    return (
        spark.range(1)
        .limit(0)
        .select(*(lit(None).cast(f.dataType).alias(f.name) for f in schema))
    )
