"""Append-only tables written in numbered loads, each committed exactly once.

A load is visible only once committed, and appending a committed load again is a no-op. This makes
appends idempotent even when rows have no key.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from sliceworks import folders
from sliceworks.operators.serial import assign_sequential_ids
from sliceworks.sources.tables import ensure_table_definition, to_storage_schema
from sliceworks.workspace import create_empty_df, safe_overwrite_writer


class LoadTable:
    """A table of numbered loads, created if it does not exist."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path = spark, path
        self._layout = to_storage_schema(schema)
        ensure_table_definition(spark, path, schema)

    def loads(self) -> list[int]:
        """Return the committed load numbers in ascending order."""
        return sorted(map(int, folders.list_dir(self.spark, f"{self.path}/_finished")))

    def has_load(self, load_no: int) -> bool:
        """Return whether the load is committed."""
        return folders.exists(self.spark, self._marker(load_no))

    def next_load(self) -> int:
        """Return the number following the last committed load, or 0 if there is none."""
        return max(self.loads(), default=-1) + 1

    def scan(self, load_numbers: Sequence[int] | None = None) -> DataFrame:
        """Read the given loads, or all committed loads by default."""
        paths = [
            self._folder(load_no)
            for load_no in (self.loads() if load_numbers is None else load_numbers)
        ]
        if not paths:
            return create_empty_df(self.spark, self._layout)
        return self.spark.read.schema(self._layout).parquet(*paths)

    def append(self, load_no: int, df: DataFrame) -> None:
        """Write ``df`` as a load, unless that load is already committed."""
        if not self.has_load(load_no):
            self.replace(load_no, df)

    def replace(self, load_no: int, df: DataFrame) -> None:
        """Write and commit ``df`` as a load, overwriting any output from a previous attempt."""
        typed_df = df.select(
            *(col(field.name).cast(field.dataType) for field in self._layout)
        )
        safe_overwrite_writer(typed_df, self._folder(load_no)).parquet(
            self._folder(load_no)
        )
        folders.write_text_file(self.spark, self._marker(load_no))

    def append_with_serial(
        self,
        load_no: int,
        df: DataFrame,
        order_by: Sequence[str],
        id_column: str = "id",
    ) -> None:
        """Like :meth:`append`, but assign sequential IDs after the current maximum. Loads must be appended in order."""
        committed_loads = self.loads()
        if load_no in committed_loads:
            return
        if committed_loads and load_no < committed_loads[-1]:
            raise ValueError(f"load {load_no} cannot follow load {committed_loads[-1]}")
        # IDs increase monotonically, so the latest non-empty load contains the maximum.
        max_ids = (
            self.scan([n]).agg(F.max(id_column)).first()[0]
            for n in reversed(committed_loads)
        )
        self.replace(
            load_no,
            assign_sequential_ids(
                df, order_by, next(filter(None, max_ids), 0) + 1, id_column
            ),
        )

    def _folder(self, load_no: int) -> str:
        return f"{self.path}/load-{load_no}"

    def _marker(self, load_no: int) -> str:
        return f"{self.path}/_finished/{load_no}"
