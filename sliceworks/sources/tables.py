"""Parquet tables that support relational-style inserts, upserts and deletes.

Writes read and rewrite only the affected partitions. A table supports a single writer at a time; readers can
load its directory as plain Parquet.
"""

from __future__ import annotations

import json
import operator
from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import asdict
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import assert_true, broadcast, col, isnull, struct, when
from pyspark.sql.types import StringType, StructField, StructType, VarcharType

from sliceworks import folders
from sliceworks.functions import is_true
from sliceworks.operators.constraints import (
    ConstraintViolation,
    check_primary_key,
    check_types,
)
from sliceworks.operators.joins import (
    MAX_BROADCAST_BYTES,
    can_broadcast,
    estimate_row_bytes,
    skew_join,
)
from sliceworks.operators.latest import get_latest_records
from sliceworks.sources.slices import (
    UNPARTITIONED,
    PartitionValue,
    PartitionedFolder,
    PartitionSpec,
)
from sliceworks.workspace import cached


def to_storage_schema(schema: str) -> StructType:
    """Convert a DDL schema to its storage schema, with nullable columns and ``varchar(n)`` mapped to string."""
    return StructType(
        [
            StructField(
                f.name,
                StringType() if isinstance(f.dataType, VarcharType) else f.dataType,
            )
            for f in StructType.fromDDL(schema)
        ]
    )


def ensure_table_definition(
    spark: SparkSession, path: str, schema: str, **properties: Any
) -> None:
    """Write the table definition to a new or empty directory, or verify that the existing definition matches."""
    definition_path = f"{path}/_definition.json"
    definition = json.dumps(
        {"schema": StructType.fromDDL(schema).simpleString(), **properties}
    )
    existing_definition = folders.read_text_file(spark, definition_path)
    if existing_definition == definition:
        return
    if existing_definition:
        raise ValueError(
            f"the table at {path} is defined as {existing_definition}, not as {definition}"
        )
    if folders.count_entries(spark, path, "[^_.]*"):
        raise FileExistsError(f"{path} holds files that are not a table")
    folders.write_text_file(spark, definition_path, definition)


def create_table(
    spark: SparkSession,
    path: str,
    schema: str,
    key: Sequence[str] = (),
    slicing: PartitionSpec = UNPARTITIONED,
) -> Table:
    """Create a table if it does not exist, and open it for writing.

    The primary key must determine the partition, so that each key appears in only one partition.
    """
    if key and not slicing.expression and slicing.column not in key:
        raise ValueError(f"the slice column {slicing.column} must be part of the key")
    table = Table(spark, path, schema, key, slicing)
    ensure_table_definition(spark, path, schema, key=list(key), slicing=asdict(slicing))
    table.recover()
    return table


class Table:
    """A Parquet-backed table. Use :func:`create_table` to create or open one."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        slicing: PartitionSpec,
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.key = list(key)
        self.slicing = slicing
        storage_schema = to_storage_schema(schema)
        self.columns = storage_schema.fieldNames()
        self._folder = PartitionedFolder(spark, path, storage_schema, slicing)

    def recover(self) -> None:
        """Complete a rewrite that was interrupted by a shutdown or failure. Called before every write."""
        self._folder.finish_rewrite()

    def slices(self) -> set[str]:
        """Return the partitions that have ever contained rows."""
        return self._folder.slices()

    def scan(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the whole table or the given partitions. The result is unordered and valid until the next write."""
        return self._folder.read(partitions).select(*self.columns)

    def lookup(self, df: DataFrame, on: Sequence[str]) -> DataFrame:
        """Return the table rows that match ``df`` on the ``on`` columns, which must determine the partition.

        Only the matching partitions are read, and they are shuffled only if the keys are too large to broadcast.
        """
        key_bytes = self._folder.sizes_of(
            self._folder.label(df), estimate_row_bytes(*on)
        )
        keys_df = df.select(*on).distinct()
        return skew_join(
            self.scan(key_bytes),
            broadcast(keys_df) if _can_broadcast_keys(key_bytes) else keys_df,
            on,
            "left_semi",
        )

    def append(self, df: DataFrame) -> set[str]:
        """Append rows without validation and return the partitions written to."""
        self.recover()
        return self._folder.append(self._grouped(df))

    def insert_rows(self, df: DataFrame) -> None:
        """Insert rows, enforcing column types and the primary key. Nothing is written if any row is invalid."""
        self.recover()
        typed_df = check_types(df, self.schema)
        checked_df, is_invalid = typed_df, ~col("fits")
        if self.key:
            checked_df = check_primary_key(
                typed_df, self._stored_beside(typed_df), self.key
            )
            is_invalid |= col("key_violation").isNotNull()
        invalid_row = checked_df.filter(is_invalid).first()
        if invalid_row is not None:
            raise ConstraintViolation(
                f"nothing was inserted into {self.path} because of {invalid_row}"
            )
        self.append(typed_df)

    def insert_missing(self, df: DataFrame) -> None:
        """Insert the rows whose key is not in the table yet. Keys in ``df`` must be unique. Idempotent."""
        self.recover()
        self.append(df.join(self._stored_beside(df), self.key, "left_anti"))

    def fill_once(self, df: DataFrame, clustered: bool = False) -> None:
        """Run the initial load of a new table. This is a no-op once a load has succeeded.

        Set ``clustered`` to skip the shuffle if ``df`` is already clustered by partition, e.g. a time-ordered log.
        """
        marker_path = f"{self.path}/_filled"
        if not folders.exists(self.spark, marker_path):
            self._folder.overwrite(
                self._folder.label(df) if clustered else self._grouped(df)
            )
            folders.write_text_file(self.spark, marker_path)

    def overwrite_slices(
        self, df: DataFrame, partitions: Collection[PartitionValue] | None = None
    ) -> None:
        """Overwrite whole partitions with ``df``, leaving the others untouched.

        If ``partitions`` is given, those with no rows in ``df`` are truncated, and a row outside them fails the job.
        Otherwise, the partitions present in ``df`` are overwritten. ``df`` must not be derived from this table, so
        that it can be recomputed after a restart.
        """
        self.recover()
        labelled_df = self._folder.label(df)
        if partitions is not None:
            check = assert_true(
                self._folder.is_in(partitions),
                "a row lies outside the slices being replaced",
            )
            labelled_df = labelled_df.withColumn(
                self.slicing.column, when(check.isNull(), col(self.slicing.column))
            )
        self._folder.overwrite(self._folder.group(labelled_df), partitions or ())

    def upsert_by_key(self, df: DataFrame) -> None:
        """Update the rows whose key already exists and insert the rest. Idempotent.

        Keys in ``df`` must be unique and non-null.
        """
        self._merge(df, self.columns, lambda new, existing: ~new.eqNullSafe(existing))

    def merge_latest(self, df: DataFrame, order_by: Sequence[str]) -> None:
        """Merge ``df`` into the table, keeping the latest record per key by ``order_by``. Keys must be non-null."""
        ranking_columns = [
            *order_by,
            *(name for name in self.columns if name not in (*self.key, *order_by)),
        ]
        self._merge(
            get_latest_records(df.select(*self.columns), self.key, order_by),
            ranking_columns,
            operator.gt,
        )

    def apply_changes(self, df: DataFrame, may_be_stored: Column) -> None:
        """Upsert rows known to be new or changed, skipping the change detection scan of :meth:`upsert_by_key`.

        ``may_be_stored`` must be true for every row whose key already exists. ``df`` is evaluated several times, so
        it should be materialized in a scratch table.
        """
        self.recover()
        self._apply(self._folder.label(df, may_be_stored.alias("_replaces")))

    def delete_where(self, condition: Column) -> None:
        """Delete the rows for which the condition is true, without a shuffle. Rows where it is null are kept."""
        self._delete(
            lambda df: df.filter(condition), lambda df: df.filter(~is_true(condition))
        )

    def delete_matching(
        self, delete_keys_df: DataFrame, max_broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> None:
        """Delete the rows that match ``delete_keys_df`` on all of its columns. Nulls never match.

        The table is shuffled only if ``delete_keys_df`` is too large to broadcast.
        """
        use_broadcast = can_broadcast(delete_keys_df, max_broadcast_bytes)
        keys_df = broadcast(delete_keys_df) if use_broadcast else delete_keys_df

        def get_retained_rows(df: DataFrame) -> DataFrame:
            retained_df = skew_join(df, keys_df, keys_df.columns, "left_anti")
            return retained_df if use_broadcast else self._folder.group(retained_df)

        self._delete(
            lambda df: skew_join(df, keys_df, keys_df.columns, "left_semi"),
            get_retained_rows,
        )

    def _delete(
        self,
        get_matching_rows: Callable[[DataFrame], DataFrame],
        get_retained_rows: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions that contain matching rows, keeping only the retained rows."""
        self.recover()
        existing_df = self._folder.read()
        if affected_partitions := self._folder.slices_of(
            get_matching_rows(existing_df)
        ):
            self._folder.rewrite(
                get_retained_rows(
                    existing_df.filter(self._folder.is_in(affected_partitions))
                ),
                affected_partitions,
            )

    def _merge(
        self,
        df: DataFrame,
        compare_columns: Sequence[str],
        should_update: Callable[[Column, Column], Column],
    ) -> None:
        """Insert new keys, and update existing ones where ``should_update(new, existing)`` holds on ``compare_columns``.

        The target partitions are scanned once to detect changes. A partition is rewritten only if one of its rows
        is updated, and its unchanged rows are shuffled only if the updated keys are too large to broadcast.
        """
        self.recover()
        folder = self._folder
        if not self.slices():
            folder.append(self._grouped(df))
            return
        with cached(folder.label(df)) as incoming_df:
            key_bytes = folder.sizes_of(incoming_df, estimate_row_bytes(*self.key))
            existing_df = self._join_keys(key_bytes, incoming_df, "left_semi")
            joined_df = incoming_df.join(
                existing_df.select(*self.key, struct(*compare_columns).alias("_rival")),
                self.key,
                "left",
            )
            is_new = isnull("_rival")
            is_update = should_update(struct(*compare_columns), col("_rival"))
            with cached(
                joined_df.filter(is_new | is_update)
                .withColumn("_replaces", ~is_new)
                .drop("_rival")
            ) as changes_df:
                self._apply(changes_df)

    def _apply(self, changes_df: DataFrame) -> None:
        """Write changes labelled with their partition: updates where ``_replaces`` is true, inserts otherwise."""
        folder = self._folder
        update_key_bytes = folder.sizes_of(
            changes_df, when(col("_replaces"), estimate_row_bytes(*self.key))
        )
        if not update_key_bytes:
            return
        stale_partitions = {
            name: n_bytes for name, n_bytes in update_key_bytes.items() if n_bytes
        }
        unchanged_df = self._join_keys(
            stale_partitions, changes_df.filter("_replaces"), "left_anti"
        )
        incoming_df = folder.group(changes_df.drop("_replaces"))
        folder.rewrite(
            incoming_df.unionByName(
                unchanged_df
                if _can_broadcast_keys(stale_partitions)
                else folder.group(unchanged_df)
            ),
            set(stale_partitions),
        )

    def _join_keys(
        self, key_bytes: Mapping[str, int], df: DataFrame, how: str
    ) -> DataFrame:
        """Join table partitions to the keys of ``df``. ``key_bytes`` maps each partition to the size of those keys."""
        keys_df = df.select(*self.key)
        return self._folder.read(key_bytes).join(
            broadcast(keys_df) if _can_broadcast_keys(key_bytes) else keys_df,
            self.key,
            how,
        )

    def _stored_beside(self, df: DataFrame) -> DataFrame:
        """Return the existing rows whose key appears in ``df``."""
        return self.lookup(df, self.key) if self.slices() else self.scan([])

    def _grouped(self, df: DataFrame) -> DataFrame:
        return self._folder.group(self._folder.label(df))


def _can_broadcast_keys(key_bytes: Mapping[str, int]) -> bool:
    return sum(key_bytes.values()) <= MAX_BROADCAST_BYTES
