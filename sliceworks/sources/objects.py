"""A filesystem-backed object store that stores objects at ``<root>/<bucket>/<key>``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, get, lit, regexp_replace, split

from sliceworks import folders
from sliceworks.functions.text import replace_text
from sliceworks.operators.latest import get_latest_records
from sliceworks.sources.files import list_files, stat_files, write_files

OBJECT_KEY_COLUMNS = ["bucket", "object_key"]

# Keys may contain segments that are unsafe in a path: empty, "." and "..". These are escaped with a "~"
# prefix, as are segments that already look escaped. This prevents path traversal outside the root.
_UNSAFE_SEGMENT = r"(?<![^/])(~*+\.{0,2})(?![^/])"
_ESCAPED_SEGMENT = r"(?<![^/])~(~*+\.{0,2})(?![^/])"

# One key may be the directory prefix of another, which collides on a filesystem. Stores with this marker file
# append ".d" to each directory name in a key, and "_" to any file name that could be mistaken for one.
_MARKED_FOLDERS = "_marked_folders"
_FOLDER_LIKE_SUFFIX = r"(\.d_*+)\z"
_ESCAPED_SUFFIX = r"(\.d_*)_\z"


def get_latest_objects(writes_df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest write for each object, including the given columns."""
    order_by = ["landed_at", "object_id"]
    return get_latest_records(
        writes_df.select(*OBJECT_KEY_COLUMNS, *order_by, *columns),
        OBJECT_KEY_COLUMNS,
        order_by,
    )


class ObjectStore:
    """An object store with one subdirectory of ``root`` per bucket."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = folders.qualify_path(spark, root)
        self._marks_folders = folders.exists(spark, f"{self.root}/{_MARKED_FOLDERS}")

    @classmethod
    def create(cls, spark: SparkSession, root: str) -> ObjectStore:
        """Open or create a store. New stores use directory suffixes to prevent path collisions between keys."""
        if not folders.count_entries(spark, root):
            folders.write_text_file(spark, f"{root}/{_MARKED_FOLDERS}")
        return cls(spark, root)

    @classmethod
    def from_writes(cls, writes_df: DataFrame, root: str) -> ObjectStore:
        """Build a store from a write log, saving the latest content of each object as a file."""
        object_store = cls.create(writes_df.sparkSession, root)
        write_files(
            get_latest_objects(writes_df, "content").withColumn(
                "path", object_store.path()
            )
        )
        return object_store

    def path(self) -> Column:
        """Return an expression for the file path of a row's ``bucket`` and ``object_key``."""
        bucket = replace_text(replace_text("bucket", "%", "%25"), "/", "%2F")
        key = col("object_key")
        if self._marks_folders:
            key = replace_text(
                regexp_replace(key, _FOLDER_LIKE_SUFFIX, "$1_"), "/", ".d/"
            )
        relative_path = regexp_replace(
            concat(bucket, lit("/"), key), _UNSAFE_SEGMENT, "~$1"
        )
        return concat(lit(f"{self.root}/"), relative_path)

    def list_objects(self) -> DataFrame:
        """List the ``bucket``, ``object_key``, ``size_bytes`` and ``path`` of every object, including empty ones."""
        path_parts = split(
            regexp_replace("relative_path", _ESCAPED_SEGMENT, "$1"), "/", 2
        )
        key = get(path_parts, 1)
        if self._marks_folders:
            key = regexp_replace(replace_text(key, ".d/", "/"), _ESCAPED_SUFFIX, "$1")
        bucket_files_df = list_files(self.spark, self.root).filter(
            col("relative_path").contains("/")
        )
        return bucket_files_df.select(
            replace_text(replace_text(path_parts[0], "%2F", "/"), "%25", "%").alias(
                "bucket"
            ),
            key.alias("object_key"),
            "size_bytes",
            concat(lit(f"{self.root}/"), "relative_path").alias("path"),
        )

    def files(self, suffix: str = "") -> DataFrame:
        """List the objects whose key ends with ``suffix``."""
        return self.list_objects().filter(col("object_key").endswith(suffix))

    def objects_present(self, expected_df: DataFrame) -> DataFrame:
        """Check whether each expected object exists, adding ``present``, ``size_bytes`` and ``error``.

        Objects are looked up directly, so the cost scales with the number of rows rather than the store size.
        """
        return stat_files(expected_df.withColumn("path", self.path())).drop("path")

    def manifest(self, objects_df: DataFrame, destination: ObjectStore) -> DataFrame:
        """Build a copy manifest with each object's ``src`` path in this store and ``dest`` path in ``destination``."""
        return objects_df.select(
            *OBJECT_KEY_COLUMNS,
            self.path().alias("src"),
            destination.path().alias("dest"),
        )
