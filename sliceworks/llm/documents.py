"""Corpus table readers and shared helpers, including the handling of nulls and duplicate ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    crc32,
    isnotnull,
    length,
    lit,
    max_by,
    shiftrightunsigned,
    struct,
    to_json,
    xxhash64,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, which has one row per document."""
    return spark.read.schema(DOCUMENTS_SCHEMA).parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the binary (0 or 1) labels, which cover a subset of the documents."""
    return spark.read.schema(LABELS_SCHEMA).parquet(f"{data_dir}/labels.parquet")


def named(name: str) -> Column:
    """Reference a column by its exact name, quoting it so that dots and backticks are taken literally."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty() -> Column:
    """Return the ``text`` column with null coalesced to an empty string."""
    return coalesce("text", lit(""))


def fold_by_id(n_folds: int) -> Column:
    """Assign a zero-based fold from the CRC32 of ``doc_id``, so that other tools can reproduce the split."""
    return crc32(col("doc_id").cast("string")) % n_folds


def uniform_hash_by_id() -> Column:
    """Hash ``doc_id`` to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64("doc_id"), 11) / float(1 << 53)


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per ``doc_id``, for operators that use it as a unique key.

    Rows with a null id are dropped. Among rows sharing an id, the one whose text sorts last is kept.
    Uniqueness is checked first, so the text is shuffled only if there are duplicate ids.
    """
    docs = docs.filter(isnotnull("doc_id"))
    n_rows, n_ids = docs.agg(count("*"), count_distinct("doc_id")).first()
    if n_rows == n_ids:
        return docs
    row = struct(*map(named, docs.columns))
    return (
        docs.groupBy("doc_id")
        .agg(max_by(row, struct("text", to_json(row))).alias("row"))
        .select("row.*")
    )


def filter_by_ids(docs: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Keep the documents whose ``doc_id`` is in ``ids_df``, preserving their columns and column order."""
    return docs.join(ids_df.select("doc_id"), "doc_id", "left_semi").select(
        *map(named, docs.columns)
    )


def row_as_struct(docs: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with an operator's own columns."""
    return struct(*map(named, docs.columns)).alias("row")


def apply_text_updates(df: DataFrame, new_text: Column) -> DataFrame:
    """Unpack the ``row`` struct, updating ``text`` and ``n_chars`` (if present) where ``new_text`` is not null."""
    updates = {"text": new_text, "n_chars": length(new_text)}
    columns = []
    for field in df.schema["row"].dataType:
        value = col("row")[field.name]
        if field.name in updates:
            value = coalesce(updates[field.name].cast(field.dataType), value)
        columns.append(value.alias(field.name))
    return df.select(*columns)
