"""Parse landed files into rows and bulk-load each file exactly once.

Readers take a file listing with ``path`` and ``size_bytes`` columns. Its other columns are carried through to
every row, so rows can be traced to their source file. Python only reads the bytes; Spark does the parsing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    bool_and,
    col,
    count,
    explode,
    expr,
    get,
    isnull,
    lit,
    nullif,
    posexplode,
    regexp_replace,
    size,
    split,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StructType

from sliceworks.functions.csv import csv_fields, csv_records
from sliceworks.functions.text import is_decimal, is_integer, split_lines
from sliceworks.operators.columns import with_parsed_json
from sliceworks.operators.constraints import check_types
from sliceworks.parallel import run_concurrently
from sliceworks.sources.chunks import ANY_LINE_END, read_line_chunks, read_csv_chunks
from sliceworks.sources.files import read_files
from sliceworks.sources.filesystem import BLOCK_BYTES
from sliceworks.sources.loads import LoadTable
from sliceworks.workspace import cached, materialize, materialize_and_count

Reader = Callable[[DataFrame, str], DataFrame]
"""Parses files into rows of a given schema, each with its raw ``record`` text and a ``problem`` if it is invalid."""


def _file_metadata_columns(files: DataFrame) -> list[str]:
    return [
        name
        for name in files.columns
        if name not in ("path", "size_bytes", "chunk_no", "content")
    ]


def _content_as_text() -> Column:
    return col("content").cast("string")


def read_lines(
    files: DataFrame, chunk_bytes: int = BLOCK_BYTES
) -> tuple[DataFrame, DataFrame]:
    """Return each ``line`` of the UTF-8 files with its 1-based ``line_no``, and the files that are not valid UTF-8.

    Files are read once. The window that computes line offsets runs only over per-chunk line counts.
    """
    metadata_columns = _file_metadata_columns(files)
    lines = split_lines(try_validate_utf8(_content_as_text()))
    split_df = (
        read_line_chunks(files, ANY_LINE_END, chunk_bytes)
        .withColumn("lines", lines)
        .drop("content")
    )
    chunks_df = materialize(split_df.withColumn("n_lines", array_size("lines")))
    undecodable_df = (
        chunks_df.filter(isnull("n_lines")).select(*files.columns).distinct()
    )
    line_offset = F.sum("n_lines").over(
        Window.partitionBy("path").orderBy("chunk_no")
    ) - col("n_lines")
    offsets_df = chunks_df.select("path", "chunk_no", line_offset.alias("lines_before"))
    offsets_df = offsets_df.join(undecodable_df, "path", "left_anti")
    exploded_df = chunks_df.join(offsets_df, ["path", "chunk_no"]).select(
        *metadata_columns, "lines_before", posexplode("lines")
    )
    line_no = expr("lines_before + pos + 1").alias("line_no")
    return (
        exploded_df.select(*metadata_columns, line_no, col("col").alias("line")),
        undecodable_df,
    )


def read_json(files: DataFrame, schema: str) -> DataFrame:
    """Parse each file as one JSON ``document``, which is null if the file is empty, undecodable or violates the schema."""
    documents_df = with_parsed_json(
        read_files(files), try_validate_utf8(_content_as_text()), schema
    )
    return documents_df.select(*_file_metadata_columns(files), "document")


def decode_json_lines(lines_df: DataFrame, schema: str) -> DataFrame:
    """Parse each row's ``record`` as JSON, stripping any trailing CR and skipping blank lines."""
    records_df = lines_df.withColumn(
        "record", regexp_replace("record", r"\r\z", "")
    ).filter("trim(record) <> ''")
    error_reason = when(col("document").isNull(), "invalid_json").alias("problem")
    return with_parsed_json(records_df, "record", schema).select(
        *lines_df.columns, "document.*", error_reason
    )


def read_json_lines(files: DataFrame, schema: str) -> DataFrame:
    """A :data:`Reader` for JSON Lines files (one JSON object per line)."""
    lines_df = read_line_chunks(files).select(
        *_file_metadata_columns(files),
        explode(split(_content_as_text(), "\n")).alias("record"),
    )
    return decode_json_lines(lines_df, schema)


def _split_csv(chunks_df: DataFrame) -> DataFrame:
    """Split CSV chunks into one row per ``record``, with its ``fields`` and an ``is_header`` flag."""
    metadata_columns = _file_metadata_columns(chunks_df)
    records_df = chunks_df.select(
        *metadata_columns, "chunk_no", posexplode(csv_records(_content_as_text()))
    )
    is_header = expr("chunk_no = 0 AND pos = 0").alias("is_header")
    return records_df.select(
        *metadata_columns,
        is_header,
        col("col").alias("record"),
        csv_fields("col").alias("fields"),
    )


def read_csv_records(files: DataFrame, schema: str) -> DataFrame:
    """A :data:`Reader` for CSV files with a header. Fields are mapped by position, and empty fields become null."""
    metadata_columns = _file_metadata_columns(files)
    field_names = StructType.fromDDL(schema).names
    field_exprs = {
        name: nullif(get("fields", i), lit("")) for i, name in enumerate(field_names)
    }
    records_df = _split_csv(read_csv_chunks(files)).filter(~col("is_header"))
    validated_df = check_types(records_df.withColumns(field_exprs), schema)
    first_violation = get("violations", 0)["reason"]
    error_reason = when(
        size("fields") != len(field_names), "wrong_field_count"
    ).otherwise(first_violation)
    return validated_df.select(
        *metadata_columns, "record", *field_names, error_reason.alias("problem")
    )


def infer_csv_types(chunks_df: DataFrame) -> DataFrame:
    """Return the name, non-empty value count and narrowest type of each column of each chunked CSV file.

    Records are grouped by field count and only the header's group is kept. This excludes records with a
    mismatched field count without a join to the header.
    """
    metadata_columns = _file_metadata_columns(chunks_df)
    field_count = size("fields").alias("width")
    cells_df = _split_csv(chunks_df).select(
        *metadata_columns, "is_header", field_count, posexplode("fields")
    )
    value = when(~col("is_header") & (col("col") != ""), col("col"))
    inferred_type = (
        when(count(value) == 0, "empty")
        .when(bool_and(is_integer(value)), "integer")
        .when(bool_and(is_decimal(value)), "decimal")
        .otherwise("text")
    )
    column_stats_df = cells_df.groupBy(
        *metadata_columns, "width", (col("pos") + 1).alias("column_no")
    ).agg(
        F.max(when(col("is_header"), col("col"))).alias("column_name"),
        count(value).alias("n_values"),
        inferred_type.alias("inferred_type"),
    )
    return column_stats_df.filter(col("column_name").isNotNull()).drop("width")


def load_files(
    files: DataFrame, reader: Reader, schema: str, base_path: str
) -> LoadTable:
    """Append valid records from new files to ``<base_path>/rows``, and return that table.

    Invalid records go to ``<base_path>/quarantine``. Files are recorded in ``<base_path>/receipts`` last, so an
    interrupted load is overwritten on retry and no file is loaded twice.
    """
    spark = files.sparkSession
    metadata_schema = files.select(*_file_metadata_columns(files)).schema.toDDL()
    target_table = LoadTable(spark, f"{base_path}/rows", f"{metadata_schema}, {schema}")
    quarantine_table = LoadTable(
        spark,
        f"{base_path}/quarantine",
        f"{metadata_schema}, record string, problem string",
    )
    receipts_table = LoadTable(spark, f"{base_path}/receipts", "path string")

    load_no = receipts_table.next_load()
    new_files_df, n_new_files = materialize_and_count(
        files.join(receipts_table.scan(), "path", "left_anti")
    )
    if n_new_files:
        with cached(reader(new_files_df, schema)) as records_df:
            run_concurrently(
                spark,
                lambda: target_table.replace(
                    load_no, records_df.filter("problem IS NULL")
                ),
                lambda: quarantine_table.replace(
                    load_no, records_df.filter("problem IS NOT NULL")
                ),
            )
        receipts_table.append(load_no, new_files_df)
    return target_table
