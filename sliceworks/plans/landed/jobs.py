"""Jobs that read landed files.

Each job reads the object store at ``store_dir``, or else stages the recorded files of its type in its work folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    array_max,
    array_size,
    col,
    lit,
    map_values,
)

from sliceworks.operators.rates import RATE_DOCUMENT_SCHEMA
from sliceworks.plans.stores import source_store
from sliceworks.sources import landed
from sliceworks.sources.chunks import read_csv_chunks
from sliceworks.sources.files import replace_in_files
from sliceworks.sources.inputs import TRAINEE_RECORD_SCHEMA, read_input
from sliceworks.sources.objects import (
    OBJECT_KEY_COLUMNS,
    ObjectStore,
    get_latest_objects,
)
from sliceworks.workspace import store, resolve_work_folder


def landed_csv_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    store_dir: str | None = None,
) -> DataFrame:
    """Load each landed trainee CSV file exactly once, and return the table with each row's source file.

    Records with the wrong number of fields or an invalid age are written to ``quarantine``.
    """
    work_path = resolve_work_folder(spark, work_dir)
    files = source_store(spark, data_dir, work_path, store_dir, ".csv").files(".csv")
    return landed.load_files(
        files, landed.read_csv_records, TRAINEE_RECORD_SCHEMA, work_path
    ).scan()


def landed_json_lines_load(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    store_dir: str | None = None,
) -> DataFrame:
    """Load each landed trainee JSON Lines file exactly once, and return the table with each row's source file.

    Lines that are not a single JSON object matching the schema are written to ``quarantine``.
    """
    work_path = resolve_work_folder(spark, work_dir)
    files = source_store(spark, data_dir, work_path, store_dir, ".jsonl").files(
        ".jsonl"
    )
    return landed.load_files(
        files, landed.read_json_lines, TRAINEE_RECORD_SCHEMA, work_path
    ).scan()


def csv_type_inference(
    spark: SparkSession, data_dir: str, *, store_dir: str | None = None
) -> DataFrame:
    """Infer the column types of each landed CSV file independently, to detect schema drift.

    Returns one row per file and header column. ``inferred_type`` is the narrowest of ``empty``, ``integer``,
    ``decimal`` and ``text`` that fits all the column's values. Without a ``store_dir``, file contents are read
    directly from the ``stored_objects`` table.
    """
    if store_dir:
        return landed.infer_csv_types(
            read_csv_chunks(ObjectStore(spark, store_dir).files(".csv"))
        )
    object_versions = read_input(spark, data_dir, "stored_objects").filter(
        col("object_key").endswith(".csv")
    )
    files = get_latest_objects(object_versions, "content").select(
        *OBJECT_KEY_COLUMNS, lit(0).alias("chunk_no"), "content"
    )
    return landed.infer_csv_types(files)


def rate_files_validate(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    store_dir: str | None = None,
) -> DataFrame:
    """Validate the landed rate documents against their schema, and flag malformed files.

    Returns one row per file. Rows for ``valid`` files include the base currency, date, rate count and maximum rate.
    """
    files = source_store(
        spark, data_dir, resolve_work_folder(spark, work_dir), store_dir, ".json"
    ).files(".json")
    rates = array_compact(map_values("document.rates"))
    return landed.read_json(files, RATE_DOCUMENT_SCHEMA).select(
        *OBJECT_KEY_COLUMNS,
        col("document").isNotNull().alias("valid"),
        "document.base",
        col("document.date").alias("rate_date"),
        array_size(rates).alias("n_rates"),
        array_max(rates).alias("max_rate"),
    )


def text_file_lines(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    store_dir: str | None = None,
) -> DataFrame:
    """Read the text files as numbered lines. Files that are not valid UTF-8 are listed in ``not_utf8`` instead.

    Returns one row per line, with the line terminator (LF, CRLF or CR) stripped. Empty lines are preserved.
    """
    work_path = resolve_work_folder(spark, work_dir)
    files = source_store(spark, data_dir, work_path, store_dir, ".txt").files(".txt")
    lines, undecodable_files = landed.read_lines(files)
    store(undecodable_files, f"{work_path}/not_utf8")
    return lines


def text_files_replace(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    store_dir: str | None = None,
    old: str = "age",
    new: str = "age+5",
) -> DataFrame:
    """Copy each text file to ``rewritten``, replacing the literal ``old`` with ``new`` and preserving other bytes.

    Returns one row per file, with ``n_replaced`` and the size and digest of the output. Source files are not
    modified.
    """
    work_path = resolve_work_folder(spark, work_dir)
    source = source_store(spark, data_dir, work_path, store_dir, ".txt")
    manifest = source.manifest(
        source.files(".txt"), ObjectStore.create(spark, f"{work_path}/rewritten")
    )
    return replace_in_files(
        manifest, old.encode(), new.encode(), f"{work_path}/results"
    ).drop("src", "dest")
