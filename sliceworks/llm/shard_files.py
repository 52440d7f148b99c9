"""Write shards as Parquet files that a trainer can read sequentially, with a manifest for integrity checks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, count, octet_length, struct, xxhash64

from sliceworks.llm.documents import deduplicate_by_id, named, text_or_empty
from sliceworks.llm.sharding import SHARD_DIMENSIONS, TARGET_SHARD_BYTES, assign_shards
from sliceworks.workspace import safe_overwrite_writer, store


def write_shards(
    docs: DataFrame,
    folder: str,
    target_bytes: int = TARGET_SHARD_BYTES,
    n_shards: int | None = None,
    dimensions: Sequence[str] = SHARD_DIMENSIONS,
) -> DataFrame:
    """Write each shard to ``<folder>/documents/shard=<number>``, then write and return ``<folder>/manifest``.

    The manifest has the ``n_docs``, ``n_bytes`` and ``checksum`` of every non-empty ``shard``. A shard of any size
    is distributed across tasks, and reading its files in filename order yields its rows in ``slot`` order.

    All columns are written unchanged, except that existing ``shard`` and ``slot`` columns are overwritten. See
    :func:`~sliceworks.llm.sharding.assign_shards` for edge cases. An empty input produces an empty manifest.
    """
    docs = deduplicate_by_id(docs)
    assignments = assign_shards(docs, target_bytes, n_shards, dimensions).select(
        "doc_id", "shard", "slot"
    )
    payload = docs.drop("shard", "slot")
    sharded_docs = payload.join(assignments, "doc_id").select(
        *map(named, payload.columns), "slot", "shard"
    )
    sorted_docs = sharded_docs.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    path = _documents_path(folder)
    safe_overwrite_writer(sorted_docs, path).partitionBy("shard").parquet(path)
    return store(_compute_shard_stats(docs.sparkSession, folder), f"{folder}/manifest")


def find_corrupt_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ``shard`` whose ids, slots or texts do not match the manifest.

    ``written`` holds the expected stats from the manifest, and ``found`` holds the actual stats from the files.
    """

    def pack_stats(stats: DataFrame, name: str) -> DataFrame:
        return stats.select(
            "shard", struct("n_docs", "n_bytes", "checksum").alias(name)
        )

    expected = pack_stats(spark.read.parquet(f"{folder}/manifest"), "written")
    actual = pack_stats(_compute_shard_stats(spark, folder), "found")
    return expected.join(actual, "shard", "full").filter(
        "written IS DISTINCT FROM found"
    )


def _documents_path(folder: str) -> str:
    return f"{folder}/documents"


def _compute_shard_stats(spark: SparkSession, folder: str) -> DataFrame:
    stored_docs = spark.read.schema(
        "doc_id bigint, text string, slot bigint, shard int"
    ).parquet(_documents_path(folder))
    return stored_docs.groupBy("shard").agg(
        count("*").alias("n_docs"),
        F.sum(octet_length(text_or_empty())).alias("n_bytes"),
        bit_xor(xxhash64("doc_id", "slot", "text")).alias("checksum"),
    )
