"""Exact deduplication using only built-in DataFrame functions."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    lower,
    octet_length,
    sha2,
    substring,
    translate,
    unhex,
    when,
)

from sliceworks.llm.documents import deduplicate_by_id, text_or_empty, filter_by_ids
from sliceworks.operators.joins import skew_join
from sliceworks.workspace import ScratchScope, materialize

HASH_BITS = 128


def fold_ascii_case(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    return when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )


def find_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = fold_ascii_case,
    choose: Callable[[str], Column] = F.min,
    hash_bits: int = HASH_BITS,
) -> DataFrame:
    """Return each ``doc_id`` with its duplicate group's ``keep_id`` and ``group_size``, ``kept`` and ``digest``.

    Documents are grouped by the first ``hash_bits`` of ``digest``, the hex SHA-256 of the normalised text.
    Those that share a hash are then grouped by their bytes, so a hash collision never merges different texts.
    ``choose`` is the aggregate that selects the id to keep, by default the smallest. Both groupings pre-aggregate
    before the shuffle and are joined back with a skew-tolerant join, so a group may be of any size.

    Null text is treated as empty. Texts are compared in full, without truncation. Null and duplicate ids are
    handled by :func:`~sliceworks.llm.documents.deduplicate_by_id`. Other columns are ignored, and empty input
    returns no rows.
    """
    texts = deduplicate_by_id(docs.select("doc_id", "text")).select(
        "doc_id", text_or_empty().alias("text")
    )
    contents = texts.select(
        "doc_id", normalise(col("text")).cast("binary").alias("content")
    )
    digests = materialize(
        contents.select("doc_id", sha2("content", 256).alias("digest"))
    )
    hashes = digests.select(
        "doc_id", unhex(substring("digest", 1, hash_bits // 4)).alias("hash")
    )
    duplicate_hashes = hashes.groupBy("hash").count().filter("count > 1").select("hash")

    with ScratchScope(docs.sparkSession) as scratch:
        candidates = texts.join(
            skew_join(hashes, duplicate_hashes, ["hash"], "left_semi"), "doc_id"
        )
        candidates = scratch.table(
            candidates.select(
                "doc_id", "hash", normalise(col("text")).cast("binary").alias("content")
            )
        )
        groups = candidates.groupBy("hash", "content").agg(
            choose("doc_id").alias("keep_id"), count("*").alias("group_size")
        )
        verified = materialize(
            skew_join(candidates, groups, ["hash", "content"]).drop("hash", "content")
        )

    keep_id = coalesce("keep_id", "doc_id")
    return digests.join(verified, "doc_id", "left").select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        (keep_id == col("doc_id")).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    normalise: Callable[[Column], Column] = fold_ascii_case,
    choose: Callable[[str], Column] = F.min,
) -> DataFrame:
    """Keep one document per :func:`find_exact_duplicates` group, with its columns unchanged."""
    return filter_by_ids(
        deduplicate_by_id(docs),
        find_exact_duplicates(docs, normalise, choose).filter("kept"),
    )
