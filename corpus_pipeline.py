"""Five-stage pipeline that turns raw documents into packed training sequences.

Cheap filters run first so that the expensive stages process fewer documents. PII is masked after
deduplication, since masking would make different texts look like duplicates.

Each stage reads the previous stage's output. All but the last preserve the input columns, whatever their
names, and return an empty DataFrame for empty input. Texts are never truncated, regardless of length.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sliceworks import folders
from sliceworks.llm.documents import read_documents
from sliceworks.llm.exact_dedup import drop_exact_duplicates
from sliceworks.llm.jobs import (
    END_OF_DOCUMENT_ID,
    PACKING_VOCABULARY,
    resolve_vocabulary_path,
)
from sliceworks.llm.packing import pack_documents
from sliceworks.llm.pii import fit_tagger, mask_pii
from sliceworks.llm.quality import filter_by_quality
from sliceworks.llm.simhash import drop_near_duplicates
from sliceworks.workspace import ScratchScope, store, resolve_work_folder

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that fail the current quality policy, including those with null or empty text.

    The filter depends only on the text, so duplicate rows and rows with a null id get no special treatment.
    """
    return filter_by_quality(docs)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring ASCII case and keeping the largest id in each group.

    Null text is treated as empty. Duplicate ids are reduced to one row, and rows with a null id are dropped.
    """
    return drop_exact_duplicates(docs, choose=F.max)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates using SimHash over three-word shingles, keeping the smallest id in each cluster.

    Documents are linked if their fingerprints are within Hamming distance 2. Texts with no words form one
    cluster. Duplicate ids are reduced to one row, and rows with a null id are dropped.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and update ``n_chars``. All rows and null values are preserved."""
    return mask_pii(docs, fit_tagger(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document chunk, with its token ids and its position in a training sequence.

    Null or empty text yields a single end-of-document token. Duplicate ids are packed once, and rows with a
    null id are dropped.
    """
    return pack_documents(
        docs, resolve_vocabulary_path(PACKING_VOCABULARY), END_OF_DOCUMENT_ID
    )


STAGES: list[tuple[str, Stage]] = [
    ("quality_rules", apply_quality_rules),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("pii", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Apply all stages to ``<sf_dir>/documents.parquet``, storing each result as Parquet for the next to read.

    Pass the same ``work_dir`` again to go on after the last stage that was completed.
    """
    checkpoint_dir = resolve_work_folder(spark, work_dir)
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        if not folders.exists(spark, f"{checkpoint_dir}/{name}/_SUCCESS"):
            with ScratchScope(spark):
                store(stage(spark, docs, sf_dir), f"{checkpoint_dir}/{name}")
        docs = spark.read.parquet(f"{checkpoint_dir}/{name}")
    return docs
