"""Jobs that run each operator on the full ``documents`` table and return a compact report of the results."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
    transform,
)

from sliceworks.llm.documents import (
    fold_by_id,
    deduplicate_by_id,
    read_documents,
    read_labels,
    text_or_empty,
)
from sliceworks.llm.exact_dedup import find_exact_duplicates
from sliceworks.llm.language import fit_language_model
from sliceworks.llm.packing import MAX_SEQUENCE_TOKENS, assign_chunks_to_sequences
from sliceworks.llm.pii import detect_pii, fit_tagger
from sliceworks.llm.pii_patterns import PII_KINDS
from sliceworks.llm.quality import (
    BASE_POLICY,
    CURRENT_POLICY,
    passes,
    quality_ledger,
    compute_rule_ablations,
)
from sliceworks.llm.repeats import find_duplicate_substrings
from sliceworks.llm.sharding import assign_shards
from sliceworks.llm.simhash import find_near_duplicates
from sliceworks.llm.tokens import tokenize_into_chunks
from sliceworks.llm.toxicity import fit_toxicity_model
from sliceworks.llm.unigram import UnigramModel, encode_texts
from sliceworks.workspace import store, resolve_work_folder

PIECE_VOCABULARY = "piece_bpe_32k.model"
PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def resolve_vocabulary_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Score every document for toxicity. A fifth of the documents are ``held_out`` for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = fold_by_id(5) == 0
    model = fit_toxicity_model(docs, read_labels(spark, data_dir).filter(~held_out))
    predicted = (col("score") >= threshold).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def piece_encoding(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every document as SentencePiece ids and check that decoding round-trips to the original text."""
    model = UnigramModel.load(resolve_vocabulary_path(PIECE_VOCABULARY, tokenizer_dir))
    encoded = encode_texts(
        read_documents(spark, data_dir), model, ["doc_id", "text"], verify=True
    )
    return encoded.select(
        "doc_id",
        "ids",
        size("ids").cast("long").alias("n_tokens"),
        (col("decoded") == text_or_empty()).alias("round_trip"),
    )


def near_copy_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id among its near-duplicates."""
    fingerprint_hex = lpad(lower(F.hex("fingerprint")), 16, "0")
    return find_near_duplicates(read_documents(spark, data_dir)).withColumn(
        "fingerprint", fingerprint_hex
    )


def exact_copy_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates, ignoring ASCII case, and mark the largest id in each group as kept."""
    return find_exact_duplicates(
        read_documents(spark, data_dir), choose=F.max
    ).withColumnRenamed("digest", "text_sha256")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the PII spans in every document, with per-kind counts and a digest of the regex matches only."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_pattern_spans(kind: str) -> Column:
        return (
            size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    docs = read_documents(spark, data_dir)
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)
    return detect_pii(docs, fit_tagger(docs)).select(
        "doc_id",
        *map(count_pattern_spans, PII_KINDS),
        sha2(format_spans(pattern_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. A quarter of the documents are ``held_out`` for evaluation."""
    docs = read_documents(spark, data_dir)
    held_out = fold_by_id(4) == 2
    model = fit_language_model(docs.filter(~held_out))
    return model.predict(docs).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def quality_verdicts(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    policy: int = CURRENT_POLICY,
) -> DataFrame:
    """Materialize quality metrics for all documents and report which documents pass ``policy``."""
    return _materialize_quality_metrics(spark, data_dir, work_dir).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes(BASE_POLICY)).alias("base_failed"),
        (passes(BASE_POLICY) & passes(policy)).alias("kept"),
        "failed_rules",
    )


def quality_ablations(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    policy: int = CURRENT_POLICY,
) -> DataFrame:
    """For each quality rule, count the documents that fail it and those rejected by that rule alone."""
    return compute_rule_ablations(
        _materialize_quality_metrics(spark, data_dir, work_dir), policy
    )


def _materialize_quality_metrics(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> DataFrame:
    return store(
        quality_ledger(read_documents(spark, data_dir)),
        f"{resolve_work_folder(spark, work_dir)}/quality_ledger",
    )


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into training sequences, reporting a checksum in place of each chunk's token ids."""
    docs = deduplicate_by_id(read_documents(spark, data_dir))
    vocabulary_path = resolve_vocabulary_path(PACKING_VOCABULARY, tokenizer_dir)
    chunks = tokenize_into_chunks(
        docs, vocabulary_path, MAX_SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return assign_chunks_to_sequences(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove later occurrences of duplicate substrings of at least 100 bytes and summarise each document."""
    n_removed = aggregate(
        "removed", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
    )
    return find_duplicate_substrings(read_documents(spark, data_dir)).select(
        "doc_id",
        (octet_length("kept") + n_removed).alias("n_bytes"),
        n_removed.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def shard_assignment(
    spark: SparkSession, data_dir: str, n_shards: int = 8
) -> DataFrame:
    """Assign all documents to shards of roughly equal size in bytes.

    The ``law`` column names the balancing criterion. ``grown_shard`` is always null: changing the shard count
    changes the partitioning tree, so assignments are not stable when shards are added.
    """
    docs = read_documents(spark, data_dir).withColumn(
        "text_crc32", crc32(text_or_empty())
    )
    return assign_shards(docs, n_shards=n_shards, keep=["text_crc32"]).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
