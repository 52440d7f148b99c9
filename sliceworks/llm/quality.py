"""Rule-based quality filtering, with rule failures recorded as a bitmask.

The texts are scanned once to build a ledger: a table with each document's quality metrics and one bit for each
rule that it fails. A policy is a mask over those bits, so applying another policy or running a rule ablation
needs only the ledger.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, explode, expr, lit, when

from sliceworks.llm.batches import Columns, TextSegments, map_texts
from sliceworks.llm.documents import row_as_struct

REPEAT_WINDOW = 8

QUALITY_METRICS = {
    "n_words": "runs of anything but ASCII white space",
    "word_chars": "code points in words",
    "n_symbols": "characters among # * $ % & | < >",
    "n_lines": "lines with a word",
    "n_dup_lines": "lines with a word that equal an earlier line",
    "n_repeat_words": "words in a window of eight that the text holds more than once",
    "n_echo_words": "words that equal the word before them",
    "n_letter_words": "words with a letter",
    "n_exclamations": "exclamation marks",
}

# The failure condition of each rule. A rule's position is its bit in stored ledgers, so append new rules at the end.
QUALITY_RULES = {
    "few_words": "n_words < 20",
    "repeated_passages": "100 * n_repeat_words > 30 * n_words",
    "symbols": "100 * n_symbols > 10 * n_words",
    "duplicate_lines": "100 * n_dup_lines > 50 * n_lines",
    "echoed_words": "100 * n_echo_words > 20 * n_words",
    "few_letter_words": "100 * n_letter_words < 70 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 15 * n_words",
    "exclamations": "100 * n_exclamations > 25 * n_words",
}

# The rules enforced by each policy version. A version is immutable once it has been used.
QUALITY_POLICIES = {
    1: ("few_words", "repeated_passages"),
    2: (
        "few_words",
        "repeated_passages",
        "symbols",
        "duplicate_lines",
        "echoed_words",
        "few_letter_words",
        "short_words",
        "long_words",
        "exclamations",
    ),
}
BASE_POLICY = 1
CURRENT_POLICY = 2


def quality_ledger(docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """Return the ``keep`` columns, the :data:`QUALITY_METRICS` and the ``failed_rules`` bitmask for every row.

    Does not shuffle. A null or empty text has no words and therefore fails. Texts are never truncated. A metric
    exactly at its threshold passes. Duplicate rows and rows with a null id are evaluated like any other.
    Other columns are ignored, and a metric overwrites a ``keep`` column of the same name.
    """
    metrics = map_texts(
        docs,
        _compute_metrics,
        ", ".join(f"{name} bigint" for name in QUALITY_METRICS),
        keep,
    )
    failure_bits = (
        when(expr(condition), rule_bitmask([name])).otherwise(0)
        for name, condition in QUALITY_RULES.items()
    )
    return metrics.withColumn("failed_rules", sum(failure_bits, lit(0).cast("long")))


def rule_bitmask(rules: Iterable[str]) -> int:
    """Return the bitmask for the given rule names."""
    return sum(1 << list(QUALITY_RULES).index(name) for name in set(rules))


def passes(policy: int = CURRENT_POLICY) -> Column:
    """Return a predicate that is true for ledger rows that pass every rule in the given policy version."""
    return _policy_violations(policy) == 0


def filter_by_quality(docs: DataFrame, policy: int = CURRENT_POLICY) -> DataFrame:
    """Return the rows that pass a policy, with their columns unchanged. See :func:`quality_ledger` for edge cases."""
    rows = docs.select(row_as_struct(docs), "text")
    return quality_ledger(rows, ["row"]).filter(passes(policy)).select("row.*")


def compute_rule_ablations(
    ledger: DataFrame, policy: int = CURRENT_POLICY
) -> DataFrame:
    """For each ``rule``, count the documents that fail it and those that fail it but no other enforced rule.

    The latter, ``n_decided`` documents with ``words_decided`` words, would be retained if an ``enforced`` rule
    were dropped from the policy, or filtered out if an unenforced rule were added. An empty ledger returns no rows.
    """
    mask_counts = ledger.groupBy("failed_rules").agg(
        count("*").alias("n_docs"), F.sum("n_words").alias("n_words")
    )
    rule_bits = create_map(
        *(
            lit(value)
            for name in QUALITY_RULES
            for value in (name, rule_bitmask([name]))
        )
    )
    bit = col("bit")
    fails_rule = col("failed_rules").bitwiseAND(bit) != 0
    is_sole_failure = fails_rule & (_policy_violations(policy).bitwiseOR(bit) == bit)
    return (
        mask_counts.select("*", explode(rule_bits).alias("rule", "bit"))
        .groupBy("rule", col("rule").isin(*QUALITY_POLICIES[policy]).alias("enforced"))
        .agg(
            F.sum(when(fails_rule, col("n_docs")).otherwise(0)).alias("n_failed"),
            F.sum(when(is_sole_failure, col("n_docs")).otherwise(0)).alias("n_decided"),
            F.sum(when(is_sole_failure, col("n_words")).otherwise(0)).alias(
                "words_decided"
            ),
        )
    )


def _policy_violations(policy: int) -> Column:
    return col("failed_rules").bitwiseAND(rule_bitmask(QUALITY_POLICIES[policy]))


def _compute_metrics(texts: pa.StringArray) -> Columns:
    words = TextSegments.words(texts)
    lines = TextSegments.lines(texts)
    # Use a composite key of text index and word code so that words never match across texts.
    word_keys = words.owner << 32 | words.codes
    metrics = {
        "n_words": words.counts,
        "word_chars": words.total(pc.utf8_length(words.vocabulary)),
        "n_symbols": words.total(
            pc.count_substring_regex(words.vocabulary, "[#*$%&|<>]")
        ),
        "n_lines": lines.counts,
        "n_dup_lines": lines.counts - lines.distinct(),
        "n_repeat_words": words.per_text(_in_repeated_window(word_keys)),
        "n_echo_words": words.per_text(np.diff(word_keys, prepend=-1) == 0),
        "n_letter_words": words.total(
            pc.match_substring_regex(words.vocabulary, r"\p{L}")
        ),
        "n_exclamations": pc.count_substring(texts, "!").cast(pa.int64()),
    }
    return [metrics[name] for name in QUALITY_METRICS]


def _in_repeated_window(word_keys: np.ndarray) -> np.ndarray:
    """Return a mask of the words covered by a repeated window. Prefix doubling gives windows collision-free ids."""
    window_ids = _dictionary_encode(word_keys)
    width = 1
    while width < REPEAT_WINDOW:
        step = min(width, REPEAT_WINDOW - width)
        window_ids = _dictionary_encode(window_ids[:-step] << 32 | window_ids[step:])
        width = width + step
    is_repeated = np.bincount(window_ids)[window_ids] > 1
    is_covered = np.zeros(len(word_keys), bool)
    for shift in range(REPEAT_WINDOW):
        is_covered[shift : shift + len(is_repeated)] |= is_repeated
    return is_covered


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
