"""Test quality metrics against a pure-Python reference, along with filter policies and rule ablations."""

import random
import re
from collections import Counter

from sliceworks.llm.quality import (
    QUALITY_METRICS,
    QUALITY_RULES,
    filter_by_quality,
    passes,
    quality_ledger,
    compute_rule_ablations,
    rule_bitmask,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    make_docs_with_edge_case_ids,
    generate_text,
)
from tests.support import assert_rows_equal, make_df, get_physical_plan

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def measure(text):
    words = WORD_PATTERN.findall(text)
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    ngram_counts = Counter(ngrams)
    return (
        len(words),
        sum(map(len, words)),
        sum(map(text.count, "#*$%&|<>")),
        len(lines),
        len(lines) - len(set(lines)),
        len(
            {
                i + offset
                for i, ngram in enumerate(ngrams)
                if ngram_counts[ngram] > 1
                for offset in range(8)
            }
        ),
        sum(map(str.__eq__, words, words[1:])),
        sum(any(map(str.isalpha, word)) for word in words),
        text.count("!"),
    )


def test_metrics_match_reference():
    rng = random.Random(1)
    parts = ["a ", "a ", "é\n", "<1>\x0b", "!", "\n", "\r\n", "a "]
    texts = [
        *EDGE_CASE_TEXTS,
        LONG_TEXT + LONG_TEXT[:999],
        *("".join(rng.choices(parts, k=n)) for n in range(200)),
    ]
    metrics_df = quality_ledger(documents(texts)).select("doc_id", *QUALITY_METRICS)
    assert_rows_equal(
        metrics_df,
        [(doc_id, *measure(text or "")) for doc_id, text in enumerate(texts)],
    )


def test_each_rule_sets_its_own_bit_and_boundary_values_pass():
    words = [f"word{first}{second}" for first in "abcdefgh" for second in "abcde"]
    failing_text_by_rule = {
        "few_words": " ".join(words[:19]),
        "repeated_passages": " ".join(words + words[:8]),
        "symbols": " ".join(words) + "#####",
        "duplicate_lines": "".join(
            f"{a} {b} {c}\nmenu\nhome\n" for a, b, c in zip(*[iter(words)] * 3)
        ),
        "echoed_words": " ".join(f"{word} {word}" for word in words),
        "few_letter_words": " ".join(f"{word} {n}" for n, word in enumerate(words)),
        "short_words": " ".join("abcdefghijklmnopqrstuvwxyz"),
        "long_words": " ".join(word * 3 for word in words),
        "exclamations": "! ".join(words),
    }
    boundary_texts = [
        " ".join(words[:20]),
        " ".join(words) + "####",
        " ".join(words) + "!" * 10,
    ]
    metrics_df = quality_ledger(
        documents([*failing_text_by_rule.values(), *boundary_texts])
    ).select("doc_id", "failed_rules")
    assert list(failing_text_by_rule) == list(QUALITY_RULES)
    assert_rows_equal(
        metrics_df,
        enumerate([*(rule_bitmask([name]) for name in failing_text_by_rule), 0, 0, 0]),
    )


def test_policies_and_ablations_need_only_precomputed_metrics():
    failures = [[], ["symbols"], ["symbols"], ["few_words"], ["few_words", "symbols"]]
    metrics_df = make_df(
        "failed_rules bigint, n_words bigint",
        [(rule_bitmask(names), 10) for names in failures],
    )
    assert [metrics_df.filter(passes(version)).count() for version in (1, 2)] == [3, 1]
    current_ablations_df = compute_rule_ablations(metrics_df).filter("n_failed > 0")
    assert_rows_equal(
        current_ablations_df,
        [("symbols", True, 3, 2, 20), ("few_words", True, 2, 1, 10)],
    )
    v1_ablations_df = compute_rule_ablations(metrics_df, policy=1).filter(
        "n_failed > 0"
    )
    assert_rows_equal(
        v1_ablations_df, [("symbols", False, 3, 2, 20), ("few_words", True, 2, 2, 20)]
    )


def test_filter_preserves_passing_rows_and_columns():
    docs = make_docs_with_edge_case_ids(generate_text(1, 50), generate_text(2, 50))
    filtered_df = filter_by_quality(docs)
    assert filtered_df.columns == docs.columns
    assert_rows_equal(
        filtered_df, map(tuple, docs.filter("text IS NOT NULL").collect())
    )


def test_empty_input_returns_no_metrics_and_plan_has_no_shuffle():
    metrics_df = quality_ledger(make_df("doc_id bigint, text string"))
    assert (
        metrics_df.isEmpty()
        and compute_rule_ablations(metrics_df).isEmpty()
        and "Exchange" not in get_physical_plan(metrics_df)
    )
