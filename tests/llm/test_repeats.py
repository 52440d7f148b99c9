"""Test substring deduplication against a brute-force sliding-window reference implementation."""

import random
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sliceworks.llm import repeats
from sliceworks.llm.anchors import find_anchor_runs
from sliceworks.llm.repeats import find_duplicate_substrings, drop_duplicate_substrings
from sliceworks.llm.suffix_arrays import SuffixArray, longest_previous_factors
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    make_docs_with_edge_case_ids,
    generate_text,
)
from tests.support import assert_rows_equal

SHORT_BYTE_STRINGS = st.lists(
    st.sampled_from([0, 1, 255]), min_size=1, max_size=60
).map(bytes)


def assert_removes_repeated_substrings(texts, min_length=100, **options):
    seen, expected = set(), {}
    for doc_id, text in enumerate(texts):
        data = (text or "").encode()
        removed_mask = np.zeros(len(data), bool)
        for start in range(len(data) - min_length + 1):
            if (window := data[start : start + min_length]) in seen:
                removed_mask[start : start + min_length] = True
            seen.add(window)
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(data)), removed_mask.__getitem__)
            if is_removed
        ]
        expected[doc_id] = [(run[0], run[-1] + 1) for run in runs], np.frombuffer(
            data, np.uint8
        )[~removed_mask].tobytes()
    rows = find_duplicate_substrings(documents(texts), min_length, **options).collect()
    assert {row.doc_id: (row.removed, row.kept) for row in rows} == expected


@settings(deadline=None, database=None)
@given(SHORT_BYTE_STRINGS)
def test_suffix_array_and_longest_previous_factors_match_brute_force(data):
    suffix_array = SuffixArray(np.frombuffer(data, np.uint8), len(data))
    order = suffix_array.order
    assert order.tolist() == sorted(range(len(data)), key=lambda start: data[start:])
    factors = longest_previous_factors(
        order, suffix_array.common_prefixes(order[:-1], order[1:])
    )
    expected = [
        max((len(commonprefix([data[i:], data[j:]])) for j in range(i)), default=0)
        for i in order
    ]
    assert factors.tolist() == expected


@settings(deadline=None, database=None)
@given(SHORT_BYTE_STRINGS, st.integers(1, 6))
def test_equal_windows_share_an_anchor_and_repeats_within_a_run_are_flagged(
    data, anchor_length
):
    runs = find_anchor_runs(
        np.frombuffer(data, np.uint8), np.array([0]), 6, anchor_length
    )
    run_by_window = {}
    for start, run in enumerate(np.repeat(np.arange(len(runs.first)), runs.n_windows)):
        if (previous_run := run_by_window.get(data[start : start + 6])) is not None:
            assert runs.anchor[previous_run] == runs.anchor[run] and (
                previous_run != run or runs.recurs[run]
            )
        run_by_window[data[start : start + 6]] = run


def test_keeps_only_first_occurrence_of_each_substring():
    passage = generate_text(1, 80)
    split_passage = generate_text(4, 30)
    texts = [
        *EDGE_CASE_TEXTS,
        f"{generate_text(2, 30)} {passage}",
        f"{passage} {generate_text(3, 30)} {passage}",
    ]
    texts += [passage[:99], passage[5:105]]
    texts += [
        "ab" * 51,
        "é" * 50,
        "é" * 51,
        split_passage[:60],
        split_passage[60:],
        split_passage,
        LONG_TEXT,
        LONG_TEXT[9:],
    ]
    assert_removes_repeated_substrings(texts)


def test_matches_reference_on_random_two_letter_texts():
    rng = random.Random(5)
    assert_removes_repeated_substrings(
        ["".join(rng.choices("ab", k=n)) for n in range(90)], 12
    )


def test_skewed_substring_is_split_across_tasks_without_losing_matches(monkeypatch):
    pass_numbers = []
    original_judge = repeats._DedupPass.judge
    monkeypatch.setattr(
        repeats._DedupPass,
        "judge",
        lambda dedup_pass, segments: pass_numbers.append(dedup_pass.number)
        or original_judge(dedup_pass, segments),
    )
    texts = [
        f"{generate_text(n % 70, 4)} {generate_text(999, 12)} {generate_text(n % 31, 4)}"
        for n in range(300)
    ] + ["z" * 9000]
    assert_removes_repeated_substrings(texts, 20, part_bytes=4000)
    assert len(pass_numbers) > 1


def test_duplicate_row_is_not_matched_against_itself():
    first_text = generate_text(1, 50)
    second_text = generate_text(2, 50)
    rows = find_duplicate_substrings(
        make_docs_with_edge_case_ids(first_text, second_text)
    ).collect()
    assert sorted(rows) == [(1, [], first_text.encode()), (2, [], second_text.encode())]


def test_handles_empty_input_and_rejects_too_small_part_bytes():
    assert find_duplicate_substrings(documents([])).isEmpty()
    with pytest.raises(ValueError, match="part_bytes"):
        find_duplicate_substrings(documents([]), part_bytes=100)


def test_drop_preserves_partially_matched_multibyte_characters():
    # In UTF-8, "é" and "ĩ" share their last byte, and "é" and "è" share their first.
    passage = generate_text(7, 40)
    texts = [f"é{passage}é", f"ĩ{passage}è", f"é{passage}é", None, "", LONG_TEXT]
    expected_texts = [texts[0], "ĩè", "", None, "", LONG_TEXT]
    expected = [
        (doc_id, text, "en", "web", len(text or ""))
        for doc_id, text in enumerate(expected_texts)
    ]
    assert_rows_equal(drop_duplicate_substrings(documents(texts)), expected)


def test_drop_preserves_all_columns():
    docs = make_docs_with_edge_case_ids(
        generate_text(7, 40), f"{generate_text(7, 40)} more"
    )
    deduplicated_df = drop_duplicate_substrings(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "spans"),
        [(1, generate_text(7, 40), "extra"), (2, " more", "extra")],
    )
    assert drop_duplicate_substrings(documents([])).isEmpty()
