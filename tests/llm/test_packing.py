"""Test that sequence packing preserves every token from the tokenizer and needs little padding."""

import random
import subprocess
import sys
from collections import defaultdict
from itertools import accumulate
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from sliceworks.llm.cutting_stock import (
    cutting_plan,
    solve_lp_relaxation,
    bucket_lengths,
)
from sliceworks.llm.jobs import PACKING_VOCABULARY, resolve_vocabulary_path
from sliceworks.llm.packing import (
    assemble_sequences,
    pack_documents,
    assign_chunks_to_sequences,
)
from sliceworks.llm.tokens import tokenize_into_chunks
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    make_docs_with_edge_case_ids,
    generate_text,
)
from tests.support import assert_rows_equal, make_df


def decode_token_ids(data):
    return np.frombuffer(data, "<u4").tolist()


def get_validated_sequence_lengths(chunks):
    """Assert that sequence IDs and offsets are contiguous, then return the token count of each sequence."""
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        sequences[chunk.sequence_id].append(chunk)
    assert sorted(sequences) == list(range(len(sequences)))
    for sequence_chunks in sequences.values():
        assert [chunk.offset for chunk in sequence_chunks] == [
            0,
            *accumulate(chunk.length for chunk in sequence_chunks[:-1]),
        ]
    return [
        sum(chunk.length for chunk in sequence_chunks)
        for sequence_chunks in sequences.values()
    ]


@pytest.mark.parametrize("vocabulary", [PACKING_VOCABULARY, "byte_bpe_50k.json"])
def test_every_token_is_in_exactly_one_chunk(vocabulary):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, "It's 2024: é ́ ΟΔΟΣ <|endoftext|>x   \x1c"]
    texts += [generate_text(n, 3 * n) for n in range(120)] + ["tied"] * 60
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(vocabulary))
    chunks = sorted(
        pack_documents(
            documents(texts), resolve_vocabulary_path(vocabulary), 2, max_tokens=512
        ).collect()
    )
    tokens_by_doc = defaultdict(list)
    for chunk in chunks:
        assert (chunk.start, chunk.length) == (
            len(tokens_by_doc[chunk.doc_id]),
            len(decode_token_ids(chunk.ids)),
        )
        tokens_by_doc[chunk.doc_id] += decode_token_ids(chunk.ids)
    assert list(tokens_by_doc.values()) == [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]
    assert all(chunk.doc_tokens == len(tokens_by_doc[chunk.doc_id]) for chunk in chunks)
    lengths = get_validated_sequence_lengths(chunks)
    assert max(lengths) <= 512 and len(lengths) <= sum(lengths) / 512 + 3


def test_per_word_encoding_matches_full_text_encoding():
    rng = random.Random(2)
    # Combining marks, letters whose length changes under Unicode normalization, and unusual whitespace.
    characters = "aJ's.1   \n\u030c\u0301\u0323\u0344\u0958\u1100\u1161\u11a8\u0130\u212b\u00a0\u2000\u0085😀"
    texts = ["".join(rng.choices(characters, k=60)) for _ in range(500)]
    tokenizer = Tokenizer.from_file(resolve_vocabulary_path(PACKING_VOCABULARY))
    chunks = sorted(
        tokenize_into_chunks(
            documents(texts), resolve_vocabulary_path(PACKING_VOCABULARY), 4096, 2
        ).collect()
    )
    assert [decode_token_ids(chunk.ids) for chunk in chunks] == [
        tokenizer.encode(text).ids + [2] for text in texts
    ]


def test_padding_stays_low_with_more_lengths_than_buckets():
    lengths = np.random.default_rng(1).integers(1, 1001, 5000).tolist()
    chunks_df = make_df(
        "doc_id bigint, start bigint, length bigint",
        [(doc_id, 0, length) for doc_id, length in enumerate(lengths)],
    )
    sequence_lengths = get_validated_sequence_lengths(
        assign_chunks_to_sequences(chunks_df, 2048, n_classes=100).collect()
    )
    assert max(sequence_lengths) <= 2048 and sum(sequence_lengths) == sum(
        lengths
    ) > 0.985 * 2048 * len(sequence_lengths)


def test_column_generation_beats_first_fit_decreasing():
    # On this input, first-fit decreasing needs 11 sequences for every 9 in the optimal, padding-free packing.
    widths = np.array([23, 26, 27, 51])
    demand = np.array([12, 6, 6, 6]) * 1000
    assert solve_lp_relaxation(widths, demand, 100)[1].sum() == pytest.approx(9000)
    assert sum(n_uses for _, n_uses in cutting_plan(widths, demand, 100)) == 9000


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 64), st.integers(1, 10) | st.integers(1, 10**10), min_size=1
    ),
    st.integers(1, 64),
)
def test_cutting_plan_meets_demand_exactly(histogram, n_buckets):
    widths, demand = bucket_lengths(*np.array(sorted(histogram.items())).T, n_buckets)
    plan = cutting_plan(widths, demand, 64)
    assert demand.sum() == sum(histogram.values()) and widths[-1] == max(histogram)
    assert sum(pattern * n_uses for pattern, n_uses in plan).tolist() == demand.tolist()
    assert all(0 < pattern @ widths <= 64 for pattern, _ in plan)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two():
    chunks = [(0, 2, 1, [7]), (0, 0, 2, [5, 6]), (1, 0, 3, [1, 2, 3, 4])]
    rows = [
        (*assignment, 0, len(ids), np.array(ids, "<u4").tobytes())
        for *assignment, ids in chunks
    ]
    assigned_df = make_df(
        "sequence_id long, offset long, doc_id long, start long, length long, ids binary",
        rows,
    )
    sequences = sorted(
        assemble_sequences(assigned_df, pad_id=9, max_tokens=8).collect()
    )
    assert [decode_token_ids(row.ids) for row in sequences] == [
        [5, 6, 7, 9, 9, 9, 9, 9],
        [1, 2, 3, 4],
    ]
    assert [chunk.doc_id for chunk in sequences[0].pieces] == [2, 1]


def test_handles_edge_case_ids_and_empty_input():
    packed_df = pack_documents(
        make_docs_with_edge_case_ids("one", "two words"),
        resolve_vocabulary_path(PACKING_VOCABULARY),
        2,
    )
    assert_rows_equal(
        packed_df.select("doc_id", "length", "sequence_id", "offset"),
        [(1, 2, 0, 3), (2, 3, 0, 0)],
    )
    assert (
        pack_documents(
            documents([]), resolve_vocabulary_path(PACKING_VOCABULARY), 2
        ).collect()
        == []
    )


def test_cutting_plan_completes_after_fork():
    script = """
import os
import numpy as np
from sliceworks.llm.cutting_stock import cutting_plan

if not os.fork():
    os._exit(0)
os.wait()
plan = cutting_plan(np.arange(1, 201), np.full(200, 3), 256)
assert (sum(pattern * n_uses for pattern, n_uses in plan) == 3).all()
"""
    subprocess.run(
        [sys.executable, "-c", script],
        cwd=Path(__file__).parents[2],
        check=True,
        timeout=20,
    )
