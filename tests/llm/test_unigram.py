"""Tests for unigram encoding against a reference Viterbi implementation, and for lossless round trips."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from sliceworks.llm.double_array import DoubleArrayTrie
from sliceworks.llm.jobs import PIECE_VOCABULARY, resolve_vocabulary_path
from sliceworks.llm.unigram import (
    UnigramModel,
    decode_ids,
    encode_texts,
    to_log_probabilities,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    documents,
    make_docs_with_edge_case_ids,
    generate_text,
)
from tests.support import assert_rows_equal, make_df

BYTE_IDS = range(3, 259)


@pytest.fixture(scope="module")
def model():
    return UnigramModel.load(resolve_vocabulary_path(PIECE_VOCABULARY))


def viterbi(text, pieces):
    """Return the token ids of the highest-scoring segmentation of ``text``.

    ``pieces`` maps each piece's text, with literal spaces instead of the whitespace marker, to its id and score.
    """
    text, fallback_score = f" {text}" if text else "", min(
        0, *(score for _, score in pieces.values())
    ) - 10
    best_paths = [(0.0, [])]
    for end, character in enumerate(text, 1):
        matches = [
            (start, pieces.get(text[start:end]))
            for start in range(max(end - 16, 0), end)
        ]
        candidates = [
            (best_paths[start][0] + piece[1], best_paths[start][1] + [piece[0]])
            for start, piece in matches
            if piece
        ]
        if character not in pieces:
            candidates.append(
                (
                    best_paths[-1][0] + fallback_score,
                    best_paths[-1][1] + [BYTE_IDS[byte] for byte in character.encode()],
                )
            )
        best_paths.append(max(candidates, key=lambda candidate: candidate[0]))
    return best_paths[-1][1]


@settings(deadline=None, database=None)
@given(st.sets(st.binary(min_size=1, max_size=3), max_size=40), st.randoms())
def test_trie_finds_all_key_occurrences(keys, rng):
    values = {key: n for n, key in enumerate(keys)}
    data = b"".join(rng.choices([*keys, b"\x00", b"\xff"], k=20))
    occurrences = DoubleArrayTrie(values).occurrences(
        np.frombuffer(data, np.uint8), np.full(len(data), len(data))
    )
    actual = {
        (start, length, value)
        for length, starts, matched_values in occurrences
        for start, value in zip(starts, matched_values)
    }
    assert actual == {
        (n, len(key), values[key])
        for key in keys
        for n in range(len(data))
        if data.startswith(key, n)
    }


@settings(deadline=None, database=None)
@given(
    st.dictionaries(
        st.text("ab▁é", min_size=1, max_size=4), st.integers(-5, -1), min_size=1
    ),
    st.lists(st.text("ab é😀▁", max_size=12), min_size=1, max_size=5),
)
def test_encoding_matches_viterbi_and_breaks_ties_by_longer_piece(scores, texts):
    pieces = dict(enumerate(scores.items(), 259))
    pieces_by_text = {
        piece.replace("▁", " "): (token_id, score)
        for token_id, (piece, score) in pieces.items()
    }
    small_model = UnigramModel(pieces, BYTE_IDS)
    ids = small_model.encode(pa.array(texts))
    assert ids.to_pylist() == [viterbi(text, pieces_by_text) for text in texts]
    assert small_model.decode(ids).to_pylist() == texts


def test_real_vocabulary_ids_match_viterbi_and_decode_with_sentencepiece(model):
    processor = SentencePieceProcessor(
        model_file=resolve_vocabulary_path(PIECE_VOCABULARY)
    )
    scores = to_log_probabilities(
        np.array([processor.get_score(n) for n in range(259, len(processor))])
    )
    pieces = {
        processor.id_to_piece(n).replace("▁", " "): (n, score)
        for n, score in enumerate(scores, 259)
    }
    rng = random.Random(3)
    texts = [
        generate_text(1, 40),
        "Hello,  world!\n\tÜber 漢字 🦜 ",
        *("".join(rng.choices("ab .\né", k=30)) for _ in range(20)),
    ]
    ids = model.encode(pa.array(texts)).to_pylist()
    assert ids == [viterbi(text, pieces) for text in texts]
    assert processor.decode(ids) == texts


def test_to_log_probabilities_converts_ranks_and_preserves_log_probabilities():
    assert np.exp(to_log_probabilities(np.array([-3.0, -1e9, -2.0]))) == pytest.approx(
        [3 / 11, 2 / 11, 6 / 11], rel=1e-4
    )
    assert to_log_probabilities(np.array([-3.0, -2.5])).tolist() == [-3.0, -2.5]


def test_common_words_encode_as_single_tokens(model):
    text = "information about the government and international development"
    assert len(model.encode(pa.array([text]))[0]) == len(text.split())


def test_encode_decode_round_trip_is_lossless(model):
    texts = [*EDGE_CASE_TEXTS, LONG_TEXT, " leading", "a ▁ marker", "x" * 70_000]
    decoded_df = decode_ids(encode_texts(documents(texts), model, verify=True), model)
    assert_rows_equal(
        decoded_df.drop("ids"),
        [(n, text or "", text or "") for n, text in enumerate(texts)],
    )


def test_decode_skips_null_control_and_unknown_ids(model):
    ids_df = make_df(
        "n int, ids array<int>",
        enumerate([None, [], [1, None, BYTE_IDS[65], -4, 10**6, 2], [BYTE_IDS[255]]]),
    )
    assert_rows_equal(
        decode_ids(ids_df, model).drop("ids"), enumerate(["", "", "A", "�"])
    )


def test_handles_edge_case_ids_and_empty_input(model):
    encoded_df = encode_texts(
        make_docs_with_edge_case_ids("a", "the"), model, ["doc_id", "a.b", "ids"]
    )
    assert encoded_df.columns == ["doc_id", "a.b", "ids"] and encoded_df.count() == 5
    assert encode_texts(documents([]), model).isEmpty()
