"""SentencePiece encoding and decoding with the unigram model (Kudo, 2018).

Text is segmented into the pieces with the highest total log score. No normalisation is applied, and
out-of-vocabulary characters fall back to their UTF-8 bytes, so the round trip is lossless.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from sliceworks.llm.batches import (
    Columns,
    to_byte_buffer,
    from_byte_buffer,
    map_texts,
    lengths_to_offsets,
    concat_ranges,
)
from sliceworks.llm.documents import named
from sliceworks.llm.double_array import DoubleArrayTrie

SPACE_MARKER = "▁"

# Subtracted from the lowest piece score to get the score of a byte-fallback character.
_FALLBACK_PENALTY = 10.0
# Multiples of this step sum exactly in floating point, so ties do not depend on summation order.
_SCORE_STEP = 2.0**-16
_LATTICE_BYTES = 1 << 16


class _LatticeEdges(NamedTuple):
    """Lattice edges as parallel arrays: each ``token`` spans bytes ``start`` to ``end`` and has a ``score``."""

    start: np.ndarray
    end: np.ndarray
    token: np.ndarray
    score: np.ndarray


def to_log_probabilities(scores: np.ndarray) -> np.ndarray:
    """Convert model file scores to log probabilities. Unigram scores are returned unchanged.

    A BPE vocabulary has integer scores that only encode merge order. Summed along a path, they would favour
    many early-merged fragments over a whole word, so each piece is instead assigned a probability from its
    rank using Zipf's law.
    """
    if (scores % 1).any():
        return scores
    weights = 1 / (1 + np.argsort(np.argsort(-scores, kind="stable")))
    return np.round(np.log(weights / weights.sum()) / _SCORE_STEP) * _SCORE_STEP


class UnigramModel:
    """A unigram tokenizer built from a mapping of token id to piece and log score, plus 256 byte-fallback ids.

    Any other id is treated as a control token, which is never emitted and decodes to an empty string.
    """

    def __init__(
        self, pieces: Mapping[int, tuple[str, float]], byte_ids: Sequence[int]
    ):
        if len(byte_ids) != 256:
            raise ValueError(
                "the vocabulary needs a fallback piece for each of the 256 bytes"
            )
        # Match pieces using real spaces, so a literal space marker in the input is not confused with a space.
        surfaces = {
            token: piece.replace(SPACE_MARKER, " ").encode()
            for token, (piece, _) in pieces.items()
        }
        self._trie = DoubleArrayTrie(
            {surface: token for token, surface in surfaces.items()}
        )
        self._has_phrases = any(
            b" " in surface.lstrip(b" ") for surface in surfaces.values()
        )
        self._byte_ids = np.array(byte_ids, np.int32)

        surfaces |= {token: bytes([byte]) for byte, token in enumerate(byte_ids)}
        self._surfaces = pa.array(
            [surfaces.get(token, b"") for token in range(max(surfaces) + 2)]
        )
        self._scores = np.zeros(len(self._surfaces))
        self._scores[list(pieces)] = [score for _, score in pieces.values()]
        self._fallback_score = self._scores.min() - _FALLBACK_PENALTY

    @classmethod
    def load(cls, path: str) -> UnigramModel:
        """Load a SentencePiece model file with byte fallback, converting scores with :func:`to_log_probabilities`."""
        sp = SentencePieceProcessor(model_file=path)
        special_checks = (sp.is_control, sp.is_unknown, sp.is_unused, sp.is_byte)
        normal_ids = [
            token
            for token in range(len(sp))
            if not any(check(token) for check in special_checks)
        ]
        byte_ids = sorted(filter(sp.is_byte, range(len(sp))), key=sp.id_to_piece)
        scores = to_log_probabilities(
            np.array([sp.get_score(token) for token in normal_ids])
        )
        return cls(
            {
                token: (sp.id_to_piece(token), score)
                for token, score in zip(normal_ids, scores)
            },
            byte_ids,
        )

    def encode(self, texts: pa.StringArray) -> pa.ListArray:
        """Encode each text to token ids, adding a prefix space. An empty text produces no ids."""
        prefixed = pc.if_else(
            pc.equal(texts, ""), "", pc.binary_join_element_wise("", texts, " ")
        )
        data, text_bounds = to_byte_buffer(prefixed)
        bounds = text_bounds
        if not self._has_phrases:
            # No piece crosses a word boundary, so each distinct word only needs to be segmented once.
            is_word_start = (
                np.diff(
                    (data == ord(" ")).view(np.int8),
                    prepend=np.int8(0),
                    append=np.int8(0),
                )
                > 0
            )
            is_word_start[text_bounds] = True
            bounds = np.flatnonzero(is_word_start)
        words = from_byte_buffer(data, bounds).dictionary_encode()
        ids, n_ids = self._segment_all(words.dictionary)
        codes = words.indices.to_numpy()
        offsets = lengths_to_offsets(n_ids[codes])[np.searchsorted(bounds, text_bounds)]
        return pa.ListArray.from_arrays(
            offsets,
            ids.take(concat_ranges(lengths_to_offsets(n_ids)[codes], n_ids[codes])),
        )

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of ids to text. Null and unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        empty_id = len(self._surfaces) - 1
        tokens = ids.flatten().fill_null(empty_id).to_numpy()
        data, offsets = to_byte_buffer(
            self._surfaces.take(
                np.where((tokens < 0) | (tokens > empty_id), empty_id, tokens)
            )
        )
        texts = from_byte_buffer(
            data,
            offsets[lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())],
        )
        return pa.array(
            [
                text.removeprefix(b" ").decode(errors="replace")
                for text in texts.to_pylist()
            ],
            pa.string(),
        )

    def _segment_all(self, words: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the token count per word, building one lattice per batch of words."""
        data, bounds = to_byte_buffer(words)
        batch_bounds = np.union1d(
            np.searchsorted(bounds, np.arange(0, len(data), _LATTICE_BYTES)),
            [0, len(words)],
        )
        token_at = np.full(len(data), -1, np.int32)
        for start, end in pairwise(batch_bounds):
            word_bounds = bounds[start : end + 1]
            edges = self._lattice(
                data[word_bounds[0] : word_bounds[-1]], word_bounds - word_bounds[0]
            )
            path = _viterbi_path(edges, word_bounds[-1] - word_bounds[0])
            token_at[word_bounds[0] + edges.start[path]] = edges.token[path]
        starts = np.flatnonzero(token_at >= 0)
        return token_at[starts], np.diff(np.searchsorted(starts, bounds))

    def _lattice(self, data: np.ndarray, bounds: np.ndarray) -> _LatticeEdges:
        """Build edges for piece matches within words, shortest first, with byte fallback for unknown characters."""
        is_lead_byte = (data & 0xC0) != 0x80
        char_index = np.cumsum(is_lead_byte) - 1
        char_lengths = np.bincount(char_index)
        has_piece = np.zeros(len(char_lengths), bool)
        edges = []
        for length, starts, tokens in self._trie.occurrences(
            data, np.repeat(bounds[1:], np.diff(bounds))
        ):
            edges.append(
                _LatticeEdges(
                    starts, starts + length, tokens, self._scores.take(tokens)
                )
            )
            first_chars = char_index.take(starts)
            has_piece[first_chars[char_lengths.take(first_chars) == length]] = True
        oov = np.flatnonzero(~has_piece[char_index])
        fallback = _LatticeEdges(
            oov,
            oov + 1,
            self._byte_ids[data[oov]],
            is_lead_byte[oov] * self._fallback_score,
        )
        return _LatticeEdges(*map(np.concatenate, zip(fallback, *edges)))


def _viterbi_path(edges: _LatticeEdges, size: int) -> np.ndarray:
    """Return the edge indices of the best path through a lattice. Ties at a position resolve to the last edge.

    Every path goes through the cut points, the positions that no edge spans. The segments between cut points are
    solved together in vectorised steps, so the number of iterations is the byte length of the longest segment.
    """
    n_opened, n_closed = (
        np.bincount(positions, minlength=size + 1)
        for positions in (edges.start + 1, edges.end)
    )
    is_cut_point = np.cumsum(n_opened - n_closed) == 0
    cut_points = np.flatnonzero(is_cut_point)
    depth = (np.arange(size) - np.repeat(cut_points[:-1], np.diff(cut_points))).take(
        edges.end - 1
    )
    order = np.argsort(
        depth.astype(np.min_scalar_type(depth.max(initial=0))), kind="stable"
    )
    # Map the start of each segment to position 0, whose score is always 0.
    origin = np.where(is_cut_point.take(edges.start), 0, edges.start).take(order)
    end = edges.end.take(order)
    score = edges.score.take(order)

    best_score = np.concatenate([[0], np.full(size, -np.inf)])
    for start, stop in pairwise(lengths_to_offsets(np.bincount(depth)).tolist()):
        np.maximum.at(
            best_score,
            end[start:stop],
            best_score.take(origin[start:stop]) + score[start:stop],
        )
    best_edges = np.flatnonzero(best_score.take(origin) + score == best_score.take(end))
    backpointers = np.zeros(size + 1, np.int64)
    np.maximum.at(backpointers, end[best_edges], order[best_edges])

    path, positions = [np.empty(0, np.int64)], cut_points[1:]
    while len(positions):
        path.append(backpointers[positions])
        positions = edges.start[path[-1]]
        positions = positions[~is_cut_point[positions]]
    return np.concatenate(path)


def encode_texts(
    docs: DataFrame,
    model: UnigramModel,
    keep_columns: Sequence[str] = ("doc_id",),
    verify: bool = False,
) -> DataFrame:
    """Return ``keep_columns`` and each row's token ``ids``. With ``verify``, add the round-trip text as ``decoded``.

    Null or empty text produces no ids, and texts are never truncated. Ties between segmentations resolve to the
    one with the longer last piece. Duplicate rows and rows with a null id are encoded normally. Other columns are
    ignored, and an output column replaces a passthrough column of the same name. Does not shuffle.
    """

    def encode_batch(texts: pa.StringArray) -> Columns:
        ids = model.encode(texts)
        return [ids, model.decode(ids)] if verify else [ids]

    return map_texts(
        docs,
        encode_batch,
        "ids array<int>, decoded string" if verify else "ids array<int>",
        keep_columns,
    )


def decode_ids(df: DataFrame, model: UnigramModel, column: str = "ids") -> DataFrame:
    """Add or replace ``text`` with each row's decoded token ids. Null ids decode to an empty string."""
    decode_udf = arrow_udf(lambda ids: model.decode(ids), "string")
    return df.withColumn("text", decode_udf(named(column)))
