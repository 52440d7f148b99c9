"""Detect and mask PII: email addresses, IP addresses, card numbers and phone numbers.

Regexes match the well-formed cases. A skip-chain conditional random field (CRF) then labels the remaining tokens
conditioned on those matches, catching what the regexes miss: a phone number repeated without its country code, the
last digits of a card, or the username of an email address. The CRF learns token shapes and contexts from the regex
matches, so it needs no annotated data.
"""

from __future__ import annotations

import re
import zlib
from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from sliceworks.llm.batches import Columns, map_texts, matches_regex
from sliceworks.llm.documents import (
    uniform_hash_by_id,
    apply_text_updates,
    row_as_struct,
)
from sliceworks.llm.pii_patterns import PII_KINDS, Span, find_pattern_spans
from sliceworks.llm.skip_chain import TokenGraph, SkipChainCRF

SAMPLE_ROWS = 20_000
MAX_TRAINING_DOCS = 1000
MAX_TRAINING_TOKENS = 200
MIN_PROBABILITY = 0.9

_SPANS_SCHEMA = (
    "spans array<struct<kind: string, start: bigint, end: bigint, by_pattern: boolean>>"
)
_TOKEN_PATTERN = re.compile(r"\w(?:\S*\w)?")
# Every supported kind of PII contains a digit or "@".
_PII_HINT_PATTERN = re.compile("[0-9@]")
_NON_ALPHANUMERIC_PATTERN = re.compile(r"[\W_]+")
_LETTERS_PATTERN = re.compile(r"[^\W\d_]+")
_DIGITS_PATTERN = re.compile(r"\d+")
_N_FEATURES = 1 << 14
_FEATURES_PER_TOKEN = 7
# Shorter tokens match by chance and reveal too little to be worth masking.
_MIN_CHARACTERS = 4
# Compare numbers by their trailing digits, so a phone number matches with or without its prefixes.
_KEY_DIGITS = 7


class _TaggerInput(NamedTuple):
    """A document's regex matches, its token graph, and the ``start`` and ``end`` offsets of each graph token."""

    spans: list[Span]
    graph: TokenGraph
    bounds: np.ndarray


def build_prior_crf() -> SkipChainCRF:
    """Build an untrained CRF whose prior is that tokens are not PII and similar tokens share a label."""
    n_labels = len(PII_KINDS) + 1
    feature_weights = np.zeros((_N_FEATURES, n_labels))
    feature_weights[0, 0] = 3.0
    return SkipChainCRF(feature_weights, np.eye(n_labels), 9.0 * np.eye(n_labels))


def fit_tagger(
    docs: DataFrame,
    sample_rows: int = SAMPLE_ROWS,
    max_docs: int = MAX_TRAINING_DOCS,
    max_tokens: int = MAX_TRAINING_TOKENS,
) -> SkipChainCRF:
    """Train the CRF using regex matches as token labels.

    About ``sample_rows`` documents are sampled by a hash of the id. Of those whose graph has 1 to ``max_tokens``
    tokens, at most ``max_docs`` are collected to the driver, as feature indices with no raw text. If none
    qualify, the result is :func:`build_prior_crf`.
    """

    def build_graph_columns(texts: pa.StringArray) -> Columns:
        graphs_by_row = {
            row: tagger_input.graph for row, tagger_input in _iter_tagger_inputs(texts)
        }
        flattened = [
            (
                [array.ravel() for array in graphs_by_row[row]]
                if row in graphs_by_row
                else [None] * 4
            )
            for row in range(len(texts))
        ]
        return [list(column) for column in zip(*flattened)]

    texts = docs.select("doc_id", "text")
    sampled = texts.filter(uniform_hash_by_id() * texts.count() < sample_rows)
    graphs = map_texts(
        sampled,
        build_graph_columns,
        ", ".join(f"{name} array<bigint>" for name in TokenGraph._fields),
    )
    eligible_graphs = graphs.filter(size("labels").between(1, max_tokens))
    rows = (
        eligible_graphs.orderBy(uniform_hash_by_id(), "features")
        .limit(max_docs)
        .collect()
    )
    if not rows:
        return build_prior_crf()
    return build_prior_crf().fit(
        TokenGraph.union([_build_graph(*row[1:]) for row in rows])
    )


def save_tagger(spark: SparkSession, crf: SkipChainCRF, path: str) -> None:
    """Write a CRF to a new directory for reuse on other corpora. Only weights are stored, never text."""
    weights_by_name = {name: weights.tolist() for name, weights in vars(crf).items()}
    spark.createDataFrame(
        [weights_by_name],
        ", ".join(f"{name} array<array<double>>" for name in weights_by_name),
    ).write.parquet(path)


def load_tagger(spark: SparkSession, path: str) -> SkipChainCRF:
    """Load a CRF written by :func:`save_tagger`."""
    return SkipChainCRF(*map(np.array, spark.read.parquet(path).first()))


def detect_pii(
    docs: DataFrame, crf: SkipChainCRF, keep: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return each row's ``keep`` columns and PII ``spans``, sorted by kind and start, with offsets in code points.

    All regex matches are included and flagged ``by_pattern``. The CRF adds tokens that overlap no match and whose
    predicted kind has a probability of at least :data:`MIN_PROBABILITY`, so a tie between kinds adds no span.

    Null or empty text has no spans, and texts are not truncated. Duplicate rows and rows with a null id are
    processed normally. Other columns are ignored, and a ``keep`` column named ``spans`` is overwritten. Does not
    shuffle.
    """
    return map_texts(
        docs, lambda texts: [_detect_spans(texts, crf)], _SPANS_SCHEMA, keep
    )


def mask_pii(docs: DataFrame, crf: SkipChainCRF) -> DataFrame:
    """Replace each span found by :func:`detect_pii` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans share one placeholder. If there is an ``n_chars`` column, it is updated where the text
    changes. All rows are returned, and all other values, including null text, are unchanged.
    """

    def mask_batch(texts: pa.StringArray) -> Columns:
        return [
            [
                _mask_spans(text.as_py(), spans) if spans else None
                for text, spans in zip(texts, _detect_spans(texts, crf))
            ]
        ]

    rows = docs.select(row_as_struct(docs), "text")
    return apply_text_updates(
        map_texts(rows, mask_batch, "masked string", ["row"]), col("masked")
    )


def _detect_spans(texts: pa.StringArray, crf: SkipChainCRF) -> list[list[Span]]:
    spans = [[] for _ in range(len(texts))]
    if inputs_by_row := dict(_iter_tagger_inputs(texts)):
        marginals = crf.marginals(
            TokenGraph.union(
                [tagger_input.graph for tagger_input in inputs_by_row.values()]
            )
        )
        labels = np.where(
            marginals.max(axis=1) >= MIN_PROBABILITY, marginals.argmax(axis=1), 0
        )
        labels_per_text = np.split(
            labels,
            np.cumsum(
                [len(tagger_input.bounds) for tagger_input in inputs_by_row.values()]
            ),
        )
        for (row, tagger_input), row_labels in zip(
            inputs_by_row.items(), labels_per_text
        ):
            row_spans = tagger_input.spans + _extract_predicted_spans(
                tagger_input, row_labels
            )
            spans[row] = sorted(
                row_spans, key=lambda span: (PII_KINDS.index(span.kind), span.start)
            )
    return spans


def _iter_tagger_inputs(texts: pa.StringArray) -> Iterator[tuple[int, _TaggerInput]]:
    for row in np.flatnonzero(matches_regex(texts, _PII_HINT_PATTERN.pattern)).tolist():
        yield row, _build_tagger_input(texts[row].as_py())


def _build_tagger_input(text: str) -> _TaggerInput:
    """Build a graph of the tokens that contain a PII hint, tokens similar to them, and the neighbours of both.

    All other tokens are omitted, since neither they nor their neighbours are PII candidates.
    """
    tokens = _TOKEN_PATTERN.findall(text)
    keys = {
        token: _key(token) for token in set(tokens) if _PII_HINT_PATTERN.search(token)
    }
    if usernames := {key for key in keys.values() if key.isalpha()}:
        keys |= {
            token: key for token in set(tokens) if (key := _key(token)) in usernames
        }
    candidate_positions = [pos for pos, token in enumerate(tokens) if token in keys]
    positions = sorted(
        {
            neighbour
            for pos in candidate_positions
            for neighbour in (pos - 1, pos, pos + 1)
            if 0 <= neighbour < len(tokens)
        }
    )
    node_by_position = {pos: node for node, pos in enumerate(positions)}
    bounds = [
        match.span()
        for pos, match in enumerate(_TOKEN_PATTERN.finditer(text))
        if pos in node_by_position
    ]
    bounds = np.array(bounds, np.int64).reshape(-1, 2)

    spans = find_pattern_spans(text)
    labels = np.zeros(len(positions), np.int64)
    starts, ends = bounds.T.copy()
    for span in spans:
        overlapping = slice(
            ends.searchsorted(span.start, "right"), starts.searchsorted(span.end)
        )
        labels[overlapping] = PII_KINDS.index(span.kind) + 1

    nodes_by_key = defaultdict(list)
    for pos in candidate_positions:
        if key := keys[tokens[pos]]:
            nodes_by_key[key].append(node_by_position[pos])
    skip_edges = [
        edge
        for nodes in nodes_by_key.values()
        for edge in _build_skip_edges(nodes, labels)
    ]
    chain_edges = [
        (node_by_position[left], node_by_position[right])
        for left, right in pairwise(positions)
        if right == left + 1
    ]
    padded_tokens = ["", *tokens, ""]
    features = [
        _extract_token_features(*padded_tokens[pos : pos + 3]) for pos in positions
    ]
    return _TaggerInput(
        spans, _build_graph(features, labels, chain_edges, skip_edges), bounds
    )


def _build_graph(
    features: Sequence,
    labels: Sequence[int],
    chain_edges: Sequence,
    skip_edges: Sequence,
) -> TokenGraph:
    values_and_shapes = (
        (features, (-1, _FEATURES_PER_TOKEN)),
        (labels, -1),
        (chain_edges, (-1, 2)),
        (skip_edges, (-1, 2)),
    )
    return TokenGraph(
        *(
            np.array(values, np.int64).reshape(shape)
            for values, shape in values_and_shapes
        )
    )


def _key(token: str) -> str:
    """Return the normalised key used to match similar tokens, or an empty string if the token is too short."""
    key = _NON_ALPHANUMERIC_PATTERN.sub("", token.partition("@")[0]).casefold()
    if len(key) < _MIN_CHARACTERS:
        return ""
    return key[-_KEY_DIGITS:] if key.isdigit() else key


def _build_skip_edges(nodes: list[int], labels: np.ndarray) -> list[tuple[int, int]]:
    """Link each mention to the previous one and to the first regex-matched one, avoiding quadratic edge counts."""
    hub = next((node for node in nodes if labels[node]), nodes[0])
    return sorted(
        {
            *pairwise(nodes),
            *((min(hub, node), max(hub, node)) for node in nodes if node != hub),
        }
    )


def _extract_token_features(prev_token: str, token: str, next_token: str) -> list[int]:
    """Return a token's feature indices. Index 0 is the bias term, and the rest are hashed."""
    shape = _token_shape(token)
    feature_names = (
        f"outline {_DIGITS_PATTERN.sub('9', shape)} {len(token).bit_length()}",
        f"shape {shape}",
        f"shapes before {_token_shape(prev_token)} {shape}",
        f"shapes after {shape} {_token_shape(next_token)}",
        f"word before {prev_token.casefold()} {shape}",
        f"word after {shape} {next_token.casefold()}",
    )
    return [
        0,
        *(1 + zlib.crc32(name.encode()) % (_N_FEATURES - 1) for name in feature_names),
    ]


def _token_shape(token: str) -> str:
    """Replace each run of letters with ``a`` or ``A``, and each run of digits with its length."""
    letter_shape = _LETTERS_PATTERN.sub(
        lambda match: "A" if match[0][0].isupper() else "a", token
    )
    return _DIGITS_PATTERN.sub(lambda match: str(len(match[0])), letter_shape)


def _extract_predicted_spans(
    tagger_input: _TaggerInput, labels: np.ndarray
) -> list[Span]:
    """Merge adjacent tokens with the same predicted kind into spans, skipping tokens that overlap a regex match."""
    new_labels = np.where(tagger_input.graph.labels == 0, labels, 0)
    has_left_neighbour = set(tagger_input.graph.chain[:, 1].tolist())
    spans = []
    for node in np.flatnonzero(new_labels).tolist():
        start, end = tagger_input.bounds[node].tolist()
        if node in has_left_neighbour and new_labels[node - 1] == new_labels[node]:
            start = spans.pop().start
        spans.append(
            Span(PII_KINDS[new_labels[node] - 1], start, end, by_pattern=False)
        )
    return [span for span in spans if span.end - span.start >= _MIN_CHARACTERS]


def _mask_spans(text: str, spans: Sequence[Span]) -> str:
    parts, cursor = [], 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end)):
        if span.start >= cursor:
            parts += [text[cursor : span.start], f"[{span.kind.upper()}]"]
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
