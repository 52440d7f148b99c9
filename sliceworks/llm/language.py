"""Hierarchical language identification: predict the family, then the language within it.

Families are classified with one-vs-rest linear support vector machines (SVMs). Languages within a family use
one-vs-one SVMs, so each classifier only has to learn what separates a single pair. All classifiers use hashed
byte n-gram counts as features.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import broadcast, col, row_number

from sliceworks.llm.batches import (
    Columns,
    to_byte_buffer,
    from_byte_buffer,
    map_texts,
    matches_regex,
)
from sliceworks.llm.documents import uniform_hash_by_id

UNDETERMINED = "und"

ROWS_PER_CLASS = 2000
"""Maximum number of training documents per class of each binary classifier."""

# ISO 639-1 codes of related languages. An unlisted language forms its own family.
LANGUAGE_FAMILIES = {
    "Baltic": ("lt", "lv"),
    "Celtic": ("br", "cy", "ga", "gd"),
    "Finnic": ("et", "fi"),
    "Germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "Indo-Aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "Malayic": ("id", "ms"),
    "Romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "Slavic": ("be", "bg", "bs", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "Turkic": ("az", "kk", "ky", "tr", "uz"),
}

_LETTER_PATTERN = r"\p{L}"
_FEATURE_BITS = 12
_N_FEATURES = 1 << _FEATURE_BITS
_MAX_NGRAM_BYTES = 4
_BYTES_PER_CHUNK = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# Non-letter ASCII bytes only mark word boundaries, so they map to 0.
_LETTER_BYTES = np.array(
    [byte if byte >= 128 or chr(byte).isalpha() else 0 for byte in range(256)],
    np.uint32,
)

_PENALTY = 10.0
_MAX_EPOCHS = 40
_TOLERANCE = 0.01
# Maps the target training margin of 1 to a confidence of 0.95.
_CONFIDENCE_SLOPE = 3.0

_ClassSplit = tuple[Sequence[str], Sequence[str]]


@dataclass(frozen=True)
class LanguageModel:
    """Languages grouped by family, with one ``weights`` row per classifier in :func:`_build_class_splits` order."""

    families: Sequence[Sequence[str]]
    weights: np.ndarray

    def predict(self, docs: DataFrame, keep: Sequence[str] = ("doc_id",)) -> DataFrame:
        """Return the ``keep`` columns, ``lang_pred`` and a ``score`` from 0 to 1 for every row, using only its text.

        Text that is null or has no letters gets ``und`` with score 0, as does all text if the model has no
        languages. Texts are not truncated. Ties go to the language that sorts first. Duplicate rows and rows
        with a null id are scored normally. Other columns are ignored, and an output column overwrites a ``keep``
        column of the same name. Does not shuffle.
        """
        return map_texts(docs, self._predict, "lang_pred string, score double", keep)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new directory for reuse on other corpora."""
        row = (
            [list(family) for family in self.families],
            self.weights.ravel().tolist(),
        )
        spark.createDataFrame(
            [row], "families array<array<string>>, weights array<float>"
        ).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        """Load a model written by :meth:`save`."""
        families, weights = spark.read.parquet(path).first()
        return cls(families, np.array(weights, np.float32).reshape(-1, _N_FEATURES))

    def _predict(self, texts: pa.StringArray) -> Columns:
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        if not self.families:
            return [predictions, scores]
        features = _extract_features(texts)
        has_letter = matches_regex(texts, _LETTER_PATTERN)
        n_pairs = [len(family) * (len(family) - 1) // 2 for family in self.families]
        family_weights, *pair_weights = np.split(
            self.weights, np.cumsum([len(self.families), *n_pairs[:-1]])
        )
        family_margins = _compute_margins(features, family_weights)
        for family_idx, (languages, weights) in enumerate(
            zip(self.families, pair_weights)
        ):
            rows = np.flatnonzero(
                has_letter & (family_margins.argmax(axis=1) == family_idx)
            )
            winners, confidence = _vote_one_vs_one(
                _compute_margins(features[rows], weights), len(languages)
            )
            predictions[rows] = np.array(languages, object)[winners]
            scores[rows] = (
                _margin_to_confidence(family_margins[rows, family_idx]) * confidence
            )
        return [predictions, scores]


def fit_language_model(
    docs: DataFrame,
    rows_per_class: int = ROWS_PER_CLASS,
    families: Mapping[str, Sequence[str]] = LANGUAGE_FAMILIES,
) -> LanguageModel:
    """Train on ``text`` and ``lang``, using rows that have an id, a language and at least one letter.

    Each classifier is trained in its own task on up to roughly ``rows_per_class`` documents per class.
    Sampling uses a hash of the id and is stratified by language, so rare languages keep all their rows.
    """
    spark = docs.sparkSession
    labelled = docs.select("doc_id", "lang", "text").dropna(subset=["doc_id", "lang"])
    labelled = labelled.filter(col("text").rlike(_LETTER_PATTERN))
    counts = dict(labelled.groupBy("lang").count().collect())
    family_groups = _group_by_family(sorted(counts), families)
    if not family_groups:
        return LanguageModel([], np.empty((0, _N_FEATURES), np.float32))

    # Both broadcast tables are small: only a few rows per language.
    sample_rates = pa.table(
        {
            "lang": list(counts),
            "share": [1.5 * rows_per_class / n for n in counts.values()],
        }
    )
    sampled = labelled.join(
        broadcast(spark.createDataFrame(sample_rates)), "lang"
    ).filter(uniform_hash_by_id() < col("share"))
    vectors = map_texts(
        sampled, _extract_packed_features, "features binary", ["doc_id", "lang"]
    )
    ranked = vectors.withColumn(
        "rank",
        row_number().over(
            Window.partitionBy("lang").orderBy(uniform_hash_by_id(), "features")
        ),
    )
    class_assignments = pa.Table.from_pylist(
        [
            {
                "lang": language,
                "contest": classifier_idx,
                "sign": sign,
                "n_rows": -(-rows_per_class // len(class_languages)),
            }
            for classifier_idx, class_split in enumerate(
                _build_class_splits(family_groups)
            )
            for sign, class_languages in zip((1, -1), class_split)
            for language in class_languages
        ]
    )
    examples = ranked.join(
        broadcast(spark.createDataFrame(class_assignments)), "lang"
    ).filter("rank <= n_rows")
    weights = np.zeros(
        (len(_build_class_splits(family_groups)), _N_FEATURES), np.float32
    )
    training_sets = examples.repartition(len(weights), "contest").groupBy("contest")
    for classifier_idx, weight_bytes in training_sets.applyInArrow(
        _train_svm, "contest bigint, weights binary"
    ).collect():
        weights[classifier_idx] = np.frombuffer(weight_bytes, np.float32)
    return LanguageModel(family_groups, weights)


def _group_by_family(
    languages: Sequence[str], families: Mapping[str, Sequence[str]]
) -> list[list[str]]:
    family_by_language = {
        language: family for family, members in families.items() for language in members
    }
    family_groups = defaultdict(list)
    for language in languages:
        family_groups[family_by_language.get(language, (language,))].append(language)
    return list(family_groups.values())


def _build_class_splits(families: Sequence[Sequence[str]]) -> list[_ClassSplit]:
    """Return each classifier's (positive, negative) languages: one-vs-rest by family, then one-vs-one within each."""
    one_vs_rest = [
        (
            family,
            [
                language
                for other in families
                if other is not family
                for language in other
            ],
        )
        for family in families
    ]
    return one_vs_rest + [
        ([first], [second])
        for family in families
        for first, second in combinations(family, 2)
    ]


def _extract_features(texts: pa.StringArray) -> np.ndarray:
    """Return the L2-normalised square roots of each text's hashed 2- to 4-gram counts. Column 0 is a bias of 1."""
    # Prefix each text with enough spaces that no n-gram contains letters from two texts.
    data, offsets = to_byte_buffer(
        pc.binary_join_element_wise(
            "", pc.utf8_lower(texts), " " * (_MAX_NGRAM_BYTES - 1)
        )
    )
    data = np.pad(data, (0, _MAX_NGRAM_BYTES - 1))
    counts = np.zeros((len(texts), _N_FEATURES), np.float32)
    for chunk_start in range(0, offsets[-1], _BYTES_PER_CHUNK):
        chunk_size = min(_BYTES_PER_CHUNK, offsets[-1] - chunk_start)
        first_row = np.searchsorted(offsets, chunk_start, "right") - 1
        end_row = np.searchsorted(offsets, chunk_start + chunk_size)
        lengths = np.diff(
            np.clip(
                offsets[first_row : end_row + 1], chunk_start, chunk_start + chunk_size
            )
        )
        row_offsets = np.repeat(np.arange(end_row - first_row) * _N_FEATURES, lengths)
        letters = _LETTER_BYTES.take(
            data[chunk_start : chunk_start + chunk_size + _MAX_NGRAM_BYTES - 1]
        )
        ngrams = letters[:chunk_size]
        for byte_idx in range(1, _MAX_NGRAM_BYTES):
            ngrams = ngrams << 8 | letters[byte_idx : chunk_size + byte_idx]
            flat_indices = row_offsets + (
                ngrams * _HASH_MULTIPLIER >> 32 - _FEATURE_BITS
            )
            counts[first_row:end_row] += np.bincount(
                flat_indices, minlength=(end_row - first_row) * _N_FEATURES
            ).reshape(-1, _N_FEATURES)
    counts[:, 0] = 0
    features = np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1))
    features[:, 0] = 1
    return features


def _extract_packed_features(texts: pa.StringArray) -> Columns:
    features = _extract_features(texts)
    return [from_byte_buffer(features, np.arange(len(texts) + 1) * features[0].nbytes)]


def _train_svm(examples: pa.Table) -> pa.Table:
    """Minimise the squared hinge loss by dual coordinate descent (Hsieh et al., 2008)."""
    rows = [np.frombuffer(row.as_buffer(), np.float32) for row in examples["features"]]
    signs = examples["sign"].to_pylist()
    # Balance the class weights so both classes contribute equally regardless of row count.
    regularization = {
        sign: signs.count(sign) / (len(signs) * _PENALTY) for sign in set(signs)
    }
    order = pc.sort_indices(
        examples, [("lang", "ascending"), ("rank", "ascending")]
    ).to_numpy()
    weights = np.zeros(_N_FEATURES, np.float32)
    duals = [0.0] * len(rows)
    rng = np.random.default_rng(0)
    for _ in range(_MAX_EPOCHS):
        max_step = 0.0
        for i in rng.permutation(order).tolist():
            row, sign = rows[i], signs[i]
            gradient = sign * float(row @ weights) - 1 + regularization[sign] * duals[i]
            # Every row has a squared norm of 2: a unit vector plus the bias term.
            if step := max(-gradient / (2 + regularization[sign]), -duals[i]):
                duals[i] += step
                weights += step * sign * row
                max_step = max(max_step, abs(step))
        if max_step < _TOLERANCE:
            break
    return pa.table(
        {"contest": examples["contest"][:1], "weights": [weights.tobytes()]}
    )


def _compute_margins(features: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Compute margins row by row, since a matrix product's rounding depends on the other texts in the batch."""
    return np.einsum("tf,mf->tm", features, weights).astype(np.float64)


def _vote_one_vs_one(
    margins: np.ndarray, n_languages: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the language with the most votes and its minimum pairwise confidence, which also breaks ties."""
    votes = np.zeros((len(margins), n_languages))
    min_confidence = np.ones((len(margins), n_languages))
    for margin, pair in zip(margins.T, combinations(range(n_languages), 2)):
        for language, signed_margin in zip(pair, (margin, -margin)):
            votes[:, language] += signed_margin > 0
            min_confidence[:, language] = np.minimum(
                min_confidence[:, language], _margin_to_confidence(signed_margin)
            )
    winners = (votes + min_confidence).argmax(axis=1)
    return winners, min_confidence[np.arange(len(margins)), winners]


def _margin_to_confidence(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(_CONFIDENCE_SLOPE * margins / 2)) / 2
