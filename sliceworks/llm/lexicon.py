"""Learn a lexicon of words and stems that predict the positive class from labelled documents."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_max, col, greatest, lit, sqrt, when

from sliceworks.llm.batches import (
    Columns,
    TextSegments,
    to_byte_buffer,
    from_byte_buffer,
    map_slices,
    lengths_to_offsets,
)

MAX_TERMS = 20_000
MIN_STRENGTH = 0.35
STEM_LENGTHS = (3, 4, 5, 7)

# Digits and symbols commonly substituted for letters to evade filters.
_LEETSPEAK_MAP = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a"}
_WORD_END = " "
_WILSON_Z_SCORE = 2.0


def _normalize_byte(byte: int) -> int:
    character = _LEETSPEAK_MAP.get(chr(byte), chr(byte))
    return ord(character) if byte >= 128 or character.isalpha() else 0


_LETTER_BYTES = np.array([_normalize_byte(byte) for byte in range(256)], np.uint8)


@dataclass(frozen=True)
class Lexicon:
    """Terms (stems, or whole words with a trailing space) and their ``strengths``.

    A term's strength is the Wilson lower bound on the positive rate among documents that contain it.
    """

    terms: pa.StringArray
    strengths: np.ndarray

    def strength_of(self, normalized_words: pa.StringArray) -> np.ndarray:
        """Return the maximum strength among each word's matching terms, or 0 if none match."""
        term_indices = (
            pc.index_in(_extract_terms(normalized_words), self.terms)
            .fill_null(len(self.terms))
            .to_numpy()
        )
        return (
            np.append(self.strengths, 0)[term_indices]
            .reshape(len(STEM_LENGTHS) + 1, -1)
            .max(axis=0)
        )


def plain(words: pa.StringArray) -> pa.StringArray:
    """Lowercase words, decode leetspeak and strip all remaining non-letter ASCII characters."""
    data, offsets = to_byte_buffer(pc.utf8_lower(words))
    letters = _LETTER_BYTES.take(data)
    return from_byte_buffer(
        letters[letters > 0], lengths_to_offsets(letters > 0)[offsets]
    ).view(pa.string())


def fit_lexicons(
    examples: DataFrame, n_folds: int, max_terms: int = MAX_TERMS
) -> tuple[Lexicon, list[Lexicon]]:
    """Fit a lexicon on all rows, plus one out-of-fold lexicon per fold.

    ``examples`` needs a ``text``, a ``label`` of 0 or 1 and a ``fold``. To avoid target leakage, a model that uses
    lexicon features must be trained on documents that the lexicon was not fitted on. At most ``max_terms`` terms
    are collected to the driver, in descending order of strength.
    """
    grouped_texts = examples.select(
        (2 * col("fold") + col("label")).cast("long").alias("group"), "text"
    )
    counts = map_slices(
        grouped_texts,
        _count_terms,
        "term string, fold bigint, label bigint, n_docs bigint",
    )
    n_positive = col("n_docs") * col("label")
    strengths = [
        _wilson_lower_bound(
            *(
                F.sum(when(col("fold") != held_out_fold, n).otherwise(0))
                for n in (n_positive, col("n_docs"))
            )
        )
        for held_out_fold in (-1, *range(n_folds))
    ]
    scored_terms = counts.groupBy("term").agg(array(*strengths).alias("strengths"))
    max_strength = array_max("strengths")
    top_terms = (
        scored_terms.filter(max_strength >= MIN_STRENGTH)
        .orderBy(max_strength.desc(), "term")
        .limit(max_terms)
        .toArrow()
    )
    strength_matrix = (
        top_terms["strengths"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, n_folds + 1)
        .T
    )
    terms = top_terms["term"].combine_chunks()
    full_lexicon, *out_of_fold_lexicons = (
        Lexicon(terms.filter(scores >= MIN_STRENGTH), scores[scores >= MIN_STRENGTH])
        for scores in strength_matrix
    )
    return full_lexicon, out_of_fold_lexicons


def _wilson_lower_bound(n_positive: Column, n_docs: Column) -> Column:
    """Return the lower bound of the Wilson score interval for a proportion."""
    z = _WILSON_Z_SCORE
    margin = z * sqrt(
        n_positive * (n_docs - n_positive) / greatest(n_docs, lit(1)) + z * z / 4
    )
    return (n_positive + z * z / 2 - margin) / (n_docs + z * z)


def _extract_terms(normalized_words: pa.StringArray) -> pa.StringArray:
    """Return all words, followed by their stems of each length. Words shorter than the stem length are kept whole."""
    whole_words = pc.binary_join_element_wise(normalized_words, "", _WORD_END)
    return pa.concat_arrays(
        [
            whole_words,
            *(
                pc.utf8_slice_codeunits(whole_words, 0, length)
                for length in STEM_LENGTHS
            ),
        ]
    )


def _count_terms(groups: pa.Array, texts: pa.StringArray) -> Columns:
    """Compute each term's document frequency per fold and label."""
    words = TextSegments.words(texts)
    terms = _extract_terms(plain(words.vocabulary)).dictionary_encode()
    term_codes = (
        terms.indices.to_numpy().astype(np.int64).reshape(len(STEM_LENGTHS) + 1, -1)
    )
    term_doc_pairs, _ = np.unique(
        term_codes[:, words.codes] << 32 | words.owner, return_counts=True
    )
    keys, n_docs = np.unique(
        term_doc_pairs >> 32 << 32 | groups.to_numpy()[term_doc_pairs & 0xFFFFFFFF],
        return_counts=True,
    )
    return [terms.dictionary.take(keys >> 32), *np.divmod(keys & 0xFFFFFFFF, 2), n_docs]
