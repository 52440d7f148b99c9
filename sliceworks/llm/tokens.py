"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

from __future__ import annotations

from itertools import batched, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8
from tokenizers import Tokenizer

from sliceworks.llm.batches import (
    Columns,
    TextSegments,
    to_byte_buffer,
    from_byte_buffer,
    map_slices,
    lengths_to_offsets,
    concat_ranges,
)
from sliceworks.llm.documents import text_or_empty

TOKEN_ID_DTYPE = np.dtype("<u4")
"""Token ids are stored contiguously as little-endian uint32, so a trainer can memory-map them without parsing."""

_WORD_CACHE_SIZE = 800_000
_WORDS_PER_CALL = 128
_SLICE_BYTES = 2 << 20


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str, max_tokens: int, eos_id: int
) -> DataFrame:
    """Tokenize each text, append ``eos_id`` and split the result into chunks of at most ``max_tokens``.

    Each chunk has ``doc_id``, ``start``, ``length``, ``ids`` and ``doc_tokens``, the document's total token count.
    A null or empty text produces only ``eos_id``. ``tokenizer_path`` is a ``tokenizers`` library file that only
    needs to be readable from the driver.
    """
    # Each worker process deserializes a broadcast once, so an encoder cached in it is reused across tasks.
    broadcast = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text(encoding="utf-8")}
    )

    def tokenize_batch(doc_ids: pa.Array, texts: pa.StringArray) -> Columns:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = _CachingTokenizer(
                broadcast.value["definition"]
            )
        ids, offsets = broadcast.value["encoder"].encode(texts)
        ids = np.insert(ids, offsets[1:], eos_id)
        doc_tokens = np.diff(offsets) + 1
        n_chunks = -(-doc_tokens // max_tokens)
        doc_indices = np.repeat(np.arange(len(texts)), n_chunks)
        start = max_tokens * concat_ranges(np.zeros_like(n_chunks), n_chunks)
        length = np.minimum(doc_tokens[doc_indices] - start, max_tokens)
        chunks = from_byte_buffer(
            ids, TOKEN_ID_DTYPE.itemsize * lengths_to_offsets(length)
        )
        return [
            doc_ids.take(doc_indices),
            start,
            length,
            doc_tokens[doc_indices],
            chunks,
        ]

    texts = docs.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    schema = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
    return map_slices(texts, tokenize_batch, schema, _SLICE_BYTES)


class _CachingTokenizer:
    """Per-worker tokenizer with a bounded word cache.

    A vocabulary with an end-of-word suffix encodes each word independently. Most words in a corpus are
    repeats, so their token ids are cached and only cache misses are sent to the tokenizer.
    """

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._known: dict[str, bytes] = {}

    def encode(self, texts: pa.StringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and each text's offset into them."""
        if not getattr(self._tokenizer.model, "end_of_word_suffix", None):
            encodings = (
                self._tokenizer.encode(text, add_special_tokens=False)
                for text in texts.to_pylist()
            )
            ids = [np.array(encoding.ids, TOKEN_ID_DTYPE) for encoding in encodings]
            return np.concatenate(ids), lengths_to_offsets(
                [len(text_ids) for text_ids in ids]
            )
        words = TextSegments.words(texts)
        data, offsets = to_byte_buffer(
            self._word_ids(words.vocabulary).take(words.codes)
        )
        return (
            data.view(TOKEN_ID_DTYPE),
            offsets[words.offsets] // TOKEN_ID_DTYPE.itemsize,
        )

    def _word_ids(self, vocabulary: pa.StringArray) -> pa.BinaryArray:
        words = vocabulary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._known.get, words))
        for miss_indices in batched(
            [i for i, cached in enumerate(ids) if cached is None], _WORDS_PER_CALL
        ):
            uncached_words = [words[i] for i in miss_indices]
            for i, encoded in zip(miss_indices, self._encode_together(uncached_words)):
                ids[i] = encoded
            if len(self._known) < _WORD_CACHE_SIZE:
                self._known.update(
                    zip(uncached_words, map(ids.__getitem__, miss_indices))
                )
        return pa.array(ids, pa.binary())

    def _encode_together(self, words: list[str]) -> list[bytes]:
        """Return each word's token ids. Encoding one joined string is much cheaper than encoding words separately."""
        encoding = self._tokenizer.encode(" ".join(words), add_special_tokens=False)
        data = np.array(encoding.ids, TOKEN_ID_DTYPE).tobytes()
        space_offsets = lengths_to_offsets([len(word) + 1 for word in words]) - 1
        bounds = TOKEN_ID_DTYPE.itemsize * np.searchsorted(
            [start for start, _ in encoding.offsets], space_offsets
        )
        return [data[start:end] for start, end in pairwise(bounds.tolist())]
