"""Working on texts inside a task, a bounded number of bytes at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from sliceworks.llm.documents import named, text_or_empty

MAX_SLICE_BYTES = 1 << 20
MAX_SLICE_ROWS = 1024

Columns = Sequence[pa.Array | np.ndarray | list]


def map_slices(
    rows: DataFrame,
    work: Callable[..., Columns],
    schema: StructType | str,
    max_bytes: int = MAX_SLICE_BYTES,
) -> DataFrame:
    """Call ``work`` with the columns of each slice of ``rows``, and return the rows that it makes.

    The last column holds the texts. A slice has at most ``max_bytes`` of them, or else a single row.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    fields = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _iter_slices(batch, max_bytes):
                yield pa.record_batch(list(work(*part.columns)), schema=fields)

    return rows.mapInArrow(run, schema)


def map_texts(
    docs: DataFrame,
    work: Callable[[pa.StringArray], Columns],
    adds: str,
    keep: Sequence[str] = ("doc_id",),
    max_bytes: int = MAX_SLICE_BYTES,
) -> DataFrame:
    """For each row, its ``keep`` columns and those that ``work`` makes of its text, as ``adds`` declares them.

    A null text counts as empty, and malformed UTF-8 as the replacement character. An added column takes
    the place of a kept one of the same name.
    """
    added = StructType.fromDDL(adds)
    kept = [name for name in keep if name.lower() not in added.names]
    carried = [named(name).alias(f"kept_{place}") for place, name in enumerate(kept)]
    rows = docs.select(*carried, make_valid_utf8(text_or_empty()).alias("text"))
    schema = StructType([*docs.select(*map(named, kept)).schema, *added])
    return map_slices(
        rows, lambda *columns: [*columns[:-1], *work(columns[-1])], schema, max_bytes
    )


def _iter_slices(batch: pa.RecordBatch, max_bytes: int) -> Iterator[pa.RecordBatch]:
    bounds = lengths_to_offsets(pc.binary_length(batch.columns[-1]).to_numpy())
    first = 0
    while first < len(batch):
        fitting = (
            np.searchsorted(bounds, bounds[first] + max_bytes, "right") - 1 - first
        )
        n_rows = int(np.clip(fitting, 1, MAX_SLICE_ROWS))
        yield batch.slice(first, n_rows)
        first += n_rows


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some consecutive stretches starts, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions in several ranges, one range after the other."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row, and the offsets of the texts in them."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(texts) + 1, 4 * texts.offset).astype(
        np.int64
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The inverse of :func:`as_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def matches_regex(texts: pa.Array, pattern: str) -> np.ndarray:
    """Which texts hold a match of a regular expression."""
    return pc.match_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)


class TextSegments:
    """The words or lines of some texts, as ``codes`` into a ``vocabulary`` of the distinct ones.

    Whatever depends on the part alone is then worked out once for each distinct part.
    """

    def __init__(self, parts: pa.ListArray, wanted: Callable[[pa.Array], np.ndarray]):
        encoded = parts.flatten().dictionary_encode()
        self.vocabulary = encoded.dictionary
        codes = encoded.indices.to_numpy()
        is_wanted = wanted(self.vocabulary)[codes]
        self.codes = codes[is_wanted]
        self.owner = parts.value_parent_indices().to_numpy()[is_wanted]
        self.offsets = np.searchsorted(self.owner, np.arange(len(parts) + 1))
        self.counts = np.diff(self.offsets)

    @classmethod
    def words(cls, texts: pa.StringArray) -> TextSegments:
        """Words are runs of anything but ASCII white space."""
        return cls(
            pc.ascii_split_whitespace(texts),
            lambda words: pc.binary_length(words).to_numpy() > 0,
        )

    @classmethod
    def lines(cls, texts: pa.StringArray) -> TextSegments:
        """Lines end at line feeds. Only those with a word count."""
        return cls(
            pc.split_pattern(texts, "\n"),
            lambda lines: matches_regex(lines, r"[^\x20\x09-\x0D]"),
        )

    def per_text(self, values: np.ndarray, combine: np.ufunc = np.add) -> np.ndarray:
        """Combine a value of each part within each text; 0 for a text without parts."""
        results = np.zeros(len(self.counts), np.result_type(values, np.int64))
        filled = self.counts > 0
        results[filled] = combine.reduceat(
            values, self.offsets[:-1][filled], dtype=results.dtype
        )
        return results

    def total(self, by_code: np.ndarray | pa.Array) -> np.ndarray:
        """Sum a value of each vocabulary entry over the parts of each text."""
        return self.per_text(np.asarray(by_code)[self.codes])

    def distinct(self, among: np.ndarray | slice = slice(None)) -> np.ndarray:
        """How many different parts each text has, among the selected ones."""
        pairs = np.unique(self.owner[among] << 32 | self.codes[among])
        return np.bincount(pairs >> 32, minlength=len(self.counts))
