"""Read text files in chunks aligned to line or record boundaries, so that large files are read in parallel.

Input rows have a ``path`` and a listed ``size_bytes``, which is used to plan byte ranges. Each output row is one
chunk, with its file's columns, its ``content``, and a ``chunk_no`` that increases from 0.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    expr,
    last,
    lead,
    lit,
    sequence,
    when,
)

from sliceworks.parallel import repartition_evenly
from sliceworks.sources.filesystem import BLOCK_BYTES, read_blocks
from sliceworks.sources.per_row import flat_map_rows

LINE_FEED = re.compile(rb"\n")
ANY_LINE_END = re.compile(rb"\n|\r(?=[^\n])")

_PROBE_BYTES = 1 << 16
# Matches a complete quoted field, or a quote inside an unquoted field, which is treated as a literal.
_QUOTING_PATTERN = rb'(?<![^,\n])"(?:[^"]++|"")*+"|(?<=[^,\n])"'
_UP_TO_OPEN_QUOTE = re.compile(rb'(?:[^"]++|%b)*+' % _QUOTING_PATTERN)
_FIRST_RECORD = re.compile(rb'(?:[^"\n]++|%b)*+\n' % _QUOTING_PATTERN)


def read_line_chunks(
    files: DataFrame, line_end: re.Pattern = LINE_FEED, chunk_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read files in chunks of whole lines. Each task advances both ends of its range to the next line boundary."""

    def read_chunk(path: str, chunk_no: int, is_last: bool) -> Iterator[tuple]:
        _, content = _read_range_lines(path, chunk_no, is_last, chunk_bytes, line_end)
        if content:
            yield (content,)

    ranges = _split_byte_ranges(files, chunk_bytes)
    return flat_map_rows(
        ranges,
        read_chunk,
        ["path", "chunk_no", "is_last"],
        "content binary",
        drop=["is_last"],
    )


def read_csv_chunks(files: DataFrame, chunk_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Read files in chunks of whole CSV records, allowing line breaks inside quoted fields.

    A byte range alone does not show whether it starts inside a quoted field, so large files take two passes. The
    first computes each range's ending quote state for both possible starting states, and a window function
    resolves the actual state. The second reads between the resulting record boundaries. A quote that is never
    closed is treated as a literal.
    """

    def scan_quote_state(path: str, chunk_no: int, is_last: bool) -> Iterator[tuple]:
        start, content = _read_range_lines(
            path, chunk_no, is_last, chunk_bytes, LINE_FEED
        )
        quoted_content = b'"' + content
        balanced_end = _UP_TO_OPEN_QUOTE.match(quoted_content).end()
        first_record = _FIRST_RECORD.match(quoted_content)
        yield (
            start,
            first_record and start + first_record.end() - 1,
            _UP_TO_OPEN_QUOTE.match(content).end() < len(content),
            balanced_end < len(quoted_content),
            balanced_end > 0,
            bool(content.strip(b"\r\n")),
        )

    def read_chunk(path: str, start: int, end: int | None) -> Iterator[tuple]:
        if content := b"".join(read_blocks(path, start=start, end=end)):
            yield (content,)

    is_large = col("size_bytes") > chunk_bytes
    quote_state_schema = "start long, start_if_quoted long, opens boolean, stays_open boolean, closes boolean, has_text boolean"
    ranges = _split_byte_ranges(files.filter(is_large), chunk_bytes)
    quote_states = flat_map_rows(
        ranges, scan_quote_state, ["path", "chunk_no", "is_last"], quote_state_schema
    )
    aligned_ranges = _align_ranges_to_records(quote_states).select(
        *files.columns, "chunk_no", "start", "end"
    )
    small_files = files.filter(~is_large).withColumns(
        {"chunk_no": lit(0), "start": lit(0)}
    )
    read_ranges = repartition_evenly(
        aligned_ranges.unionByName(small_files, allowMissingColumns=True)
    )
    return flat_map_rows(
        read_ranges,
        read_chunk,
        ["path", "start", "end"],
        "content binary",
        drop=["start", "end"],
    )


def _align_ranges_to_records(quote_states: DataFrame) -> DataFrame:
    """Return the ranges in which a record starts, with the first record's ``start`` and the last one's ``end``."""
    file_window = Window.partitionBy("path").orderBy("chunk_no")
    cumulative_window, preceding_window = (
        file_window.rowsBetween(Window.unboundedPreceding, frame_end)
        for frame_end in (0, -1)
    )
    # Each range either resets the quote state to a fixed value, preserves it, or toggles it.
    toggles_state = col("opens") & ~col("stays_open")
    state_minus_toggles = col("opens").cast("int") - count_if(toggles_state).over(
        cumulative_window
    )
    quote_states = quote_states.withColumn(
        "known", when(col("opens") == col("stays_open"), state_minus_toggles)
    )
    start_state = coalesce(
        last("known", ignorenulls=True).over(preceding_window), lit(0)
    ) + count_if(toggles_state).over(preceding_window)
    last_closing_chunk = F.max(when(col("closes"), col("chunk_no"))).over(
        Window.partitionBy("path")
    )
    starts_in_quotes = (start_state % 2 == 1) & (col("chunk_no") <= last_closing_chunk)
    start = when(starts_in_quotes, col("start_if_quoted")).otherwise(col("start"))
    # Keep leading empty lines in the same chunk as the header, so that the header is always in chunk 0.
    can_split = (col("chunk_no") == 0) | bool_or("has_text").over(preceding_window)
    split_points = quote_states.withColumn("start", when(can_split, start)).dropna(
        subset="start"
    )
    return split_points.withColumn("end", lead("start").over(file_window))


def _split_byte_ranges(files: DataFrame, chunk_bytes: int) -> DataFrame:
    last_chunk_no = expr(f"greatest(size_bytes - 1, 0) DIV {chunk_bytes}")
    ranges = files.withColumn("chunk_no", explode(sequence(lit(0), last_chunk_no)))
    return repartition_evenly(
        ranges.withColumn("is_last", col("chunk_no") == last_chunk_no)
    )


def _read_range_lines(
    path: str, chunk_no: int, is_last: bool, chunk_bytes: int, line_end: re.Pattern
) -> tuple[int, bytes]:
    """Return the offset of the range's first whole line, and the bytes from there to the next range's first line."""
    start = (
        _find_next_line_start(path, chunk_no * chunk_bytes, line_end) if chunk_no else 0
    )
    end = (
        None
        if is_last
        else _find_next_line_start(path, (chunk_no + 1) * chunk_bytes, line_end)
    )
    return start, b"".join(read_blocks(path, start=start, end=end))


def _find_next_line_start(path: str, offset: int, line_end: re.Pattern) -> int:
    previous_byte = b""
    for block in read_blocks(path, _PROBE_BYTES, offset):
        if match := line_end.search(previous_byte + block):
            return offset - len(previous_byte) + match.end()
        offset = offset + len(block)
        previous_byte = block[-1:]
    return offset
