"""Per-row I/O on a DataFrame, such as reading one file or sending one request for each row."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import starmap

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_BATCH_ROWS = 10_000
_BATCH_BYTES = 32 << 20


def flat_map_rows(
    df: DataFrame,
    func: Callable[..., Iterable[tuple]],
    input_columns: Sequence[str],
    result_schema: str,
    drop: Sequence[str] = (),
    n_threads: int = 1,
) -> DataFrame:
    """Call ``func`` with each row's ``input_columns``, and emit a copy of the row for each tuple it yields.

    ``result_schema`` defines the tuple's columns, which replace existing columns of the same name. Output is
    streamed in bounded batches, regardless of how much one row yields. With ``n_threads`` above 1, each task
    processes that many rows concurrently, and all of their results must fit in memory.
    """
    result_struct = StructType.fromDDL(result_schema)
    passthrough_columns = [
        name
        for name in df.columns
        if name not in result_struct.names and name not in drop
    ]
    output_schema = StructType(
        [*(df.schema[name] for name in passthrough_columns), *result_struct]
    )
    arrow_schema = to_arrow_schema(result_struct)

    def build_output_batch(
        batch: pa.RecordBatch, row_indices: list[int], results: list[tuple]
    ) -> pa.RecordBatch:
        passthrough_arrays = [
            batch[name].take(row_indices) for name in passthrough_columns
        ]
        result_arrays = [
            pa.array(values, field.type)
            for field, values in zip(arrow_schema, zip(*results))
        ]
        return pa.RecordBatch.from_arrays(
            passthrough_arrays + result_arrays, passthrough_columns + arrow_schema.names
        )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row_indices, results, buffer_size = [], [], 0
            rows = zip(*(batch[name].to_pylist() for name in input_columns))
            for row_index, row_results in enumerate(
                _map_concurrently(func, rows, n_threads)
                if n_threads > 1
                else starmap(func, rows)
            ):
                for result in row_results:
                    row_indices.append(row_index)
                    results.append(result)
                    buffer_size += sum(
                        len(value) for value in result if isinstance(value, bytes | str)
                    )
                    if buffer_size >= _BATCH_BYTES or len(results) >= _BATCH_ROWS:
                        yield build_output_batch(batch, row_indices, results)
                        row_indices, results, buffer_size = [], [], 0
            if results:
                yield build_output_batch(batch, row_indices, results)

    return df.mapInArrow(process_batches, output_schema)


def _map_concurrently(
    func: Callable[..., Iterable[tuple]], rows: Iterable[tuple], n_threads: int
) -> Iterator[list[tuple]]:
    """Yield each row's results in input order, with up to ``n_threads`` rows in flight."""
    with ThreadPoolExecutor(n_threads) as pool:
        in_flight = deque()
        for row in rows:
            in_flight.append(pool.submit(lambda values: list(func(*values)), row))
            if len(in_flight) == n_threads:
                yield in_flight.popleft().result()
        yield from (future.result() for future in in_flight)
