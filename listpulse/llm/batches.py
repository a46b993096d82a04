"""Split the Arrow batches that Spark passes to a task into chunks of bounded size.

Vectorised code needs working memory many times the size of its input, so chunk size, not partition size,
determines a Python worker's memory usage. Texts are never split: an oversized text gets its own chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

from listpulse.llm.arrays import lengths_to_bounds, run_bounds

CHUNK_BYTES = 1 << 20


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def chunked_udf(
    func: Callable[..., pa.Array], return_type: str, chunk_bytes: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that runs chunk by chunk. Its first input must be a text or list array."""

    def evaluate(*columns: pa.Array) -> pa.Array:
        slices = _iter_slices(
            lengths_to_bounds(_value_lengths(columns[0])), chunk_bytes
        )
        return pa.concat_arrays(
            [func(*[column[row_slice] for column in columns]) for row_slice in slices]
        )

    return F.arrow_udf(evaluate, return_type)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield the rows in order, in chunks containing about ``chunk_bytes`` of ``column``."""
    for batch in batches:
        for row_slice in _iter_slices(
            lengths_to_bounds(_value_lengths(batch[column])), chunk_bytes
        ):
            yield batch[row_slice]


def iter_group_chunks(
    batches: Iterable[pa.RecordBatch], key: str, column: str
) -> Iterator[pa.RecordBatch]:
    """Like :func:`iter_chunks`, but keep consecutive rows with the same integer ``key`` in one chunk.

    Groups are never split, so callers must limit their size first.
    """
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        rows = pa.concat_batches([*pending, batch])
        group_bounds = run_bounds(rows[key].to_numpy())
        *slices, last_slice = _iter_slices(
            lengths_to_bounds(_value_lengths(rows[column]))[group_bounds], CHUNK_BYTES
        )
        for group_slice in slices:
            yield rows[group_bounds[group_slice.start] : group_bounds[group_slice.stop]]
        pending = [rows[group_bounds[last_slice.start] :]]
    yield from pending


def unpack_binary(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat bytes and bounds of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def pack_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack each numeric sequence into one binary value."""
    offsets = pa.py_buffer(bounds.astype(np.int64) * values.itemsize)
    buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def lists(values: pa.Array | np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per sequence."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def _value_lengths(values: pa.Array) -> np.ndarray:
    lengths = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    return lengths.fill_null(0).to_numpy()


def _iter_slices(bounds: np.ndarray, max_size: int) -> Iterator[slice]:
    start = 0
    while start < len(bounds) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(bounds, bounds[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop
