"""Helpers for converting between Arrow columns and NumPy arrays in size-bounded chunks."""

from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

# Bytes of text a task processes per chunk. The derived arrays use about 30x as much memory.
PIECE_BYTES = 4 << 20

ArrowColumn = pa.Array | pa.ChunkedArray


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the integer or boolean values between each pair of consecutive offsets."""
    return np.diff(lengths_to_offsets(values)[offsets])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the index ranges defined by ``starts`` and ``lengths``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def change_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask selecting the first value and each value that differs from its predecessor."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end indices of each run of true values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[0::2], boundaries[1::2]


def coverage_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` selecting the positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:-1]) > 0


def bounded_slices(sizes: Iterable[int] | np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices of total size at most ``limit``; an oversized item gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def slice_by_text_size(texts: ArrowColumn) -> Iterator[slice]:
    """Slice a text column into chunks of about :data:`PIECE_BYTES`, never splitting a value."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), PIECE_BYTES)


def split_text_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split each batch by applying :func:`slice_by_text_size` to its ``text`` column."""
    for batch in batches:
        for row_slice in slice_by_text_size(batch["text"]):
            yield batch[row_slice]


def iter_rows(
    batches: Iterable[pa.RecordBatch], batch_size: int = 256
) -> Iterator[dict]:
    """Yield rows as dicts, converting at most ``batch_size`` to Python objects at a time."""
    for batch in batches:
        for start in range(0, len(batch), batch_size):
            yield from batch.slice(start, batch_size).to_pylist()


def map_to_rows(
    rows: DataFrame,
    function: Callable[[Iterable[pa.RecordBatch]], Iterable[tuple]],
    schema: str,
    batch_size: int = 1024,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields row tuples instead of record batches."""
    struct_type = to_arrow_type(StructType.fromDDL(schema))

    def to_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in batched(function(batches), batch_size):
            yield pa.RecordBatch.from_struct_array(pa.array(chunk, struct_type))

    return rows.mapInArrow(to_batches, schema)


def to_utf8_bytes(texts: ArrowColumn) -> list[bytes]:
    """Return each text as UTF-8 bytes, treating null as empty."""
    return texts.cast(pa.large_binary()).fill_null(b"").to_pylist()


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack values into a binary column, with one cell per pair of consecutive offsets."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(cells: ArrowColumn, dtype: type) -> tuple[np.ndarray, np.ndarray]:
    """Recover the values and offsets from a column created by :func:`pack_binary`."""
    values = np.frombuffer(b"".join(cells.to_pylist()), dtype)
    return (
        values,
        lengths_to_offsets(pc.binary_length(cells).to_numpy()) // values.itemsize,
    )
