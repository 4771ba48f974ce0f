"""Helpers for iterating over the Arrow batches of a sorted partition."""

from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def find_group_slices(batch: pa.RecordBatch, keys: Sequence[str]) -> list[slice]:
    """Return a slice for each group of consecutive rows with equal keys. Keys must not be null."""
    key_changed = np.zeros(max(0, len(batch) - 1), bool)
    for key in keys:
        key_changed |= np.asarray(pc.not_equal(batch[key][1:], batch[key][:-1]))
    bounds = [0, *(np.flatnonzero(key_changed) + 1).tolist(), len(batch)]
    return [slice(start, end) for start, end in pairwise(bounds) if start < end]


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], *keys: str
) -> Iterator[pa.RecordBatch]:
    """Yield one batch per run of equal keys, regardless of the input batch boundaries."""
    chunks = (
        batch[span] for batch in batches for span in find_group_slices(batch, keys)
    )
    for _, group in groupby(chunks, lambda chunk: [chunk[key][0] for key in keys]):
        yield from pa.Table.from_batches(group).combine_chunks().to_batches()
