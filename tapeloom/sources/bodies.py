"""Helpers for parsing response bodies in Python with memory usage independent of row count."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark.sql import SparkSession

ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 * 2**20

_CHUNK_BYTES = 2**18


def read_each(
    parse_fn: Callable[[bytes | None], Any], bodies: pa.Array, kind: pa.DataType
) -> pa.Array:
    """Apply ``parse_fn`` to each complete body and return an Arrow array of type ``kind``.

    Parsed Python objects are many times larger than the raw bodies, so they are converted to Arrow
    in chunks rather than buffered for the whole batch.
    """
    chunks, results, chunk_bytes = [], [], 0
    for value in bodies:
        body = value.as_py()
        results.append(parse_fn(body))
        chunk_bytes += len(body or b"")
        if chunk_bytes >= _CHUNK_BYTES:
            chunks.append(pa.array(results, kind))
            results, chunk_bytes = [], 0
    return pa.concat_arrays([*chunks, pa.array(results, kind)])


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit the Arrow batches sent to Python workers to :data:`BATCH_BYTES`.

    A worker holds two batches and their results in memory at a time. A body that exceeds the limit
    is not split. If the session already sets a limit, it is left unchanged.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is not None:
        yield
        return
    spark.conf.set(ARROW_BATCH_BYTES_KEY, BATCH_BYTES)
    try:
        yield
    finally:
        spark.conf.unset(ARROW_BATCH_BYTES_KEY)
