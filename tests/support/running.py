"""Helpers for running jobs in tests."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pytest
from pyspark.errors import StreamingQueryException

# Keep small inputs split across many partitions and Arrow batches, and use shuffle joins.
CLUSTER_LIKE_CONF = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
}


@contextmanager
def changed_settings(spark, values):
    original_conf = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


def with_row_counter(df, accumulator):
    """Return the same rows, adding their count to an accumulator each time Spark computes them."""

    def count_rows(batches):
        for batch in batches:
            accumulator.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema)


def run_concurrently(request, run_job, *args):
    """Yield ``run_job`` futures for the requesting class's selected tests, keyed by ``name``.

    Jobs run concurrently because Spark planning and scheduling dominate runtime on small tables.
    """
    tests = [item for item in request.session.items if item.cls is request.cls]
    names = [test.callspec.params["name"] for test in tests]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(run_job, *args, name) for name in dict.fromkeys(names)}
    pool.shutdown(cancel_futures=True)


class SimulatedCrash(BaseException):
    """Simulate an abrupt process exit that ``except Exception`` cannot catch."""


@contextmanager
def stopping(owner, name, when=lambda *args: True, in_stream=False):
    """Inject a crash just before a matching call to ``owner.name`` and assert the block raises."""
    original = getattr(owner, name)
    # Only Exception subclasses propagate from a streaming micro-batch back to Spark.
    injected_error, expected_error = (
        (RuntimeError, StreamingQueryException)
        if in_stream
        else (SimulatedCrash, SimulatedCrash)
    )

    def raise_or_delegate(*args, **kwargs):
        if when(*args):
            raise injected_error("stopped by the test")
        return original(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        expected_error, match="stopped by the test"
    ):
        patch.setattr(owner, name, raise_or_delegate)
        yield
