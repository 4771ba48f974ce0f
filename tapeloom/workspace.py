"""Manage job output folders and persist intermediate results so they survive executor loss."""

import datetime as dt
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tapeloom.sinks.files import Folder

SHARED_FOLDER_KEY = "spark.checkpoint.dir"

logger = logging.getLogger(__name__)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out; it gets a temporary folder instead.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(SHARED_FOLDER_KEY, None) or checkpoint_dir
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_KEY} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="tapeloom-")
    if checkpoint_dir is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def resolve_output_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a unique path under the shared folder."""
    if out_dir:
        return out_dir.rstrip("/")
    return f"{get_shared_folder(spark)}/tapeloom-{uuid.uuid4().hex}"


def new_run_folder(spark: SparkSession, out_dir: str | None) -> str:
    """Return a new ``<out_dir>/runs/<time>`` path, so runs never overwrite each other's output."""
    started_at = dt.datetime.now(dt.UTC)
    folder = (
        f"{resolve_output_folder(spark, out_dir)}/runs/{started_at:%Y%m%dT%H%M%S.%f}Z"
    )
    logger.info("writing to %s", folder)
    return folder


def get_latest_run_folder(spark: SparkSession, out_dir: str) -> str:
    """Return the folder of the most recently started run under ``out_dir``."""
    runs = Folder(spark, f"{out_dir}/runs")
    name = runs.last_name()
    if name is None:
        raise FileNotFoundError(f"no job has written to {runs.path}")
    return f"{runs.path}/{name}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


@contextmanager
def cached(*frames: DataFrame) -> Iterator[None]:
    """Cache ``frames`` while several outputs are written from them."""
    for df in frames:
        df.persist()
    try:
        yield
    finally:
        for df in reversed(frames):
            df.unpersist()


def run_concurrently(
    *steps: Callable[[], Any], sharing: Sequence[DataFrame] = ()
) -> list[Any]:
    """Run independent steps as concurrent Spark jobs, and return their results.

    This avoids leaving the cluster idle during a small write. The DataFrames in ``sharing`` are
    cached and materialised first. Any exception is raised only after all steps have finished.
    """
    spark = SparkSession.active()
    with cached(*sharing), ThreadPoolExecutor(len(steps)) as pool:
        for df in sharing:
            df.count()
        # Settings propagate to tasks as thread-local properties, so each step needs its own copy.
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
