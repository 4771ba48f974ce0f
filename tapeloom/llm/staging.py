"""Staging tables in the shared folder: computed once, compressed and resilient to executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from tapeloom.sinks.files import Folder
from tapeloom.workspace import get_shared_folder

# A row can hold megabytes, so keep row groups small and check their size from the first row.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(8 << 20),
    "parquet.page.size.row.check.min": "1",
    "parquet.page.size.row.check.max": "100",
}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a temporary folder inside the shared folder."""
    return Folder(spark, get_shared_folder(spark)).draft()


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Write ``df`` to a new table in ``folder`` (default: the shared folder) and read it back.

    Upstream shuffle files are not needed after the write, so Spark is set to clean them up eagerly.
    """
    spark = df.sparkSession
    path = f"{folder or get_shared_folder(spark)}/staged-{uuid.uuid4().hex}"
    with _override_conf(spark, _SHUFFLE_CLEANUP_CONF, "true"):
        df.write.options(**_PARQUET_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def _override_conf(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)
