"""Parquet writers for a run's output directory. Table writers read back and return their output."""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def collect_distinct_dates(
    df: DataFrame, date_col: Column | str
) -> list[dt.date | None]:
    """Collect a column's distinct dates. The result is bounded by date range, not row count."""
    return [row[0] for row in df.select(date_col).distinct().collect()]


def write_table(
    df: DataFrame, run_dir: str, name: str, partition_by: str | None = None
) -> DataFrame:
    """Write the table ``<run_dir>/<name>``, optionally partitioned by a column."""
    path = f"{run_dir}/{name}"
    # Rebalance so that small partitions produce one file and large ones are split across tasks.
    output_df = df if partition_by is None else df.hint("rebalance", partition_by)
    output_df.write.parquet(path, partitionBy=partition_by)
    return _read_back(df, path)


def write_by_status(
    df: DataFrame, run_dir: str, name: str, is_valid: Column
) -> DataFrame:
    """Write rows to ``status=passed`` or ``status=quarantined`` in one pass, without a shuffle."""
    path = f"{run_dir}/{name}"
    status = F.when(is_valid, "passed").otherwise("quarantined")
    df.withColumn("status", status).write.parquet(path, partitionBy="status")
    return _read_back(df, path)


def write_quarantine(rejects_df: DataFrame, run_dir: str) -> None:
    """Write a run's ``quarantine`` table, rebalancing first to avoid one small file per task."""
    rejects_df.hint("rebalance").write.parquet(f"{run_dir}/quarantine")


def _read_back(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.schema(df.schema).parquet(path).select(df.columns)
