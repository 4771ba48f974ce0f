"""Ingestion of a collector's landing files into the input tables."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tapeloom.operators.series import with_row_ids
from tapeloom.sinks.tables import write_table
from tapeloom.sources.landing import (
    FILE_NAME_PATTERNS,
    LANDING_ROOT,
    list_landing_files,
    with_bodies,
)
from tapeloom.sources.tables import SCHEMAS, has_table, scan_table
from tapeloom.workspace import checkpoint, new_run_folder, run_concurrently

_FETCH_ORDER = ["fetched_at", "file_path"]


def take_in_files(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    refetches: bool = False,
) -> DataFrame:
    """Append landed report and archive files to the input tables, creating the tables if needed.

    ``landing_dir`` defaults to ``<data_dir>/landing``; see :mod:`tapeloom.sources.landing` for its
    layout. Each file is stored byte for byte as a successful response, with IDs assigned in order
    of save time. Each path is ingested once, or again after every new save if ``refetches`` is set.
    Unrecognised paths are written to ``skipped_paths``. Returns one summary row per table row.
    """
    landing_dir = landing_dir or f"{data_dir}/{LANDING_ROOT}"
    files = checkpoint(list_landing_files(spark, landing_dir))
    skipped_paths = files.filter(F.isnull("table_name")).select("file_path")
    write_table(skipped_paths, new_run_folder(spark, data_dir), "skipped_paths")
    dedup_key = _FETCH_ORDER if refetches else ["file_path"]
    append_to_table = partial(
        _append_new_files, files, landing_dir, data_dir, dedup_key
    )
    run_concurrently(*(partial(append_to_table, table) for table in FILE_NAME_PATTERNS))
    return reduce(
        DataFrame.union,
        (
            _summarise_table_files(spark, data_dir, table)
            for table in FILE_NAME_PATTERNS
        ),
    )


def _append_new_files(
    files: DataFrame, landing_dir: str, data_dir: str, key: list[str], table: str
) -> None:
    """Append the files that are not yet in ``table``.

    Deduplication and ID assignment use only listing metadata, so only new files are read.
    """
    spark = files.sparkSession
    schema = StructType.fromDDL(SCHEMAS[table])
    new_files = files.filter(F.col("table_name") == table)
    id_column = schema.names[0]
    last_id = 0
    if has_table(spark, data_dir, table):
        existing_df = scan_table(spark, data_dir, table)
        last_id = existing_df.agg(F.max(id_column)).first()[0] or 0
        new_files = new_files.join(existing_df, key, "anti")
    df = with_bodies(
        with_row_ids(new_files, _FETCH_ORDER, id_column, last_id), landing_dir
    ).withColumns(
        {
            "file_day": F.col("day"),
            "request_day": F.col("day"),
            "http_status": F.lit(200),
        }
    )
    typed_df = df.select(*(F.col(field.name).cast(field.dataType) for field in schema))
    typed_df.write.parquet(f"{data_dir}/{table}.parquet", mode="append")


def _summarise_table_files(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    df = scan_table(spark, data_dir, table).withColumnRenamed("request_day", "file_day")
    market_id = (
        F.col("market_id") if "market_id" in df.columns else F.lit(None).cast("bigint")
    )
    body = F.col("body").cast("binary")
    return df.select(
        "file_path",
        F.lit(table).alias("table_name"),
        "feed",
        market_id.alias("market_id"),
        "file_day",
        F.octet_length(body).cast("bigint").alias("byte_count"),
        F.sha2(body, 256).alias("body_sha256"),
    )
