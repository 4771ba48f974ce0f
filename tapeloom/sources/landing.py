"""Reader for files that a collector saved as ``<feed>/<number>/<name>`` in a landing directory.

The file name determines the date and the table. The number is a report's market ID or an archive's
part number. Tasks list and read the files with ``pyarrow.fs`` because Spark's file source holds the
entire listing in one process and skips empty files, which also count as responses.
"""

from collections.abc import Iterable, Iterator
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tapeloom.functions.clock import compact_date
from tapeloom.sinks.files import Folder

EXCHANGE_TIMEZONE = "Asia/Taipei"

# File name regex for each table.
FILE_NAME_PATTERNS = {
    "html_payloads": r"[0-9]{8}\.html",
    "json_payloads": r"[0-9]{8}\.json",
    "vix_payloads": r"[0-9]{8}\.txt",
    "tick_archives": r"Daily_[0-9]{4}_[0-9]{2}_[0-9]{2}\.zip",
}

# Prefix of every file_path, regardless of the landing directory's actual location.
LANDING_ROOT = "landing"

_FOLDER_PATTERN = rf"^{LANDING_ROOT}/[a-z_]+/[0-9]{{1,18}}/"
_BATCH_BYTES = 16 * 2**20
_LISTING_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "is_file": pa.bool_(),
        "saved_in_utc": pa.timestamp("us"),
    }
)


def with_path_metadata(files_df: DataFrame) -> DataFrame:
    """Add columns parsed from ``file_path``; ``table_name`` is null for unrecognized paths."""
    path = F.col("file_path")
    parts = F.split("file_path", "/")
    day = compact_date(F.regexp_replace(F.get(parts, 3), "[^0-9]", ""))
    table_matches = (
        F.when(path.rlike(rf"{_FOLDER_PATTERN}{pattern}\z"), table)
        for table, pattern in FILE_NAME_PATTERNS.items()
    )
    return files_df.withColumns(
        {
            "table_name": F.when(day.isNotNull(), F.coalesce(*table_matches)),
            "feed": F.get(parts, 1),
            "market_id": F.get(parts, 2).try_cast("bigint"),
            "day": day,
        }
    )


def list_landing_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List files with :func:`with_path_metadata` columns and their mtime as ``fetched_at``."""
    uri = Folder(spark, landing_dir).uri()
    num_partitions = spark.sparkContext.defaultParallelism
    schema = from_arrow_schema(_LISTING_SCHEMA, prefer_timestamp_ntz=True)
    root_cols = F.lit(LANDING_ROOT).alias("file_path"), F.lit(False).alias("is_file")
    entries_df = spark.range(1, numPartitions=1).select(*root_cols)
    for is_last_level in (False, False, True):
        expanded_df = entries_df.mapInArrow(
            partial(_expand_folders, uri, is_last_level), schema
        )
        entries_df = expanded_df.repartition(num_partitions, "file_path")
    fetched_at = F.convert_timezone(
        F.lit("UTC"), F.lit(EXCHANGE_TIMEZONE), "saved_in_utc"
    )
    files_df = entries_df.where("is_file").select(
        "file_path", fetched_at.alias("fetched_at")
    )
    return with_path_metadata(files_df)


def with_bodies(files_df: DataFrame, landing_dir: str) -> DataFrame:
    """Add each file's contents as a binary ``body`` column."""
    uri = Folder(files_df.sparkSession, landing_dir).uri()
    schema = files_df.withColumn("body", F.lit(b"")).schema.toNullable()
    # Repartition explicitly: listing rows are tiny, so Spark would coalesce them into a few tasks.
    repartitioned_df = files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, "file_path"
    )
    return repartitioned_df.mapInArrow(partial(_read_files, uri), schema)


def _expand_folders(
    uri: str, recursive: bool, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each directory row with its entries, passing file rows through unchanged."""
    fs, root = FileSystem.from_uri(uri)
    for batch in batches:
        for entry in batch.to_pylist():
            if entry["is_file"]:
                yield pa.RecordBatch.from_pylist([entry], _LISTING_SCHEMA)
                continue
            selector = FileSelector(
                root + entry["file_path"].removeprefix(LANDING_ROOT), True, recursive
            )
            children = [
                (
                    LANDING_ROOT + info.path.removeprefix(root),
                    info.is_file,
                    (info.mtime_ns or 0) // 1000,
                )
                for info in fs.get_file_info(selector)
            ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(children, pa.struct(_LISTING_SCHEMA))
            )


def _read_files(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, root = FileSystem.from_uri(uri)
    for batch in batches:
        bodies, buffered_bytes = [], 0
        for end, path in enumerate(batch["file_path"].to_pylist(), 1):
            with fs.open_input_file(root + path.removeprefix(LANDING_ROOT)) as file:
                bodies.append(file.read())
            buffered_bytes += len(bodies[-1])
            if buffered_bytes >= _BATCH_BYTES or end == len(batch):
                yield batch[end - len(bodies) : end].append_column(
                    "body", pa.array(bodies)
                )
                bodies, buffered_bytes = [], 0
