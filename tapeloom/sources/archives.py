"""Reader for zipped tick history.

Spark has no zip codec or Big5 decoder, so a Python task opens each archive and numbers its lines.
The member is streamed twice to keep memory bounded regardless of its size: first to validate the
checksum and detect the encoding, both of which require a full read, and then to extract the lines.
Field splitting, casting and all downstream processing run in Spark.
"""

import codecs
import io
import lzma
import zipfile
import zlib
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tapeloom.functions.text import WHITESPACE
from tapeloom.sources.tables import is_answered, read_table
from tapeloom.sources.tape import LINE_FIELDS

CSV_FEED = "ticks_csv"
RPT_FEED = "ticks_rpt"

# CSV header names for date, product, expiry, time, price and quantity. Only quantity is optional.
CSV_HEADER = (
    "成交日期",
    "商品代號",
    "到期月份(週別)",
    "成交時間",
    "成交價格",
    "成交數量",
)

# Candidate encodings in priority order, mapped to their Python codecs.
ENCODINGS = {"utf-8": "utf-8-sig", "big5": "big5"}

BLOCK_LINES = 50_000

REJECT_COLUMNS = ("archive_id", "feed", "file_day", "line_no", "line", "reason")

# Errors zipfile raises for truncated, corrupt or encrypted archives and unsupported compression.
_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

_BLOCK_SCHEMA = pa.schema(
    {
        "archive_id": pa.int64(),
        "feed": pa.string(),
        "file_day": pa.date32(),
        "file_path": pa.string(),
        "field_places": pa.list_(pa.int32()),
        "lines": pa.list_(pa.struct({"line_no": pa.int64(), "line": pa.string()})),
        "outcome": pa.string(),
        "member_name": pa.string(),
        "member_encoding": pa.string(),
        "line_count": pa.int64(),
    }
)


def _validate_and_detect_encoding(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo | None
) -> str | None:
    """Detect the encoding of ``member``. Reads every member fully so that bad checksums raise."""
    decoders = {name: codecs.getincrementaldecoder(name)() for name in ENCODINGS}
    for entry in archive.infolist():
        with archive.open(entry) as stream:
            chunk = None
            while chunk != b"":
                chunk = stream.read(1 << 20)
                if entry is member:
                    decoders = {
                        name: decoder
                        for name, decoder in decoders.items()
                        if _can_decode(decoder, chunk)
                    }
    return next(iter(decoders), None)


def _can_decode(decoder: codecs.IncrementalDecoder, chunk: bytes) -> bool:
    try:
        decoder.decode(chunk, final=not chunk)
    except UnicodeDecodeError:
        return False
    return True


def _open_member_text(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo, encoding: str
) -> io.TextIOWrapper:
    return io.TextIOWrapper(archive.open(member), ENCODINGS[encoding], newline="\n")


def _get_field_indices(feed: str, header: str) -> list[int | None] | None:
    """Return the column index of each line field, or None if the header lacks a required field."""
    if feed == RPT_FEED:
        return list(range(len(LINE_FIELDS)))
    names = [name.strip(WHITESPACE) for name in header.split(",")]
    indices = [names.index(name) if name in names else None for name in CSV_HEADER]
    return None if None in indices[:-1] else indices


def _iter_archive_blocks(
    feed: str, body: bytes | None, containing: str | None
) -> Iterator[dict]:
    """Yield an archive's lines in blocks. Only the final block includes ``outcome``."""
    if body is None:
        yield {"outcome": "unanswered"}
        return
    suffix = ".rpt" if feed == RPT_FEED else ".csv"
    try:
        archive = zipfile.ZipFile(io.BytesIO(body))
        member = next(
            (m for m in archive.infolist() if m.filename.lower().endswith(suffix)), None
        )
        encoding = _validate_and_detect_encoding(archive, member)
    except _ZIP_ERRORS:
        yield {"outcome": "bad_zip"}
        return
    if member is None:
        yield {"outcome": "no_member"}
        return
    metadata = {"member_name": member.filename, "member_encoding": encoding}
    if encoding is None:
        yield {**metadata, "outcome": "bad_encoding"}
        return
    lines = (
        line
        for line in _open_member_text(archive, member, encoding)
        if line.lstrip(WHITESPACE)
    )
    indices = _get_field_indices(feed, next(lines, ""))
    if indices is None:
        yield {**metadata, "outcome": "bad_header"}
        return
    block, line_no = [], 0
    for line_no, line in enumerate(lines, 1):
        if containing is not None and containing in line:
            block.append((line_no, line.rstrip("\r\n")))
            if len(block) == BLOCK_LINES:
                yield {"field_places": indices, "lines": block}
                block = []
    yield {
        **metadata,
        "field_places": indices,
        "lines": block,
        "outcome": "ok",
        "line_count": line_no,
    }


def _extract_archive_batches(
    containing: str | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        blocks, buffered_line_count = [], 0
        for archive in batch.to_pylist():
            for block in _iter_archive_blocks(
                archive["feed"], archive.pop("body"), containing
            ):
                blocks.append(archive | block)
                buffered_line_count += len(block.get("lines", ()))
                if buffered_line_count >= BLOCK_LINES:
                    yield pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)
                    blocks, buffered_line_count = [], 0
        yield pa.RecordBatch.from_pylist(blocks, _BLOCK_SCHEMA)


def read_archives(spark: SparkSession, data_dir: str, *feeds: str) -> DataFrame:
    """Read the ingested tick archives for the given feeds."""
    return read_table(spark, data_dir, "tick_archives").where(
        F.col("feed").isin(*feeds)
    )


def open_archives(archives_df: DataFrame, containing: str | None = "") -> DataFrame:
    """Unzip and decode archives into blocks of lines.

    The result is the input to :func:`build_archive_inventory` and :func:`extract_archive_lines`.

    Only lines with the substring ``containing`` are emitted; None emits no lines. Spark cannot push
    a predicate down into a Python task, so single-product jobs use this to skip other products.
    """
    body = F.when(is_answered(), F.col("body")).alias("body")
    return archives_df.select(
        "archive_id", "feed", "file_day", "file_path", body
    ).mapInArrow(
        partial(_extract_archive_batches, containing), from_arrow_schema(_BLOCK_SCHEMA)
    )


def build_archive_inventory(blocks_df: DataFrame) -> DataFrame:
    """Return one summary row per opened archive.

    ``outcome`` is ``ok`` or a failure reason: ``unanswered``, ``bad_zip``, ``no_member``,
    ``bad_encoding`` or ``bad_header``.
    """
    return blocks_df.where(F.isnotnull("outcome")).drop("field_places", "lines")


def extract_archive_lines(blocks_df: DataFrame) -> DataFrame:
    """Return one row per line of each readable archive, with its text and raw tape fields."""
    return _split_line_fields(blocks_df, F.inline("lines")).drop("outcome")


def extract_lines_and_failures(blocks_df: DataFrame) -> DataFrame:
    """Like :func:`extract_archive_lines`, plus a null-line ``failure`` row per failed archive."""
    df = _split_line_fields(blocks_df, F.inline_outer("lines"))
    df = df.withColumn("failure", F.nullif("outcome", F.lit("ok"))).drop("outcome")
    return df.dropna(how="all", subset=["line_no", "failure"])


def _split_line_fields(blocks_df: DataFrame, lines: Column) -> DataFrame:
    archive_cols = ["archive_id", "feed", "file_day", "outcome"]
    fields = (
        F.get("cells", F.get("field_places", index)).alias(name)
        for index, name in enumerate(LINE_FIELDS)
    )
    cells_df = blocks_df.select(*archive_cols, "field_places", lines).withColumn(
        "cells", F.split("line", ",")
    )
    return cells_df.select(*archive_cols, "line_no", "line", *fields)


def build_archive_rejects(
    inventory_df: DataFrame, invalid_lines_df: DataFrame | None = None
) -> DataFrame:
    """Build quarantine rows for unreadable archives and for invalid lines with a ``reason``.

    ``line_no`` and ``line`` are null when the whole archive is rejected.
    """
    rejects_df = inventory_df.where(F.col("outcome") != "ok").select(
        "archive_id",
        "feed",
        "file_day",
        F.lit(None).cast("bigint").alias("line_no"),
        F.lit(None).cast("string").alias("line"),
        F.col("outcome").alias("reason"),
    )
    return (
        rejects_df
        if invalid_lines_df is None
        else rejects_df.union(invalid_lines_df.select(*REJECT_COLUMNS))
    )
