"""Read and write a corpus as binary files of token ids, ordered by ``doc_id``.

Ids are replaced by their corpus-wide frequency rank, so the 256 most frequent take one byte each,
and encoded with :mod:`~tapeloom.llm.vbyte`. All numbers are little-endian.

    file   ``TLTOKEN1``, the number of ranks (int64), each rank's token id (uint32), then blocks
    block  the number of documents (int64); the document ids (int64 each); their token counts
           (int64 each); their null-id flags (one byte each); the control bytes; the data bytes

File names in ``<folder>/tokens`` sort in document order. The Parquet table ``<folder>/index``
records each block's ``file``, byte ``offset`` and ``size``, and its global token offset as
``start``. The index is written last, so its presence marks the output as complete.
"""

import uuid
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.llm import vbyte
from tapeloom.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    iter_rows,
    split_text_batches,
)
from tapeloom.llm.staging import scratch_folder, materialize
from tapeloom.llm.tokens import BroadcastEncoder
from tapeloom.operators.series import Series
from tapeloom.sinks.files import Folder

MAGIC = b"TLTOKEN1"

_BLOCK_SCHEMA = (
    "place bigint, n_docs bigint, n_tokens bigint, block binary, "
    "token_ids array<bigint>, token_counts array<bigint>"
)
_INDEX_SCHEMA = "file string, offset bigint, size bigint, n_tokens bigint"


def write_token_files(
    docs: DataFrame, folder: str, end_id: int, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, write the files and return their index.

    ``folder`` must be new and accessible to both Spark and ``pyarrow.fs``. Only ``doc_id`` and
    ``text`` are read. Null or empty text is encoded as just ``end_id``. Null ids sort first; rows
    with duplicate ids are all written, ordered by text hash. Empty input produces an empty index.
    """
    spark = docs.sparkSession
    target = Folder(spark, folder)
    if target.names():
        raise FileExistsError(folder)
    sort_keys = ["doc_id", F.xxhash64("text")]
    sorted_docs = (
        docs.select(F.col("doc_id").cast("bigint"), "text")
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("place", F.monotonically_increasing_id())
    )
    encode = partial(_encode_blocks, BroadcastEncoder(spark, tokenizer_file), end_id)
    with scratch_folder(spark) as scratch:
        blocks = materialize(sorted_docs.mapInArrow(encode, _BLOCK_SCHEMA), scratch)
        write = partial(_write_files, target.uri(), _rank_ids_by_frequency(blocks))
        index_entries = materialize(
            blocks.drop("token_counts").mapInArrow(write, _INDEX_SCHEMA), scratch
        )
        index = Series.cut(index_entries, (), ["file", "offset"]).with_total_before(
            "n_tokens", "start"
        )
        index.select(*index_entries.columns, "start").write.parquet(f"{folder}/index")
    return spark.read.parquet(f"{folder}/index")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read documents as ``doc_id``, ``start``, ``n_tokens`` and ``ids`` (little-endian uint32)."""
    index = spark.read.parquet(f"{folder}/index")
    n_partitions = max(
        spark.sparkContext.defaultParallelism, index.select("file").distinct().count()
    )
    return (
        index.repartitionByRange(n_partitions, "start")
        .sortWithinPartitions("start")
        .mapInArrow(
            partial(_read_blocks, Folder(spark, folder).uri()),
            "doc_id bigint, start bigint, n_tokens bigint, ids binary",
        )
    )


def _serialize_block(
    doc_ids: pa.Array, lengths: np.ndarray, ranks: np.ndarray
) -> bytes:
    header = np.concatenate([[len(lengths)], doc_ids.fill_null(0), lengths]).astype(
        "<i8"
    )
    is_null = doc_ids.is_null().to_numpy(zero_copy_only=False)
    return b"".join([header, is_null, *vbyte.encode(ranks)])


def _parse_block(block: bytes) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    n_docs = int.from_bytes(block[:8], "little")
    doc_ids, lengths = np.frombuffer(block, "<i8", 2 * n_docs, 8).reshape(2, n_docs)
    n_tokens = int(lengths.sum())
    payload = np.frombuffer(block, np.uint8, offset=8 + 16 * n_docs)
    is_null, control, data = np.split(
        payload, [n_docs, n_docs + vbyte.control_size(n_tokens)]
    )
    return (
        pa.array(doc_ids, mask=is_null > 0),
        lengths,
        vbyte.decode(control, data, n_tokens),
    )


def _encode_blocks(
    encoder: BroadcastEncoder, end_id: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Encode blocks with block-local frequency ranks, as global ranks are not yet known."""
    for batch in split_text_batches(batches):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids, offsets[1:], end_id)
        counts = np.bincount(ids)
        ids_by_rank = np.argsort(-counts)[: np.count_nonzero(counts)]
        block = _serialize_block(
            batch["doc_id"], np.diff(offsets) + 1, _invert_ranking(ids_by_rank)[ids]
        )
        yield pa.record_batch(
            {
                "place": batch["place"][:1],
                "n_docs": [len(batch)],
                "n_tokens": [len(ids)],
                "block": [block],
                "token_ids": [ids_by_rank],
                "token_counts": [counts[ids_by_rank]],
            }
        )


def _rank_ids_by_frequency(blocks: DataFrame) -> np.ndarray:
    """Collect the token ids in use, most frequent first. The vocabulary size bounds the result."""
    counts = blocks.select(F.inline(F.arrays_zip("token_ids", "token_counts")))
    totals = counts.groupBy("token_ids").sum("token_counts").collect()
    return np.array(
        [row[0] for row in sorted(totals, key=lambda row: (-row[1], row[0]))], "<u4"
    )


def _invert_ranking(ids_by_rank: np.ndarray) -> np.ndarray:
    ranks = np.zeros(ids_by_rank.max(initial=0) + 1, np.uint32)
    ranks[ids_by_rank] = np.arange(len(ids_by_rank))
    return ranks


def _write_files(
    uri: str, ids_by_rank: np.ndarray, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each run of consecutive blocks to one file. Task retries are idempotent."""
    fs, folder = FileSystem.from_uri(f"{uri}/tokens")
    fs.create_dir(folder)
    ranks_by_id = _invert_ranking(ids_by_rank)
    for name, blocks in groupby(
        _with_file_names(iter_rows(batches, 1)), itemgetter("file")
    ):
        temp_path = f"{folder}/_draft-{uuid.uuid4().hex}"
        index_entries = []
        with fs.open_output_stream(temp_path) as out:
            out.write(
                MAGIC + len(ids_by_rank).to_bytes(8, "little") + ids_by_rank.tobytes()
            )
            for row in blocks:
                doc_ids, lengths, local_ranks = _parse_block(row["block"])
                block = _serialize_block(
                    doc_ids, lengths, ranks_by_id[row["token_ids"]][local_ranks]
                )
                index_entries.append(
                    dict(
                        file=name,
                        offset=out.tell(),
                        size=len(block),
                        n_tokens=row["n_tokens"],
                    )
                )
                out.write(block)
        fs.move(temp_path, f"{folder}/{name}")
        yield pa.RecordBatch.from_pylist(index_entries)


def _with_file_names(blocks: Iterable[dict]) -> Iterator[dict]:
    name = next_position = None
    for block in blocks:
        if block["place"] != next_position:
            name = f"{block['place']:016x}.tok"
        next_position = block["place"] + block["n_docs"]
        yield block | {"file": name}


def _read_blocks(
    uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(f"{uri}/tokens")
    for name, blocks in groupby(iter_rows(batches), itemgetter("file")):
        with fs.open_input_file(f"{folder}/{name}") as file:
            if file.read(len(MAGIC)) != MAGIC:
                raise ValueError(f"{folder}/{name} is not a token file")
            n_ranks = int.from_bytes(file.read(8), "little")
            ids_by_rank = np.frombuffer(file.read(4 * n_ranks), "<u4")
            for block in blocks:
                doc_ids, lengths, ranks = _parse_block(
                    file.read_at(block["size"], block["offset"])
                )
                offsets = lengths_to_offsets(lengths)
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids,
                        "start": block["start"] + offsets[:-1],
                        "n_tokens": lengths,
                        "ids": pack_binary(ids_by_rank[ranks], offsets),
                    }
                )
