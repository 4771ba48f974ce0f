"""Corpus sharding, with corpus-wide key counts returned to each shard.

Joining every n-gram with its count would shuffle a row per word, and skew all occurrences of a
common phrase onto one task. Instead, each shard pre-aggregates its keys and sends them as sorted,
packed ranges to the buckets that own them. Each bucket returns only the totals, in the same order.
Even a hot key reaches its bucket at most once per shard.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.llm.arrays import PIECE_BYTES, change_mask, pack_binary, unpack_binary
from tapeloom.workspace import checkpoint

SHARD = "shard"

# Totals saturate at this value, which means "this many or more".
MAX_COUNT = 2**32 - 1

_SHARDS_PER_BUCKET = 3

# Per-row overhead, so that rows without text still count toward the shard size.
_ROW_BYTES = 32


class KeyedShard(Protocol):
    """The interface to a shard's rows used by :meth:`Shards.with_totals`."""

    keys: np.ndarray
    """Uniformly distributed 64-bit keys; may contain duplicates."""

    weights: np.ndarray | None
    """The occurrence count for each key, or ``None`` to count each once."""

    def finish(self, totals: np.ndarray) -> pa.Table:
        """Build the shard's result from the corpus-wide total weight of each of ``keys``."""


@dataclass(frozen=True)
class Shards:
    """Rows with a ``shard`` id below ``count``. Each shard is small enough to process in memory."""

    rows: DataFrame
    count: int

    @classmethod
    def deal(cls, docs: DataFrame, shard_bytes: int = PIECE_BYTES) -> "Shards":
        """Partition rows into shards, choosing the shard count from the total ``text`` size.

        Rows are hash-partitioned on ``doc_id`` and text, so duplicate texts spread across shards
        and task retries produce the same assignment. If the duplicates of one row would overflow a
        shard, rows are partitioned by position instead. That is nondeterministic across reads, so
        the result is checkpointed in that case.
        """
        row_hash = F.xxhash64("doc_id", "text")
        row_bytes = F.zeroifnull(F.octet_length("text")) + _ROW_BYTES
        group_sizes = docs.groupBy(row_hash).agg(
            F.sum(row_bytes).alias("size"),
            (F.sum(row_bytes) - F.max(row_bytes)).alias("repeats"),
        )
        total_bytes, max_duplicate_bytes = (
            group_sizes.agg(F.sum("size"), F.max("repeats")).fillna(0).first()
        )
        parallelism = docs.sparkSession.sparkContext.defaultParallelism
        n_shards = max(parallelism, math.ceil(total_bytes / shard_bytes))

        def assign_shards(shard_key: Column) -> DataFrame:
            return docs.withColumn(
                SHARD, F.pmod(shard_key, F.lit(n_shards)).cast("int")
            )

        if max_duplicate_bytes <= shard_bytes:
            return cls(assign_shards(row_hash), n_shards)
        return cls(
            checkpoint(assign_shards(F.xxhash64(F.monotonically_increasing_id()))),
            n_shards,
        )

    def with_totals(
        self,
        shard_factory: Callable[[pa.Table], KeyedShard],
        schema: str,
        key_type: type = np.uint64,
    ) -> DataFrame:
        """Count keys from ``shard_factory`` across all shards, then call each shard's ``finish``.

        Using ``np.uint32`` as ``key_type`` halves the shuffled key bytes, but about one key in two
        thousand collides with another and shares its total. Totals are never underestimated, and
        equal keys always get equal totals.
        """
        bucket_bits = max(1, math.ceil(math.log2(self.count / _SHARDS_PER_BUCKET)))
        dropped_bits = max(0, 64 - bucket_bits - np.iinfo(key_type).bits)

        def count_shard_keys(rows: pa.Table) -> pa.Table:
            shard = shard_factory(rows)
            keys, _, counts = _sum_weights_by_key(
                shard.keys >> dropped_bits, shard.weights
            )
            buckets = keys >> (64 - bucket_bits - dropped_bits)
            bucket_starts = np.flatnonzero(change_mask(buckets))
            offsets = np.append(bucket_starts, len(keys))
            return pa.table(
                {
                    SHARD: pa.repeat(rows[SHARD][0], len(bucket_starts)),
                    "bucket": buckets[bucket_starts].astype(np.int32),
                    "keys": pack_binary(keys.astype(key_type), offsets),
                    "counts": pack_binary(counts, offsets),
                }
            )

        def merge_counts(partials: pa.Table) -> pa.Table:
            keys, offsets = unpack_binary(partials["keys"], key_type)
            _, inverse, totals = _sum_weights_by_key(
                keys, unpack_binary(partials["counts"], np.uint32)[0]
            )
            packed_totals = pack_binary(totals[inverse], offsets)
            return partials.select([SHARD, "bucket"]).append_column(
                "totals", packed_totals
            )

        def finish_shard(rows: pa.Table, bucket_totals: pa.Table) -> pa.Table:
            shard = shard_factory(rows)
            _, inverse = np.unique(shard.keys >> dropped_bits, return_inverse=True)
            totals, _ = unpack_binary(
                bucket_totals.sort_by("bucket")["totals"], np.uint32
            )
            return shard.finish(totals[inverse])

        by_shard = self.rows.groupBy(SHARD)
        bucket_totals = (
            by_shard.applyInArrow(
                count_shard_keys, f"{SHARD} int, bucket int, keys binary, counts binary"
            )
            .groupBy("bucket")
            .applyInArrow(merge_counts, f"{SHARD} int, bucket int, totals binary")
        )
        return by_shard.cogroup(bucket_totals.groupBy(SHARD)).applyInArrow(
            finish_shard, schema
        )


def _sum_weights_by_key(
    keys: np.ndarray, weights: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted unique keys, the inverse indices, and each unique key's total weight."""
    unique_keys, inverse = np.unique(keys, return_inverse=True)
    return (
        unique_keys,
        inverse,
        np.minimum(np.bincount(inverse, weights), MAX_COUNT).astype(np.uint32),
    )
