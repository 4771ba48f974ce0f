"""Batch sequences by length, using bucket boundaries that minimize padding."""

from collections.abc import Mapping

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.llm.arrays import lengths_to_offsets
from tapeloom.llm.staging import materialize
from tapeloom.llm.tokens import BroadcastEncoder
from tapeloom.operators.series import Series

MAX_LENGTH = 4096
N_BUCKETS = 16
BATCH_TOKENS = 65_536

_ID_BYTES = 4


def compute_token_lengths(
    docs: DataFrame, tokenizer_file: str | None = None
) -> DataFrame:
    """Return each row's ``doc_id`` and ``n_tokens``: its text tokens, if any, plus an EOS token."""
    n_tokens = BroadcastEncoder(docs.sparkSession, tokenizer_file).count("text") + 1
    return docs.select("doc_id", n_tokens.alias("n_tokens"))


def batch_by_length(
    lengths: DataFrame,
    max_length: int = MAX_LENGTH,
    n_buckets: int = N_BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Assign all tokens to padded batches, given rows with ``doc_id`` and ``n_tokens``.

    Documents are split into sequences of at most ``max_length`` tokens. The result has one row per
    sequence: ``doc_id``, ``copy_no``, its ``start`` and ``n_tokens``, the ``bucket_length`` it is
    padded to, its ``batch_no`` within the bucket and its ``slot`` within the batch. A batch holds
    at most ``batch_tokens`` including padding, and only a bucket's last batch can be partial.

    Sequences are shuffled deterministically by hash within each bucket. Rows with duplicate ids,
    including null, are all packed and distinguished by ``copy_no``. Rows with a null or zero length
    are skipped. Other columns are ignored.
    """
    if not 0 < max_length <= batch_tokens or n_buckets < 1:
        raise ValueError("need 0 < max_length <= batch_tokens, and at least one bucket")
    sequences = _split_into_sequences(lengths, max_length)
    # Safe to collect: lengths range from 1 to max_length, which bounds the histogram size.
    histogram = dict(sequences.groupBy("n_tokens").count().collect())
    bounds = F.lit(optimal_bucket_bounds(histogram, n_buckets)).cast("array<bigint>")
    bucketed = sequences.withColumns(
        {
            "bucket_length": F.get(
                F.filter(bounds, lambda bound: bound >= F.col("n_tokens")), 0
            ),
            "lot": F.xxhash64("doc_id", "copy_no", "start", F.lit(seed)),
            "one": F.lit(1),
        }
    )
    series = Series.cut(
        bucketed, ["bucket_length"], ["lot", "doc_id", "copy_no", "start"]
    )
    batch_size_sql = f"({batch_tokens} div bucket_length)"
    return series.with_total_before("one", "number").select(
        *sequences.columns,
        "bucket_length",
        F.expr(f"number div {batch_size_sql}").alias("batch_no"),
        F.expr(f"number % {batch_size_sql}").alias("slot"),
    )


def build_padded_batches(
    tokens: DataFrame,
    pad_id: int,
    max_length: int = MAX_LENGTH,
    n_buckets: int = N_BUCKETS,
    batch_tokens: int = BATCH_TOKENS,
    seed: int = 0,
) -> DataFrame:
    """Build one row per :func:`batch_by_length` batch from the output of ``read_token_files``.

    ``input_ids`` is a little-endian uint32 matrix with one row of ``bucket_length`` ids per entry
    in ``sequences``. Each entry holds the sequence's ``doc_id``, its ``start`` offset in that
    document, and its ``n_tokens`` before padding.

    Documents are keyed by their ``start`` offset in the corpus, so ``doc_id`` may be null or
    duplicated. Other columns are ignored, and empty input produces no batches.
    """
    docs = tokens.select(F.col("start").alias("document"), "doc_id", "n_tokens", "ids")
    lengths = docs.select(F.col("document").alias("doc_id"), "n_tokens")
    plan = batch_by_length(lengths, max_length, n_buckets, batch_tokens, seed)
    token_ids = F.substring(
        "ids", F.col("start") * _ID_BYTES + 1, max_length * _ID_BYTES
    )
    # Split before the join so that each token id is shuffled once, regardless of document length.
    sequences = docs.withColumn(
        "start", _explode_sequence_starts("n_tokens", max_length)
    ).withColumn("ids", token_ids)
    padding = F.lit(pad_id.to_bytes(_ID_BYTES, "little"))
    padded_sequence = F.struct(
        "slot",
        F.struct("doc_id", "start", "n_tokens").alias("sequence"),
        F.rpad("ids", (F.col("bucket_length") * _ID_BYTES).cast("int"), padding).alias(
            "ids"
        ),
    )
    return (
        sequences.drop("n_tokens")
        .join(plan.withColumnRenamed("doc_id", "document"), ["document", "start"])
        .groupBy("bucket_length", "batch_no")
        .agg(F.sort_array(F.collect_list(padded_sequence)).alias("lines"))
        .select(
            "bucket_length",
            "batch_no",
            F.col("lines.sequence").alias("sequences"),
            _concat_binary(F.col("lines.ids")).alias("input_ids"),
        )
    )


def optimal_bucket_bounds(histogram: Mapping[int, int], n_buckets: int) -> list[int]:
    """Return up to ``n_buckets`` ascending bucket lengths that minimize total padding."""
    lengths = sorted(histogram)
    cum_counts = lengths_to_offsets([histogram[length] for length in lengths])
    # DP tables of minimum padded size and last bucket start, by [extra buckets, lengths covered].
    costs = np.zeros((n_buckets, len(cum_counts)), np.int64)
    starts = np.zeros_like(costs)
    for end, length in enumerate(lengths, start=1):
        candidates = costs[:-1, :end] + length * (cum_counts[end] - cum_counts[:end])
        costs[0, end] = length * cum_counts[end]
        costs[1:, end], starts[1:, end] = candidates.min(axis=1), candidates.argmin(
            axis=1
        )
    bounds, end = [], len(lengths)
    while end:
        bounds.append(lengths[end - 1])
        end = starts[n_buckets - len(bounds), end]
    return bounds[::-1]


def _split_into_sequences(lengths: DataFrame, max_length: int) -> DataFrame:
    doc_lengths = materialize(
        lengths.select("doc_id", F.col("n_tokens").cast("bigint").alias("total"))
    )
    non_empty = doc_lengths.filter(F.col("total") > 0).withColumns(
        {"document": F.struct("doc_id"), "one": F.lit(1)}
    )
    numbered = Series.cut(non_empty, ["document"], ["total"]).with_total_before(
        "one", "copy_no"
    )
    n_tokens = F.least(F.col("total") - F.col("start"), F.lit(max_length))
    sequences = numbered.withColumn(
        "start", _explode_sequence_starts("total", max_length)
    )
    return materialize(
        sequences.select("doc_id", "copy_no", "start", n_tokens.alias("n_tokens"))
    )


def _explode_sequence_starts(length_col: str, max_length: int) -> Column:
    """Explode a document of ``length_col`` tokens into one row per sequence start offset."""
    return F.explode(F.sequence(F.lit(0), F.col(length_col) - 1, F.lit(max_length)))


def _concat_binary(parts: Column) -> Column:
    """Concatenate an array of binaries via hex, since Spark only joins strings in linear time."""
    return F.unhex(F.array_join(F.transform(parts, lambda part: F.hex(part)), ""))
