"""Mix data sources to target weights using systematic sampling.

Every document in a source has the same expected number of copies. The cumulative sum of these
values, shifted by one random offset per source, assigns each document an interval, and the document
is sampled once per integer in that interval. Documents are sorted by size, so a source's sampled
size differs from its target by less than the size of its largest document.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.llm.columns import temp_column_name
from tapeloom.llm.staging import materialize
from tapeloom.llm.words import split_words
from tapeloom.operators.series import Series, with_row_ids

TARGET_SIZE_RATIO = 1.5
MAX_COPIES = 2

# Fixed-point scale for expected copy counts, so that sums are exact and independent of order.
_PARTS = 2**24


def assign_cyclic_weights(
    docs: DataFrame, weights: Sequence[float] = (5, 2, 1)
) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = docs.select(
        "source", F.col("source").isNull().alias("is_null")
    ).distinct()
    numbered = with_row_ids(sources, ["is_null", "source"], "number", after=-1)
    weight = F.get(
        F.lit(list(map(float, weights))), (F.col("number") % len(weights)).cast("int")
    )
    return numbered.select("source", weight.alias("weight"))


def build_mix_plan(
    docs: DataFrame,
    weights: DataFrame,
    size_ratio: float = TARGET_SIZE_RATIO,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Compute how many ``copies`` of each document to include in the mix.

    A budget of ``size_ratio`` times the corpus word count is allocated to sources in proportion to
    their ``weight`` in ``weights``; unlisted sources get nothing. Each source is capped at
    ``max_copies`` times its word count, and the excess is redistributed to the others. The result
    is deterministic and has ``doc_id``, ``source``, ``size`` (in words), ``source_size``, the
    source's ``target`` and ``copies``.

    Null sources and ids are treated as ordinary values. A null text has size 0, and a source with
    no words yields no copies. Rows with the same id and source count as one document with their
    sizes summed. Ties in size are broken by a hash of the id. Other columns are ignored.
    """
    word_counts = docs.select(
        "doc_id", _null_safe_source_key(), F.size(split_words("text")).alias("size")
    )
    doc_sizes = materialize(
        word_counts.groupBy("doc_id", "key").agg(F.sum("size").alias("size"))
    )
    source_sizes = doc_sizes.groupBy("key").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy(_null_safe_source_key()).agg(
        F.sum("weight").alias("weight")
    )
    sources = materialize(
        source_sizes.join(source_weights, "key", "left").fillna(0, "weight")
    )
    sampling_rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0))
    expected_copies = doc_sizes.join(
        _with_targets(sources, size_ratio, max_copies), "key"
    ).withColumns(
        {
            "expected": F.round(sampling_rate * _PARTS).cast("bigint"),
            "lot": F.xxhash64("doc_id", F.lit(seed)),
        }
    )
    series = Series.cut(expected_copies, ["key"], ["size", "lot", "doc_id"])
    offset = F.pmod(F.xxhash64("key", F.lit(seed)), F.lit(_PARTS))
    return (
        series.with_total_before("expected", "before")
        .withColumn("start", F.col("before") + offset)
        .withColumn(
            "copies", F.expr(f"(start + expected) div {_PARTS} - start div {_PARTS}")
        )
        .select("doc_id", "key.source", "size", "source_size", "target", "copies")
    )


def apply_mix_plan(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``docs``, unchanged, by its copy count from :func:`build_mix_plan`."""
    key_col = temp_column_name("document")
    copies_col = temp_column_name("copies")
    join_key = F.struct("doc_id", "source")
    sampled = (
        plan.filter(F.col("copies") > 0)
        .select(join_key, "copies")
        .toDF(key_col, copies_col)
    )
    joined = docs.withColumn(key_col, join_key).join(sampled, key_col)
    return joined.withColumn(
        copies_col, F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(key_col, copies_col)


def _null_safe_source_key() -> Column:
    """Wrap ``source`` in a struct to make a null-safe join key."""
    return F.struct("source").alias("key")


def _with_targets(sources: DataFrame, size_ratio: float, max_copies: int) -> DataFrame:
    """Add ``target``, raising the words per unit of weight until no more sources hit their cap."""
    cap = F.col("source_size") * float(max_copies)
    weight = F.col("weight")
    scale = 0.0
    while True:
        is_capped = cap <= scale * weight
        remaining_words = size_ratio * F.sum("source_size") - F.sum(
            F.when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn("target", F.least(cap, scale * weight))
        scale = next_scale
