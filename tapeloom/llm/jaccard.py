"""Exact Jaccard similarity self-join on word shingles, indexed by a token-group matrix.

The index follows Li, Yu and Koudas, "LES3: Learning-based Exact Set Similarity Search" (2021). A
**token** is the 64-bit hash of a shingle.

1. Compute each token's document frequency. Tokens unique to one document can't contribute to any
   overlap, and a document with too many of them can't be similar to another.
2. Deduplicate identical sets, as well as linked sets that differ only in unique tokens, such as
   form letters. Partition similar sets into **groups** of bounded size and store each group's token
   union. The grouping affects the cost of the join, never its result.
3. Apply prefix filtering: two similar sets share one of their rarest tokens, so the sparse matrix
   of those tokens and their groups yields all candidate groups.
4. Use each set's overlap with a candidate group's union as an upper bound on its similarity to
   every member. Compute exact overlaps only for the sets that pass this filter.

Counting the links in a cluster of near-duplicates requires comparing every pair of its groups.
Finding only the connected components is cheaper: the cluster's groups are first compared along a
tree, and sets connected in that pass are not compared again.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.llm.arrays import (
    PIECE_BYTES,
    change_mask,
    map_to_rows,
    lengths_to_offsets,
    concat_ranges,
    iter_rows,
    segment_sums,
    to_utf8_bytes,
)
from tapeloom.llm.columns import temp_column_name
from tapeloom.llm.shards import Shards
from tapeloom.llm.staging import scratch_folder, materialize
from tapeloom.llm.token_groups import TokenGroup, summarize_links
from tapeloom.llm.words import Words
from tapeloom.operators.components import find_connected_components

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 75

# Approximate per-group limits on sets and tokens when splitting a family (a min-hash bucket).
SETS_PER_GROUP = 512
TOKENS_PER_GROUP = 1 << 18

_GROUP_BATCH_SIZE = 32


def cluster_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    group_sets: int = SETS_PER_GROUP,
    count_links: bool = True,
    shard_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Cluster documents by linking shingle sets with a Jaccard similarity of at least ``percent``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in the row's connected
    component) and, if ``count_links`` is set, ``n_links`` (the number of other rows linked to it).

    Only ``doc_id`` and ``text`` are read, and ASCII letters are lowercased. A text shorter than
    ``shingle_words`` is a single shingle; a null text or one without words has no shingles or links.
    Duplicate rows are linked like any other copies, and rows with the same id share a component.
    Rows with a null id are excluded. ``shard_bytes`` sets how much text a task processes at a time
    and does not affect the result.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must lie between 1 and 100")
    valid_df = docs_df.select(F.col("doc_id").cast("bigint"), "text").dropna(
        subset="doc_id"
    )
    build_sets = partial(_ShingleSets, shingle_words, percent)
    with scratch_folder(docs_df.sparkSession) as scratch_dir:
        shards = Shards.deal(valid_df, shard_bytes)
        sets_df = materialize(
            shards.with_totals(build_sets, _ShingleSets.SCHEMA, np.uint32), scratch_dir
        )
        distinct_df = materialize(_deduplicate_sets(sets_df), scratch_dir)
        with_roots_df = distinct_df.withColumn("root", F.lit(None).cast("bigint"))
        if not count_links:
            with_roots_df = _with_component_roots(
                with_roots_df, group_sets, percent, scratch_dir
            )
        groups = materialize(
            _build_groups(_partition_families(with_roots_df, group_sets, scratch_dir)),
            scratch_dir,
        )
        links_df = materialize(
            _links(
                groups, materialize(_find_candidate_pairs(groups), scratch_dir), percent
            ),
            scratch_dir,
        )
        components_df = materialize(
            _assign_components(sets_df, with_roots_df, links_df, scratch_dir)
        )
    return components_df if count_links else components_df.drop("n_links")


def drop_near_duplicates(
    docs_df: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    percent: int = MIN_SIMILARITY_PERCENT,
    shard_bytes: int = PIECE_BYTES,
) -> DataFrame:
    """Keep the document with the minimum id in each component, preserving all columns.

    If several rows share that id, keep the one whose text sorts first, with nulls last. Rows with a
    null id are always kept.
    """
    components_df = cluster_near_duplicates(
        docs_df, shingle_words, percent, count_links=False, shard_bytes=shard_bytes
    )
    canonical_ids_df = components_df.filter(
        F.col("doc_id") == F.col("component_id")
    ).select("doc_id")
    rank_col = temp_column_name("place")
    window_spec = Window.partitionBy("doc_id").orderBy(F.asc_nulls_last("text"))
    # Rank before joining so Spark can prune the rows of a skewed id before the shuffle.
    deduped_df = docs_df.withColumn(rank_col, F.row_number().over(window_spec)).filter(
        F.col(rank_col) == 1
    )
    null_id_df = docs_df.filter(F.col("doc_id").isNull())
    return null_id_df.unionByName(
        deduped_df.drop(rank_col).join(canonical_ids_df.distinct(), "doc_id")
    )


class _ShingleSets:
    """A shard's shingle sets, pruned to the tokens that also occur in other documents."""

    SCHEMA = (
        "doc_id bigint, n_shingles bigint, "
        "digest binary, family bigint, n_rarest bigint, tokens binary"
    )
    weights = None

    def __init__(self, shingle_words: int, percent: int, rows: pa.Table):
        words = Words([text.lower() for text in to_utf8_bytes(rows["text"])])
        widths = np.minimum(words.counts, shingle_words)
        counts = np.where(words.counts > 0, words.counts - widths + 1, 0)
        tokens = words.hashes(
            concat_ranges(words.offsets[:-1], counts), np.repeat(widths, counts)
        )
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            tokens[start:end].sort()
        distinct_mask = change_mask(tokens)
        distinct_mask[offsets[:-1][counts > 0]] = True
        self.keys = tokens[distinct_mask]
        self._sizes = segment_sums(distinct_mask, offsets)
        self._doc_ids = rows["doc_id"]
        self._percent = percent

    def finish(self, doc_freqs: np.ndarray) -> pa.Table:
        offsets = lengths_to_offsets(self._sizes)
        min_overlaps = -(-self._percent * self._sizes // 100)
        max_missing = segment_sums(doc_freqs > 1, offsets) - min_overlaps
        signatures = [None] * len(self._sizes)
        for row in np.flatnonzero((max_missing >= 0) & (self._sizes > 0)):
            doc_slice = slice(offsets[row], offsets[row + 1])
            tokens = self.keys[doc_slice].view(np.int64)
            digest = _equivalence_digest(tokens, doc_freqs[doc_slice], self._percent)
            signatures[row] = digest, *_build_prefix_signature(
                tokens, doc_freqs[doc_slice], max_missing[row]
            )
        fields = {
            "digest": "binary",
            "family": "int64",
            "n_rarest": "int64",
            "tokens": "binary",
        }
        columns = pa.array(signatures, pa.struct(fields)).flatten()
        return pa.table(
            [self._doc_ids, self._sizes, *columns], ["doc_id", "n_shingles", *fields]
        )


def _equivalence_digest(
    tokens: np.ndarray, doc_freqs: np.ndarray, percent: int
) -> bytes:
    """Return a deduplication key for linked sets that have the same overlap with every other set.

    Sets of equal size with the same shared tokens intersect in exactly those tokens. If that meets
    the similarity threshold, the tokens unique to each set can be ignored.
    """
    shared_tokens = tokens[doc_freqs > 1]
    meets_threshold = 100 * len(shared_tokens) >= percent * (
        2 * len(tokens) - len(shared_tokens)
    )
    return xxhash.xxh3_128_digest(
        shared_tokens if meets_threshold else tokens, seed=len(tokens)
    )


def _build_prefix_signature(
    tokens: np.ndarray, doc_freqs: np.ndarray, max_missing: int
) -> tuple[int, int, bytes]:
    """Return a set's family, prefix length and shared tokens in ascending frequency order.

    A similar set lacks at most ``max_missing`` of those tokens, so it contains one of the first
    ``max_missing + 1``. The family is a min-hash of the tokens near the median document frequency,
    so near-duplicates usually share it regardless of their edits or common boilerplate.
    """
    order = np.argsort(doc_freqs, kind="stable")[np.count_nonzero(doc_freqs == 1) :]
    median_freq = int(doc_freqs[order[len(order) // 2]])
    min_hash = tokens[
        (doc_freqs > median_freq // 2) & (doc_freqs <= 2 * median_freq)
    ].min()
    return int(min_hash), int(max_missing) + 1, tokens[order].tobytes()


def _deduplicate_sets(sets_df: DataFrame) -> DataFrame:
    """Deduplicate candidate sets by digest, recording the minimum id and the number of copies."""
    passthrough_cols = ("n_shingles", "family", "n_rarest", "tokens")
    return (
        sets_df.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.count("*").alias("copies"),
            *(F.any_value(name).alias(name) for name in passthrough_cols),
        )
    )


def _partition_families(
    sets_df: DataFrame, group_sets: int, scratch_dir: str
) -> DataFrame:
    """Hash-partition large families into ``parts``; ``part`` is null if a family fits one group.

    Sets with the same known ``root`` are treated as a separate family.
    """
    sets_df = sets_df.withColumn("family", F.coalesce("root", "family"))
    load_factor = F.greatest(
        F.count("*") / group_sets, F.sum("n_shingles") / TOKENS_PER_GROUP
    )
    oversized_df = (
        sets_df.groupBy("family")
        .agg(F.ceil(load_factor).alias("parts"))
        .filter(F.col("parts") > 1)
    )
    part = F.pmod(F.xxhash64("digest"), "parts")
    return sets_df.join(
        materialize(oversized_df, scratch_dir), "family", "left"
    ).withColumn("part", part)


def _with_component_roots(
    sets_df: DataFrame, group_sets: int, percent: int, scratch_dir: str
) -> DataFrame:
    """Precompute components by comparing the groups of each large family along a binary tree.

    Sets in a component with at least ``group_sets`` members get its minimum id as ``root``.
    """
    oversized_df = _partition_families(sets_df, group_sets, scratch_dir).dropna(
        subset="part"
    )
    groups = materialize(_build_groups(oversized_df), scratch_dir)
    if groups.isEmpty():
        return sets_df
    tree_edges_df = oversized_df.filter(F.col("part") > 0).select(
        F.xxhash64("family", F.shiftright("part", 1)).alias("left_id"),
        F.xxhash64("family", "part").alias("right_id"),
    )
    links_df = materialize(
        _links(groups, tree_edges_df.distinct(), percent).select("doc_id", "reached"),
        scratch_dir,
    )
    roots_df = find_connected_components(links_df).withColumnRenamed("node", "doc_id")
    large_components_df = materialize(
        roots_df.groupBy("root").count().filter(F.col("count") >= group_sets),
        scratch_dir,
    )
    members_df = roots_df.join(large_components_df, "root", "left_semi")
    return materialize(
        sets_df.drop("root").join(members_df, "doc_id", "left"), scratch_dir
    )


def _build_groups(sets_df: DataFrame) -> DataFrame:
    """Build one group per family partition, with its members' prefix tokens in ``rarest``."""
    member = F.struct("digest", "doc_id", "copies", "n_shingles", "n_rarest", "tokens")
    group_id = F.xxhash64("family", "part", "root").alias("group_id")
    members_df = sets_df.groupBy(group_id, "root").agg(
        F.collect_list(member).alias("members")
    )
    fields = "group_id bigint, root bigint, n_sets int, rarest array<bigint>"
    return map_to_rows(
        members_df,
        _merge_group_members,
        f"{fields}, sets {TokenGroup.SCHEMA}",
        _GROUP_BATCH_SIZE,
    )


def _merge_group_members(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    for row in iter_rows(batches, _GROUP_BATCH_SIZE):
        members = row["members"]
        prefixes = [
            np.frombuffer(member["tokens"], np.int64, member["n_rarest"])
            for member in members
        ]
        group_row = TokenGroup.of(members).to_row()
        yield row["group_id"], row["root"], len(members), np.unique(
            np.concatenate(prefixes)
        ), group_row


def _find_candidate_pairs(groups: DataFrame) -> DataFrame:
    """Return the pairs of groups that share at least one prefix token.

    Groups with the same root are treated as one side of the join, so they are never paired.
    """
    side = F.struct("root", F.when(F.isnull("root"), F.col("group_id")).alias("group"))
    matrix_df = groups.select(
        F.explode("rarest").alias("token"), side.alias("side"), "group_id"
    )
    return (
        matrix_df.toDF("token", "left_side", "left_id")
        .join(matrix_df.select("token", "side").distinct(), "token")
        .filter(F.col("left_side") < F.col("side"))
        .join(matrix_df.toDF("token", "side", "right_id"), ["token", "side"])
        .select("left_id", "right_id")
        .distinct()
    )


def _links(groups: DataFrame, neighbours: DataFrame, percent: int) -> DataFrame:
    """Run :func:`summarize_links` within each group and on each group pair in ``neighbours``."""
    group_sets_df = groups.select("group_id", "sets")
    inter_group_df = (
        neighbours.join(group_sets_df.toDF("left_id", "left"), "left_id")
        .join(group_sets_df.toDF("right_id", "right"), "right_id")
        .select("left", "right")
    )
    intra_group_df = groups.filter(F.col("n_sets") > 1).select(
        F.col("sets").alias("left")
    )
    pairs_df = inter_group_df.unionByName(intra_group_df, allowMissingColumns=True)
    schema = "digest binary, doc_id bigint, reached bigint, n_links bigint"
    return map_to_rows(pairs_df, partial(_compare_group_pairs, percent), schema)


def _compare_group_pairs(
    percent: int, batches: Iterable[pa.RecordBatch]
) -> Iterator[tuple]:
    for pair in iter_rows(batches, _GROUP_BATCH_SIZE):
        left = TokenGroup.from_row(pair["left"])
        right = TokenGroup.from_row(pair["right"]) if pair["right"] else left
        yield from summarize_links(left, right, percent)


def _assign_components(
    sets_df: DataFrame, distinct_df: DataFrame, links_df: DataFrame, scratch_dir: str
) -> DataFrame:
    """Join the deduplicated sets' links back to all documents and assign connected components."""
    link_counts_df = links_df.groupBy("digest").agg(F.sum("n_links").alias("partners"))
    set_links_df = distinct_df.join(link_counts_df, "digest", "left").select(
        "digest",
        F.col("doc_id").alias("reached"),
        (F.col("copies") - 1 + F.coalesce("partners", F.lit(0))).alias("n_links"),
    )
    docs_df = sets_df.select("doc_id", "n_shingles", "digest")
    # Spark can split a skewed digest in this join only if the other side has its own shuffle.
    candidates_df = materialize(
        docs_df.join(set_links_df.hint("rebalance"), "digest").drop("digest"),
        scratch_dir,
    )
    edge_cols = ("doc_id", "reached")
    root_edges_df = distinct_df.select("doc_id", "root").dropna()
    roots_df = find_connected_components(
        links_df.select(*edge_cols)
        .union(candidates_df.select(*edge_cols))
        .union(root_edges_df)
    )
    unlinked_df = (
        docs_df.filter(F.col("digest").isNull())
        .drop("digest")
        .withColumn("n_links", F.lit(0))
    )
    return (
        candidates_df.drop("reached")
        .unionByName(unlinked_df)
        .join(roots_df.withColumnRenamed("node", "doc_id"), "doc_id", "left")
        .withColumn("component_id", F.coalesce("root", "doc_id"))
        .select("doc_id", "n_shingles", "component_id", "n_links")
    )
