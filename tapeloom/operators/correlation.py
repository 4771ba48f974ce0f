"""Pairwise correlation of product returns without a self-join.

Self-joining returns on the minute would produce a row for every product pair in every minute.
Instead, the minutes-by-products matrix is split into tiles, each covering one hash bucket of
minutes and two blocks of products. A few matrix multiplications give the sums for all pairs in a
tile. All tiles of a block pair stream through one task, which accumulates them, so product pairs
are never shuffled. Tiles are bounded in both dimensions, however many products share a minute.
"""

import math
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.clock import seconds_between
from tapeloom.operators.sorted_rows import rebatch_by_key

PRODUCTS_PER_BLOCK = 512
MINUTES_PER_TILE = 8192

_BLOCK_KEYS = ("low_block", "high_block")
_PAIR_KEYS = ["product_a", "product_b"]

# Per-pair statistics and the aggregation that merges each across tiles. A product's lower and
# upper bounds are equal if and only if its returns are constant.
_STAT_AGGREGATIONS = {
    "shared_minutes": "sum",
    **dict.fromkeys(("sum_a", "sum_b", "squares_a", "squares_b", "products"), "sum"),
    **dict.fromkeys(("lower_a", "lower_b"), "min"),
    **dict.fromkeys(("upper_a", "upper_b"), "max"),
}
_PAIR_STATS_SCHEMA = ", ".join(
    [
        *(f"{name} string" for name in _PAIR_KEYS),
        *(f"{n} double" for n in _STAT_AGGREGATIONS),
    ]
)


def compute_return_correlations(
    returns: DataFrame,
    products_per_block: int = PRODUCTS_PER_BLOCK,
    minutes_per_tile: int = MINUTES_PER_TILE,
) -> DataFrame:
    """Compute the Pearson correlation of ``minute_return`` over each product pair's shared minutes.

    Returns one row per pair with at least one shared minute, with the smaller code in
    ``product_a``. The correlation is null if either product's returns are constant over those
    minutes. ``returns`` is read twice, so it should be checkpointed or stored.
    """
    second = seconds_between(F.col("file_day").cast("timestamp_ntz"), "bar_end").alias(
        "second"
    )
    returns = returns.dropna(subset="minute_return").select(
        "product", F.unix_date("file_day").alias("day"), second, "minute_return"
    )
    minute_hash = F.xxhash64("day", "second")
    num_products, num_minutes = returns.select(
        F.approx_count_distinct("product"), F.approx_count_distinct(minute_hash)
    ).first()
    # Create enough block pairs to use all cores, even with few products.
    num_cores = returns.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        math.isqrt(2 * num_cores), math.ceil(num_products / products_per_block)
    )
    num_buckets = max(1, math.ceil(num_minutes / minutes_per_tile))
    tiles = (
        returns.withColumn("block", F.pmod(F.xxhash64("product"), F.lit(num_blocks)))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1))))
        .withColumns(
            {
                "share": F.pmod(minute_hash, F.lit(num_buckets)),
                "low_block": F.least("block", "partner"),
                "high_block": F.greatest("block", "partner"),
            }
        )
        .drop("partner")
        .repartition(num_blocks * (num_blocks + 1) // 2, *_BLOCK_KEYS)
        .sortWithinPartitions(*_BLOCK_KEYS, "share")
    )
    correlation = F.try_divide(
        _comoment("products", "sum_a", "sum_b"),
        F.sqrt(
            _comoment("squares_a", "sum_a", "sum_a")
            * _comoment("squares_b", "sum_b", "sum_b")
        ),
    )
    both_vary = F.expr("lower_a < upper_a AND lower_b < upper_b")
    return tiles.mapInArrow(_compute_pair_stats, _PAIR_STATS_SCHEMA).select(
        *_PAIR_KEYS,
        F.col("shared_minutes").cast("bigint"),
        F.when(both_vary, F.nanvl(correlation, F.lit(None))).alias("correlation"),
    )


def _comoment(sum_xy: str, sum_x: str, sum_y: str) -> Column:
    return F.col(sum_xy) - F.col(sum_x) * F.col(sum_y) / F.col("shared_minutes")


def _compute_pair_stats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tiles = rebatch_by_key(batches, *_BLOCK_KEYS, "share")
    for _, group in groupby(
        tiles, lambda tile: [tile[name][0] for name in _BLOCK_KEYS]
    ):
        yield from reduce(
            _merge_pair_stats, map(_compute_tile_stats, map(pa.table, group))
        ).to_batches()


def _merge_pair_stats(one: pa.Table, other: pa.Table) -> pa.Table:
    pairs = pa.concat_tables([one, other]).group_by(_PAIR_KEYS, use_threads=False)
    return pairs.aggregate(list(_STAT_AGGREGATIONS.items())).rename_columns(
        one.column_names
    )


class _Block(NamedTuple):
    """A block's product codes and minutes-by-products matrices, zero-filled for missing returns."""

    products: np.ndarray
    present: np.ndarray
    returns: np.ndarray
    # Integer code for each return: the minute index of its first occurrence. Within a product,
    # labels are equal if and only if the returns are equal.
    labels: np.ndarray


def _build_block(table: pa.Table, num_minutes: int) -> _Block:
    encoded = table["product"].combine_chunks().dictionary_encode()
    minute_idx = table["minute"].to_numpy()
    product_idx = encoded.indices.to_numpy()
    values = table["minute_return"].combine_chunks()
    value_codes = values.dictionary_encode().indices.to_numpy().astype(np.int64)
    _, first_idx, inverse_idx = np.unique(
        value_codes * len(encoded.dictionary) + product_idx,
        return_index=True,
        return_inverse=True,
    )
    present, returns, labels = np.zeros((3, num_minutes, len(encoded.dictionary)))
    present[minute_idx, product_idx] = 1
    returns[minute_idx, product_idx] = values.to_numpy()
    labels[minute_idx, product_idx] = minute_idx[first_idx][inverse_idx]
    return _Block(
        encoded.dictionary.to_numpy(zero_copy_only=False), present, returns, labels
    )


def _compute_side_stats(
    block: _Block, other: _Block, shared_minutes: np.ndarray
) -> np.ndarray:
    """Compute the sum and sum of squares of ``block``'s returns over each pair's shared minutes.

    The result also stacks lower and upper bounds: the return itself if constant, otherwise -inf
    and inf. The check uses the variance of the integer labels, which is exact, because the
    variance of the returns is subject to floating-point error.
    """
    sums, squares, label_sums, label_squares = (
        matrix.T @ other.present
        for matrix in (block.returns, block.returns**2, block.labels, block.labels**2)
    )
    label = (label_sums // np.maximum(shared_minutes, 1)).astype(np.int64)
    is_constant = (label * shared_minutes == label_sums) & (
        label * label_sums == label_squares
    )
    value = np.take_along_axis(block.returns.T, label, axis=1)
    bounds = (np.where(is_constant, value, fallback) for fallback in (-np.inf, np.inf))
    return np.stack([sums, squares, *bounds])


def _compute_tile_stats(tile: pa.Table) -> pa.Table:
    day_idx, second_idx = (
        np.unique(tile[name].to_numpy(), return_inverse=True)[1]
        for name in ("day", "second")
    )
    minutes, minute_idx = np.unique(
        day_idx * len(tile) + second_idx, return_inverse=True
    )
    tile = tile.append_column("minute", [minute_idx])
    low = tile["low_block"][0].as_py()
    high = tile["high_block"][0].as_py()
    block_ids = tile["block"].to_numpy()
    left = _build_block(tile.filter(block_ids == low), len(minutes))
    right = (
        left
        if low == high
        else _build_block(tile.filter(block_ids == high), len(minutes))
    )

    shared_minutes = left.present.T @ right.present
    left_first = left.products[:, None] < right.products[None, :]
    rows, columns = np.nonzero((shared_minutes > 0) & (left_first | (low != high)))
    left_stats = _compute_side_stats(left, right, shared_minutes)
    right_stats = (
        left_stats
        if low == high
        else _compute_side_stats(right, left, shared_minutes.T)
    )
    side_fields = zip(
        ("product", "sum", "squares", "lower", "upper"),
        (left.products[rows], *left_stats[:, rows, columns]),
        (right.products[columns], *right_stats[:, columns, rows]),
    )
    pair_stats = {
        "shared_minutes": shared_minutes[rows, columns],
        "products": (left.returns.T @ right.returns)[rows, columns],
    }
    is_ordered = left_first[rows, columns]
    for name, left_values, right_values in side_fields:
        dtype = pa.string() if name == "product" else pa.float64()
        pair_stats[f"{name}_a"] = pa.array(
            np.where(is_ordered, left_values, right_values), dtype
        )
        pair_stats[f"{name}_b"] = pa.array(
            np.where(is_ordered, right_values, left_values), dtype
        )
    return pa.table(pair_stats).select([*_PAIR_KEYS, *_STAT_AGGREGATIONS])
