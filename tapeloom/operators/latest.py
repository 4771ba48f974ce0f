"""Deduplication of record versions created by refetches and reloads.

All of these functions drop unselected rows before the shuffle, so a key with many versions costs
no more network traffic than any other.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.functions import ColumnOrName


def get_latest_records(
    df: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Return the last row per key by ``order_by``, preserving all its values, including nulls.

    ``order_by`` must be non-null and unique within each key.
    """
    return _select_one_per_key(F.max_by, df, keys, order_by)


def get_earliest_records(
    df: DataFrame, keys: Sequence[str], *order_by: ColumnOrName
) -> DataFrame:
    """Like :func:`get_latest_records`, but return the first row per key."""
    return _select_one_per_key(F.min_by, df, keys, order_by)


def _select_one_per_key(
    agg_func: Callable,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
) -> DataFrame:
    value_cols = [c for c in df.columns if c not in keys]
    if len(order_by) == 1:
        # Aggregating per column allows hash aggregation of numeric types and column pruning.
        deduped = df.groupBy(*keys).agg(
            *(agg_func(c, *order_by).alias(c) for c in value_cols)
        )
    else:
        selected_row = agg_func(F.struct(*value_cols), F.struct(*order_by)).alias(
            "winner"
        )
        deduped = df.groupBy(*keys).agg(selected_row).select(*keys, "winner.*")
    return deduped.select(df.columns)


def get_top_ranked_records(
    df: DataFrame, keys: Sequence[str], order_by: Column
) -> DataFrame:
    """Return all rows with rank 1 per key by ``order_by``, such as all rows of one payload."""
    rank = F.rank().over(Window.partitionBy(*keys).orderBy(order_by))
    return df.withColumn("place", rank).filter(F.col("place") == 1).drop("place")


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    n: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``n`` rows per key by ``order_by``, numbered from 1 in ``rank_col``.

    Spark applies the per-key limit before the shuffle as long as ``n`` is within
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= n)
