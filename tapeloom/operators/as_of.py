"""As-of joins, which Spark does not provide.

Both sides are unioned and sorted, and right-side values are forward-filled, so no candidate pairs
are generated. Join keys and times must not be null, and the right side must be unique per key and
time.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tapeloom.workspace import checkpoint


def as_of_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Join each left row to the latest right row with the same key at or before its time.

    Each key is a single window partition, which suits short series such as daily data.
    """
    filled = _forward_fill(_union_sides(left, right, keys, time), keys, time)
    return filled.filter("is_left").select(*left.columns, "known.*")


def as_of_join_by_period(
    left: DataFrame, right: DataFrame, keys: Sequence[str], time: str, period: Column
) -> DataFrame:
    """Like :func:`as_of_join`, but also partitioned by ``period``, which must increase with time.

    A left row with no match in its own period falls back to the last right row of earlier periods.
    The right side is sorted once, and only its last row in each period is passed downstream.
    """
    # Period comes first: a sort is fastest when its leading column decides most comparisons.
    partition_keys = ["period", *keys]
    unioned = _union_sides(left, right, keys, time).withColumn("period", period)
    filled = checkpoint(
        _forward_fill(unioned, partition_keys, time).filter("is_left OR is_last")
    )
    prior_periods = (
        Window.partitionBy(*keys)
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    fallback = F.last("known", ignorenulls=True).over(prior_periods)
    return (
        filled.filter("is_left")
        .join(
            filled.filter("is_last").select(*partition_keys, fallback.alias("carried")),
            partition_keys,
            "left",
        )
        .withColumn("known", F.coalesce("known", "carried"))
        .select(*left.columns, "known.*")
    )


def _union_sides(
    left: DataFrame, right: DataFrame, keys: Sequence[str], time: str
) -> DataFrame:
    """Union both sides, packing right-side values into a ``known`` struct (null for left rows)."""
    value_columns = [name for name in right.columns if name not in (*keys, time)]
    packed_right = right.select(*keys, time, F.struct(*value_columns).alias("known"))
    return left.unionByName(packed_right, allowMissingColumns=True)


def _forward_fill(unioned: DataFrame, keys: Sequence[str], time: str) -> DataFrame:
    """Forward-fill ``known`` within each key, and add the ``is_left`` and ``is_last`` flags."""
    key_window = Window.partitionBy(*keys).orderBy(time, "is_left")
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return unioned.withColumn("is_left", F.isnull("known")).withColumns(
        {
            "known": F.last("known", ignorenulls=True).over(running_window),
            "is_last": F.isnull(F.lead("is_left").over(key_window)),
        }
    )
