"""Detect revisions to published index prices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.feeds.index import INDEX_PRICE
from tapeloom.market import MARKET_DAY_KEY, PRICES
from tapeloom.operators.latest import get_latest_records
from tapeloom.operators.series import IS_OWN, Series


def index_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fetches whose index prices for a day differ from the previous fetch.

    Prices are compared by value with null-safe equality. Reverting to an earlier value counts as
    a revision.
    """
    rows = INDEX_PRICE.read(spark, data_dir).rows()
    versions = get_latest_records(rows, [*MARKET_DAY_KEY, "payload_id"], "row_no")
    # The number of fetches per day is unbounded, so segment the versions like any other series.
    series = Series.cut(versions, MARKET_DAY_KEY, ["payload_id"])
    window = series.within_segment()
    change_flags = [
        ~F.col(name).eqNullSafe(F.lag(name).over(window)) for name in PRICES
    ]
    diffs = series.with_overlap(before=1).select(
        IS_OWN,
        *MARKET_DAY_KEY,
        "payload_id",
        F.lag("payload_id").over(window).alias("previous_payload_id"),
        sum(flag.cast("int") for flag in change_flags).alias("changed_fields"),
        F.lag("close_price").over(window).alias("old_close"),
        F.col("close_price").alias("new_close"),
    )
    is_revision = F.isnotnull("previous_payload_id") & (F.col("changed_fields") > 0)
    return diffs.filter(F.col(IS_OWN) & is_revision).drop(IS_OWN)
