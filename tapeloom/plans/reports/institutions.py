"""The stock exchange's institutional trading amounts, pivoted to a fixed schema."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.feeds.institutions import AMOUNT_FIELDS, INSTITUTION_AMOUNTS
from tapeloom.market import MARKET_DAY_KEY
from tapeloom.operators.latest import get_top_ranked_records


def institution_daily_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each institutional unit's buy and sell amounts from each day's latest payload.

    Amounts are matched by field name, so column order does not matter and a missing column is
    null. ``is_balanced`` flags whether the net amount equals bought minus sold.
    """
    amounts = INSTITUTION_AMOUNTS.read(spark, data_dir).rows()
    sortable_amount = F.struct("row_no", "field_no", "amount")
    agg_exprs = (
        F.max(F.when(F.col("field_name") == field, sortable_amount))["amount"].alias(
            name
        )
        for name, field in AMOUNT_FIELDS.items()
    )
    return (
        get_top_ranked_records(amounts, MARKET_DAY_KEY, F.desc("payload_id"))
        .groupBy(*MARKET_DAY_KEY, "unit_name")
        .agg(*agg_exprs)
        .withColumn("is_balanced", F.expr("net_amount = bought_amount - sold_amount"))
    )
