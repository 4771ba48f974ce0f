"""Daily market summary: one row per market and day with the key metric from each of six feeds."""

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.feeds.feed import PUBLICATION_ORDER, quarantining, read_feeds
from tapeloom.feeds.index import INDEX_PRICE, TOTAL_RETURN
from tapeloom.feeds.institutions import AMOUNT_FIELDS, INSTITUTION_AMOUNTS
from tapeloom.feeds.open_interest import OPEN_INTEREST
from tapeloom.feeds.put_call import PUT_CALL
from tapeloom.feeds.volatility_index import VOLATILITY_INDEX
from tapeloom.market import INVESTORS, MAIN_FUTURE_NAME, MARKET_DAY_KEY
from tapeloom.sinks.tables import write_table
from tapeloom.sources.tables import read_all_fetches
from tapeloom.workspace import new_run_folder

_FEEDS = (
    INDEX_PRICE,
    TOTAL_RETURN,
    VOLATILITY_INDEX,
    PUT_CALL,
    OPEN_INTEREST,
    INSTITUTION_AMOUNTS,
)


def daily_market_sheet(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Combine index, volatility, sentiment and foreign-investor metrics per market and day.

    Every requested day gets a row. Each metric is the latest value published for that day, even if
    null, and is never filled from another day. Writes ``sheet``, partitioned by day, and
    ``quarantine``.
    """
    run_dir = new_run_folder(spark, out_dir)
    parsed = read_feeds(spark, data_dir, *_FEEDS)
    prices, total_returns, volatility, put_call, open_interest, amounts = (
        feed.rows() for feed in parsed
    )
    foreign_label = INVESTORS["foreign"]
    ratios = put_call.withColumn("trade_day", F.col("ratio_date").cast("date"))
    positions = open_interest.filter(
        (F.col("product") == MAIN_FUTURE_NAME) & (F.col("investor") == foreign_label)
    )
    net_amounts = amounts.filter(
        (F.col("unit_name") == foreign_label)
        & (F.col("field_name") == AMOUNT_FIELDS["net_amount"])
    )
    metrics = {
        "close_price": (prices, _publication_order_struct("close_price")),
        "tri_close": (total_returns, _publication_order_struct("tri_close")),
        "vix": (volatility, _publication_order_struct("vix")),
        "put_call_ratio": (ratios, _publication_order_struct("ratio")),
        "foreign_net_oi": (positions, _publication_order_struct("net_oi_lots")),
        "foreign_net_amount": (
            net_amounts,
            _publication_order_struct("amount", "field_no"),
        ),
    }
    requests = read_all_fetches(spark, data_dir).select(
        "market_id",
        F.col("request_day").alias("trade_day"),
        F.lit(True).alias("requested"),
    )
    # Union the feeds so that one aggregation replaces six deduplications and six joins.
    combined = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (
            df.select(*MARKET_DAY_KEY, metric.alias(name))
            for name, (df, metric) in metrics.items()
        ),
        requests,
    )
    summary = combined.groupBy(*MARKET_DAY_KEY).agg(
        F.bool_or("requested").alias("requested"),
        *(F.max(name)["value"].alias(name) for name in metrics),
    )
    with quarantining(run_dir, *parsed):
        requested_days = summary.filter("requested").drop("requested")
        return write_table(requested_days, run_dir, "sheet", partition_by="trade_day")


def _publication_order_struct(value_col: str, *tiebreakers: str) -> Column:
    """Wrap a value in a struct that sorts by publication order, so ``max`` selects the latest."""
    return F.struct(*PUBLICATION_ORDER, *tiebreakers, F.col(value_col).alias("value"))
