"""Single-feed load jobs.

Each job writes typed rows to ``rows`` and rejected payloads, with a reason, to ``quarantine``, and
returns the rows. Repeated rows and refetched payloads are not deduplicated; ``payload_id`` and
``row_no`` distinguish them. If ``request_day`` is set, only that day's payloads are read.
"""

from pyspark.sql import DataFrame, SparkSession

from tapeloom.feeds.feed import Feed, quarantining
from tapeloom.feeds.index import INDEX_PRICE, TOTAL_RETURN
from tapeloom.feeds.institutions import FOREIGN_STOCKS, INSTITUTION_AMOUNTS
from tapeloom.feeds.large_traders import LARGE_TRADERS
from tapeloom.feeds.open_interest import NIGHT_TRADES, OPEN_INTEREST
from tapeloom.feeds.positions import POSITIONS
from tapeloom.feeds.put_call import PUT_CALL
from tapeloom.feeds.volatility_index import VOLATILITY_INDEX
from tapeloom.functions.clock import Day
from tapeloom.sinks.tables import write_table
from tapeloom.workspace import new_run_folder


def load_feed(
    feed: Feed,
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None,
    request_day: Day | None,
) -> DataFrame:
    """Parse a feed once and write both its rows and its rejected payloads."""
    run_dir = new_run_folder(spark, out_dir)
    parsed = feed.read(spark, data_dir, request_day)
    with quarantining(run_dir, parsed):
        return write_table(parsed.rows(), run_dir, "rows")


def open_interest_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    request_day: Day | None = None,
) -> DataFrame:
    """Load the index futures' daily trading and open interest by investor type."""
    return load_feed(OPEN_INTEREST, spark, data_dir, out_dir, request_day)


def night_trades_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    request_day: Day | None = None,
) -> DataFrame:
    """Load the index futures' night-session trading by investor type."""
    return load_feed(NIGHT_TRADES, spark, data_dir, out_dir, request_day)


def large_trader_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    request_day: Day | None = None,
) -> DataFrame:
    """Load the largest traders' open positions as strings, with bracketed values removed."""
    return load_feed(LARGE_TRADERS, spark, data_dir, out_dir, request_day)


def positions_by_investor(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    request_day: Day | None = None,
) -> DataFrame:
    """Load the main index future's long and short lots of foreign investors, trusts and dealers."""
    return load_feed(POSITIONS, spark, data_dir, out_dir, request_day)


def index_price_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    request_day: Day | None = None,
) -> DataFrame:
    """Load the price index's daily open, high, low and close."""
    return load_feed(INDEX_PRICE, spark, data_dir, out_dir, request_day)


def total_return_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    request_day: Day | None = None,
) -> DataFrame:
    """Load the total-return index's daily close."""
    return load_feed(TOTAL_RETURN, spark, data_dir, out_dir, request_day)


def volatility_index_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    request_day: Day | None = None,
) -> DataFrame:
    """Load the daily option volatility index."""
    return load_feed(VOLATILITY_INDEX, spark, data_dir, out_dir, request_day)


def institution_amount_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    request_day: Day | None = None,
) -> DataFrame:
    """Load buy and sell amounts per institutional unit, keeping each payload's field names."""
    return load_feed(INSTITUTION_AMOUNTS, spark, data_dir, out_dir, request_day)


def foreign_stock_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    request_day: Day | None = None,
) -> DataFrame:
    """Load foreign investors' daily trading per stock, with block trades flagged."""
    return load_feed(FOREIGN_STOCKS, spark, data_dir, out_dir, request_day)


def put_call_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    request_day: Day | None = None,
) -> DataFrame:
    """Load the put/call ratio, dated in UTC."""
    return load_feed(PUT_CALL, spark, data_dir, out_dir, request_day)
