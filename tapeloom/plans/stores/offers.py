"""Build candidate store documents from landed payloads, at most one per market and day."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.feeds.feed import PUBLICATION_ORDER, ParsedFeed
from tapeloom.feeds.open_interest import ENTRY_FIELDS
from tapeloom.market import INDEX_VALUES, MARKET_DAY_KEY, PRICES
from tapeloom.operators.documents import nest_first_page
from tapeloom.operators.latest import get_earliest_records, get_latest_records

_REQUEST_KEYS = ("market_id", "request_day")


def get_index_requests(prices: ParsedFeed, total_returns: ParsedFeed) -> DataFrame:
    """Return each index feed's first accepted payload ID per market and request day, or null."""
    accepted_id = F.when(F.isnull("reason"), F.col("payload_id"))
    is_price = F.col("feed") == prices.feed.name
    return (
        prices.payloads.union(total_returns.payloads)
        .groupBy(*_REQUEST_KEYS)
        .agg(
            F.min(F.when(is_price, accepted_id)).alias("price_payload_id"),
            F.min(F.when(~is_price, accepted_id)).alias("tri_payload_id"),
        )
    )


def find_incomplete_requests(
    prices: ParsedFeed, total_returns: ParsedFeed
) -> DataFrame:
    """Return requests that yield no documents because an index feed has no accepted payload."""
    requests = get_index_requests(prices, total_returns)
    return requests.filter(F.isnull("price_payload_id") | F.isnull("tri_payload_id"))


def first_index_days(prices: ParsedFeed, total_returns: ParsedFeed) -> DataFrame:
    """Return each day's index values from the earliest complete request that contains the day.

    A request covers the days in either of its two payloads. If one payload lacks a day, its
    columns are null.
    """
    payload_ids = F.explode(F.array("price_payload_id", "tri_payload_id")).alias(
        "payload_id"
    )
    selected_payloads = (
        get_index_requests(prices, total_returns)
        .dropna()
        .select("request_day", payload_ids)
    )
    feed_values = _pack_feed_values(prices, "prices", PRICES).unionByName(
        _pack_feed_values(total_returns, "total_return", ["tri_close"]),
        allowMissingColumns=True,
    )
    candidates = (
        feed_values.join(selected_payloads, "payload_id")
        .groupBy(*MARKET_DAY_KEY, "request_day")
        .agg(
            F.max("prices").alias("prices"), F.max("total_return").alias("total_return")
        )
        .select(*MARKET_DAY_KEY, "request_day", "prices.*", "total_return.tri_close")
    )
    return get_earliest_records(candidates, MARKET_DAY_KEY, "request_day").select(
        *MARKET_DAY_KEY, *INDEX_VALUES
    )


def get_latest_index_days(prices: ParsedFeed, total_returns: ParsedFeed) -> DataFrame:
    """Return each day's latest index values and payload IDs; null where a feed lacks the day."""
    price_days, total_return_days = (
        get_latest_records(feed.rows(), MARKET_DAY_KEY, *PUBLICATION_ORDER)
        .drop("row_no")
        .withColumnRenamed("payload_id", id_col)
        for feed, id_col in (
            (prices, "price_payload_id"),
            (total_returns, "tri_payload_id"),
        )
    )
    return price_days.join(total_return_days, list(MARKET_DAY_KEY), "full").select(
        *MARKET_DAY_KEY, *INDEX_VALUES, "price_payload_id", "tri_payload_id"
    )


def first_open_interest_days(pages: ParsedFeed) -> DataFrame:
    """Build each day's open-interest document from the first non-empty page."""
    return nest_first_page(pages.rows(), ENTRY_FIELDS).drop("payload_id")


def _pack_feed_values(
    feed: ParsedFeed, alias: str, value_cols: Sequence[str]
) -> DataFrame:
    """Pack values into a struct with ``row_no`` first, so ``max`` selects each day's last row."""
    return feed.rows().select(
        "payload_id", *MARKET_DAY_KEY, F.struct("row_no", *value_cols).alias(alias)
    )
