"""Deduplication, date filtering, nesting and flattening of daily documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.clock import Day, parse_day
from tapeloom.market import MARKET_DAY_KEY
from tapeloom.operators.latest import get_latest_records, get_top_ranked_records


def get_latest_documents(store: DataFrame) -> DataFrame:
    """Return the last-inserted row per market and day, dropping rows with a null ``trade_day``."""
    return get_latest_records(
        store.filter(F.isnotnull("trade_day")), MARKET_DAY_KEY, "doc_id"
    )


def filter_date_range(
    store: DataFrame, start: Day | None = None, end: Day | None = None
) -> DataFrame:
    """Filter to trade days from ``start`` to ``end`` inclusive. ``None`` means unbounded."""
    if start is not None:
        store = store.filter(F.col("trade_day") >= parse_day(start))
    if end is not None:
        store = store.filter(F.col("trade_day") <= parse_day(end))
    return store


def nest_first_page(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Nest the rows of the first page fetched for each market and day into one document.

    ``contracts`` holds each row's ``fields`` in page order, so the array never exceeds one page.
    """
    entry = F.struct("row_no", F.struct(*fields).alias("entry"))
    return (
        get_top_ranked_records(df, MARKET_DAY_KEY, F.asc("payload_id"))
        .groupBy(*MARKET_DAY_KEY, "payload_id")
        .agg(F.sort_array(F.collect_list(entry))["entry"].alias("contracts"))
    )


def explode_contracts(documents: DataFrame) -> DataFrame:
    """Explode ``contracts`` into one row per entry, with a 1-based ``entry_no``."""
    entries = documents.select(
        "doc_id", *MARKET_DAY_KEY, F.posexplode("contracts").alias("index", "entry")
    )
    return entries.select(
        "doc_id", (F.col("index") + 1).alias("entry_no"), *MARKET_DAY_KEY, "entry.*"
    )
