"""Query store contents and detect missing days."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeloom.feeds.open_interest import OPEN_INTEREST
from tapeloom.functions.clock import Day
from tapeloom.market import MARKET_DAY_KEY
from tapeloom.operators.latest import get_top_n_per_key
from tapeloom.operators.runs import group_consecutive_trading_days
from tapeloom.sources.tables import STORES, read_store, read_table, scan_table


def store_preview(
    spark: SparkSession, data_dir: str, store: str = "index_store", limit: int = 5
) -> DataFrame:
    """Return the first documents inserted for each market in a store, to spot-check a load."""
    rows = read_store(spark, data_dir, store)
    return get_top_n_per_key(rows, ["market_id"], STORES[store], limit, "place").drop(
        "place"
    )


def store_date_range(
    spark: SparkSession,
    data_dir: str,
    store: str = "index_store",
    start: Day | None = None,
    end: Day | None = None,
    limit: int = 5,
) -> DataFrame:
    """List each market's earliest documents within a date range, as stored.

    Both bounds are inclusive and optional. ``row_no`` is ordered by date, then insertion order.
    Documents with a null date sort first and are included only when both bounds are omitted. An
    existing ``row_no`` column is renamed to ``page_row_no``.
    """
    rows = read_store(spark, data_dir, store, start, end)
    earliest = get_top_n_per_key(
        rows, ["market_id"], ["trade_day", *STORES[store]], limit, "place"
    )
    return earliest.withColumnRenamed("row_no", "page_row_no").withColumnRenamed(
        "place", "row_no"
    )


def store_day_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the first stored open-interest document for each requested market and day."""
    requests = (
        scan_table(spark, data_dir, OPEN_INTEREST.table)
        .filter(F.col("feed") == OPEN_INTEREST.name)
        .select("market_id", "request_day")
        .distinct()
    )
    first_documents = (
        read_table(spark, data_dir, "oi_store")
        .groupBy("market_id", F.col("trade_day").alias("request_day"))
        .agg(
            F.lit(True).alias("is_stored"),
            F.min("doc_id").alias("doc_id"),
            # One nested field gives the array length and avoids reading the other thirteen.
            F.min_by(F.array_size("contracts.investor"), "doc_id").alias("entry_count"),
        )
    )
    return requests.join(first_documents, requests.columns, "left").fillna(
        {"is_stored": False}
    )


def store_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing trading days within each market's history, for backfilling."""
    key_cols = ["store_name", "market_id"]
    store_dfs = (
        read_table(spark, data_dir, name).select(
            F.lit(name).alias("store_name"), *MARKET_DAY_KEY
        )
        for name in ("index_store", "oi_store")
    )
    stored_days = (
        reduce(DataFrame.union, store_dfs).filter(F.isnotnull("trade_day")).distinct()
    )
    next_stored_day = F.lead("trade_day").over(
        Window.partitionBy(key_cols).orderBy("trade_day")
    )
    gaps = stored_days.select(
        *key_cols,
        F.date_add("trade_day", 1).alias("first"),
        F.date_sub(next_stored_day, 1).alias("last"),
    )
    missing_days = gaps.filter(F.col("first") <= F.col("last")).select(
        *key_cols, F.explode(F.sequence("first", "last")).alias("trade_day")
    )
    missing_ranges = group_consecutive_trading_days(
        missing_days, read_table(spark, data_dir, "trading_calendar"), key_cols
    )
    return missing_ranges.agg(
        F.min("trade_day").alias("first_missing"),
        F.max("trade_day").alias("last_missing"),
        F.count("*").cast("int").alias("missing_days"),
    ).drop("run")
