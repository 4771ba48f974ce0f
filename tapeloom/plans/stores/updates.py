"""Incremental loads from landed payloads into the stores.

Each run updates its store and writes a ``report`` and a ``quarantine`` of rejected payloads.
If ``request_day`` is given, only the payloads fetched for that day are read.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.feeds.feed import ParsedFeed, quarantining, read_feeds
from tapeloom.feeds.index import INDEX_PRICE, TOTAL_RETURN
from tapeloom.feeds.large_traders import LARGE_TRADER_FIELDS, LARGE_TRADERS
from tapeloom.feeds.open_interest import OPEN_INTEREST
from tapeloom.functions.clock import Day, parse_day
from tapeloom.market import MARKET_DAY_KEY
from tapeloom.operators.documents import nest_first_page
from tapeloom.plans.stores.offers import (
    first_index_days,
    first_open_interest_days,
    find_incomplete_requests,
)
from tapeloom.sinks.daily_store import DailyStore, build_insert_report
from tapeloom.sinks.tables import write_table
from tapeloom.sources.tables import STORES, has_table, read_table
from tapeloom.workspace import resolve_output_folder, new_run_folder, run_concurrently


def open_store(
    spark: SparkSession, data_dir: str, out_dir: str, name: str
) -> DailyStore:
    """Open the store ``<out_dir>/<name>``, seeding a new one from the input table of that name.

    If that table does not exist, there is no history and the first update creates the store.
    """
    store = DailyStore(spark, f"{out_dir}/{name}", id_column=STORES[name][0])
    if not store.exists() and has_table(spark, data_dir, name):
        store.append(read_table(spark, data_dir, name))
    return store


def update_index_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    request_day: Day | None = None,
) -> DataFrame:
    """Join the price and total-return feeds by date and insert the days not yet stored.

    A request is loaded only if both feeds responded; the rest are listed in ``skipped_requests``.
    The load is insert-only and idempotent. Returns the whole store, with ``inserted`` set to true
    and ``doc_id`` masked as null for the rows added by this run.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    run_dir = new_run_folder(spark, out_dir)
    feeds = read_feeds(
        spark, data_dir, INDEX_PRICE, TOTAL_RETURN, request_day=request_day
    )
    store = open_store(spark, data_dir, out_dir, "index_store")
    with quarantining(run_dir, *feeds):
        updated, _ = run_concurrently(
            lambda: _insert_and_report(store, first_index_days(*feeds), run_dir),
            lambda: write_table(
                find_incomplete_requests(*feeds), run_dir, "skipped_requests"
            ),
        )
    return updated


def update_open_interest_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    request_day: Day | None = None,
) -> DataFrame:
    """Nest each day's open-interest page into one document and insert the days not yet stored.

    Uses the first non-empty page of each day. Returns the whole store, with ``inserted`` set to
    true and ``doc_id`` masked as null for the documents added by this run.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    run_dir = new_run_folder(spark, out_dir)
    store = open_store(spark, data_dir, out_dir, "oi_store")
    pages = OPEN_INTEREST.read(spark, data_dir, request_day)
    with quarantining(run_dir, pages):
        return _insert_and_report(store, first_open_interest_days(pages), run_dir)


def _insert_and_report(
    store: DailyStore, incoming_rows: DataFrame, run_dir: str
) -> DataFrame:
    marked_rows = store.mark_new_days(incoming_rows)
    previous_max_id, _ = run_concurrently(
        lambda: store.append_new_days(marked_rows),
        lambda: write_table(build_insert_report(marked_rows), run_dir, "report"),
    )
    is_existing = F.col("doc_id") <= previous_max_id
    output_columns = {
        "doc_id": F.when(is_existing, F.col("doc_id")),
        "inserted": ~is_existing,
    }
    return store.read().withColumns(output_columns)


def update_large_trader_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    request_day: Day | None = None,
) -> DataFrame:
    """Nest each day's large-trader page into one document and insert the days not yet stored.

    Uses the first non-empty page of each day and skips later revisions. The update runs twice:
    run 2 inserts nothing, and its ``report`` confirms that every day can be read back.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    run_dir = new_run_folder(spark, out_dir)
    store = DailyStore(spark, f"{out_dir}/large_trader_store")
    pages = LARGE_TRADERS.read(spark, data_dir, request_day)
    with quarantining(run_dir, pages):
        documents = nest_first_page(pages.rows(), LARGE_TRADER_FIELDS)
        first_report, second_report = (
            store.insert_new_days(documents).withColumn("run_no", F.lit(run_no))
            for run_no in (1, 2)
        )
    write_table(first_report.union(second_report), run_dir, "report")
    return store.read()


def append_open_interest_rows(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: Day = "2024/10/01",
    request_day: Day | None = None,
) -> DataFrame:
    """Append the open-interest rows to a flat history table without deduplicating.

    Pages are loaded in two batches: those fetched before ``cutoff``, then the rest. ``report`` has
    the row count of each. Refetches and reruns accumulate, preserving every observed version.
    Returns a summary of the history per market and day.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    run_dir = new_run_folder(spark, out_dir)
    history = DailyStore(spark, f"{out_dir}/open_interest_history")
    pages = OPEN_INTEREST.read(spark, data_dir, request_day)
    is_before_cutoff = F.col("fetched_at").cast("date") < parse_day(cutoff)
    counts = []
    with quarantining(run_dir, pages):
        for load_filter in (is_before_cutoff, ~is_before_cutoff):
            load_label = f"load-{history.table.version() + 1}"
            history.append(
                ParsedFeed(pages.feed, pages.payloads.filter(load_filter)).rows(),
                load_label,
            )
            appended = history.table.read_change(load_label)
            counts.append(
                appended.agg(
                    F.lit(load_label).alias("load"), F.count("*").alias("rows")
                )
            )
    write_table(DataFrame.union(*counts), run_dir, "report")
    return (
        history.read()
        .groupBy(*MARKET_DAY_KEY)
        .agg(
            F.count("*").alias("stored_rows"),
            F.count_distinct("payload_id").alias("payloads"),
            F.sum("net_oi_lots").alias("net_oi_lots"),
        )
    )
