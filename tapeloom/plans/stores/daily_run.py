"""Daily pipeline: update the index store, then the open-interest store, and write a report.

Each update is identified by a fingerprint of its input payloads and writes its run output to
``updates/<store>/<fingerprint>``. The final step commits the fingerprint to the store together
with the new days. A restart can therefore distinguish a completed update from a failed one, and
reuses the completed update's report.
"""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.feeds.feed import Feed, ParsedFeed, quarantining
from tapeloom.feeds.index import INDEX_PRICE, TOTAL_RETURN
from tapeloom.feeds.open_interest import OPEN_INTEREST
from tapeloom.functions.clock import Day
from tapeloom.plans.stores.offers import first_index_days, first_open_interest_days
from tapeloom.plans.stores.updates import open_store
from tapeloom.sinks.daily_store import build_insert_report
from tapeloom.sinks.tables import write_table
from tapeloom.sources.tables import over_all_cores, scan_payloads
from tapeloom.workspace import (
    get_latest_run_folder,
    resolve_output_folder,
    new_run_folder,
)

_COUNT_COLUMNS = (
    "payloads",
    "unusable_payloads",
    "offered_days",
    "inserted_days",
    "skipped_days",
)
_REPORT_SCHEMA = ", ".join(f"{name} bigint" for name in ("market_id", *_COUNT_COLUMNS))

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class StoreUpdate:
    """A store's source feeds, which share a payload table, and their transform into documents."""

    feeds: tuple[Feed, ...]
    offer: Callable[..., DataFrame]


STORE_UPDATES = {
    "index_store": StoreUpdate((INDEX_PRICE, TOTAL_RETURN), first_index_days),
    "oi_store": StoreUpdate((OPEN_INTEREST,), first_open_interest_days),
}


def update_stores(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    request_day: Day | None = None,
) -> DataFrame:
    """Update both stores from all payloads, or those of ``request_day``, and report per market.

    Writes ``report``, and ``status`` with each store's outcome. A failed update does not block the
    other one; its error is raised after both have been tried and reported.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    reports, errors = [], {}
    for name in STORE_UPDATES:
        try:
            report = update_store(spark, data_dir, out_dir, name, request_day)
        except Exception as error:
            logger.exception("the update of %s failed", name)
            errors[name] = error
        else:
            reports.append(report.select(F.lit(name).alias("store_name"), "*"))
    status = pa.table(
        {
            "store_name": list(STORE_UPDATES),
            "outcome": [
                "failed" if name in errors else "finished" for name in STORE_UPDATES
            ],
            "error": [str(errors.get(name, "")) for name in STORE_UPDATES],
        }
    )
    run_dir = new_run_folder(spark, out_dir)
    write_table(spark.createDataFrame(status), run_dir, "status")
    report = (
        write_table(reduce(DataFrame.union, reports), run_dir, "report")
        if reports
        else None
    )
    if errors:
        raise ExceptionGroup(f"not updated: {', '.join(errors)}", list(errors.values()))
    return report


def daily_update_run(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    request_day: Day | None = None,
) -> DataFrame:
    """Run the daily pipeline in two phases: the index store, then any remaining updates.

    The index is published first and need not wait for the futures report. The result matches a
    single uninterrupted :func:`update_stores` run.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    try:
        update_store(spark, data_dir, out_dir, "index_store", request_day)
    except Exception:
        logger.exception(
            "the early update of index_store failed and will be tried again"
        )
    return update_stores(spark, data_dir, out_dir, request_day)


def update_store(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    name: str,
    request_day: Day | None = None,
) -> DataFrame:
    """Update a store unless this exact payload set was already applied, and return its report."""
    update = STORE_UPDATES[name]
    payloads = scan_payloads(spark, data_dir, update.feeds[0].table, request_day)
    payloads = payloads.filter(
        F.col("feed").isin(*(feed.name for feed in update.feeds))
    )
    fingerprint = _fingerprint_payloads(payloads)
    update_dir = f"{out_dir}/updates/{name}/{fingerprint}"
    store = open_store(spark, data_dir, out_dir, name)
    if store.table.has(fingerprint):
        logger.info("%s has had update %s already", name, fingerprint)
    else:
        run_dir = new_run_folder(spark, update_dir)
        payloads = over_all_cores(payloads)
        feeds = [feed.parse(payloads) for feed in update.feeds]
        with quarantining(run_dir, *feeds):
            flagged = store.mark_new_days(update.offer(*feeds))
            report = _count_payloads(feeds).join(
                build_insert_report(flagged), "market_id", "left"
            )
            write_table(report.fillna(0), run_dir, "report")
        store.append_new_days(flagged, fingerprint)
    return spark.read.schema(_REPORT_SCHEMA).parquet(
        f"{get_latest_run_folder(spark, update_dir)}/report"
    )


def _fingerprint_payloads(payloads: DataFrame) -> str:
    """Return a fingerprint of the payload set, built from its size and a hash of its IDs."""
    count, digest = payloads.agg(
        F.count("*"), F.bit_xor(F.xxhash64("payload_id"))
    ).first()
    return f"{count}-{(digest or 0) % 2**64:016x}"


def _count_payloads(feeds: Sequence[ParsedFeed]) -> DataFrame:
    """Count each market's total payloads and those that produce no rows."""
    dfs = (
        df.select("market_id", "payload_id", F.lit(is_row).alias("is_row"))
        for feed in feeds
        for df, is_row in ((feed.payloads, False), (feed.rows(), True))
    )
    return (
        reduce(DataFrame.union, dfs)
        .groupBy("market_id", "payload_id")
        .agg(F.bool_or("is_row").alias("has_rows"))
        .groupBy("market_id")
        .agg(
            F.count("*").alias("payloads"),
            F.count_if(~F.col("has_rows")).alias("unusable_payloads"),
        )
    )
