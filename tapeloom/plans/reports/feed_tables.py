"""Persistent feed tables, partitioned by request day so each day can be loaded independently.

Parsed rows go to the store ``<out_dir>/feeds/<name>/rows`` and rejected payloads to the sibling
``quarantine`` store. Loads are idempotent: each overwrites only its own partitions in both stores.
"""

import datetime as dt
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from functools import partial, reduce
from operator import or_

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.feeds.catalog import FEEDS, FEEDS_BY_NAME
from tapeloom.feeds.feed import Feed
from tapeloom.functions.clock import Day, parse_day
from tapeloom.sinks.store import Store
from tapeloom.sinks.tables import write_table
from tapeloom.sources.bodies import small_batches
from tapeloom.sources.tables import read_all_fetches, over_all_cores, scan_table
from tapeloom.workspace import (
    cached,
    resolve_output_folder,
    new_run_folder,
    run_concurrently,
)

_REQUEST_KEYS = ["feed", "market_id", "request_day"]

logger = logging.getLogger(__name__)


def load_feeds(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    feeds: Sequence[str] = tuple(FEEDS_BY_NAME),
    request_day: Day | None = None,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Load the feed tables for one request day, the range ``start`` to ``end``, or all days.

    Writes ``status`` with each feed's outcome. A failed feed does not block the others; its error
    is raised after all have been tried. Returns the :func:`feed_table_report` of these feeds.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    selected_feeds = [FEEDS_BY_NAME[name] for name in feeds]
    first, last = (
        day and parse_day(day) for day in (request_day or start, request_day or end)
    )
    _load_each_feed(spark, data_dir, out_dir, selected_feeds, first, last)
    return feed_table_report(spark, data_dir, out_dir, selected_feeds)


def load_feeds_by_day(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the feed tables as daily runs would: backfill, load the latest day, then retry it."""
    out_dir = resolve_output_folder(spark, out_dir)
    last = read_all_fetches(spark, data_dir).agg(F.max("request_day")).first()[0]
    for date_range in [
        (None, last and last - dt.timedelta(days=1)),
        (last, last),
        (last, last),
    ]:
        _load_each_feed(spark, data_dir, out_dir, FEEDS, *date_range)
    return feed_table_report(spark, data_dir, out_dir)


def read_feed_table(
    spark: SparkSession, out_dir: str, name: str, source_names: bool = False
) -> DataFrame:
    """Read a feed's loaded rows with ``request_day``, optionally using the source column names."""
    rows = _open_feed_store(spark, out_dir, name, "rows").read()
    return (
        rows.withColumnsRenamed(dict(FEEDS_BY_NAME[name].source_names))
        if source_names
        else rows
    )


def feed_table_report(
    spark: SparkSession, data_dir: str, out_dir: str, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Reconcile fetched payloads with loaded rows per feed, market and request day."""
    dfs = []
    key_cols = ["market_id", "request_day", "payload_id"]
    for feed in feeds:
        rows = read_feed_table(spark, out_dir, feed.name)
        day = F.col("trade_day" if "trade_day" in rows.columns else "ratio_date").cast(
            "date"
        )
        feed_name = F.lit(feed.name).alias("feed")
        dfs.append(
            rows.select(feed_name, *key_cols, F.lit(1).alias("rows"), day.alias("day"))
        )
    for table, table_feeds in _group_feeds_by_table(feeds).items():
        fetched = scan_table(spark, data_dir, table).filter(
            _matches_any_feed(table_feeds)
        )
        feed_name = F.coalesce(
            *(F.when(feed.owns(), feed.name) for feed in table_feeds)
        )
        dfs.append(fetched.select(feed_name, *key_cols, F.lit(0), F.lit(None)))
    return (
        reduce(DataFrame.union, dfs)
        .groupBy(*_REQUEST_KEYS, "payload_id")
        .agg(F.sum("rows").alias("rows"), F.max("day").alias("day"))
        .groupBy(_REQUEST_KEYS)
        .agg(
            F.count("*").alias("payloads"),
            F.count_if(F.col("rows") > 0).alias("loaded_payloads"),
            F.sum("rows").alias("stored_rows"),
            F.max("day").alias("latest_day"),
        )
    )


def _open_feed_store(spark: SparkSession, out_dir: str, name: str, part: str) -> Store:
    return Store(spark, f"{out_dir}/feeds/{name}/{part}", "request_day")


def _group_feeds_by_table(feeds: Sequence[Feed]) -> dict[str, list[Feed]]:
    feeds_by_table = {}
    for feed in feeds:
        feeds_by_table.setdefault(feed.table, []).append(feed)
    return feeds_by_table


def _matches_any_feed(feeds: Sequence[Feed]) -> Column:
    return reduce(or_, (feed.owns() for feed in feeds))


@contextmanager
def _cache_shared_payloads(
    feeds: Sequence[Feed], read: Callable[[str], DataFrame]
) -> Iterator[dict[str, DataFrame]]:
    """Read and cache the payloads of each table shared by multiple feeds, keyed by table name.

    A table that fails to load is skipped, since some feeds may still be able to read their subset.
    """
    shared_dfs = {}
    with ExitStack() as stack:
        for table, table_feeds in _group_feeds_by_table(feeds).items():
            if len(table_feeds) == 1:
                continue
            try:
                payloads = read(table).filter(_matches_any_feed(table_feeds))
                stack.enter_context(cached(payloads))
                payloads.count()
            except Exception:
                logger.warning(
                    "the feeds of %s will each read it alone", table, exc_info=True
                )
            else:
                shared_dfs[table] = payloads
        yield shared_dfs


def _load_each_feed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    feeds: Sequence[Feed],
    first: dt.date | None,
    last: dt.date | None,
) -> None:
    read = partial(_read_payload_range, spark, data_dir, first=first, last=last)

    def try_load_feed(feed: Feed, shared_dfs: dict[str, DataFrame]) -> Exception | None:
        try:
            payloads = (
                shared_dfs[feed.table] if feed.table in shared_dfs else read(feed.table)
            )
            _load_feed_range(spark, payloads, out_dir, feed, first, last)
        except Exception as error:
            logger.exception("the load of %s failed", feed.name)
            return error
        return None

    # Cache payload bodies only for single-day loads; a range's size grows with the history.
    feeds_to_cache = feeds if first and first == last else ()
    with small_batches(spark), _cache_shared_payloads(
        feeds_to_cache, read
    ) as shared_dfs:
        outcomes = run_concurrently(
            *(partial(try_load_feed, feed, shared_dfs) for feed in feeds)
        )
    errors = {feed.name: error for feed, error in zip(feeds, outcomes)}
    status = {
        "feed": list(errors),
        "outcome": ["failed" if error else "finished" for error in errors.values()],
        "error": [str(error or "") for error in errors.values()],
    }
    write_table(
        spark.createDataFrame(pa.table(status)),
        new_run_folder(spark, out_dir),
        "status",
    )
    if failed := {name: error for name, error in errors.items() if error}:
        raise ExceptionGroup(f"not loaded: {', '.join(failed)}", list(failed.values()))


def _read_payload_range(
    spark: SparkSession,
    data_dir: str,
    table: str,
    first: dt.date | None,
    last: dt.date | None,
) -> DataFrame:
    payloads = scan_table(spark, data_dir, table)
    if first:
        payloads = payloads.filter(F.col("request_day") >= first)
    if last:
        payloads = payloads.filter(F.col("request_day") <= last)
    return over_all_cores(payloads)


def _load_feed_range(
    spark: SparkSession,
    payloads: DataFrame,
    out_dir: str,
    feed: Feed,
    first: dt.date | None,
    last: dt.date | None,
) -> None:
    parsed = feed.parse(payloads)
    rows = parsed.rows().join(
        parsed.payloads.select("payload_id", "request_day"), "payload_id"
    )
    with cached(parsed.payloads):
        # Write rejects first to populate the cache, or both join sides would parse concurrently.
        for part, df in {"quarantine": parsed.rejects(), "rows": rows}.items():
            store = _open_feed_store(spark, out_dir, feed.name, part)
            days = [
                day
                for day in store.partitions()
                if (first or day) <= day <= (last or day)
            ]
            store.replace(df, days)
