"""Monitor report collection: missing requests, payload validation and schema drift."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeloom.feeds.catalog import FEEDS
from tapeloom.feeds.feed import with_reject_reasons
from tapeloom.feeds.pages import FEED_KEYWORDS, precheck_reject_reason
from tapeloom.functions.checks import first_failed_check
from tapeloom.functions.clock import Day, format_date, parse_day
from tapeloom.sinks.tables import write_by_status, write_table
from tapeloom.sources.bodies import small_batches
from tapeloom.sources.documents import is_rectangular, with_envelope
from tapeloom.sources.html import extract_table_grids
from tapeloom.sources.tables import (
    PAYLOAD_TABLES,
    read_all_fetches,
    read_table,
    scan_table,
)
from tapeloom.workspace import cached, new_run_folder

_REQUEST_KEYS = ["market_id", "feed", "request_day"]


def request_key() -> Column:
    """Format ``request_day`` for each feed's source; null for feeds without a date parameter."""
    feed = F.col("feed")
    yyyymmdd = format_date("request_day", "")
    return (
        F.when(
            feed.isin("fut_oi", "fut_oi_night", "large_trader"),
            format_date("request_day", "/"),
        )
        .when(feed.isin("index_price", "index_total_return"), yyyymmdd)
        .when(feed.isin("inst_amount", "foreign_stock"), yyyymmdd)
        .when(feed == "vix", F.substring(yyyymmdd, 1, 6))
    )


def fetch_manifest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    end_day: Day | None = None,
    days: int = 60,
) -> DataFrame:
    """List unanswered requests per market and feed over the last ``days`` calendar days.

    ``end_day`` defaults to the latest request day. ``attempts`` counts the failed fetches so far.
    Writes ``manifest`` for the collector to process.
    """
    fetches = read_all_fetches(spark, data_dir)
    last_day = (
        fetches.agg(F.max("request_day")).first()[0]
        if end_day is None
        else parse_day(end_day)
    )
    end = F.lit(last_day).cast("date")
    start = F.date_sub(end, days - 1)
    market_feeds = fetches.select("market_id", "feed").distinct()
    attempts = (
        fetches.filter(F.col("request_day").between(start, end))
        .groupBy(_REQUEST_KEYS)
        .agg(
            F.count("*").alias("attempts"),
            F.bool_or("is_answered").alias("is_answered"),
        )
    )
    manifest = (
        market_feeds.withColumn("request_day", F.explode(F.sequence(start, end)))
        .join(attempts, _REQUEST_KEYS, "left")
        .fillna({"attempts": 0, "is_answered": False})
        .filter(~F.col("is_answered"))
        .select(*_REQUEST_KEYS, request_key().alias("request_key"), "attempts")
    )
    return write_table(manifest, new_run_folder(spark, out_dir), "manifest")


def payload_gates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Classify report pages as valid, failed, unexpected or no-data responses before parsing.

    ``gate`` is ``bad_status``, ``no_table``, ``no_data`` or ``ok``. Writes each page, with its
    ``gate`` value, to the passed or quarantined part of ``pages``.
    """
    pages = scan_table(spark, data_dir, "html_payloads").filter(
        F.col("feed").isin(*FEED_KEYWORDS)
    )
    classified = pages.withColumn(
        "gate", F.coalesce(precheck_reject_reason(), F.lit("ok"))
    )
    written = write_by_status(
        classified, new_run_folder(spark, out_dir), "pages", F.col("gate") == "ok"
    )
    return written.select("payload_id", *_REQUEST_KEYS, "gate")


def feed_outcome_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count payloads by feed, request day and outcome to show when and why a source failed.

    ``outcome`` is ``accepted`` or the reject reason; ``example_payload_id`` is a sample to inspect.
    """
    validated_dfs = (
        with_reject_reasons(
            read_table(spark, data_dir, name), (f for f in FEEDS if f.table == name)
        )
        for name in PAYLOAD_TABLES
    )
    outcome = F.coalesce("reason", F.lit("accepted")).alias("outcome")
    return (
        reduce(DataFrame.union, validated_dfs)
        .groupBy("feed", "request_day", outcome)
        .agg(
            F.count("*").alias("payloads"),
            F.min("payload_id").alias("example_payload_id"),
        )
    )


def html_table_rows(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Extract all tables from HTTP 200 pages as grids, for exploring a new page layout.

    Writes ``table_rows``. Pages with another status, oversized cell spans or no table rows are
    written to ``skipped_pages``.
    """
    run_dir = new_run_folder(spark, out_dir)
    is_ok = F.col("http_status") == 200
    pages = read_table(spark, data_dir, "html_payloads").select(
        "payload_id",
        *_REQUEST_KEYS,
        "http_status",
        extract_table_grids(F.when(is_ok, F.col("body"))).alias("tables"),
    )
    reason = first_failed_check(
        bad_status=is_ok,
        too_large=F.isnotnull("tables"),
        no_table=F.size(F.flatten("tables")) > 0,
    )
    skipped = pages.withColumn("reason", reason).dropna(subset="reason").drop("tables")
    rows = (
        pages.select("payload_id", F.posexplode("tables").alias("table_index", "grid"))
        .select(
            "payload_id", "table_index", F.posexplode("grid").alias("row_index", "row")
        )
        .select(
            "payload_id",
            (F.col("table_index") + 1).alias("table_no"),
            (F.col("row_index") + 1).alias("row_no"),
            "row.*",
        )
    )
    with small_batches(spark), cached(pages):
        write_table(skipped.hint("rebalance"), run_dir, "skipped_pages")
        return write_table(rows, run_dir, "table_rows")


def json_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each JSON feed's observed schemas and their date ranges to detect schema drift.

    A payload is ragged if any row's length differs from its field count. ``is_usual`` flags a
    feed's most frequent schemas.
    """
    schema_stats = (
        with_envelope(read_table(spark, data_dir, "json_payloads"))
        .withColumn("field_names", F.when(F.isnotnull("data"), F.col("fields")))
        .groupBy("feed", "field_names")
        .agg(
            F.count("field_names").alias("payloads"),
            F.count_distinct("market_id").alias("markets"),
            F.min("request_day").alias("first_day"),
            F.max("request_day").alias("last_day"),
            F.count_if(~is_rectangular()).alias("ragged_payloads"),
        )
        # Filter on the count: a filter on field_names would be pushed down and reparse the JSON.
        .filter(F.col("payloads") > 0)
    )
    max_payloads = F.max("payloads").over(Window.partitionBy("feed"))
    return schema_stats.withColumn("is_usual", F.col("payloads") == max_payloads)
