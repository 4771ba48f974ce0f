"""Resumable, batched backfill of bar files over a date range."""

import datetime as dt
import logging
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.checks import first_failed_check
from tapeloom.functions.clock import Day, format_date, parse_day
from tapeloom.market import MAIN_FUTURE_CODE
from tapeloom.plans.archives.bars import publish_bar_files
from tapeloom.sinks.store import Store
from tapeloom.sources.archives import CSV_FEED, read_archives
from tapeloom.workspace import resolve_output_folder

DAYS_PER_BATCH = 30

_LEDGER_SCHEMA = (
    "file_day date, archive_name string, outcome string, "
    "archives bigint, readable_archives bigint, bars bigint"
)

logger = logging.getLogger(__name__)


def backfill_bar_files(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    end_day: Day | None = None,
    days: int = 60,
    stop_after: int | None = None,
    product: str = MAIN_FUTURE_CODE,
) -> DataFrame:
    """Backfill bar files for ``days`` calendar days ending on ``end_day``, newest first.

    ``end_day`` defaults to the latest day with an archive; ``stop_after`` limits the number of days
    processed. Returns the ledger entries for the date range. A day's ``outcome`` is ``missing``,
    ``failed``, ``empty`` or ``written``; none of these aborts the run.

    A day is recorded in the ``ledger`` only after its files are written. A restart therefore
    reprocesses partially written days and skips recorded days, unless they have new archives.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    archives = read_archives(spark, data_dir, CSV_FEED)
    ledger = Store(spark, f"{out_dir}/ledger")
    # Safe to collect: both hold one count per calendar day.
    archive_counts = dict(archives.groupBy("file_day").count().collect())
    ledger_counts = (
        dict(ledger.read().select("file_day", "archives").collect())
        if ledger.exists()
        else {}
    )

    last_day = (
        max(archive_counts, default=None) if end_day is None else parse_day(end_day)
    )
    date_range = (
        [last_day - dt.timedelta(days=offset) for offset in range(days)]
        if last_day
        else []
    )
    pending_days = [
        day
        for day in date_range
        if day not in ledger_counts or archive_counts.get(day, 0) > ledger_counts[day]
    ]
    for batch in batched(pending_days[:stop_after], DAYS_PER_BATCH):
        entries = _build_ledger_entries(
            batch, *publish_bar_files(archives, out_dir, product, batch)
        )
        if ledger.exists():
            entries = (
                ledger.read().filter(~F.col("file_day").isin(*batch)).union(entries)
            )
        ledger.replace(entries)
        logger.info("backfilled %d days from %s to %s", len(batch), batch[-1], batch[0])

    if not (date_range and ledger.exists()):
        return spark.createDataFrame([], _LEDGER_SCHEMA)
    return ledger.read().filter(
        F.col("file_day").between(date_range[-1], date_range[0])
    )


def tick_backfill_resume(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    end_day: Day | None = None,
    days: int = 60,
) -> DataFrame:
    """Backfill the most recent half of the days, then resume from the ledger to finish the rest."""
    out_dir = resolve_output_folder(spark, out_dir)
    backfill_bar_files(spark, data_dir, out_dir, end_day, days, stop_after=days // 2)
    return backfill_bar_files(spark, data_dir, out_dir, end_day, days)


def _build_ledger_entries(
    days: tuple[dt.date, ...], bars: DataFrame, inventory: DataFrame
) -> DataFrame:
    calendar = bars.sparkSession.createDataFrame(pa.table({"file_day": days}))
    combined_df = calendar.unionByName(inventory, allowMissingColumns=True).unionByName(
        bars, allowMissingColumns=True
    )
    counts = combined_df.groupBy("file_day").agg(
        F.count("archive_id").alias("archives"),
        F.count_if(F.col("outcome") == "ok").alias("readable_archives"),
        F.count("bar_end").alias("bars"),
    )
    failure_reason = first_failed_check(
        missing=F.col("archives") > 0,
        failed=F.col("readable_archives") > 0,
        empty=F.col("bars") > 0,
    )
    return counts.select(
        "file_day",
        F.concat(F.lit("Daily_"), format_date("file_day", "_"), F.lit(".zip")).alias(
            "archive_name"
        ),
        F.coalesce(failure_reason, F.lit("written")).alias("outcome"),
        "archives",
        "readable_archives",
        "bars",
    )
