"""Jobs that build one-minute bars from tick archives."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.clock import format_date, interval_start, time_text
from tapeloom.market import MAIN_FUTURE_CODE, PRICES
from tapeloom.operators.archive_bars import (
    FILE_ORDER,
    find_rejected_front_month_lines,
    build_front_month_archive_bars,
    summarise_monthly_expiries,
    parse_product_lines,
)
from tapeloom.operators.bars import summarise, with_prices
from tapeloom.sinks.bar_files import write_bar_files
from tapeloom.sinks.tables import collect_distinct_dates, write_quarantine, write_table
from tapeloom.sources.archives import (
    CSV_FEED,
    RPT_FEED,
    build_archive_rejects,
    build_archive_inventory,
    open_archives,
    read_archives,
)
from tapeloom.workspace import (
    cached,
    checkpoint,
    resolve_output_folder,
    new_run_folder,
    run_concurrently,
)


def tick_archive_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    product: str = MAIN_FUTURE_CODE,
) -> DataFrame:
    """Build front-month minute bars from CSV tick archives, with one charting text file per day.

    Bars are labelled by end time, so the first bar of the night session is 15:01.
    Writes ``bar_files`` and ``quarantine``; a rerun overwrites the days for which it has archives.
    """
    archives = read_archives(spark, data_dir, CSV_FEED)
    bars, _ = publish_bar_files(
        archives, resolve_output_folder(spark, out_dir), product
    )
    return bars


def publish_bar_files(
    archives: DataFrame,
    out_dir: str,
    product: str,
    days: Sequence[dt.date] | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Write bar files and quarantined records for ``days`` (default: all days with archives).

    Returns the bars and the archive inventory. Each archive is extracted only once.
    """
    if days is not None:
        archives = archives.filter(F.col("file_day").isin(*days))
    blocks = checkpoint(open_archives(archives, containing=product))
    inventory = build_archive_inventory(blocks)
    lines = parse_product_lines(blocks, product)
    summaries = checkpoint(summarise_monthly_expiries(lines))
    bars = build_front_month_archive_bars(summaries)
    rejects = build_archive_rejects(
        inventory, find_rejected_front_month_lines(lines, summaries)
    )
    run_concurrently(
        lambda: write_bar_files(
            bars, out_dir, days or collect_distinct_dates(inventory, "file_day")
        ),
        lambda: write_quarantine(
            rejects, new_run_folder(archives.sparkSession, out_dir)
        ),
    )
    return bars, inventory


def rpt_archive_bars(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    product: str = MAIN_FUTURE_CODE,
) -> DataFrame:
    """Build minute bars from RPT tick archives, across all expiries and in file order.

    Bars are labelled by start time. A minute whose lines have no valid price is retained with
    null prices. Writes ``bars`` and ``quarantine``.
    """
    run_dir = new_run_folder(spark, out_dir)
    blocks = open_archives(read_archives(spark, data_dir, RPT_FEED), containing=product)
    lines = parse_product_lines(blocks, product).dropna(subset="tick_time")
    minute = interval_start("tick_time").alias("minute")
    bars = with_prices(summarise(lines, [minute, "file_day"], FILE_ORDER)).select(
        "file_day",
        format_date("minute", "/").alias("bar_date"),
        F.substring(time_text("minute", ""), 1, 4).alias("bar_time"),
        *PRICES,
    )
    with cached(blocks):
        write_quarantine(
            build_archive_rejects(build_archive_inventory(blocks)), run_dir
        )
        return write_table(bars, run_dir, "bars")
