"""Jobs that validate, load and export tick archives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.clock import Day, parse_day
from tapeloom.market import MAIN_FUTURE_CODE
from tapeloom.operators.archive_bars import FILE_ORDER, parse_product_lines
from tapeloom.operators.front_month import filter_nearest_expiry
from tapeloom.operators.membership import with_approx_membership
from tapeloom.sinks.csv_files import write_csv
from tapeloom.sinks.store import Store
from tapeloom.sinks.tables import collect_distinct_dates, write_quarantine
from tapeloom.sources.archives import (
    CSV_FEED,
    REJECT_COLUMNS,
    RPT_FEED,
    build_archive_rejects,
    build_archive_inventory,
    extract_lines_and_failures,
    open_archives,
    read_archives,
)
from tapeloom.sources.tables import over_all_cores, read_table, scan_table
from tapeloom.sources.tape import (
    stored_tick_columns,
    tick_reject_reason,
    parse_tick_lines,
)
from tapeloom.workspace import (
    cached,
    checkpoint,
    resolve_output_folder,
    new_run_folder,
    run_concurrently,
)


def archive_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each ingested archive's read status, member file, encoding and line count."""
    archives = read_table(spark, data_dir, "tick_archives")
    return build_archive_inventory(open_archives(archives, containing=None)).drop(
        "file_path"
    )


def load_tick_archives(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    day: Day | None = None,
) -> DataFrame:
    """Load ticks for all products from both archive formats into a typed table partitioned by day.

    If a file was fetched more than once, only its latest readable version is used. Valid lines go
    to the ``ticks`` store; invalid lines and all unreadable archives go to ``quarantine``. A load
    overwrites the days for which it has archives, or only ``day`` if given. Returns the full store.
    """
    out_dir = resolve_output_folder(spark, out_dir)
    store = Store(spark, f"{out_dir}/ticks", "file_day")
    archives = scan_table(spark, data_dir, "tick_archives")
    archives = archives.filter(F.col("feed").isin(CSV_FEED, RPT_FEED))
    if day is not None:
        archives = archives.filter(F.col("file_day") == parse_day(day))
    is_valid = F.isnull("reason")
    lines = (
        parse_tick_lines(
            extract_lines_and_failures(
                open_archives(_drop_superseded_archives(archives))
            )
        )
        .withColumn("reason", F.coalesce("failure", tick_reject_reason()))
        .withColumn("line", F.when(~is_valid, F.col("line")))
        .select(*FILE_ORDER, "feed", *stored_tick_columns(), "reason", "line")
    )
    ticks = lines.filter(is_valid).drop("reason", "line")
    rejects = lines.filter(~is_valid).select(*REJECT_COLUMNS)
    run_concurrently(
        lambda: store.replace(ticks, collect_distinct_dates(archives, "file_day")),
        lambda: write_quarantine(rejects, new_run_folder(spark, out_dir)),
        sharing=[lines],
    )
    return store.read()


def _drop_superseded_archives(archives: DataFrame) -> DataFrame:
    """Drop readable archives that are superseded by a later readable version of the same file.

    Extraction and the join are limited to files that were fetched more than once.
    """
    duplicate_paths = archives.groupBy("file_path").count().filter(F.col("count") > 1)
    flagged_df = with_approx_membership(
        over_all_cores(archives), duplicate_paths, "file_path", "is_refetched"
    )
    candidates = flagged_df.filter("is_refetched")
    readable_df = build_archive_inventory(
        open_archives(candidates, containing=None)
    ).filter(F.col("outcome") == "ok")
    readable_df = checkpoint(readable_df.select("file_path", "archive_id"))
    latest_df = readable_df.groupBy("file_path").agg(
        F.max("archive_id").alias("archive_id")
    )
    deduplicated_df = candidates.join(
        readable_df.join(latest_df, "archive_id", "anti"), "archive_id", "anti"
    )
    return flagged_df.filter("NOT is_refetched").unionByName(deduplicated_df)


def front_month_tick_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    product: str = MAIN_FUTURE_CODE,
) -> DataFrame:
    """Export the ticks of a product's nearest expiry from CSV archives to spreadsheet-ready CSV.

    The nearest expiry is each day's lexicographic minimum, so it may be a weekly code or a spread.
    Lines without a valid price are retained. Writes ``ticks_csv`` and ``quarantine``, and returns
    the data read back from the exported files.
    """
    run_dir = new_run_folder(spark, out_dir)
    blocks = open_archives(read_archives(spark, data_dir, CSV_FEED), containing=product)
    lines = parse_product_lines(blocks, product)
    nearest_expiry_df = filter_nearest_expiry(
        lines.dropna(subset="tick_time"), lines, F.col("expiry") != ""
    )
    ticks = nearest_expiry_df.select(
        *FILE_ORDER, "file_day", "expiry", "tick_time", "price"
    )
    with cached(blocks):
        write_quarantine(
            build_archive_rejects(build_archive_inventory(blocks)), run_dir
        )
        return write_csv(ticks, run_dir, "ticks_csv")
