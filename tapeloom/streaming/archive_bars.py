"""Update the daily bar files incrementally as tick archives arrive."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapeloom.market import MAIN_FUTURE_CODE
from tapeloom.operators.archive_bars import (
    SUMMARY_KEYS,
    build_front_month_archive_bars,
    summarise_monthly_expiries,
    parse_product_lines,
)
from tapeloom.operators.bars import merge_summaries
from tapeloom.sinks.bar_files import write_bar_files
from tapeloom.sinks.store import Store
from tapeloom.sinks.tables import collect_distinct_dates
from tapeloom.sources.archives import (
    CSV_FEED,
    build_archive_rejects,
    build_archive_inventory,
    open_archives,
)
from tapeloom.sources.tables import over_all_cores
from tapeloom.streaming.runner import quarantine_batch, replay_table, start_stream
from tapeloom.workspace import resolve_output_folder, run_concurrently


def start_archive_bars(
    tick_archives: DataFrame,
    out_dir: str,
    every: str | None = None,
    product: str = MAIN_FUTURE_CODE,
) -> StreamingQuery:
    """Rewrite the ``bar_files`` for the days affected by each batch of archives.

    The ``minutes`` store holds minute summaries for all monthly expiries, so no archive is opened
    twice, and a late archive with an earlier expiry retracts that day's bars. Unreadable archives
    go to ``quarantine``.
    """

    def update_bar_files(blocks: DataFrame, label: str) -> None:
        minute_store = Store(blocks.sparkSession, f"{out_dir}/minutes", "file_day")
        days = collect_distinct_dates(blocks.filter(F.size("lines") > 0), "file_day")
        summaries = summarise_monthly_expiries(parse_product_lines(blocks, product))
        minute_store.merge(
            summaries, partial(merge_summaries, keys=SUMMARY_KEYS), days, label
        )
        write_bar_files(
            build_front_month_archive_bars(minute_store.read(days)), out_dir, days
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        csv_archives = over_all_cores(batch_df).filter(F.col("feed") == CSV_FEED)
        blocks = open_archives(csv_archives, containing=product)
        run_concurrently(
            lambda: update_bar_files(blocks, label),
            lambda: quarantine_batch(
                build_archive_rejects(build_archive_inventory(blocks)), out_dir, label
            ),
            sharing=[blocks],
        )

    return start_stream(tick_archives, out_dir, process_batch, every)


def stream_archive_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the tick archives into front-month minute bars and their daily text files."""
    out_dir = resolve_output_folder(spark, out_dir)
    replay_table(spark, data_dir, "tick_archives", out_dir, start_archive_bars)
    return build_front_month_archive_bars(
        Store(spark, f"{out_dir}/minutes").read()
    ).drop("bar_line")
