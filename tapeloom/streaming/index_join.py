"""Join index price and total-return payloads, which arrive separately and can be revised."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapeloom.feeds.feed import union_rejects
from tapeloom.feeds.index import INDEX_PRICE, TOTAL_RETURN
from tapeloom.market import MARKET_DAY_KEY, PRICES
from tapeloom.plans.stores.offers import get_latest_index_days
from tapeloom.sinks.daily_store import DailyStore
from tapeloom.sources.tables import over_all_cores
from tapeloom.streaming.runner import quarantine_batch, replay_table, start_stream
from tapeloom.workspace import resolve_output_folder, run_concurrently


def start_index_join(
    json_payloads: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Upsert daily index values from each batch of JSON payloads, for :func:`read_index_days`.

    Each side of the join tracks its ``payload_id`` per day and is replaced only by a higher one,
    so arrival order does not matter. Rejected payloads go to ``quarantine``.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        store = DailyStore(batch_df.sparkSession, f"{out_dir}/index_days")
        payloads = over_all_cores(batch_df)
        feeds = INDEX_PRICE.parse(payloads), TOTAL_RETURN.parse(payloads)
        run_concurrently(
            lambda: store.append(get_latest_index_days(*feeds), label),
            lambda: quarantine_batch(union_rejects(*feeds), out_dir, label),
            sharing=[feed.payloads for feed in feeds],
        )
        store.compact(_merge_latest_index_values)

    return start_stream(json_payloads, out_dir, process_batch, every)


def read_index_days(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the daily series written by :func:`start_index_join`, as of its latest batch."""
    return _merge_latest_index_values(DailyStore(spark, f"{out_dir}/index_days").read())


def stream_index_join(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the JSON payloads into one daily series of index prices and total-return closes."""
    out_dir = resolve_output_folder(spark, out_dir)
    replay_table(spark, data_dir, "json_payloads", out_dir, start_index_join)
    return read_index_days(spark, out_dir)


def _merge_latest_index_values(days: DataFrame) -> DataFrame:
    return days.groupBy(*MARKET_DAY_KEY).agg(
        *(F.max_by(name, "price_payload_id").alias(name) for name in PRICES),
        F.max_by("tri_close", "tri_payload_id").alias("tri_close"),
        F.max("price_payload_id").alias("price_payload_id"),
        F.max("tri_payload_id").alias("tri_payload_id"),
    )
