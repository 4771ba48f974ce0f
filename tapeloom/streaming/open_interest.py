"""Storing each day's open interest as soon as its page arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tapeloom.feeds.open_interest import ENTRY_FIELDS, OPEN_INTEREST
from tapeloom.market import MARKET_DAY_KEY
from tapeloom.operators.documents import nest_first_page
from tapeloom.operators.latest import get_earliest_records
from tapeloom.sinks.daily_store import DailyStore
from tapeloom.sources.bodies import small_batches
from tapeloom.sources.tables import over_all_cores
from tapeloom.streaming.runner import quarantine_batch, replay_table, start_stream
from tapeloom.workspace import resolve_output_folder, run_concurrently


def start_open_interest_documents(
    html_payloads: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain one nested open-interest document per market and day, for :func:`read_documents`.

    As in the batch update, each day uses the non-empty page with the lowest ``payload_id``,
    regardless of arrival order. Rejected pages go to ``quarantine``.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        store = DailyStore(batch_df.sparkSession, f"{out_dir}/documents")
        pages = OPEN_INTEREST.parse(over_all_cores(batch_df))
        documents = nest_first_page(pages.rows(), ENTRY_FIELDS)
        with small_batches(batch_df.sparkSession):
            run_concurrently(
                lambda: store.append(documents, label),
                lambda: quarantine_batch(pages.rejects(), out_dir, label),
                sharing=[pages.payloads],
            )
        store.compact(_keep_first_payload)

    return start_stream(html_payloads, out_dir, process_batch, every)


def read_documents(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the documents from :func:`start_open_interest_documents`, as of its latest batch."""
    return _keep_first_payload(DailyStore(spark, f"{out_dir}/documents").read())


def stream_open_interest_documents(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the fetched pages into one open-interest document per market and day."""
    out_dir = resolve_output_folder(spark, out_dir)
    replay_table(
        spark, data_dir, "html_payloads", out_dir, start_open_interest_documents
    )
    return read_documents(spark, out_dir)


def _keep_first_payload(documents: DataFrame) -> DataFrame:
    return get_earliest_records(documents, MARKET_DAY_KEY, "payload_id")
