"""Helpers for reading incoming files, starting streams and replaying stored tables."""

from collections.abc import Callable, Iterator
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapeloom.sinks.files import Folder
from tapeloom.sources.tables import SCHEMAS, scan_table

# Caps the batch size, regardless of the backlog that built up while the stream was down.
MAX_BYTES_PER_BATCH = 64 * 2**30

# Approximate minimum number of batches used to replay a stored table's new rows.
REPLAY_BATCHES = 3


def read_inbox_stream(
    spark: SparkSession, inbox: str, table: str, batch_bytes: int = MAX_BYTES_PER_BATCH
) -> DataFrame:
    """Stream the Parquet files that appear in ``inbox``, using the schema of an input table."""
    reader = spark.readStream.schema(SCHEMAS[table])
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = reader.option("maxFileAge", "36500d")
    return reader.option("maxBytesPerTrigger", batch_bytes).parquet(inbox)


def start_stream(
    df: DataFrame,
    out_dir: str,
    batch_handler: Callable[[DataFrame, str], None],
    every: str | None,
) -> StreamingQuery:
    """Call ``batch_handler`` with each batch and its label, resuming from ``<out_dir>/checkpoint``.

    ``every`` is the trigger interval, such as ``"10 seconds"``. If it is set, the stream runs
    until stopped. Otherwise, the stream processes the available data and terminates.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # A new checkpoint restarts batch IDs at 0, but its new query ID keeps the labels unique.
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        batch_handler(batch_df, f"{query_id}-{batch_id}")

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = df.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{out_dir}/checkpoint").start()


def quarantine_batch(rejects: DataFrame, out_dir: str, label: str) -> None:
    """Idempotently append a batch's rejects to the plain Parquet table ``<out_dir>/quarantine``."""
    quarantine = Folder(rejects.sparkSession, f"{out_dir}/quarantine")
    if not quarantine.has(f"batch={label}"):
        quarantine.create(f"batch={label}", rejects.hint("rebalance").write.parquet)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    out_dir: str,
    start_query: Callable[[DataFrame, str], StreamingQuery],
) -> None:
    """Run a stream over the unprocessed rows of a stored table and wait for it to terminate.

    A table stored as a folder is streamed in place, with the checkpoint tracking processed files.
    A single-file table is rewritten on update, so its new rows are staged in an inbox.
    """
    path = f"{data_dir}/{table}.parquet"
    df = scan_table(spark, data_dir, table)
    if not all(file.endswith(f"/{table}.parquet") for file in df.inputFiles()):
        batch_bytes = min(
            MAX_BYTES_PER_BATCH, 1 + Folder(spark, path).size() // REPLAY_BATCHES
        )
        start_query(
            read_inbox_stream(spark, path, table, batch_bytes), out_dir
        ).awaitTermination()
        return
    inbox = Folder(spark, f"{out_dir}/inbox")
    delivery_glob = f"{inbox.path}/delivery-*"
    n_deliveries = len(inbox.names())
    if n_deliveries:
        delivered_df = spark.read.schema(df.schema).parquet(delivery_glob)
        df = df.join(delivered_df, df.columns[0], "anti")
    for delivery_id, batch_df in enumerate(
        _split_by_arrival_order(df), n_deliveries + 1
    ):
        inbox.create(
            f"delivery-{delivery_id}", batch_df.hint("rebalance").write.parquet
        )
        start_query(
            read_inbox_stream(spark, delivery_glob, table), out_dir
        ).awaitTermination()


def _split_by_arrival_order(df: DataFrame) -> Iterator[DataFrame]:
    """Split the rows into batches by arrival time. Empty input yields one empty batch."""
    arrival_time = F.col("received_at" if "received_at" in df.columns else "fetched_at")
    min_time, max_time = df.agg(F.min(arrival_time), F.max(arrival_time)).first()
    steps = range(1, REPLAY_BATCHES) if min_time != max_time else ()
    cutoffs = [
        min_time + (max_time - min_time) * step / REPLAY_BATCHES for step in steps
    ]
    before_cutoffs = [
        arrival_time < F.lit(cutoff.isoformat()).cast("timestamp_ntz")
        for cutoff in cutoffs
    ]
    for before_start, before_end in pairwise(
        [F.lit(False), *before_cutoffs, F.lit(True)]
    ):
        yield df.filter(before_end & ~before_start)
