"""Ingest the live tape into a deduplicated landing table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapeloom.sinks.store import Partitions, Store
from tapeloom.sources.tape import (
    LINE_FIELDS,
    is_late,
    deduplicate_ticks,
    stored_tick_columns,
    tick_reject_reason,
    parse_tick_lines,
)
from tapeloom.streaming.redelivery import start_tick_stream
from tapeloom.streaming.runner import quarantine_batch, replay_table
from tapeloom.workspace import resolve_output_folder, run_concurrently


def start_tick_landing(
    ticks: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Append valid ticks to the day-partitioned ``ticks`` store and invalid ones to ``quarantine``.

    Each quarantined tick includes its reject ``reason`` and its raw ``line``.
    """

    def parse_and_validate(lines: DataFrame) -> tuple[DataFrame, list[DataFrame]]:
        reject_reason = tick_reject_reason()
        raw_line = F.struct(*LINE_FIELDS, "remark", "received_at")
        parsed_df = parse_tick_lines(lines.withColumn("line", raw_line)).select(
            "tick_id",
            *stored_tick_columns(),
            is_late().alias("is_late"),
            reject_reason.alias("reason"),
            F.when(reject_reason.isNotNull(), F.col("line")).alias("line"),
        )
        valid_df = deduplicate_ticks(
            parsed_df.filter("reason IS NULL").drop("reason", "line")
        )
        invalid_df = parsed_df.filter("reason IS NOT NULL").select(
            "tick_id", "file_day", "reason", "line"
        )
        return parsed_df, [valid_df, invalid_df.distinct()]

    def write_batch(
        valid_df: DataFrame, invalid_df: DataFrame, days: Partitions, label: str
    ) -> None:
        store = Store(valid_df.sparkSession, f"{out_dir}/ticks", "file_day")
        run_concurrently(
            lambda: store.append(valid_df, label),
            lambda: quarantine_batch(invalid_df, out_dir, label),
        )
        store.compact(busy=days)

    return start_tick_stream(ticks, out_dir, write_batch, every, parse_and_validate)


def stream_tick_landing(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the tape into a typed, deduplicated table and quarantine invalid lines."""
    out_dir = resolve_output_folder(spark, out_dir)
    replay_table(spark, data_dir, "ticks", out_dir, start_tick_landing)
    return Store(spark, f"{out_dir}/ticks").read()
