"""Deduplicate redelivered ticks across batches.

Without a watermark, ``dropDuplicates`` would keep every ID in executor state indefinitely.
Instead, the ``seen`` store tracks IDs in a bitmap, with 64 consecutive tick IDs per word. Each
batch reads only the words for its own days and ID range, and appends its own IDs.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapeloom.sinks.store import Partitions, Store
from tapeloom.sources.tables import over_all_cores
from tapeloom.streaming.runner import start_stream
from tapeloom.workspace import cached, run_concurrently

# How often, in batches, to compact the small files in the current batch's day partitions.
BATCHES_PER_FOLD = 32

_BITMAP_WORD_SQL = "shiftright(tick_id, 6)"
_BIT_MASK_SQL = "shiftleft(1L, int(tick_id & 63))"


def start_tick_stream(
    ticks: DataFrame,
    out_dir: str,
    batch_handler: Callable[..., None],
    every: str | None,
    parse: Callable[[DataFrame], tuple[DataFrame, Sequence[DataFrame]]] | None = None,
) -> StreamingQuery:
    """Call ``batch_handler`` with each batch's previously unseen raw lines, its days and its label.

    A stream with multiple outputs passes ``parse``, which returns all parsed lines and the outputs
    derived from them, each with ``tick_id`` and ``file_day``. ``batch_handler`` then receives the
    unseen rows of each output. The parsed lines are cached and also supply the IDs, so the batch
    is read only once.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        lines = over_all_cores(batch_df)
        if parse is None:
            process_unseen_rows(batch_df, [lines], label)
            return
        parsed_df, output_dfs = parse(lines)
        with cached(parsed_df):
            process_unseen_rows(parsed_df, output_dfs, label)

    def process_unseen_rows(
        batch_df: DataFrame, output_dfs: Sequence[DataFrame], label: str
    ) -> None:
        seen_store = Store(batch_df.sparkSession, f"{out_dir}/seen", "file_day")
        ids = batch_df.selectExpr(
            "file_day", f"{_BITMAP_WORD_SQL} AS word", f"{_BIT_MASK_SQL} AS bits"
        )
        days, min_word, max_word = ids.selectExpr(
            "collect_set(file_day)", "min(word)", "max(word)"
        ).first()
        if days and seen_store.exists():
            # A retried batch may have stored its own IDs already, and must ignore them.
            seen_df = seen_store.read(days).filter(F.col("batch") != label)
            in_range_df = seen_df.filter(f"word >= {min_word} AND word <= {max_word}")
            output_dfs = [_filter_unseen_lines(df, in_range_df) for df in output_dfs]
        run_concurrently(
            lambda: batch_handler(*output_dfs, days, label),
            lambda: _remember(seen_store, ids, days, label),
        )

    return start_stream(ticks, out_dir, process_batch, every)


def _merge_id_bitmaps(ids: DataFrame) -> DataFrame:
    return ids.groupBy("file_day", "word").agg(F.bit_or("bits").alias("bits"))


def _filter_unseen_lines(lines: DataFrame, seen_df: DataFrame) -> DataFrame:
    # Use the word as the only join key: Spark's hash table is much smaller for one numeric key.
    is_seen = F.expr(
        f"{_BITMAP_WORD_SQL} = word AND if(file_day = seen_day, bits & {_BIT_MASK_SQL}, 0) != 0"
    )
    return lines.join(
        seen_df.withColumnRenamed("file_day", "seen_day"), is_seen, "anti"
    )


def _remember(seen_store: Store, ids: DataFrame, days: Partitions, label: str) -> None:
    batch_bitmaps = _merge_id_bitmaps(ids).withColumn("batch", F.lit(label))
    if (seen_store.version() + 1) % BATCHES_PER_FOLD:
        seen_store.append(batch_bitmaps, label)
    else:
        compacted_bitmaps = _merge_id_bitmaps(seen_store.read(days)).withColumn(
            "batch", F.lit("earlier")
        )
        seen_store.replace(compacted_bitmaps.union(batch_bitmaps), days, label)
