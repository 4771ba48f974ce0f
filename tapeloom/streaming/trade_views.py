"""Live views of the trades: minute bars, a quote board and trading bursts.

Each view is stored as mergeable summaries, so a batch writes only the changes from its new trades.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tapeloom.functions.clock import format_date, add_seconds
from tapeloom.market import INSTRUMENT_KEY, INSTRUMENT_DAY_KEY
from tapeloom.operators.bars import (
    MINUTE_KEYS,
    finalise_minute_bars,
    merge_summaries,
    summarise_by_minute,
    summarise,
)
from tapeloom.operators.latest import get_latest_records
from tapeloom.operators.runs import (
    aggregate_partial_bursts,
    find_adjacent_bursts,
    merge_bursts,
)
from tapeloom.sinks.store import Partitions, Store
from tapeloom.sources.tape import parse_unique_trades
from tapeloom.streaming.redelivery import start_tick_stream
from tapeloom.streaming.runner import replay_table
from tapeloom.workspace import cached, checkpoint, resolve_output_folder

# A gap between trades longer than this ends a burst.
INACTIVITY_GAP_MINUTES = 5


def start_minute_bars(
    ticks: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain minute bars per instrument, including late trades, for :func:`read_minute_bars`."""

    def process_batch(lines: DataFrame, days: Partitions, label: str) -> None:
        store = Store(lines.sparkSession, f"{out_dir}/bars", "file_day")
        store.append(summarise_by_minute(parse_unique_trades(lines)), label)
        store.compact(_merge_minute_summaries)

    return start_tick_stream(ticks, out_dir, process_batch, every)


def read_minute_bars(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the bars written by :func:`start_minute_bars`, as of its latest batch."""
    return finalise_minute_bars(
        _merge_minute_summaries(Store(spark, f"{out_dir}/bars").read())
    )


def _merge_minute_summaries(summaries: DataFrame) -> DataFrame:
    return merge_summaries(summaries, MINUTE_KEYS)


def stream_minute_bars(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the tape into minute bars for every instrument, corrected for late ticks."""
    out_dir = resolve_output_folder(spark, out_dir)
    replay_table(spark, data_dir, "ticks", out_dir, start_minute_bars)
    return read_minute_bars(spark, out_dir)


def start_quote_board(
    ticks: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest daily summary for each instrument in the ``quotes`` store."""

    def merge_latest_summaries(summaries: DataFrame) -> DataFrame:
        return get_latest_records(
            merge_summaries(summaries, INSTRUMENT_DAY_KEY), INSTRUMENT_KEY, "file_day"
        )

    def process_batch(lines: DataFrame, days: Partitions, label: str) -> None:
        store = Store(lines.sparkSession, f"{out_dir}/quotes")
        store.merge(
            summarise(parse_unique_trades(lines), INSTRUMENT_DAY_KEY),
            merge_latest_summaries,
            label=label,
        )

    return start_tick_stream(ticks, out_dir, process_batch, every)


def read_quote_board(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the quotes written by :func:`start_quote_board`, as of its latest batch."""
    summaries = Store(spark, f"{out_dir}/quotes").read()
    return summaries.select(
        *INSTRUMENT_DAY_KEY,
        F.col("closing.tick_id").alias("last_tick_id"),
        F.col("closing.tick_time").alias("last_time"),
        F.col("closing.price").alias("last_price"),
        F.col("opening.price").alias("open_price"),
        "high_price",
        "low_price",
        "volume",
    )


def stream_latest_prices(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the tape into a quote board: each instrument's last price, open, range and volume."""
    out_dir = resolve_output_folder(spark, out_dir)
    replay_table(spark, data_dir, "ticks", out_dir, start_quote_board)
    return read_quote_board(spark, out_dir)


def start_trading_bursts(
    ticks: DataFrame, out_dir: str, every: str | None = None
) -> StreamingQuery:
    """Sessionise each product's trades into bursts, for :func:`read_trading_bursts`.

    A late trade can extend a burst or merge two. Each batch appends the resulting bursts with
    ``sign`` 1 and retracts the ones they replace with -1. Unaffected bursts are not rewritten.
    """

    def process_batch(lines: DataFrame, days: Partitions, label: str) -> None:
        store = Store(lines.sparkSession, f"{out_dir}/bursts", "last_day")
        partial_bursts = aggregate_partial_bursts(
            parse_unique_trades(lines), INACTIVITY_GAP_MINUTES
        )
        with cached(partial_bursts):
            adjacent_bursts = _read_adjacent_bursts(store, partial_bursts)
            merged_bursts = merge_bursts(
                partial_bursts.unionByName(adjacent_bursts), INACTIVITY_GAP_MINUTES
            )
            store.append(
                _to_changelog(merged_bursts, 1).union(
                    _to_changelog(adjacent_bursts, -1)
                ),
                label,
            )
        store.compact(_get_active_bursts)

    return start_tick_stream(ticks, out_dir, process_batch, every)


def read_trading_bursts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Read the bursts written by :func:`start_trading_bursts`, as of its latest batch."""
    return _get_active_bursts(Store(spark, f"{out_dir}/bursts").read()).drop(
        "last_day", "sign"
    )


def _to_changelog(bursts: DataFrame, sign: int) -> DataFrame:
    last_day = F.col("last_time").cast("date")
    return bursts.withColumns(
        {"last_day": last_day, "sign": F.lit(sign).cast("bigint")}
    )


def _get_active_bursts(signed: DataFrame) -> DataFrame:
    """Return the bursts in the changelog that have not been retracted."""
    totals = signed.groupBy(signed.drop("sign").columns).agg(
        F.sum("sign").alias("sign")
    )
    return totals.filter(F.col("sign") > 0)


def _read_adjacent_bursts(store: Store, partial_bursts: DataFrame) -> DataFrame:
    min_day_expr = format_date(
        add_seconds(F.min("first_time"), -60 * INACTIVITY_GAP_MINUTES)
    )
    min_day = partial_bursts.agg(min_day_expr).first()[0]
    candidate_days = [
        day for day in store.partitions() if min_day and day.isoformat() >= min_day
    ]
    if not candidate_days:
        return partial_bursts.limit(0)
    adjacent_bursts = _get_active_bursts(
        find_adjacent_bursts(
            store.read(candidate_days), partial_bursts, INACTIVITY_GAP_MINUTES
        )
    )
    return checkpoint(adjacent_bursts.select(partial_bursts.columns))


def stream_trading_bursts(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Replay the tape into trading bursts. Halts and outages appear as gaps between bursts."""
    out_dir = resolve_output_folder(spark, out_dir)
    replay_table(spark, data_dir, "ticks", out_dir, start_trading_bursts)
    # Once the stream has caught up, compact the table to purge retracted bursts.
    Store(spark, f"{out_dir}/bursts").compact(_get_active_bursts, max_folders=1)
    return read_trading_bursts(spark, out_dir)
