"""Tests for late data, redelivery and restarts, using synthetic ticks, archives and payloads."""

import datetime as dt
from functools import partialmethod
from itertools import count
from pathlib import Path

import pytest

from tapeloom.sinks.store import Store
from tapeloom.streaming import archive_bars, redelivery, trade_views
from tapeloom.streaming.index_join import read_index_days, start_index_join
from tapeloom.streaming.open_interest import (
    read_documents,
    start_open_interest_documents,
)
from tapeloom.streaming.runner import read_inbox_stream
from tapeloom.streaming.tick_landing import start_tick_landing, stream_tick_landing
from tests.support.compare import (
    assert_rows_equal,
    bar_files,
    get_file_mtimes,
    collect_sorted_rows,
)
from tests.support.results import JOBS
from tests.support.running import (
    CLUSTER_LIKE_CONF,
    changed_settings,
    with_row_counter,
    stopping,
)
from tests.support.tables import (
    DAY,
    archive,
    make_timestamp,
    day,
    make_index_payload,
    make_open_interest_row,
    page,
    make_tick,
    write_rows,
)

# Row factory for each input table. Each distinct n produces exactly one output row.
ROW_FACTORIES = {
    "ticks": lambda n: make_tick(product=f"P{n}", tick_id=n),
    "tick_archives": lambda n: archive(f"20241022,TX,202411,9{n:02}00,1", archive_id=n),
    "json_payloads": lambda n: make_index_payload(
        "index_price", {0: "1"}, market_id=n, payload_id=n
    ),
    "html_payloads": lambda n: page(
        "fut_oi", make_open_interest_row(), market_id=n, payload_id=n
    ),
}


@pytest.fixture
def deliveries(spark, tmp_path, out_dir):
    """Return a factory for functions that write rows to the inbox and run a stream to completion."""

    def make_deliver_fn(start_query, table):
        file_ids = count()

        def deliver(*rows):
            write_rows(tmp_path / "inbox" / f"{next(file_ids)}.parquet", table, rows)
            start_query(
                read_inbox_stream(spark, str(tmp_path / "inbox"), table), out_dir
            ).awaitTermination()

        return deliver

    return make_deliver_fn


def crash_on_column_write(column):
    def has_column(store, df, *_):
        return column in df.columns

    return stopping(Store, "replace", has_column, in_stream=True)


@pytest.mark.parametrize(
    "column", ["bits", "bar_end"], ids=["before the ids", "before the bars"]
)
def test_retried_batch_is_counted_exactly_once(spark, deliveries, out_dir, column):
    deliver = deliveries(trade_views.start_minute_bars, "ticks")
    first_tick = make_tick("90030", "101", tick_id=1)
    late_tick = make_tick("90010", "99", tick_id=2)
    deliver(first_tick)
    with crash_on_column_write(column):
        deliver(late_tick, first_tick)
    deliver(late_tick)
    bars_df = trade_views.read_minute_bars(spark, out_dir)
    assert collect_sorted_rows(bars_df) == [
        ("TX", "202411", DAY, make_timestamp("09:01"), 99.0, 101.0, 99.0, 101.0, 4, 2)
    ]


def test_ticks_are_deduplicated_across_seen_id_compaction(
    spark, deliveries, out_dir, monkeypatch
):
    monkeypatch.setattr(redelivery, "BATCHES_PER_FOLD", 2)
    deliver = deliveries(start_tick_landing, "ticks")
    ticks = [
        make_tick(tick_id=63),
        make_tick(price="-", tick_id=62),
        make_tick(tick_id=0),
        make_tick(tick_id=-1),
    ]
    deliver(*ticks[:2])
    with crash_on_column_write("is_late"):
        deliver(*ticks)
    deliver(*ticks)
    assert collect_sorted_rows(Store(spark, f"{out_dir}/ticks").read(), "tick_id") == [
        (-1,),
        (0,),
        (63,),
    ]
    quarantine_df = spark.read.parquet(f"{out_dir}/quarantine")
    assert collect_sorted_rows(quarantine_df, "tick_id", "reason", "line.price") == [
        (62, "bad_price", "-")
    ]


def test_landing_reads_each_batch_once(spark, deliveries, out_dir):
    rows_read = spark.sparkContext.accumulator(0)
    deliver = deliveries(
        lambda df, sink_dir: start_tick_landing(
            with_row_counter(df, rows_read), sink_dir
        ),
        "ticks",
    )
    ticks = [
        make_tick(tick_id=1),
        make_tick(price="-", tick_id=2),
        make_tick(tick_id=3),
    ]
    deliver(*ticks[:2])
    deliver(*ticks)
    assert rows_read.value == 5
    assert collect_sorted_rows(Store(spark, f"{out_dir}/ticks").read(), "tick_id") == [
        (1,),
        (3,),
    ]


@pytest.mark.parametrize(
    "settings", [{}, CLUSTER_LIKE_CONF], ids=["broadcast", "shuffled"]
)
def test_landing_deduplicates_by_tick_id_and_file_day(
    spark, deliveries, out_dir, settings
):
    deliver = deliveries(start_tick_landing, "ticks")
    ticks = [
        make_tick(tick_id=1),
        make_tick(tick_id=2, product=None),
        make_tick(tick_id=3, file_day=None),
        make_tick(tick_id=None),
    ]
    reused_id_ticks = [
        make_tick(tick_id=1, file_day=day(1)),
        make_tick(tick_id=1, price=""),
        make_tick(tick_id=2),
    ]
    with changed_settings(spark, settings):
        deliver(*ticks, *ticks)
        deliver()
        deliver(*ticks, *reused_id_ticks)
    landed_df = Store(spark, f"{out_dir}/ticks").read().select("tick_id", "file_day")
    assert_rows_equal(landed_df, [(1, DAY), (1, day(1)), *[(3, None), (None, DAY)] * 2])
    quarantine_df = spark.read.parquet(f"{out_dir}/quarantine")
    assert collect_sorted_rows(quarantine_df, "tick_id", "reason") == [
        (2, "blank_product")
    ]


def test_checkpoint_loss_does_not_drop_or_duplicate_ticks(spark, deliveries, out_dir):
    deliver = deliveries(trade_views.start_quote_board, "ticks")
    deliver(make_tick(tick_id=1))
    Path(out_dir, "checkpoint").rename(Path(out_dir, "lost"))
    deliver(make_tick(tick_id=2))
    assert collect_sorted_rows(
        trade_views.read_quote_board(spark, out_dir), "volume"
    ) == [(4,)]


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_tick_landing", "ticks"),
        ("stream_minute_bars", "ticks"),
        ("stream_latest_prices", "ticks"),
        ("stream_trading_bursts", "ticks"),
        ("stream_archive_bars", "tick_archives"),
        ("stream_index_join", "json_payloads"),
        ("stream_open_interest_documents", "html_payloads"),
    ],
)
def test_rerun_processes_files_added_to_table(spark, tmp_path, out_dir, name, table):
    for file_number in (1, 2):
        write_rows(
            tmp_path / f"{table}.parquet/{file_number}.parquet",
            table,
            [ROW_FACTORIES[table](file_number)],
        )
        assert JOBS[name](spark, str(tmp_path), out_dir).count() == file_number


def test_rerun_processes_rows_added_to_single_file(spark, tmp_path, out_dir):
    for row_count in (2, 2, 3):
        write_rows(tmp_path / "ticks.parquet", "ticks", [make_tick()] * row_count)
        assert stream_tick_landing(spark, str(tmp_path), out_dir).count() == row_count


@pytest.mark.parametrize(
    ("start", "read", "table", "store"),
    [
        (trade_views.start_minute_bars, trade_views.read_minute_bars, "ticks", "bars"),
        (
            trade_views.start_trading_bursts,
            trade_views.read_trading_bursts,
            "ticks",
            "bursts",
        ),
        (start_index_join, read_index_days, "json_payloads", "index_days"),
        (start_open_interest_documents, read_documents, "html_payloads", "documents"),
    ],
)
def test_batches_write_incrementally_and_compaction_preserves_result_count(
    spark, deliveries, out_dir, monkeypatch, start, read, table, store
):
    def count_all_written_rows():
        return spark.read.parquet(f"{out_dir}/{store}/data").count()

    deliver = deliveries(start, table)
    repeated_row = ROW_FACTORIES[table](1)
    deliver(*map(ROW_FACTORIES[table], range(20)))
    deliver(repeated_row | {"tick_id": 20, "payload_id": 20})
    assert count_all_written_rows() <= 22

    monkeypatch.setattr(Store, "compact", partialmethod(Store.compact, max_folders=2))
    deliver(repeated_row | {"tick_id": 21, "payload_id": 21})
    assert (
        Store(spark, f"{out_dir}/{store}").read().count()
        == read(spark, out_dir).count()
        == 20
    )


def test_mistyped_year_does_not_rewrite_other_bursts(spark, deliveries, out_dir):
    deliver = deliveries(trade_views.start_trading_bursts, "ticks")
    deliver(make_tick("90000", tick_id=1), make_tick("100000", tick_id=2))
    deliver(make_tick(trade_date="20141022", tick_id=3))
    assert spark.read.parquet(f"{out_dir}/bursts/data").count() == 3


def test_late_trade_is_merged_into_multi_day_burst(spark, deliveries, out_dir):
    deliver = deliveries(trade_views.start_trading_bursts, "ticks")
    times = (
        make_timestamp("12:00") + dt.timedelta(minutes=5 * step)
        for step in range(3 * 288 + 1)
    )
    deliver(
        *(make_tick(f"{time:%H%M%S}", trade_date=f"{time:%Y%m%d}") for time in times)
    )
    deliver(make_tick("120100", trade_date="20241023", tick_id=0))
    bursts_df = trade_views.read_trading_bursts(spark, out_dir)
    assert collect_sorted_rows(bursts_df) == [
        ("TX", make_timestamp("12:00"), make_timestamp("12:00", 3), 866, 1732)
    ]


def test_keeps_lowest_valid_payload_id_per_day_across_restart(
    spark, deliveries, out_dir
):
    deliver = deliveries(start_open_interest_documents, "html_payloads")
    deliver(page("fut_oi", make_open_interest_row(figure=5), payload_id=5))
    with crash_on_column_write("contracts"):
        deliver(
            page("fut_oi", make_open_interest_row(figure=3), payload_id=3),
            page("fut_oi", payload_id=2),
        )
    deliver()
    assert collect_sorted_rows(
        read_documents(spark, out_dir), "contracts.net_oi_lots"
    ) == [((3,),)]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/quarantine"), "payload_id"
    ) == [(2,)]


def test_out_of_order_trades_do_not_overwrite_latest_quote(spark, deliveries, out_dir):
    deliver = deliveries(trade_views.start_quote_board, "ticks")
    deliver(make_tick("90500", "101", tick_id=1))
    deliver(
        make_tick("90000", "99", tick_id=2),
        make_tick("130000", "500", tick_id=3, file_day=day(-1)),
    )
    assert collect_sorted_rows(trade_views.read_quote_board(spark, out_dir)) == [
        ("TX", "202411", DAY, 1, make_timestamp("09:05"), 101.0, 99.0, 101.0, 99.0, 4)
    ]


def test_late_trade_merges_two_bursts_across_midnight(spark, deliveries, out_dir):
    deliver = deliveries(trade_views.start_trading_bursts, "ticks")
    deliver(
        make_tick("235700", tick_id=1),
        make_tick("700", trade_date="20241023", tick_id=2),
    )
    assert trade_views.read_trading_bursts(spark, out_dir).count() == 2
    deliver(
        *(
            make_tick(time, trade_date="20241023", tick_id=int(time))
            for time in ("200", "1201")
        )
    )
    assert collect_sorted_rows(trade_views.read_trading_bursts(spark, out_dir)) == [
        ("TX", make_timestamp("23:57"), make_timestamp("00:07", 1), 3, 6),
        ("TX", make_timestamp("00:12:01", 1), make_timestamp("00:12:01", 1), 1, 2),
    ]


def test_running_stream_processes_new_files(spark, tmp_path, out_dir):
    inbox = tmp_path / "inbox"
    inbox.mkdir()
    query = trade_views.start_quote_board(
        read_inbox_stream(spark, str(inbox), "ticks"), out_dir, "1 second"
    )
    try:
        write_rows(inbox / "_draft", "ticks", [make_tick()])
        (inbox / "_draft").rename(inbox / "ticks.parquet")
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(
        trade_views.read_quote_board(spark, out_dir), "last_price"
    ) == [(100.0,)]


def test_late_archive_with_earlier_expiry_retracts_bars_for_its_day(
    spark, deliveries, out_dir
):
    deliver = deliveries(archive_bars.start_archive_bars, "tick_archives")
    deliver(
        *(
            archive("20241022,TX,202411,90000,1", file_day=day(offset))
            for offset in range(3)
        )
    )
    mtimes_before = get_file_mtimes(out_dir, "20241024.txt")
    with stopping(archive_bars, "write_bar_files", in_stream=True):
        deliver(
            archive("20241022,TX,202410,100000,2", archive_id=4),
            archive("20241022,TX,202410,100000,-", archive_id=5, file_day=day(1)),
            archive(body=b"no zip", archive_id=6, file_day=day(2)),
        )
    deliver()
    assert bar_files(out_dir) == {
        "20241022": ["2024-10-22,10:01:00,2.00,2.00,2.00,2.00"],
        "20241023": [],
        "20241024": ["2024-10-22,09:01:00,1.00,1.00,1.00,1.00"],
    }
    assert mtimes_before == get_file_mtimes(out_dir, "20241024.txt")
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/quarantine"), "archive_id"
    ) == [(6,)]


def test_index_join_handles_out_of_order_payloads(spark, deliveries, out_dir):
    deliver = deliveries(start_index_join, "json_payloads")
    deliver(make_index_payload("index_price", {0: None}, payload_id=5))
    deliver(
        make_index_payload("index_price", {0: "1"}, payload_id=4),
        make_index_payload("index_total_return", {0: "2"}, payload_id=3),
        make_index_payload("index_total_return", {0: "--"}, payload_id=6),
    )
    index_days_df = read_index_days(spark, out_dir)
    assert collect_sorted_rows(index_days_df) == [
        (1, DAY, None, None, None, None, 2.0, 5, 3)
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{out_dir}/quarantine"), "payload_id"
    ) == [(6,)]
