"""Tests for daily feed table loads, using synthetic payloads."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tapeloom.feeds.catalog import FEEDS
from tapeloom.plans.reports import feed_tables
from tapeloom.plans.reports.feed_tables import load_feeds, read_feed_table
from tapeloom.sinks.store import Store
from tapeloom.sources.tables import scan_table
from tests.support.compare import (
    assert_rows_equal,
    read_latest_output,
    collect_sorted_rows,
)
from tests.support.running import with_row_counter
from tests.support.tables import (
    DAY,
    day,
    make_index_payload,
    make_open_interest_row,
    page,
    make_payload,
    write_rows,
)

FEED = "index_total_return"
OTHER_FEED = "index_price"


def test_load_overwrites_only_requested_day(spark, tables, out_dir):
    payloads = [
        make_index_payload(FEED, {-1: "1"}, request_day=day(-1)),
        make_index_payload(FEED, {0: "2"}),
        make_index_payload(FEED, {0: "--"}),
    ]
    load_feeds(spark, tables(json_payloads=payloads), out_dir, [FEED])
    new_payloads = [
        make_index_payload(FEED, {0: "3"}),
        make_index_payload(FEED, {-1: "4"}, request_day=day(-1)),
    ]
    report_df = load_feeds(
        spark,
        tables(json_payloads=payloads + new_payloads),
        out_dir,
        [FEED],
        "2024/10/22",
    )
    assert collect_sorted_rows(report_df) == [
        (FEED, 1, day(-1), 2, 1, 1, day(-1)),
        (FEED, 1, DAY, 3, 2, 2, DAY),
    ]
    feed_df = read_feed_table(spark, out_dir, FEED, source_names=True)
    assert collect_sorted_rows(feed_df, "報酬指數") == [(1.0,), (2.0,), (3.0,)]
    quarantine_df = Store(spark, f"{out_dir}/feeds/{FEED}/quarantine").read()
    assert collect_sorted_rows(quarantine_df, "payload_id", "reason") == [
        (3, "bad_number")
    ]


def test_failed_feed_does_not_block_other_feeds(spark, tables, out_dir):
    data_dir = tables(html_payloads=[page("fut_oi", make_open_interest_row())])
    # Simulate a corrupt source table for the JSON feeds.
    Path(data_dir, "json_payloads.parquet").write_text("not parquet")
    with pytest.raises(ExceptionGroup, match=FEED):
        load_feeds(spark, data_dir, out_dir, [FEED, "fut_oi"])
    status_df = read_latest_output(spark, out_dir, "status")
    assert dict(collect_sorted_rows(status_df, "feed", "outcome")) == {
        FEED: "failed",
        "fut_oi": "finished",
    }
    assert read_feed_table(spark, out_dir, "fut_oi").count() == 1


def test_daily_load_and_report_each_scan_source_table_once(
    spark, tables, out_dir, monkeypatch
):
    rows_read = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        feed_tables,
        "scan_table",
        lambda *args: with_row_counter(scan_table(*args), rows_read),
    )
    payloads = [
        make_index_payload(FEED, {0: "1"}),
        make_index_payload(OTHER_FEED, {0: "2"}),
    ]
    report_df = load_feeds(
        spark, tables(json_payloads=payloads), out_dir, [FEED, OTHER_FEED], DAY
    )
    assert rows_read.value == len(payloads)
    assert_rows_equal(
        report_df, [(feed, 1, DAY, 1, 1, 1, DAY) for feed in (FEED, OTHER_FEED)]
    )
    assert rows_read.value == 2 * len(payloads)


def test_first_write_scans_cached_feed_once(
    spark, tables, out_dir, monkeypatch, capsys
):
    query_plans, original_replace = [], Store.replace

    def spy_replace(store, df, days):
        df.explain()
        query_plans.append(capsys.readouterr().out)
        original_replace(store, df, days)

    monkeypatch.setattr(Store, "replace", spy_replace)
    load_feeds(
        spark,
        tables(json_payloads=[make_index_payload(FEED, {0: "1"})]),
        out_dir,
        [FEED],
    )
    assert query_plans[0].count("InMemoryTableScan") == 1


@pytest.mark.parametrize("request_day", [DAY, None])
def test_daily_and_full_loads_match_on_edge_case_payloads(
    spark, tables, out_dir, request_day
):
    payloads = [
        make_index_payload(FEED, {0: "1"}, market_id=None),
        make_payload(FEED, None),
        make_payload(FEED, ""),
        make_payload(None, "{}"),
        make_index_payload(FEED, {0: "2"}, payload_id=None),
        *[make_index_payload(OTHER_FEED, {0: "3"}, payload_id=9)] * 2,
    ]
    data_dir = tables(
        json_payloads=payloads,
        vix_payloads=[make_payload(FEED, b""), make_payload(None, None)],
    )
    report_df = load_feeds(
        spark, data_dir, out_dir, [FEED, OTHER_FEED, "put_call", "vix"], request_day
    )
    expected = [
        (FEED, None, DAY, 1, 1, 1, DAY),
        (FEED, 1, DAY, 3, 0, 0, None),
        (OTHER_FEED, 1, DAY, 1, 1, 4, DAY),
        ("vix", 1, DAY, 2, 0, 0, None),
    ]
    assert_rows_equal(report_df, expected)
    quarantine_df = Store(spark, f"{out_dir}/feeds/{FEED}/quarantine").read()
    assert collect_sorted_rows(quarantine_df, "payload_id", "reason") == [
        (2, "unanswered"),
        (3, "no_envelope"),
    ]


def test_corrupt_file_fails_only_affected_feed(spark, tmp_path, out_dir):
    paths = {
        feed: tmp_path / f"json_payloads.parquet/{feed}.parquet"
        for feed in (FEED, OTHER_FEED)
    }
    for payload_id, (feed, path) in enumerate(paths.items()):
        write_rows(
            path,
            "json_payloads",
            [make_index_payload(feed, {0: "1"}, payload_id=payload_id)],
        )
    # Corrupt the body column in one file, leaving its Parquet footer readable.
    metadata = pq.read_metadata(paths[FEED])
    with paths[FEED].open("r+b") as parquet_file:
        parquet_file.seek(
            metadata.row_group(0).column(metadata.num_columns - 1).data_page_offset
        )
        parquet_file.write(bytes(16))
    with pytest.raises(ExceptionGroup, match=FEED):
        load_feeds(spark, str(tmp_path), out_dir, [FEED, OTHER_FEED], DAY)
    status_df = read_latest_output(spark, out_dir, "status")
    assert dict(collect_sorted_rows(status_df, "feed", "outcome")) == {
        FEED: "failed",
        OTHER_FEED: "finished",
    }
    assert read_feed_table(spark, out_dir, OTHER_FEED).count() == 1


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_source_names_map_existing_columns_to_unique_names(spark, odd_dir, feed):
    assert (
        set() < feed.source_names.keys() < set(feed.read(spark, odd_dir).rows().columns)
    )
    assert len(set(feed.source_names.values())) == len(feed.source_names)
