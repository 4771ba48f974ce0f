"""Tests for tick archive ingestion and exports, using synthetic valid and corrupt archives."""

import codecs
import zipfile
from pathlib import Path

import pytest

from tapeloom.plans.archives import ticks as tick_jobs
from tapeloom.plans.archives.backfill import backfill_bar_files
from tapeloom.plans.archives.bars import rpt_archive_bars, tick_archive_bars
from tapeloom.plans.archives.ticks import (
    archive_inventory,
    front_month_tick_export,
    load_tick_archives,
)
from tapeloom.sinks.bar_files import read_bar_files
from tapeloom.sinks.store import Store
from tapeloom.sources.archives import BLOCK_LINES, _iter_archive_blocks, open_archives
from tests.support.compare import (
    bar_files,
    get_file_mtimes,
    read_latest_output,
    collect_sorted_rows,
)
from tests.support.running import stopping
from tests.support.tables import CSV_HEADER, DAY, archive, day, make_zip

TICK_LINE = "20241022,TX,202411,90000,100,2"
EXPECTED_BAR = "2024-10-22,09:01:00,100.00,100.00,100.00,100.00"


def test_writes_bar_files_and_quarantines_invalid_input(spark, tables, out_dir):
    lines = [
        "20241022,TX     ,202411     ,235930,23520",
        "20241022,TX     ,202411     ,150000,23500",
        "20241022,TX     ,202411     ,150059,23490",
        "20241022,TX     ,202411     ,150000,23510",
        "20241022,TX     ,202411     ,150301,-",
        "20241022,TX     ,202412     ,150001,-",
        "20241022,TX     ,202410/202411,150002,100",
        "20241022,MTX    ,202410     ,150003,23501",
    ]
    data_dir = tables(tick_archives=[archive(*lines), archive(body=b"no zip")])
    bars_df = tick_archive_bars(spark, data_dir, out_dir)
    assert bar_files(out_dir) == {
        "20241022": [
            "2024-10-22,15:01:00,23500.00,23510.00,23490.00,23490.00",
            "2024-10-23,00:00:00,23520.00,23520.00,23520.00,23520.00",
        ]
    }
    assert collect_sorted_rows(read_bar_files(spark, out_dir)) == collect_sorted_rows(
        bars_df.drop("expiry", "bar_line")
    )
    quarantine_df = read_latest_output(spark, out_dir, "quarantine")
    assert collect_sorted_rows(quarantine_df, "archive_id", "line", "reason") == [
        (1, lines[4], "bad_price"),
        (2, None, "bad_zip"),
    ]


def test_rerun_overwrites_only_reprocessed_days(spark, tables, out_dir):
    initial_archives = [
        archive(TICK_LINE, file_day=day(offset)) for offset in range(3)
    ] + [archive(body=None)]
    tick_archive_bars(spark, tables(tick_archives=initial_archives), out_dir)
    rerun_archives = [archive(TICK_LINE), archive(file_day=day(1))]
    tick_archive_bars(spark, tables(tick_archives=rerun_archives), out_dir)
    assert bar_files(out_dir) == {
        "20241022": [EXPECTED_BAR],
        "20241023": [],
        "20241024": [EXPECTED_BAR],
    }
    assert read_latest_output(spark, out_dir, "quarantine").isEmpty()


def test_inventory_outcomes(spark, tables):
    csv_bytes = f"\n{CSV_HEADER}\n\n{TICK_LINE}\r{TICK_LINE}\n".encode()
    valid_zip = make_zip({"notes.txt": b"remarks", "b.CSV": csv_bytes, "a.csv": b""})
    archives = [
        archive(body=valid_zip),
        archive(body=valid_zip.replace(b"remarks", b"changed")),
        archive(body=valid_zip[:-9]),
        archive(body=make_zip({"a.csv": csv_bytes + b"\xe8"})),
        archive(body=make_zip({"a.csv": b""})),
        archive(body=make_zip({"a.rpt": b""}), feed="ticks_rpt"),
        archive(feed="ticks_rpt"),
        archive(http_status=None),
    ]
    inventory_df = archive_inventory(spark, tables(tick_archives=archives)).drop(
        "feed", "file_day"
    )
    assert collect_sorted_rows(inventory_df) == [
        (1, "ok", "b.CSV", "utf-8", 1),
        (2, "bad_zip", None, None, None),
        (3, "bad_zip", None, None, None),
        (4, "bad_encoding", "a.csv", None, None),
        (5, "bad_header", "a.csv", "utf-8", None),
        (6, "ok", "a.rpt", "utf-8", 0),
        (7, "no_member", None, None, None),
        (8, "unanswered", None, None, None),
    ]


def test_single_byte_corruption_does_not_fail_job(spark, tables):
    body = archive(TICK_LINE)["body"]
    corrupt_archives = [
        archive(body=body[:offset] + bytes([byte]) + body[offset + 1 :])
        for offset in range(len(body))
        for byte in (0x00, 0x01, 0x08, 0x0C, 0x0E, 0xFF)
    ]
    assert archive_inventory(
        spark, tables(tick_archives=corrupt_archives)
    ).count() == len(corrupt_archives)


def test_multi_block_member_preserves_all_lines(spark, tables):
    line_count = 2 * BLOCK_LINES + 1
    ticks_df = load_tick_archives(
        spark, tables(tick_archives=[archive(*[TICK_LINE] * line_count)])
    )
    totals = ticks_df.selectExpr(
        "count(*)", "count(DISTINCT line_no)", "max(line_no)"
    ).first()
    assert totals == (line_count, line_count, line_count)


def test_decompresses_data_member_twice_and_other_members_once(monkeypatch):
    body = make_zip(
        {"notes.txt": b"", "a.csv": f"{CSV_HEADER}\n{TICK_LINE}".encode("big5")}
    )
    opened_members = []
    original_open = zipfile.ZipFile.open

    def spy_open(self, member):
        opened_members.append(member.filename)
        return original_open(self, member)

    monkeypatch.setattr(zipfile.ZipFile, "open", spy_open)
    assert [
        block["line_count"] for block in _iter_archive_blocks("ticks_csv", body, "")
    ] == [1]
    assert opened_members == ["notes.txt", "a.csv", "a.csv"]


def test_formatted_prices_are_rounded_once_from_source_text(spark, tables):
    lines = [
        TICK_LINE.replace("100", price)
        for price in ("999999999999999.99", "1.004" + "9" * 17)
    ]
    assert collect_sorted_rows(
        tick_archive_bars(spark, tables(tick_archives=[archive(*lines)])), "bar_line"
    ) == [("2024-10-22,09:01:00,999999999999999.99,999999999999999.99,1.00,1.00",)]


def test_reload_overwrites_only_requested_day(spark, tables, out_dir):
    other_day_archive = archive(TICK_LINE, "x", file_day=day(1), file_path="other.zip")
    initial_archives = [archive(TICK_LINE, TICK_LINE, "20241022,TX"), other_day_archive]
    load_tick_archives(spark, tables(tick_archives=initial_archives), out_dir)
    assert collect_sorted_rows(
        read_latest_output(spark, out_dir, "quarantine"), "line", "reason"
    ) == [
        ("20241022,TX", "blank_expiry"),
        ("x", "blank_product"),
    ]
    refetches = [archive(TICK_LINE), archive(body=b""), other_day_archive]
    ticks_df = load_tick_archives(
        spark, tables(tick_archives=initial_archives + refetches), out_dir, day=DAY
    )
    assert collect_sorted_rows(ticks_df, "file_day", "archive_id") == [
        (DAY, 3),
        (day(1), 2),
    ]
    quarantine_df = read_latest_output(spark, out_dir, "quarantine")
    assert collect_sorted_rows(quarantine_df, "archive_id", "line", "reason") == [
        (4, None, "bad_zip")
    ]


def test_only_refetched_files_are_opened_twice(spark, tables, monkeypatch):
    opened_ids = []

    def spy_open_archives(archives_df, **options):
        opened_ids.append(collect_sorted_rows(archives_df, "archive_id"))
        return open_archives(archives_df, **options)

    monkeypatch.setattr(tick_jobs, "open_archives", spy_open_archives)
    fetches = [
        archive(TICK_LINE, file_path=path)
        for path in ("a.zip", "b.zip", "a.zip", "c.zip")
    ]
    load_tick_archives(spark, tables(tick_archives=fetches))
    assert opened_ids == [[(1,), (3,)], [(2,), (3,), (4,)]]


def test_exported_files_start_with_bom_and_header(spark, tables, out_dir):
    archives = [
        archive(TICK_LINE),
        archive(TICK_LINE.replace(",100", ",12345678.123456"), encoding="utf-8"),
    ]
    ticks_df = front_month_tick_export(spark, tables(tick_archives=archives), out_dir)
    assert collect_sorted_rows(ticks_df, "price") == [(100.0,), (12345678.123456,)]
    headers = {
        path.read_bytes().splitlines()[0] for path in Path(out_dir).rglob("*.csv")
    }
    assert headers == {
        codecs.BOM_UTF8 + b"archive_id,line_no,file_day,expiry,tick_time,price"
    }


def test_rpt_archive_with_missing_member_is_quarantined(spark, tables, out_dir):
    rpt_archive_bars(
        spark, tables(tick_archives=[archive(TICK_LINE, feed="ticks_rpt")]), out_dir
    )
    assert collect_sorted_rows(
        read_latest_output(spark, out_dir, "quarantine"), "reason"
    ) == [("no_member",)]


class TestBackfill:
    ARCHIVES = [
        archive(TICK_LINE),
        archive(body=None, file_day=day(-1)),
        archive(file_day=day(-3)),
        archive(TICK_LINE, file_day=day(-4)),
    ]

    @pytest.fixture
    def data_dir(self, tables):
        return tables(tick_archives=self.ARCHIVES)

    def test_restart_reprocesses_only_uncommitted_days(self, spark, data_dir, out_dir):
        assert (
            backfill_bar_files(spark, data_dir, out_dir, days=5, stop_after=2).count()
            == 2
        )
        initial_mtimes = get_file_mtimes(out_dir, "*.txt")
        with stopping(Store, "replace"):
            backfill_bar_files(spark, data_dir, out_dir, days=5)
        Path(out_dir, "bar_files", "20241018.txt").write_text("2024-10")

        status_df = backfill_bar_files(spark, data_dir, out_dir, days=5)
        outcomes = [row.outcome for row in status_df.orderBy("file_day").collect()]
        assert outcomes == ["written", "empty", "missing", "failed", "written"]
        assert bar_files(out_dir) == {
            "20241018": [EXPECTED_BAR],
            "20241022": [EXPECTED_BAR],
        }
        assert initial_mtimes < get_file_mtimes(out_dir, "*.txt")

    def test_day_is_reprocessed_when_archive_arrives_late(
        self, spark, tables, data_dir, out_dir
    ):
        backfill_bar_files(spark, data_dir, out_dir, end_day="2024/10/21", days=1)
        updated_dir = tables(
            tick_archives=[*self.ARCHIVES, archive(TICK_LINE, file_day=day(-1))]
        )
        status_df = backfill_bar_files(
            spark, updated_dir, out_dir, end_day="2024/10/21", days=1
        )
        assert collect_sorted_rows(status_df) == [
            (day(-1), "Daily_2024_10_21.zip", "written", 2, 1, 1)
        ]
