"""Tests for file ingestion and running jobs from the CLI, using synthetic files."""

import datetime as dt
import hashlib
import os
from types import SimpleNamespace

import pytest

from tapeloom import cli
from tapeloom.plans import intake
from tapeloom.plans.intake import take_in_files
from tapeloom.plans.reports.collection import html_table_rows
from tapeloom.plans.reports.loads import total_return_feed
from tapeloom.sources.tables import read_table
from tapeloom.streaming.trade_views import read_quote_board
from tapeloom.workspace import (
    resolve_output_folder,
    get_shared_folder,
    run_concurrently,
)
from tests.support.compare import bar_files, read_latest_output, collect_sorted_rows
from tests.support.running import stopping
from tests.support.tables import (
    DAY,
    archive,
    make_timestamp,
    make_index_payload,
    index_day,
    make_tick,
    write_rows,
)


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)
    return lambda *args: cli.main(list(map(str, args)))


def save(path, content, hour=10):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    mtime = dt.datetime(2024, 10, 22, hour, tzinfo=dt.UTC).timestamp()
    os.utime(path, (mtime, mtime))


def test_cli_ingests_archive_and_writes_bar_file(run, tmp_path, out_dir):
    body = archive("20241022,TX,202411,90000,1", "20241022,MTX,202411,90000,2")["body"]
    save(tmp_path / "landing/ticks_csv/7/Daily_2024_10_22.zip", body)
    run("take_in_files", tmp_path)
    run("tick_archive_bars", tmp_path, "--out-dir", out_dir, "--product", "MTX")
    assert bar_files(out_dir) == {
        "20241022": ["2024-10-22,09:01:00,2.00,2.00,2.00,2.00"]
    }


def test_cli_ingests_payloads_and_queries_new_store(run, tmp_path, capsys):
    for feed, close in (
        ("index_price", "22,300.55"),
        ("index_total_return", "46,900.12"),
    ):
        body = make_index_payload(feed, {0: close})["body"].encode()
        save(tmp_path / "landing" / feed / "1/20241022.json", body)
    run("take_in_files", tmp_path)
    run("update_index_store", tmp_path, "--out-dir", tmp_path, "--show", 0)
    run("index_monthly_summary", tmp_path)
    assert "22300.55| 46900.12" in capsys.readouterr().out


def test_ingests_empty_and_corrupt_files_and_reports_invalid_paths(spark, tmp_path):
    bodies = {
        "fut_oi/7/20241022.html": b"<table><td>a\xe8",
        "_new/007/20241022.txt": b"",
    }
    invalid_paths = [
        "notes",
        "vix/1/20240230.txt",
        "Vix/1/20241022.txt",
        "vix/1/old/20241022.txt",
    ]
    for path, body in {**bodies, **dict.fromkeys(invalid_paths, b"x")}.items():
        save(tmp_path / "saved here" / path, body)
    ingested_df = take_in_files(spark, str(tmp_path), str(tmp_path / "saved here"))
    assert collect_sorted_rows(
        ingested_df, "file_path", "market_id", "body_sha256"
    ) == sorted(
        (f"landing/{path}", 7, hashlib.sha256(body).hexdigest())
        for path, body in bodies.items()
    )
    skipped_df = read_latest_output(spark, str(tmp_path), "skipped_paths")
    assert collect_sorted_rows(skipped_df) == sorted(
        (f"landing/{path}",) for path in invalid_paths
    )
    assert collect_sorted_rows(html_table_rows(spark, str(tmp_path)), "cells") == [
        (("a\ufffd",),)
    ]


def test_file_is_ingested_once_across_restart_and_reingested_on_request(
    spark, run, tmp_path
):
    data_dir = str(tmp_path)
    path = tmp_path / "landing/index_total_return/7/20241022.json"
    old_body, new_body = (
        make_index_payload("index_total_return", {0: x})["body"].encode() for x in "12"
    )
    save(path, old_body)
    save(tmp_path / "landing/vix/7/20241022.txt", b"")
    with stopping(intake, "_append_new_files", lambda *args: "vix_payloads" in args):
        take_in_files(spark, data_dir)
    save(path, new_body, hour=11)
    assert collect_sorted_rows(take_in_files(spark, data_dir), "feed") == [
        ("index_total_return",),
        ("vix",),
    ]
    run("take_in_files", data_dir, "--refetches", "true")

    payloads_df = read_table(spark, data_dir, "json_payloads")
    assert collect_sorted_rows(
        payloads_df, "market_id", "request_day", "fetched_at"
    ) == [
        (7, DAY, make_timestamp("18:00")),
        (7, DAY, make_timestamp("19:00")),
    ]
    closes = total_return_feed(spark, data_dir).orderBy("payload_id").collect()
    assert [row.tri_close for row in closes] == [1.0, 2.0]


def test_cli_parses_options_by_type(spark, run, tables, out_dir, capsys):
    data_dir = tables(
        ticks=[make_tick("90000"), make_tick("160000")],
        index_store=[index_day(0, 123.5)],
    )
    run(
        "day_session_ticks",
        data_dir,
        "--first",
        "15:00",
        "--last",
        "05:00",
        "--save-to",
        out_dir,
    )
    assert collect_sorted_rows(spark.read.parquet(out_dir), "tick_id") == [(2,)]
    run(
        "store_date_range",
        data_dir,
        "--start",
        "2024/10/22",
        "--end",
        "none",
        "--limit",
        1,
    )
    assert "123.5" in capsys.readouterr().out
    run("breakout_backtest", data_dir, "--lookbacks", "3,77")
    assert " 77|" in capsys.readouterr().out


def test_cli_runs_streaming_job_by_name(spark, run, tmp_path, out_dir):
    write_rows(tmp_path / "inbox/1.parquet", "ticks", [make_tick()])
    run("start_quote_board", tmp_path / "inbox", out_dir)
    assert read_quote_board(spark, out_dir).count() == 1


def test_cli_help_lists_jobs(run, capsys):
    with pytest.raises(SystemExit):
        run("--help")
    assert "volume_profile" in capsys.readouterr().out


def make_fake_session(master, conf):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


def test_cluster_uses_shared_folder_for_checkpoints_and_outputs():
    session, checkpoint_dirs = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert resolve_output_folder(session, None).startswith("hdfs:///shared/")
    assert checkpoint_dirs == ["hdfs:///shared"]


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_never_falls_back_to_local_folder(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session(master, {})[0])


def test_failed_step_does_not_cancel_concurrent_steps(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(lambda: 1 / 0, lambda: results.append(spark.range(3).count()))
    assert results == [3]
