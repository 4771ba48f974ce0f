"""Tests for memory usage when parsing response bodies, using synthetic payloads."""

import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tapeloom.catalog import discover_batch_jobs
from tapeloom.feeds.volatility_index import _decode_big5
from tapeloom.sources import bodies, html
from tapeloom.sources.bodies import ARROW_BATCH_BYTES_KEY, read_each, small_batches
from tests.support.compare import assert_rows_equal
from tests.support.tables import make_html_table, make_open_interest_row, page

JOBS = discover_batch_jobs()


def measure_peak_memory(reader, batch):
    """Return the reader's result for a batch and the peak bytes allocated by Python objects."""
    reader(batch[:1])
    tracemalloc.start()
    try:
        return reader(batch), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_html_parsing_python_memory_does_not_scale_with_batch_size(spark, monkeypatch):
    readers = []

    def capture_reader(reader):
        readers.append(reader)
        return F.lit

    monkeypatch.setattr(F, "arrow_udf", lambda return_type: capture_reader)
    html.extract_first_table_grid("body", 2)
    rows = [[str(i), "x" * 8000] for i in range(1000)]
    pages = pa.array([make_html_table(row).encode() for row in rows])
    _, small_batch_peak = measure_peak_memory(readers[0], pages[:100])
    grids, large_batch_peak = measure_peak_memory(readers[0], pages)
    assert grids.to_pylist() == [[{"is_header": False, "cells": row}] for row in rows]
    assert large_batch_peak < 2 * small_batch_peak


@pytest.mark.parametrize(
    "values", [[], [None, b""], [b"a", b"b" * 2**20, None, b"c" * 2**20]]
)
def test_read_each_preserves_content_and_order(values):
    batch = pa.array(values, pa.binary())
    assert read_each(lambda body: body, batch, pa.binary()) == batch


def test_small_batches_restores_session_config(spark):
    session = spark.newSession()
    with pytest.raises(KeyError), small_batches(session):
        raise KeyError
    assert session.conf.get(ARROW_BATCH_BYTES_KEY, None) is None
    session.conf.set(ARROW_BATCH_BYTES_KEY, "32m")
    with small_batches(session):
        assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "32m"
    assert session.conf.get(ARROW_BATCH_BYTES_KEY) == "32m"


@pytest.fixture
def markets(spark):
    return range(20 * spark.sparkContext.defaultParallelism)


@pytest.fixture
def run_in_small_batches(spark, tables, markets, monkeypatch):
    """Return a job runner that uses one page per market and fails on oversized Arrow batches."""
    pages = [
        page("fut_oi", make_open_interest_row(figure=market), market_id=market)
        for market in markets
    ]

    def read_with_batch_limit(reader, batch, arrow_type):
        if len(batch) > 4:
            raise ValueError(f"a batch of {len(batch)} pages")
        return read_each(reader, batch, arrow_type)

    monkeypatch.setattr(bodies, "BATCH_BYTES", 3 * len(pages[0]["body"].encode()))
    monkeypatch.setattr(html, "read_each", read_with_batch_limit)
    return lambda job_name: JOBS[job_name](spark, tables(html_payloads=pages))


def test_feed_tables_are_loaded_in_small_batches(run_in_small_batches, markets):
    report_df = run_in_small_batches("load_feeds_by_day")
    assert_rows_equal(
        report_df.select("market_id", "stored_rows"),
        [(market, 1) for market in markets],
    )


def test_market_sheet_reads_pages_in_small_batches(run_in_small_batches, markets):
    sheet_df = run_in_small_batches("daily_market_sheet")
    assert_rows_equal(
        sheet_df.select("market_id", "foreign_net_oi"), zip(markets, markets)
    )


def test_open_interest_is_loaded_in_small_batches(run_in_small_batches, markets):
    open_interest_df = run_in_small_batches("open_interest_feed")
    assert_rows_equal(
        open_interest_df.select("market_id", "net_oi_lots"), zip(markets, markets)
    )


@pytest.mark.parametrize("name", ["html_table_rows", "stream_open_interest_documents"])
def test_table_extraction_and_streaming_use_small_batches(
    run_in_small_batches, markets, name
):
    assert run_in_small_batches(name).count() == len(markets)


def test_daily_update_reads_pages_in_small_batches(run_in_small_batches, markets):
    report_df = run_in_small_batches("daily_update_run")
    assert_rows_equal(
        report_df.select("market_id", "inserted_days"),
        [(market, 1) for market in markets],
    )


def test_big5_decoding_python_memory_does_not_scale_with_batch_size():
    texts = [f"交易日期\t{i}\n" * 500 for i in range(1000)]
    files = pa.array([text.encode("big5") for text in texts] + [b"", None])
    _, small_batch_peak = measure_peak_memory(_decode_big5, files[:100])
    decoded, large_batch_peak = measure_peak_memory(_decode_big5, files)
    assert decoded.to_pylist() == [*texts, "", None]
    assert large_batch_peak < 2 * small_batch_peak
