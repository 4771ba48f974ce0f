"""Tests for payload validation, using synthetic valid and malformed payloads."""

import json
from pathlib import Path

import pytest

from tapeloom.feeds.index import TOTAL_RETURN
from tapeloom.feeds.institutions import FOREIGN_STOCKS, STOCK_FIELDS
from tapeloom.plans.reports.collection import (
    feed_outcome_report,
    fetch_manifest,
    html_table_rows,
    payload_gates,
)
from tapeloom.plans.reports.loads import open_interest_feed, put_call_feed
from tapeloom.plans.stores.export import export_open_interest_documents
from tapeloom.plans.stores.open_interest import validate_open_interest_docs
from tests.support.compare import read_latest_output, collect_sorted_rows
from tests.support.tables import (
    DAY,
    day,
    document,
    entry,
    envelope,
    make_open_interest_row,
    page,
    make_payload,
)


def test_invalid_pages_are_quarantined_and_valid_pages_are_loaded(
    spark, tables, out_dir
):
    pages = [
        page(
            "fut_oi",
            make_open_interest_row(figure="-1,200.9"),
            make_open_interest_row("電子期貨"),
        ),
        page("fut_oi", make_open_interest_row(), http_status=503),
        make_payload("fut_oi", "日期 商品 查無資料"),
        make_payload("fut_oi", "日期 商品"),
        page("fut_oi", make_open_interest_row()[:-1]),
    ]
    valid_df = open_interest_feed(spark, tables(html_payloads=pages), out_dir)
    assert collect_sorted_rows(valid_df, "payload_id", "product", "net_oi_lots") == [
        (1, "臺股期貨", -1200)
    ]
    quarantine_df = read_latest_output(spark, out_dir, "quarantine")
    expected_reasons = {2: "bad_status", 3: "no_data", 4: "no_table", 5: "bad_width"}
    assert (
        dict(collect_sorted_rows(quarantine_df, "payload_id", "reason"))
        == expected_reasons
    )
    assert (
        dict(collect_sorted_rows(quarantine_df, "payload_id", "body"))[4]
        == "日期 商品".encode()
    )


def test_envelope_must_be_single_well_formed_json_object(spark, tables):
    data = '"data": [["113/10/22", 12345678.90]]'
    valid_bodies = [
        f" {{{data}}}\n",
        f'{{"fields": 7, "note": "a \\"1\\" \\\\", {data}}}',
    ]
    invalid_bodies = [
        f"{{{data}}} x",
        f"{{{data}}}{{}}",
        f"{{{data}}}, 1",
        f"{{{data}}},1] junk",
        f"{{{data}}}] junk",
        f"{{{data}",
        f"[{{{data}}}]",
        f'{{{data}, "x": NaN}}',
        f'{{{data}, "x": 01}}',
        f"{{{data}, 'x': 1}}",
        '{"data": []}',
    ]
    payloads = [
        make_payload("index_total_return", body)
        for body in [*valid_bodies, *invalid_bodies]
    ]
    parsed = TOTAL_RETURN.read(spark, tables(json_payloads=payloads))
    assert collect_sorted_rows(parsed.rows(), "payload_id", "tri_close") == [
        (1, 12345678.9),
        (2, 12345678.9),
    ]
    assert collect_sorted_rows(parsed.rejects(), "reason") == [("no_envelope",)] * len(
        invalid_bodies
    )


def test_non_string_cells_are_read_as_json_text(spark, tables):
    payload = envelope(
        "foreign_stock", [True, 2330, {"a": 1}, -1.25, [7], None], fields=[""] * 6
    )
    stocks_df = FOREIGN_STOCKS.read(spark, tables(json_payloads=[payload])).rows()
    assert collect_sorted_rows(stocks_df, *STOCK_FIELDS) == [
        ("true", "2330", '{"a":1}', "-1.25", "[7]", None)
    ]


def test_floats_in_cells_preserve_source_formatting(spark, tables):
    cells = r"""{"v":1.5}, [12345678.90], {"v":"1.5"}, "a \"2.5\" b", 1E3, -0.0"""
    payload = make_payload(
        "foreign_stock", f'{{"fields": [1, 2, 3, 4, 5, 6], "data": [[{cells}]]}}'
    )
    stocks_df = FOREIGN_STOCKS.read(spark, tables(json_payloads=[payload])).rows()
    assert collect_sorted_rows(stocks_df, *STOCK_FIELDS) == [
        ('{"v":1.5}', "[12345678.90]", '{"v":"1.5"}', 'a "2.5" b', "1E3", "-0.0")
    ]


def test_malformed_put_call_point_does_not_affect_other_points(spark, tables):
    points = r"""{"x":0,"y":1,"n":1,"n":2}, "{\"x\":0}", {"x":"0"}, [0], {"x":864e5,"y":0.5}"""
    payload = make_payload(
        "put_call", f'{{"put_call_options": {{"data": [{points}]}}}}'
    )
    ratios_df = put_call_feed(spark, tables(json_payloads=[payload]))
    assert collect_sorted_rows(ratios_df, "row_no", "ratio_date", "ratio") == [
        (1, "1970-01-01", 1.0),
        (5, "1970-01-02", 0.5),
    ]


def test_oversized_colspan_is_reported(spark, tables, out_dir):
    pages = [make_payload("fut_oi", "日期 商品 <table><td colspan=99999999999>a")]
    data_dir = tables(html_payloads=pages)
    assert html_table_rows(spark, data_dir, out_dir).isEmpty()
    assert collect_sorted_rows(
        read_latest_output(spark, out_dir, "skipped_pages"), "reason"
    ) == [("too_large",)]
    assert collect_sorted_rows(feed_outcome_report(spark, data_dir), "outcome") == [
        ("bad_width",)
    ]


def test_put_call_dates_use_utc(spark, tables):
    points = [
        {"x": 0, "y": 1},
        None,
        {"x": 86399999.5},
        {"x": 253402300799999, "y": "1"},
    ]
    points += [{"x": 253402300800000}, {"x": -0.5}, {"x": 1e300}]
    payload = make_payload(
        "put_call", json.dumps({"put_call_options": {"data": points}})
    )
    ratios_df = put_call_feed(spark, tables(json_payloads=[payload]))
    assert collect_sorted_rows(ratios_df, "row_no", "ratio_date", "ratio") == [
        (1, "1970-01-01", 1.0),
        (3, "1970-01-01", None),
        (4, "9999-12-31", None),
    ]


def test_outcome_report_lists_each_rejection_reason(spark, tables):
    fields = ["單位名稱", "買進金額"]
    header = "交易日期\t臺指選擇權波動率指數\n--\n"
    data_dir = tables(
        html_payloads=[
            page("positions", ["外資"]),
            page("positions", ["外資"], ["多空淨額"], ["臺股期貨", *[1] * 7, "1.5"]),
            page("fut_oi_night", http_status=None),
        ],
        json_payloads=[
            envelope("index_total_return", ["113/10/22", None]),
            envelope("index_total_return", ["113/10/22", "1,000"]),
            envelope("index_total_return", ["113/10/22", "--"]),
            envelope("index_total_return", ["113/10/32", "1"]),
            envelope("index_price", ["113/10/22", "1"]),
            envelope("inst_amount", ["外資", "1"], ["合計", None], fields=fields),
            envelope("foreign_stock", ["", "1"], fields=fields),
            make_payload("put_call", "{}"),
        ],
        vix_payloads=[
            make_payload("vix", b""),
            make_payload("vix", f"{header}2024\t1".encode("big5")),
        ],
    )
    report_df = feed_outcome_report(spark, data_dir)
    assert collect_sorted_rows(
        report_df, "feed", "outcome", "payloads", "example_payload_id"
    ) == [
        ("foreign_stock", "bad_fields", 1, 7),
        ("fut_oi_night", "unanswered", 1, 3),
        ("index_price", "bad_width", 1, 5),
        ("index_total_return", "accepted", 2, 1),
        ("index_total_return", "bad_date", 1, 4),
        ("index_total_return", "bad_number", 1, 3),
        ("inst_amount", "bad_number", 1, 6),
        ("positions", "bad_number", 1, 2),
        ("positions", "no_table", 1, 1),
        ("put_call", "no_series", 1, 8),
        ("vix", "bad_date", 1, 2),
        ("vix", "bad_header", 1, 1),
    ]


@pytest.fixture
def three_pages(tables):
    pages = [
        page("fut_oi", [1]),
        make_payload("fut_oi", None),
        page("fut_oi", [1], http_status=404),
    ]
    return tables(html_payloads=pages)


def test_validated_pages_are_partitioned_by_status(spark, three_pages, out_dir):
    payload_gates(spark, three_pages, out_dir)
    assert collect_sorted_rows(
        read_latest_output(spark, out_dir, "pages/status=passed"), "gate"
    ) == [("ok",)]
    quarantine_df = read_latest_output(spark, out_dir, "pages/status=quarantined")
    assert collect_sorted_rows(quarantine_df, "gate") == [
        ("bad_status",),
        ("no_table",),
    ]


def test_skipped_pages_are_reported(spark, three_pages, out_dir):
    html_table_rows(spark, three_pages, out_dir)
    skipped_df = read_latest_output(spark, out_dir, "skipped_pages")
    assert collect_sorted_rows(skipped_df, "payload_id", "reason") == [
        (2, "no_table"),
        (3, "bad_status"),
    ]


def test_manifest_covers_requested_date_range(spark, tables, out_dir):
    fetches = [
        make_payload("vix", None),
        make_payload("vix", None),
        make_payload("vix", b"", request_day=day(-1)),
    ]
    fetch_manifest(
        spark, tables(vix_payloads=fetches), out_dir, end_day="2024/10/23", days=3
    )
    assert collect_sorted_rows(read_latest_output(spark, out_dir, "manifest")) == [
        (1, "vix", DAY, "202410", 2),
        (1, "vix", day(1), "202410", 0),
    ]


def test_documents_are_split_by_status_even_when_values_would_overflow(
    spark, tables, out_dir
):
    overflow_entry = entry(
        long_oi_lots=2**63 - 1, short_oi_lots=-1, net_oi_lots=-(2**63)
    )
    data_dir = tables(oi_store=[document(0, [entry()]), document(0, [overflow_entry])])
    validate_open_interest_docs(spark, data_dir, out_dir)
    documents_df = read_latest_output(spark, out_dir, "documents")
    expected_verdicts = {"passed": "valid", "quarantined": "unbalanced"}
    assert (
        dict(collect_sorted_rows(documents_df, "status", "verdict"))
        == expected_verdicts
    )


def test_exported_documents_use_chinese_field_names(spark, tables, out_dir):
    data_dir = tables(
        oi_store=[document(0, [entry(short_oi_lots=9, net_trade_amt=None)])]
    )
    export_open_interest_documents(spark, data_dir, out_dir)
    text = "".join(path.read_text("utf-8") for path in Path(out_dir).rglob("*.json"))
    exported = json.loads(text)
    (contract,) = exported["期貨契約"]
    assert exported["date"] == "2024-10-22"
    assert (
        contract.items()
        >= {"身份別": "外資", "空方未平倉口數": 9, "交易淨金額": None}.items()
    )
