"""Tests for reruns, restarts and reports of jobs that write to stores, using synthetic payloads."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tapeloom.plans.flows.foreign import foreign_top_stocks
from tapeloom.plans.flows.update import update_foreign_flows
from tapeloom.plans.stores.daily_run import STORE_UPDATES, update_stores
from tapeloom.plans.stores.lookups import store_date_range, store_preview
from tapeloom.plans.stores.repairs import compact_index_store, correct_index_store
from tapeloom.plans.stores.updates import (
    append_open_interest_rows,
    update_index_store,
    update_large_trader_store,
    update_open_interest_store,
)
from tapeloom.sinks.daily_store import DailyStore
from tapeloom.sources.tables import SCHEMAS, read_table
from tests.support.compare import (
    get_file_mtimes,
    read_latest_output,
    collect_sorted_rows,
)
from tests.support.results import JOBS, assert_matches_reference
from tests.support.running import run_concurrently, stopping
from tests.support.tables import (
    DAY,
    make_timestamp,
    day,
    document,
    envelope,
    make_index_payload,
    index_day,
    make_open_interest_row,
    page,
    read_rows,
)

TABLES = {
    "index_store": list(map(index_day, [-60, -2, -2, None], [1.0, 2.0, 3.0, 4.0])),
    "oi_store": [document(-1, [])],
    "json_payloads": [
        make_index_payload("index_price", {-2: "10", -1: "11"}),
        make_index_payload("index_total_return", {-1: "21", 0: "22"}),
        make_index_payload("index_price", {1: "13"}, request_day=day(1)),
        make_index_payload("index_total_return", {1: "--"}, request_day=day(1)),
    ],
    "html_payloads": [
        page(
            "fut_oi",
            make_open_interest_row(),
            make_open_interest_row(),
            fetched_at=make_timestamp("23:59:59", -22),
        ),
        page("fut_oi", make_open_interest_row(), request_day=day(-1)),
        page("fut_oi", make_open_interest_row("電子期貨"), market_id=2),
        page("large_trader", ["a"] * 11),
    ],
}
DAILY_REPORT = [
    ("index_store", 1, 4, 1, 3, 2, 1),
    ("oi_store", 1, 2, 0, 2, 1, 1),
    ("oi_store", 2, 1, 1, 0, 0, 0),
]


@pytest.fixture
def data_dir(tables):
    return tables(**TABLES)


@pytest.fixture
def written(spark, out_dir):
    return lambda name, *columns: collect_sorted_rows(
        read_latest_output(spark, out_dir, name), *columns
    )


@pytest.fixture
def stored(spark, out_dir):
    return lambda name, *columns: collect_sorted_rows(
        DailyStore(spark, f"{out_dir}/{name}").read(), *columns
    )


def test_index_update_inserts_each_day_once_across_restarts(
    spark, data_dir, out_dir, written
):
    with stopping(DailyStore, "append_new_days"):
        update_index_store(spark, data_dir, out_dir)
    initial_mtimes = get_file_mtimes(f"{out_dir}/index_store")

    first_run_df = update_index_store(spark, data_dir, out_dir)
    inserted = collect_sorted_rows(
        first_run_df.filter("inserted"), "trade_day", "close_price", "tri_close"
    )
    assert inserted == [(day(-1), 11.0, 21.0), (DAY, None, 22.0)]
    assert initial_mtimes < get_file_mtimes(f"{out_dir}/index_store")
    assert written("report") == [(1, 3, 2, 1)]
    assert written("skipped_requests") == [(1, day(1), 3, None)]
    assert written("quarantine", "payload_id", "reason") == [(4, "bad_number")]

    rerun_df = update_index_store(spark, data_dir, out_dir)
    assert collect_sorted_rows(rerun_df, "doc_id", "inserted") == [
        (doc_id, False) for doc_id in range(1, 7)
    ]
    assert collect_sorted_rows(
        rerun_df.drop("doc_id", "inserted")
    ) == collect_sorted_rows(first_run_df.drop("doc_id", "inserted"))
    assert written("report") == [(1, 3, 0, 3)]


class TestStoresUpdatedInPlace:
    """Jobs return the same results from an updated store as from an equivalent Parquet table."""

    @pytest.fixture(scope="class")
    @staticmethod
    def checks(request, spark, sample_dir, tmp_path_factory):
        updated_dir, reference_dir = (
            tmp_path_factory.mktemp(name) for name in ("updated", "plain")
        )
        for table in SCHEMAS:
            for folder in (
                (updated_dir,)
                if table in STORE_UPDATES
                else (updated_dir, reference_dir)
            ):
                (folder / f"{table}.parquet").symlink_to(
                    Path(sample_dir, f"{table}.parquet")
                )
        for update in (
            update_open_interest_store,
            update_index_store,
            correct_index_store,
        ):
            update(spark, str(updated_dir), str(updated_dir))
        for table in STORE_UPDATES:
            arrow_table = read_table(spark, str(updated_dir), table).toArrow()
            assert len(arrow_table["doc_id"].drop_null().unique()) == len(arrow_table)
            assert len(arrow_table) > len(read_rows(sample_dir, table))
            pq.write_table(arrow_table, reference_dir / f"{table}.parquet")
        yield from run_concurrently(
            request,
            lambda name: assert_matches_reference(
                JOBS[name](spark, str(updated_dir)), name, str(reference_dir)
            ),
        )

    @pytest.mark.parametrize(
        "name",
        [
            "store_preview",
            "store_date_range",
            "store_day_lookup",
            "store_missing_days",
            "flatten_open_interest",
            "open_interest_wide",
            "open_interest_daily_change",
            "validate_open_interest_docs",
            "export_open_interest_documents",
            "compact_index_store",
            "index_returns_drawdown",
            "index_monthly_summary",
        ],
    )
    def test_matches_reference(self, checks, name):
        assert checks[name].result() > 0


def test_update_filters_payloads_by_request_day(spark, data_dir, out_dir, written):
    update_open_interest_store(spark, data_dir, out_dir, request_day="2024/10/21")
    assert written("report") == [(1, 1, 0, 1)]


@pytest.mark.parametrize(
    ("update", "store", "rows"),
    [
        (update_open_interest_store, "oi_store", 1),
        (update_large_trader_store, "large_trader_store", 1),
        (append_open_interest_rows, "open_interest_history", 2),
    ],
)
def test_store_is_queryable_after_update(spark, data_dir, update, store, rows):
    update(spark, data_dir, data_dir)
    result_df = store_date_range(spark, data_dir, store, start=DAY)
    assert collect_sorted_rows(result_df, "trade_day", "row_no") == [
        (DAY, i + 1) for i in range(rows)
    ]
    assert store_preview(spark, data_dir, store, limit=1).count() == 1


def test_date_range_prunes_month_partitions(spark, data_dir):
    update_index_store(spark, data_dir, data_dir)
    result_df = store_date_range(spark, data_dir, end="2024/08/31")
    assert (collect_sorted_rows(result_df, "doc_id"), len(result_df.inputFiles())) == (
        [(1,)],
        1,
    )


def test_second_large_trader_run_skips_existing_days(spark, data_dir, out_dir, written):
    update_large_trader_store(spark, data_dir, out_dir)
    assert written("report", "run_no", "inserted_days", "skipped_days") == [
        (1, 1, 0),
        (2, 0, 1),
    ]


def test_updated_foreign_flows_are_counted_once_in_rankings(spark, tables):
    payload = envelope(
        "foreign_stock", ["*", "0050", "甲", "3", "1", "2"], fields=[""] * 6
    )
    data_dir = tables(json_payloads=[payload, payload])
    for _ in range(2):
        assert collect_sorted_rows(
            update_foreign_flows(spark, data_dir, data_dir), "flow_id"
        ) == [(1,)]
    assert collect_sorted_rows(foreign_top_stocks(spark, data_dir)) == [
        (1, DAY, "buy", 1, "0050", 2, 1)
    ]


def test_blind_appends_accumulate_duplicates(spark, data_dir, out_dir, written):
    append_open_interest_rows(spark, data_dir, out_dir)
    assert written("report") == [("load-1", 2), ("load-2", 1)]
    rerun_df = append_open_interest_rows(spark, data_dir, out_dir)
    assert collect_sorted_rows(rerun_df, "trade_day", "stored_rows", "payloads") == [
        (day(-1), 2, 1),
        (DAY, 4, 1),
    ]


@pytest.mark.parametrize(
    "column", ["tri_close", "contracts"], ids=["index", "open interest"]
)
def test_daily_report_after_restart_matches_uninterrupted_run(
    spark, data_dir, out_dir, column
):
    with stopping(
        DailyStore, "append_new_days", lambda _, df, label: column in df.columns
    ):
        update_stores(spark, data_dir, out_dir)
    assert collect_sorted_rows(update_stores(spark, data_dir, out_dir)) == DAILY_REPORT

    mtimes_before = get_file_mtimes(f"{out_dir}/updates") | get_file_mtimes(
        f"{out_dir}/index_store"
    )
    assert collect_sorted_rows(update_stores(spark, data_dir, out_dir)) == DAILY_REPORT
    assert mtimes_before == get_file_mtimes(f"{out_dir}/updates") | get_file_mtimes(
        f"{out_dir}/index_store"
    )


def test_failed_update_does_not_block_other_store(spark, data_dir, out_dir, written):
    # Simulate a corrupt source table for the index feeds.
    Path(data_dir, "json_payloads.parquet").write_text("not parquet")
    with pytest.raises(ExceptionGroup, match="index_store"):
        update_stores(spark, data_dir, out_dir)
    outcomes = {"index_store": "failed", "oi_store": "finished"}
    assert dict(written("status", "store_name", "outcome")) == outcomes
    assert written("report") == DAILY_REPORT[1:]


def test_daily_runs_are_incremental(spark, data_dir, out_dir, stored):
    assert collect_sorted_rows(
        update_stores(spark, data_dir, out_dir, "2024/10/21")
    ) == [("oi_store", 1, 1, 0, 1, 0, 1)]
    update_stores(spark, data_dir, out_dir, "2024/10/22")
    assert stored("oi_store", "trade_day") == [(day(-1),), (DAY,)]


def test_index_correction_recovers_from_crash_and_is_idempotent(
    spark, data_dir, out_dir, written, stored
):
    with stopping(DailyStore, "replace"):
        correct_index_store(spark, data_dir, out_dir)
    assert stored("index_store", "close_price") == [(1.0,), (3.0,)]
    store = DailyStore(spark, f"{out_dir}/index_store")
    unaffected_month_files = set(store.between(end=day(-60)).inputFiles())

    corrected_df = correct_index_store(spark, data_dir, out_dir).drop("change_kind")
    assert written("report") == [
        (1, "inserted", 3),
        (1, "unchanged", 1),
        (1, "updated", 1),
    ]
    assert unaffected_month_files < set(store.read().inputFiles())

    correct_index_store(spark, data_dir, out_dir)
    assert written("report") == [(1, "unchanged", 5)]
    assert stored("index_store", *corrected_df.columns) == collect_sorted_rows(
        corrected_df
    )


def test_compaction_archives_each_removed_row_once(spark, data_dir, out_dir, stored):
    update_index_store(spark, data_dir, out_dir)
    rows_before = stored("index_store")
    with stopping(DailyStore, "replace"):
        compact_index_store(spark, data_dir, out_dir)
    assert stored("index_store") == rows_before

    for _ in range(2):
        compact_index_store(spark, data_dir, out_dir)
        assert stored("index_store", "doc_id") == [(1,), (3,), (5,), (6,)]
        assert stored("set_aside", "doc_id", "reason") == [
            (2, "superseded"),
            (4, "undated"),
        ]


@pytest.mark.parametrize(
    ("start", "end", "ids"),
    [
        (day(-2), day(-2), [2, 3]),
        (None, day(-3), [1]),
        (day(-60), None, [1, 2]),
        (None, None, [4, 1]),
    ],
)
def test_date_range_bounds_are_optional(spark, data_dir, start, end, ids):
    result_df = store_date_range(spark, data_dir, start=start, end=end, limit=2)
    assert collect_sorted_rows(result_df, "row_no", "doc_id") == list(enumerate(ids, 1))
