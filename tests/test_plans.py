"""Tests for physical plan properties that determine job performance on large tables."""

import re
from itertools import pairwise

import pytest

from tapeloom.catalog import discover_batch_jobs
from tapeloom.feeds.catalog import FEEDS
from tapeloom.operators.front_month import build_front_month_minute_bars
from tapeloom.sources import tables
from tapeloom.sources.tables import over_all_cores
from tapeloom.sources.tape import is_trade, read_trades, parse_tick_lines

JOBS = discover_batch_jobs()


@pytest.fixture
def plan_of(spark, capsys, monkeypatch, as_on_a_cluster):
    """Return a function that captures a DataFrame's plan as if its scans had many input splits."""
    monkeypatch.setattr(tables, "over_all_cores", lambda df: df)

    def get_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out

    return get_plan


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_feed_is_parsed_once_without_shuffle(spark, odd_dir, plan_of, feed):
    plan = plan_of(feed.read(spark, odd_dir).rows())
    assert plan.count("ArrowEvalPython") + plan.count("from_json(") == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("session_summary", 2),
        ("tick_quality_report", 2),
        ("multi_interval_bars", 3),
        ("realized_volatility", 2),
        ("volume_profile", 3),
        ("open_interest_wide", 1),
    ],
)
def test_job_runs_in_jvm_with_one_scan_and_few_shuffles(
    spark, odd_dir, plan_of, name, shuffles
):
    plan = plan_of(JOBS[name](spark, odd_dir))
    assert (plan.count("FileScan"), plan.count("Exchange ")) == (1, shuffles)
    assert "Python" not in plan


def test_filtering_parsed_ticks_does_not_repeat_parsing(spark, odd_dir, plan_of):
    parsed_df = parse_tick_lines(tables.read_table(spark, odd_dir, "ticks"))
    filtered_df = parsed_df.filter(is_trade()).filter(
        "hour(tick_time) BETWEEN 9 AND 12"
    )
    assert plan_of(filtered_df).count("regexp_extract") == plan_of(parsed_df).count(
        "regexp_extract"
    )


@pytest.mark.parametrize(
    ("name", "pushed", "unread"),
    [
        ("day_session_ticks", "StringContains(product,TX)", "remark"),
        ("open_interest_wide", "IsNotNull(trade_day)", "long_oi_amt"),
        ("store_day_lookup", "EqualTo(feed,fut_oi)", "net_oi_lots"),
    ],
)
def test_predicate_pushdown_and_column_pruning(
    spark, odd_dir, plan_of, name, pushed, unread
):
    plan = plan_of(JOBS[name](spark, odd_dir), "formatted")
    assert pushed in plan and unread not in plan


def test_date_filters_are_pushed_down(spark, odd_dir, plan_of):
    date_range_df = JOBS["store_date_range"](spark, odd_dir, start="2024/08/26")
    assert "GreaterThanOrEqual(trade_day,2024-08-26)" in plan_of(
        date_range_df, "formatted"
    )
    for feed in FEEDS:
        feed_df = feed.read(spark, odd_dir, "2024/10/22").rows()
        assert "EqualTo(request_day,2024-10-22)" in plan_of(feed_df, "formatted")


def test_outcome_report_scans_each_table_once(spark, odd_dir, plan_of):
    assert plan_of(JOBS["feed_outcome_report"](spark, odd_dir)).count("FileScan") == 3


@pytest.fixture
def steps_of(spark, odd_dir, plan_of, monkeypatch):
    """Return a function that lists a job's plan at each checkpoint, followed by its final plan."""
    plans, dataframe_cls = [], type(spark.range(0))
    original_checkpoint = dataframe_cls.checkpoint

    def checkpoint_spy(df):
        plans.append(plan_of(df))
        return original_checkpoint(df)

    def get_job_plans(name):
        result_df = JOBS[name](spark, odd_dir)
        return [*plans, plan_of(result_df)]

    monkeypatch.setattr(dataframe_cls, "checkpoint", checkpoint_spy)
    return get_job_plans


@pytest.mark.parametrize(
    "name", ["volume_bars", "range_bars", "price_spikes", "signed_order_flow"]
)
def test_order_dependent_jobs_shuffle_all_trades_twice(steps_of, name):
    checkpoint_plan, result_plan = steps_of(name)
    assert checkpoint_plan.count("Exchange ") == 2
    # Each later scan of the sorted trades is processed within partitions before any shuffle.
    nodes = re.findall(r"\bExchange|\bSort\b|MapInArrow|ExistingRDD", result_plan)
    assert {parent for parent, node in pairwise(nodes) if node == "ExistingRDD"} == {
        "MapInArrow"
    }


def test_spread_leg_prices_scans_once_per_join_side(steps_of):
    assert sum(plan.count("FileScan") for plan in steps_of("spread_leg_prices")) == 2


def test_product_pairs_are_filtered_without_shuffle(steps_of):
    downstream_plan, _ = steps_of("comovement_groups")[1].split("MapInArrow")
    assert "Filter" in downstream_plan and "Exchange" not in downstream_plan


def test_weekly_expiries_are_filtered_before_first_shuffle(spark, odd_dir, plan_of):
    plan = plan_of(build_front_month_minute_bars(read_trades(spark, odd_dir)))
    assert "[0-9]{6}" in plan.rpartition("Exchange")[2]


def test_latest_record_selection_prunes_unused_columns(spark, odd_dir, plan_of):
    assert "block_mark" not in plan_of(
        JOBS["approx_distinct_stocks"](spark, odd_dir), "formatted"
    )


@pytest.mark.parametrize(
    "name",
    ["first_ticks_per_day", "store_preview", "foreign_top_stocks", "day_night_trades"],
)
def test_rankings_apply_window_group_limit_before_shuffle(
    spark, odd_dir, plan_of, name
):
    plan_lines = plan_of(JOBS[name](spark, odd_dir)).splitlines()
    assert any(
        "WindowGroupLimit" in line and line.endswith("Partial") for line in plan_lines
    )


def test_scan_with_enough_partitions_is_not_repartitioned(spark):
    df = spark.range(0, 100, 1, numPartitions=spark.sparkContext.defaultParallelism)
    assert over_all_cores(df) is df
