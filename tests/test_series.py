"""Tests that order-dependent operations give the same result for any segmentation of a series."""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from tapeloom.operators.indicators import MacdRule
from tapeloom.operators.microstructure import TickRule
from tapeloom.operators.range_rule import RangeRule
from tapeloom.operators.recurrence import with_recurrence
from tapeloom.operators.series import IS_OWN, SEGMENT, Series
from tests.support.compare import assert_rows_equal, collect_sorted_rows
from tests.support.plain_series import exponential_moving_average, assign_range_bars


def series_window():
    return Window.partitionBy("key").orderBy("id")


def series_lists(value_strategy):
    return st.lists(
        st.lists(value_strategy, min_size=1, max_size=40), min_size=1, max_size=8
    )


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed 60-row DataFrame in which one key has at least two thirds of the rows."""
    return spark.range(60).selectExpr(
        "id", "if(id % 3 = 0, id % 4, 2) AS key", "id * 7 % 11 AS value"
    )


@pytest.fixture(scope="module", params=[1, 4, 30])
def series(request, rows):
    return Series.cut(rows, ["key"], ["id"], partitions=request.param)


def test_running_totals_carry_across_segments(rows, series):
    expected_df = rows.withColumn(
        "total", F.sum("value").over(series_window()) - F.col("value")
    )
    actual_df = series.with_total_before("value", "total")
    assert collect_sorted_rows(actual_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )


def test_window_frame_spans_segments_shorter_than_overlap(rows, series):
    segment_frame_ids = F.collect_list("id").over(
        series.within_segment().rowsBetween(-5, 3)
    )
    series_frame_ids = F.collect_list("id").over(series_window().rowsBetween(-5, 3))
    expected_df = rows.withColumn("around", series_frame_ids)
    actual_df = (
        series.with_overlap(before=5, after=3)
        .withColumn("around", segment_frame_ids)
        .filter(IS_OWN)
    )
    assert collect_sorted_rows(actual_df, *expected_df.columns) == collect_sorted_rows(
        expected_df
    )


@pytest.mark.parametrize("partitions", [1, 30])
def test_recurrence_state_carries_across_segments_and_batches(
    rows, as_on_a_cluster, partitions
):
    series = Series.cut(
        rows.withColumn("value", F.col("value") * 1.0), ["key"], ["id"], partitions
    )
    actual_df = with_recurrence(series, "value", MacdRule(12, 26, 9)).select(
        "id", "slow"
    )
    expected, sorted_rows = [], sorted(rows.collect())
    for key in range(4):
        ids, _, values = zip(*(row for row in sorted_rows if row.key == key))
        expected += zip(ids, exponential_moving_average(values, 26))
    assert_rows_equal(actual_df, expected)


def test_hot_key_with_tied_timestamps_is_distributed_across_segments(spark):
    skewed_df = spark.range(8000).selectExpr("id", "'TX' AS key", "0 AS second")
    series = Series.cut(skewed_df, ["key"], ["second", "id"], partitions=8)
    sizes = [size for _, size in series.rows.groupBy(SEGMENT).count().collect()]
    assert len(sizes) > 100 and max(sizes) < 100


@settings(max_examples=500, deadline=None, database=None)
@given(series_lists(st.integers(95, 110)), st.sampled_from([2, 10, 20, 50, 1000]))
def test_range_bar_state_from_summaries_matches_full_run(segments, denominator):
    rule = RangeRule(Fraction(1, denominator))
    state = None
    actual = []
    for segment in map(np.array, segments):
        columns, expected_state = rule.run(state, segment)
        state = rule.skip(state, rule.summarise(segment))
        assert state == expected_state
        actual += zip(*columns)
    assert actual == list(assign_range_bars(sum(segments, []), rule.share))


@settings(deadline=None, database=None)
@given(series_lists(st.floats(1, 1000)))
def test_macd_state_from_summaries_matches_full_run(segments):
    rule, state = MacdRule(12, 26, 9), None
    for segment in segments:
        state = rule.skip(state, rule.summarise(np.array(segment)))
    assert state == pytest.approx(rule.run(None, np.concatenate(segments))[1], abs=1e-9)


def test_range_threshold_is_compared_without_rounding():
    prices = ["100.1", "100.2000" + "9" * 50, "100.2001"]
    rule = RangeRule(Fraction(1, 1000))
    values = rule.read(pa.array(prices))
    (_, closes_bar), _ = rule.run(None, values)
    assert closes_bar.tolist() == [False, False, True]


@settings(deadline=None, database=None)
@given(series_lists(st.sampled_from([1.0, 1.0, 1.0, 2.0])))
def test_tick_rule_sides_from_summaries_match_full_run(segments):
    rule, state, actual = TickRule(), None, []
    for segment in map(np.array, segments):
        actual += rule.run(state, segment)[0][0].tolist()
        state = rule.skip(state, rule.summarise(segment))
    assert actual == rule.run(None, np.concatenate(segments))[0][0].tolist()
