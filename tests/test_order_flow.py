"""Tests for buy/sell volume classification, using synthetic ticks."""

import random

import pytest

from tapeloom.operators import series
from tapeloom.operators.microstructure import compute_order_flow
from tapeloom.plans.tape.volume import signed_order_flow
from tapeloom.sources.tape import read_trades
from tapeloom.workspace import checkpoint
from tests.support.compare import (
    assert_matches_sql_definition,
    assert_rows_equal,
    create_dataframe,
)
from tests.support.running import changed_settings, with_row_counter
from tests.support.tables import DAY, make_timestamp, day, make_tick


def test_trades_are_computed_once_and_only_aggregates_are_checkpointed(
    spark, tables, monkeypatch
):
    rows_computed = spark.sparkContext.accumulator(0)
    checkpointed_dfs = []

    def spy_checkpoint(df):
        checkpointed_dfs.append(checkpoint(df))
        return checkpointed_dfs[-1]

    monkeypatch.setattr(series, "checkpoint", spy_checkpoint)
    trades_df = read_trades(
        spark, tables(ticks=[make_tick(price="100"), make_tick(price="101")] * 500)
    )
    order_flow_df = compute_order_flow(with_row_counter(trades_df, rows_computed))
    assert_rows_equal(order_flow_df, [("TX", "202411", DAY, 1000, 998, 2, 2 / 1998)])
    assert rows_computed.value == 1000
    assert sum(df.count() for df in checkpointed_dfs) < 50


@pytest.mark.parametrize("batch_rows", [1, 2, 7, 10_000])
def test_trade_sides_are_independent_of_batch_boundaries(
    spark, tables, as_on_a_cluster, batch_rows
):
    rng = random.Random(1)
    ticks = [
        make_tick(
            rng.choice(["90000"] * 8 + ["85959", None]),
            rng.choice(["100"] * 12 + ["100.0", "101", "99", "0", None]),
            product=rng.choice(["TX"] * 8 + ["MTX", " ", None]),
            trade_date=rng.choice(["20241022"] * 8 + ["00011022", "99991022"]),
            quantity=rng.choice(["1", "20", "999999999", "0", None]),
            file_day=day(rng.choice([0, 0, 0, 1])),
            tick_id=i,
        )
        for i in range(600)
    ]
    constant_price_ticks = [
        make_tick(product="STEADY", tick_id=-i) for i in range(1, 30)
    ]
    blank_quantity_tick = make_tick(product="IDLE", quantity="", tick_id=-30)
    data_dir = tables(
        ticks=[*ticks, *ticks[::5], *constant_price_ticks, *[blank_quantity_tick] * 200]
    )
    with changed_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": batch_rows}
    ):
        assert assert_matches_sql_definition(
            signed_order_flow(spark, data_dir), "signed_order_flow", data_dir
        )


def test_handles_subsecond_timestamps_and_null_days_or_volumes(spark):
    trades_df = create_dataframe(
        spark,
        product=["TX"] * 6,
        expiry=["202411"] * 6,
        file_day=[DAY, DAY, DAY, None, None, day(1)],
        tick_time=[
            make_timestamp(f"09:00:00.00000{micros}") for micros in (3, 2, 1, 2, 1, 1)
        ],
        tick_id=[1, 2, 3, 4, 5, 6],
        price=[101.0, 101.0, 100.0, 99.0, 100.0, 100.0],
        volume=[5, None, 1, 7, 2, None],
    )
    expected = [(DAY, 5, 0, 1, 1.0), (None, 0, 7, 2, -1.0), (day(1), 0, 0, None, None)]
    assert_rows_equal(compute_order_flow(trades_df).drop("product", "expiry"), expected)
