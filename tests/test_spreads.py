"""Tests for calendar spread leg pricing, using synthetic ticks."""

from tapeloom.operators import as_of
from tapeloom.plans.tape.expiries import spread_leg_prices
from tapeloom.workspace import checkpoint
from tests.support.compare import collect_sorted_rows
from tests.support.tables import make_tick


def test_trades_unused_by_spreads_are_not_checkpointed(spark, tables, monkeypatch):
    checkpoint_row_counts = []

    def checkpoint_spy(df):
        checkpointed_df = checkpoint(df)
        checkpoint_row_counts.append(checkpointed_df.count())
        return checkpointed_df

    monkeypatch.setattr(as_of, "checkpoint", checkpoint_spy)
    near_ticks = [
        make_tick(f"9{n // 60:02}{n % 60:02}", str(1000 + n)) for n in range(3600)
    ]
    far_ticks = [
        make_tick("84500", "7", expiry="202412"),
        make_tick("110001", "8", expiry="202412"),
    ]
    times = ["84459", "90005", "95959", "110000", "130000"]
    spread_ticks = [make_tick(time, "-1", expiry="202411/202412") for time in times]
    leg_prices_df = spread_leg_prices(
        spark, tables(ticks=[*spread_ticks, *near_ticks, *far_ticks])
    )
    assert collect_sorted_rows(leg_prices_df, "tick_id", "near_price", "far_price") == [
        (1, None, None),
        (2, 1005.0, 7.0),
        (3, 4599.0, 7.0),
        (4, 4599.0, 7.0),
        (5, 4599.0, 8.0),
    ]
    traded_hours = 3
    assert sum(checkpoint_row_counts) <= 2 * len(spread_ticks) + traded_hours
