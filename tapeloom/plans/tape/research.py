"""Research jobs on front-month bars: point-in-time enrichment and backtesting."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tapeloom.feeds.feed import PUBLICATION_ORDER, ParsedFeed, quarantining, read_feeds
from tapeloom.feeds.open_interest import OPEN_INTEREST
from tapeloom.feeds.put_call import PUT_CALL
from tapeloom.feeds.volatility_index import VOLATILITY_INDEX
from tapeloom.functions.clock import add_seconds
from tapeloom.market import INVESTORS, MAIN_FUTURE_NAME, PRODUCT_DAY_KEY
from tapeloom.operators.as_of import as_of_join_by_period
from tapeloom.operators.backtest import compute_breakout_positions, compute_daily_pnl
from tapeloom.operators.front_month import build_front_month_minute_bars
from tapeloom.sinks.tables import write_table
from tapeloom.sources.tables import read_table
from tapeloom.sources.tape import read_prices
from tapeloom.workspace import checkpoint, new_run_folder

# Maps each joined metric to its date column.
_METRIC_DATE_COLUMNS = {
    "foreign_net_oi": "oi_day",
    "vix": "vix_day",
    "put_call_ratio": "put_call_day",
}


def bars_with_known_reports(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """As-of join front-month bars to the foreign net position, volatility and put/call ratio.

    To avoid look-ahead bias, only values fetched before the bar's end are eligible. For each
    market, the latest fetch of the latest eligible date is used, even if its value is null.
    Writes ``bars`` and ``quarantine``.
    """
    run_dir = new_run_folder(spark, out_dir)
    feeds = read_feeds(spark, data_dir, OPEN_INTEREST, VOLATILITY_INDEX, PUT_CALL)
    markets = read_table(spark, data_dir, "products").select("product", "market_id")
    bars = build_front_month_minute_bars(read_prices(spark, data_dir))
    bars = bars.select(*PRODUCT_DAY_KEY, "bar_end", "close_price").join(
        markets, "product", "left"
    )
    metrics = (
        _build_point_in_time_metrics(*feeds)
        .join(markets, "market_id")
        .drop("market_id")
    )
    metric_columns = (
        F.col(name)[field].alias(column)
        for name, date_column in _METRIC_DATE_COLUMNS.items()
        for field, column in (("day", date_column), ("value", name))
    )
    with quarantining(run_dir, *feeds):
        bar_date = F.col("bar_end").cast("date")
        joined = as_of_join_by_period(bars, metrics, ["product"], "bar_end", bar_date)
    return write_table(joined.select(*bars.columns, *metric_columns), run_dir, "bars")


def breakout_backtest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    lookbacks: Sequence[int] = (2, 5, 20, 60),
) -> DataFrame:
    """Backtest an intraday breakout strategy on every front month, with daily PnL and drawdown.

    Trades one lot for each of the ``lookbacks``, ignoring transaction costs. Writes ``positions``.
    """
    lookbacks = sorted(set(lookbacks))
    bars = checkpoint(build_front_month_minute_bars(read_prices(spark, data_dir)))
    run_dir = new_run_folder(spark, out_dir)
    positions = write_table(
        compute_breakout_positions(bars, lookbacks), run_dir, "positions"
    )
    return compute_daily_pnl(bars, positions, lookbacks)


def _build_point_in_time_metrics(
    open_interest: ParsedFeed, volatility: ParsedFeed, put_call: ParsedFeed
) -> DataFrame:
    """Return each market's metrics as of the first ``bar_end`` after each fetch.

    The result has at most one row per market and minute.
    """
    main_future_rows = open_interest.rows().filter(F.col("product") == MAIN_FUTURE_NAME)
    foreign_rows = main_future_rows.filter(F.col("investor") == INVESTORS["foreign"])
    metrics = [
        _to_priority_structs(open_interest, foreign_rows, "trade_day", "net_oi_lots"),
        _to_priority_structs(volatility, volatility.rows(), "trade_day", "vix"),
        _to_priority_structs(put_call, put_call.rows(), "ratio_date", "ratio"),
    ]
    named_metrics = (
        rows.withColumnRenamed("figure", name)
        for rows, name in zip(metrics, _METRIC_DATE_COLUMNS)
    )
    cumulative_window = Window.partitionBy("market_id").orderBy("bar_end")
    return (
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            named_metrics,
        )
        .groupBy("market_id", "bar_end")
        .agg(
            *(
                F.max(F.max(name)).over(cumulative_window).alias(name)
                for name in _METRIC_DATE_COLUMNS
            )
        )
    )


def _to_priority_structs(
    feed: ParsedFeed, rows: DataFrame, date_column: str, value_column: str
) -> DataFrame:
    """Wrap each value in a struct that sorts by priority: date, fetch time, publication order."""
    date = F.col(date_column).cast("date").alias("day")
    value = F.col(value_column).alias("value")
    return rows.join(
        feed.payloads.select("payload_id", "fetched_at"), "payload_id"
    ).select(
        "market_id",
        _next_minute("fetched_at").alias("bar_end"),
        F.struct(date, "fetched_at", *PUBLICATION_ORDER, value).alias("figure"),
    )


def _next_minute(time_column: str) -> Column:
    return add_seconds(time_column, 60 - F.extract(F.lit("second"), time_column))
