"""Build one product's front-month minute bars from its archive lines.

Unlike for the live tape, the day's expiry is selected from all lines, valid or not, and a price of
0 is accepted. All archives for the same day are aggregated together.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.clock import interval_end
from tapeloom.functions.numbers import parse_rounded_decimal
from tapeloom.market import PRICES
from tapeloom.operators.bars import summarise, with_prices
from tapeloom.operators.front_month import (
    is_monthly_expiry,
    filter_front_month_bars,
    filter_nearest_expiry,
)
from tapeloom.sinks.bar_files import bar_line
from tapeloom.sources.archives import extract_archive_lines
from tapeloom.sources.tape import (
    filter_lines_by_product,
    tick_reject_reason,
    parse_tick_lines,
)

FILE_ORDER = ("archive_id", "line_no")
SUMMARY_KEYS = ("bar_end", "file_day", "expiry")


def parse_product_lines(blocks: DataFrame, product: str) -> DataFrame:
    """Parse one product's lines from extracted archive blocks into typed columns."""
    return parse_tick_lines(
        filter_lines_by_product(extract_archive_lines(blocks), product)
    )


def summarise_monthly_expiries(lines: DataFrame) -> DataFrame:
    """Aggregate lines into minute summaries for every monthly expiry.

    Invalid lines are grouped under a null ``bar_end``, because they still count towards front-month
    selection. Each price is a struct of its ``value`` and the rounded ``printed`` form for output.
    """
    bar_end = F.when(F.isnotnull("price"), interval_end("tick_time"))
    price = F.struct(
        F.col("price").alias("value"),
        parse_rounded_decimal("exact_price").alias("printed"),
    )
    monthly_lines = lines.filter(is_monthly_expiry()).withColumns(
        {"bar_end": bar_end, "price": price}
    )
    return summarise(monthly_lines, SUMMARY_KEYS, ("tick_time", *FILE_ORDER))


def build_front_month_archive_bars(summaries: DataFrame) -> DataFrame:
    """Build each day's bars for the nearest expiry, including ``bar_line``.

    ``summaries`` is the output of :func:`summarise_monthly_expiries`.
    """
    front_month = filter_front_month_bars(summaries, ["file_day"]).dropna(
        subset="bar_end"
    )
    return with_prices(front_month).select(
        "file_day",
        "bar_end",
        "expiry",
        *(F.col(f"{name}.value").alias(name) for name in PRICES),
        bar_line(f"{name}.printed" for name in PRICES).alias("bar_line"),
    )


def find_rejected_front_month_lines(
    lines: DataFrame, summaries: DataFrame
) -> DataFrame:
    """Return the front-month lines excluded from the bars, each with its rejection ``reason``."""
    rejected = lines.withColumn("reason", tick_reject_reason()).dropna(subset="reason")
    return filter_nearest_expiry(rejected, summaries, is_monthly_expiry())
