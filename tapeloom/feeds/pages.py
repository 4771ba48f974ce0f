"""Shared helpers for HTML feeds: prechecks on the raw page and extraction of the first table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tapeloom.functions.checks import first_failed_check
from tapeloom.sources.html import extract_first_table_grid
from tapeloom.sources.tables import has_success_status

# A report page must contain "date" and, depending on the feed, "product" or "contract name".
# The exchange responds with "no data found" for non-trading days.
DATE_KEYWORD = "日期"
FEED_KEYWORDS = {"fut_oi": "商品", "large_trader": "契約名稱"}
NO_DATA_KEYWORD = "查無資料"


def precheck_reject_reason() -> Column:
    """Return the reason to reject a page before parsing, or null if it passes the prechecks.

    Applies to the feeds in ``FEED_KEYWORDS``. Keywords are matched as substrings of the raw page.
    """
    body = F.col("body")
    keywords = F.create_map(
        *(F.lit(text) for pair in FEED_KEYWORDS.items() for text in pair)
    )
    return first_failed_check(
        bad_status=has_success_status(),
        no_table=body.contains(DATE_KEYWORD) & body.contains(keywords[F.col("feed")]),
        no_data=~body.contains(NO_DATA_KEYWORD),
    )


def validate_first_table(pages: DataFrame, precheck: Column, width: int) -> DataFrame:
    """Accept pages whose ``precheck`` reason is null and whose first table has ``width`` columns."""
    table_reason = first_failed_check(
        no_table=~F.array_size("records").eqNullSafe(0),
        bad_width=F.size(F.get("records", 0)["cells"]) == width,
    )
    return (
        pages.withColumn("gate", precheck)
        .withColumn(
            "records",
            extract_first_table_grid(F.when(F.isnull("gate"), F.col("body")), width),
        )
        .withColumn("reason", F.coalesce("gate", table_reason))
    )


def get_body_rows(records: DataFrame) -> DataFrame:
    """Return the table's non-header rows with a ``cells`` column."""
    return records.filter(~F.col("record.is_header")).withColumn(
        "cells", F.col("record.cells")
    )
