"""Schemas and readers for the input tables."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.clock import Day, parse_day
from tapeloom.market import INDEX_VALUES, MEASURES
from tapeloom.operators.documents import filter_date_range
from tapeloom.sinks.daily_store import DailyStore
from tapeloom.sinks.files import Folder

_FETCH_DDL = "file_path string, http_status int, fetched_at timestamp_ntz"
_PAYLOAD_DDL = (
    f"payload_id bigint, market_id bigint, feed string, request_day date, {_FETCH_DDL}"
)
_DOCUMENT_DDL = "doc_id bigint, market_id bigint, trade_day date"
_ENTRY_DDL = ", ".join(
    ["product string", "investor string", *(f"{name} bigint" for name in MEASURES)]
)

# The first column of each table is its primary key.
SCHEMAS = {
    "ticks": (
        "tick_id bigint, file_day date, trade_date string, product string, expiry string, "
        "trade_time string, price string, quantity string, remark string, received_at timestamp_ntz"
    ),
    "tick_archives": f"archive_id bigint, feed string, file_day date, {_FETCH_DDL}, body binary",
    "html_payloads": f"{_PAYLOAD_DDL}, body string",
    "json_payloads": f"{_PAYLOAD_DDL}, body string",
    "vix_payloads": f"{_PAYLOAD_DDL}, body binary",
    "index_store": ", ".join(
        [_DOCUMENT_DDL, *(f"{name} double" for name in INDEX_VALUES)]
    ),
    "oi_store": f"{_DOCUMENT_DDL}, contracts array<struct<{_ENTRY_DDL}>>",
    "foreign_flows": (
        "flow_id bigint, market_id bigint, trade_day date, block_mark string, stock_code string, "
        "stock_name string, buy_shares string, sell_shares string, net_shares string"
    ),
    "products": "product string, product_name string, market_id bigint, point_value int",
    "trading_calendar": "calendar_day date, is_trading boolean",
}

PAYLOAD_TABLES = ("html_payloads", "json_payloads", "vix_payloads")

# Maps each daily store to the columns that define its insertion order.
STORES = {
    "index_store": ("doc_id",),
    "oi_store": ("doc_id",),
    "foreign_flows": ("flow_id",),
    "large_trader_store": ("payload_id",),
    "open_interest_history": ("payload_id", "row_no"),
}

# Raw text or binary tables, which are far more expensive to parse than to read.
_RAW_TABLES = ("ticks", "tick_archives", *PAYLOAD_TABLES)

_SUCCESS_STATUS_SQL = (
    "http_status IS NOT NULL AND http_status >= 200 AND http_status < 300"
)


def scan_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` (a file or directory) with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Like :func:`scan_table`, but repartition raw tables as needed for parallel parsing.

    An incrementally updated store at ``<data_dir>/<name>`` takes precedence over its seed table.
    """
    if name in STORES:
        return read_store(spark, data_dir, name)
    df = scan_table(spark, data_dir, name)
    return over_all_cores(df) if name in _RAW_TABLES else df


def read_store(
    spark: SparkSession,
    data_dir: str,
    name: str,
    start: Day | None = None,
    end: Day | None = None,
) -> DataFrame:
    """Read one of the :data:`STORES` from ``start`` to ``end``, pruning out-of-range months."""
    store = DailyStore(spark, f"{data_dir}/{name}")
    if name in SCHEMAS and not store.exists():
        return filter_date_range(scan_table(spark, data_dir, name), start, end)
    return store.between(start, end)


def scan_payloads(
    spark: SparkSession, data_dir: str, name: str, request_day: Day | None = None
) -> DataFrame:
    """Read a payload table, pushing the optional ``request_day`` filter down to the scan."""
    payloads_df = scan_table(spark, data_dir, name)
    if request_day is None:
        return payloads_df
    return payloads_df.filter(F.col("request_day") == parse_day(request_day))


def read_payloads(
    spark: SparkSession, data_dir: str, name: str, request_day: Day | None = None
) -> DataFrame:
    """Like :func:`scan_payloads`, but repartition as needed for parallel parsing."""
    return over_all_cores(scan_payloads(spark, data_dir, name, request_day))


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether :func:`read_table` would find the table."""
    parquet_exists = Folder(spark, data_dir).has(f"{name}.parquet")
    return parquet_exists or DailyStore(spark, f"{data_dir}/{name}").exists()


def read_all_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all payload tables, replacing ``body`` with an ``is_answered`` flag."""
    payload_dfs = (scan_table(spark, data_dir, name) for name in PAYLOAD_TABLES)
    fetch_dfs = (
        df.withColumn("is_answered", is_answered()).drop("body") for df in payload_dfs
    )
    return reduce(DataFrame.union, fetch_dfs)


def over_all_cores(df: DataFrame) -> DataFrame:
    """Repartition a scan by row ID if its partitions would use at most half of the cores.

    A scan that already has enough partitions is returned unchanged, avoiding a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if 2 * df.rdd.getNumPartitions() > num_cores:
        return df
    return df.repartition(num_cores, df.columns[0])


def has_success_status() -> Column:
    """Return whether a fetch has a 2xx HTTP status. Timed-out fetches have a null status."""
    return F.expr(_SUCCESS_STATUS_SQL)


def is_answered() -> Column:
    """Return whether a fetch has a 2xx HTTP status and a non-null body, regardless of content."""
    return F.expr(f"{_SUCCESS_STATUS_SQL} AND body IS NOT NULL")
