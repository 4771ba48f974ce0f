"""Daily time series per market, built from the document stores.

Deduplicating to the latest documents leaves one row per day, however often a day was stored.
Per-market window partitions, here and in the jobs, are therefore bounded by the number of days.
"""

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tapeloom.functions.numbers import is_positive, widen_to_decimal
from tapeloom.functions.text import normalize_spelling
from tapeloom.market import INDEX_FUTURES, MARKET_DAY_KEY
from tapeloom.operators.documents import get_latest_documents, explode_contracts
from tapeloom.operators.latest import get_latest_records


def market_history_window() -> WindowSpec:
    """Return a window partitioned by market and ordered by trade day."""
    return Window.partitionBy("market_id").orderBy("trade_day")


def index_closes(index_store: DataFrame) -> DataFrame:
    """Return each market day's latest close if positive, never falling back to an older version."""
    closes = get_latest_documents(index_store).select(*MARKET_DAY_KEY, "close_price")
    return closes.filter(is_positive("close_price"))


def compute_index_log_returns(index_store: DataFrame) -> DataFrame:
    """Return index closes with ``log_return`` from the previous close, regardless of date gaps.

    ``log_return`` is null for a market's first close.
    """
    previous_close = F.lag("close_price").over(market_history_window())
    log_return = F.log(F.col("close_price") / previous_close)
    return index_closes(index_store).withColumn("log_return", log_return)


def with_basis(
    daily_closes: DataFrame, products: DataFrame, index_store: DataFrame
) -> DataFrame:
    """Add the market, index close and basis to daily product rows with a ``futures_close``."""
    index = index_closes(index_store).withColumnRenamed("close_price", "index_close")
    basis = F.col("futures_close") - F.col("index_close")
    return (
        daily_closes.join(products.select("product", "market_id"), "product", "left")
        .withColumn("trade_day", F.col("file_day"))
        .join(index, list(MARKET_DAY_KEY), "left")
        .withColumns({"basis": basis, "basis_rate": basis / F.col("index_close")})
    )


def compute_net_positions(oi_store: DataFrame) -> DataFrame:
    """Compute each investor type's daily net index futures position and change from the prior one.

    ``net_lots`` is an exact decimal in full-size lots. Duplicate entries within a document are
    resolved by keeping the last complete one.
    """
    lot_sizes = F.create_map(
        *(F.lit(item) for pair in INDEX_FUTURES.items() for item in pair)
    )
    entries = (
        explode_contracts(get_latest_documents(oi_store))
        .withColumn("product", normalize_spelling("product"))
        .withColumn(
            "lots", widen_to_decimal("net_oi_lots") * lot_sizes[F.col("product")]
        )
        .dropna(subset=["investor", "lots"])
    )
    positions = (
        get_latest_records(
            entries, [*MARKET_DAY_KEY, "investor", "product"], "entry_no"
        )
        .groupBy(*MARKET_DAY_KEY, "investor")
        .agg(
            F.count("*").cast("int").alias("products"),
            F.sum("lots").cast("decimal(24,2)").alias("net_lots"),
        )
    )
    window = Window.partitionBy("market_id", "investor").orderBy("trade_day")
    net_change = F.col("net_lots") - F.lag("net_lots").over(window)
    return positions.withColumns(
        {
            "previous_day": F.lag("trade_day").over(window),
            "net_change": net_change.cast("decimal(24,2)"),
        }
    )
