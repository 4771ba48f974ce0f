"""Regress next-day index returns on changes in foreign investors' futures positions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.functions.numbers import widen_to_decimal
from tapeloom.market import INVESTORS, MAIN_FUTURE_NAME, MARKET_DAY_KEY
from tapeloom.operators.daily_series import index_closes, market_history_window
from tapeloom.operators.documents import get_latest_documents
from tapeloom.sources.tables import read_table


def position_return_regression(
    spark: SparkSession, data_dir: str, min_samples: int = 10
) -> DataFrame:
    """Fit a per-market linear regression of the next log return on the foreign net position change.

    Uses the position in the main index future. A market needs at least ``min_samples`` days with
    both values and a non-constant position change. ``r_squared`` is null if the return is constant.
    """
    market_window = market_history_window()
    last_entry = F.try_element_at(
        F.filter("contracts", _is_foreign_main_future), F.lit(-1)
    )
    documents = read_table(spark, data_dir, "oi_store").select(
        "doc_id",
        *MARKET_DAY_KEY,
        widen_to_decimal(last_entry["net_oi_lots"]).alias("position")
    )
    change = (F.col("position") - F.lag("position").over(market_window)).cast("double")
    changes = (
        get_latest_documents(documents)
        .dropna(subset="position")
        .withColumn("x", change)
    )
    next_return = F.log(
        F.lead("close_price").over(market_window) / F.col("close_price")
    )
    returns = index_closes(read_table(spark, data_dir, "index_store")).withColumn(
        "y", next_return
    )

    slope = F.try_divide(F.covar_pop("x", "y"), F.var_pop("x"))
    r_squared = F.try_divide(slope * F.covar_pop("x", "y"), F.var_pop("y"))
    fits = (
        changes.join(returns, list(MARKET_DAY_KEY))
        .dropna(subset=["x", "y"])
        .groupBy("market_id")
        .agg(
            F.count("*").alias("samples"),
            F.when(F.min("x") < F.max("x"), slope).alias("slope"),
            (F.avg("y") - slope * F.avg("x")).alias("intercept"),
            F.when(F.min("y") < F.max("y"), r_squared).alias("r_squared"),
        )
    )
    return fits.filter((F.col("samples") >= min_samples) & F.isnotnull("slope"))


def _is_foreign_main_future(entry: Column) -> Column:
    return (entry["product"] == MAIN_FUTURE_NAME) & (
        entry["investor"] == INVESTORS["foreign"]
    )
