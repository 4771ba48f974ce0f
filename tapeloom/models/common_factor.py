"""Extract the common daily return factor across all indices.

The factor is the leading right singular vector of the markets-by-days matrix of log returns. The
rows of that matrix stay on the executors. Only vectors indexed by day are collected to the driver,
so the job scales to any number of markets.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tapeloom.operators.daily_series import compute_index_log_returns
from tapeloom.sources.tables import read_table
from tapeloom.workspace import checkpoint

# A history of up to this many days converges in one pass. A longer one takes a few.
SUBSPACE_WIDTH = 512
TOLERANCE = 1e-11
MAX_PASSES = 500

_MARKET_BATCH_SIZE = 256


def return_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the common daily factor of all indices, and each market's exposure to it."""
    return compute_factor_loadings(
        compute_index_log_returns(read_table(spark, data_dir, "index_store"))
    )


def compute_factor_loadings(
    returns: DataFrame, width: int = SUBSPACE_WIDTH
) -> DataFrame:
    """Compute each market's factor ``loading`` and the explained share of its squared returns.

    Markets with no non-zero return are excluded. Missing returns count as 0, and the data is not
    centred or scaled. The factor has unit norm, with its sign chosen so that the sum of the
    loadings is non-negative.
    """
    points = F.collect_list(
        F.struct(F.unix_date("trade_day").alias("day"), "log_return")
    )
    markets = checkpoint(
        returns.dropna(subset="log_return")
        .groupBy("market_id")
        .agg(
            points.alias("points"),
            F.sum(F.pow("log_return", 2)).alias("sum_of_squares"),
        )
        .filter(F.col("sum_of_squares") > 0)
    )
    totals = (
        markets.select(F.inline("points")).groupBy("day").sum("log_return").toArrow()
    )
    days, day_totals = (column.to_numpy() for column in totals.sort_by("day").columns)
    factor = _leading_eigenvector(markets, days, width) if len(days) else day_totals
    weights = pa.table(
        {"day": days, "weight": factor if factor @ day_totals >= 0 else -factor}
    )
    loading = F.sum(F.col("log_return") * F.col("weight"))
    return (
        markets.select("market_id", "sum_of_squares", F.inline("points"))
        .join(F.broadcast(returns.sparkSession.createDataFrame(weights)), "day")
        .groupBy("market_id")
        .agg(
            F.count("*").alias("return_count"),
            loading.alias("loading"),
            (loading * loading / F.max("sum_of_squares")).alias("explained_share"),
        )
    )


def _leading_eigenvector(
    markets: DataFrame, days: np.ndarray, width: int
) -> np.ndarray:
    """Compute the leading eigenvector of the days-by-days Gram matrix by subspace iteration."""
    gram_product = np.random.default_rng(0).standard_normal(
        (len(days), min(width, len(days)))
    )
    for _ in range(MAX_PASSES):
        basis = np.linalg.qr(gram_product).Q
        gram_product = _multiply_by_gram_matrix(markets, days, basis)
        eigvals, eigvecs = np.linalg.eigh(basis.T @ gram_product)
        leading = basis @ eigvecs[:, -1]
        if (
            np.linalg.norm(gram_product @ eigvecs[:, -1] - eigvals[-1] * leading)
            <= TOLERANCE * eigvals[-1]
        ):
            return leading
    raise ArithmeticError(f"the common factor did not settle in {MAX_PASSES} passes")


def _multiply_by_gram_matrix(
    markets: DataFrame, days: np.ndarray, basis: np.ndarray
) -> np.ndarray:
    """Compute ``A.T @ A @ basis`` for the returns matrix A by summing per-partition products."""

    def multiply_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        product = np.zeros(basis.shape)
        for batch in batches:
            for start in range(0, len(batch), _MARKET_BATCH_SIZE):
                point_lists = batch["points"].slice(start, _MARKET_BATCH_SIZE)
                day, log_return = (
                    column.to_numpy() for column in point_lists.flatten().flatten()
                )
                market_idx = np.repeat(
                    np.arange(len(point_lists)), point_lists.value_lengths()
                )
                rows = np.zeros((len(point_lists), len(days)))
                rows[market_idx, np.searchsorted(days, day)] = log_return
                product += rows.T @ (rows @ basis)
        yield pa.record_batch(
            {"cell": np.arange(product.size), "value": product.ravel()}
        )

    partial_products = markets.select("points").mapInArrow(
        multiply_partition, "cell bigint, value double"
    )
    cells = (
        partial_products.groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    )
    return cells.sort_by("cell")["value"].to_numpy().reshape(basis.shape)
