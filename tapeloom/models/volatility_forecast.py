"""A GARCH(1,1) model of each index, with its long-run variance fixed at the mean squared return.

With mean squared return m, the conditional variance starts at m and follows the recurrence
``v(t+1) = m * (1 - alpha - beta) + alpha * r(t)^2 + beta * v(t)``.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tapeloom.operators.daily_series import compute_index_log_returns
from tapeloom.sources.tables import read_table

MAX_PERSISTENCE = 0.99

# The likelihood can have several local maxima, so the grid search covers the full parameter space
# before refining around the best (alpha, beta). Each grid is (step size, steps on either side).
SEARCH_GRIDS = ((0.05, 20), (0.01, 5), (0.002, 5))

_GARCH_RESULT_TYPE = pa.struct(
    {name: pa.float64() for name in ("alpha", "beta", "log_likelihood", "forecast_vol")}
)


def index_volatility_forecast(
    spark: SparkSession, data_dir: str, min_returns: int = 60
) -> DataFrame:
    """Fit each index's daily log returns by maximum likelihood and forecast next-day volatility.

    Markets are fitted in parallel, each from an array of its daily squared returns.
    """
    ordered_squares = F.sort_array(F.collect_list(F.struct("trade_day", "square")))[
        "square"
    ]
    markets = (
        compute_index_log_returns(read_table(spark, data_dir, "index_store"))
        .dropna(subset="log_return")
        .withColumn("square", F.pow("log_return", 2))
        .groupBy("market_id")
        .agg(
            F.count("*").alias("return_count"),
            F.avg("square").alias("mean_square"),
            ordered_squares.alias("squares"),
        )
        .where((F.col("return_count") >= min_returns) & (F.col("mean_square") > 0))
    )
    # Repartition explicitly: the arrays are small but slow to fit, and Spark sizes tasks by bytes.
    markets = markets.repartition(spark.sparkContext.defaultParallelism, "market_id")
    fitted = markets.withColumn(
        "fit",
        F.arrow_udf(_fit_garch_batch, from_arrow_type(_GARCH_RESULT_TYPE))("squares"),
    )
    return fitted.select("market_id", "return_count", "mean_square", "fit.*")


def _fit_garch_batch(markets: pa.Array) -> pa.Array:
    return pa.array(
        [_fit_garch(squared_returns.values.to_numpy()) for squared_returns in markets],
        _GARCH_RESULT_TYPE,
    )


def _fit_garch(squared_returns: np.ndarray) -> tuple[float, float, float, float]:
    alpha = beta = 0.0
    for step, radius in SEARCH_GRIDS:
        offsets = step * np.arange(-radius, radius + 1)
        alphas, betas = (
            grid.round(6) for grid in np.meshgrid(alpha + offsets, beta + offsets)
        )
        is_feasible = (alphas >= 0) & (betas >= 0) & (alphas + betas <= MAX_PERSISTENCE)
        alphas = np.abs(alphas[is_feasible])
        betas = np.abs(betas[is_feasible])
        variances = _compute_conditional_variances(squared_returns, alphas, betas)
        in_sample = variances[:-1]
        log_likelihoods = -0.5 * (
            np.log(in_sample) + squared_returns[:, None] / in_sample
        ).sum(axis=0)
        best_idx = log_likelihoods.argmax()
        alpha, beta = alphas[best_idx], betas[best_idx]
    return alpha, beta, log_likelihoods[best_idx], np.sqrt(variances[-1, best_idx])


def _compute_conditional_variances(
    squared_returns: np.ndarray, alphas: np.ndarray, betas: np.ndarray
) -> np.ndarray:
    """Compute each day's variance and the next-day forecast, one column per (alpha, beta) pair."""
    mean_square = squared_returns.mean()
    arch_terms = mean_square * (1 - alphas - betas) + np.outer(squared_returns, alphas)
    variances = np.vstack([np.full(len(alphas), mean_square), arch_terms])
    for day in range(len(squared_returns)):
        variances[day + 1] += betas * variances[day]
    return variances
