"""Model tests on synthetic data: brute-force checks, holdout evaluation and injected anomalies."""

import datetime as dt
import math
import random
from pathlib import Path

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel

from tapeloom.models.bar_direction import build_direction_examples, next_bar_direction
from tapeloom.models.common_factor import compute_factor_loadings
from tapeloom.models.intraday_profiles import (
    cluster_profiles,
    intraday_profile_clusters,
)
from tapeloom.models.unusual_days import unusual_trading_days
from tapeloom.models.volatility_forecast import index_volatility_forecast
from tapeloom.operators.daily_series import compute_index_log_returns
from tapeloom.sources.tables import read_table
from tests.support.compare import (
    assert_rows_equal,
    run_sql_definition,
    create_dataframe,
    read_latest_output,
    collect_sorted_rows,
)
from tests.support.tables import day, document, entry, index_day, make_tick


def evaluate_garch(returns, alpha, beta):
    variance = mean_square = sum(value**2 for value in returns) / len(returns)
    log_likelihood = 0
    for value in returns:
        log_likelihood -= 0.5 * (math.log(variance) + value**2 / variance)
        variance = mean_square * (1 - alpha - beta) + alpha * value**2 + beta * variance
    return log_likelihood, math.sqrt(variance), mean_square


@pytest.mark.parametrize("folder", ["odd_dir", "sample_dir"])
def test_garch_fit_is_no_worse_than_grid_search(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    closes = run_sql_definition("index_closes", data_dir).filter(
        "log_return IS NOT NULL"
    )
    returns_by_market = dict(
        closes.aggregate("market_id, list(log_return ORDER BY trade_day)").fetchall()
    )
    fits = index_volatility_forecast(spark, data_dir).collect()
    expected_counts = {
        market: len(returns)
        for market, returns in returns_by_market.items()
        if len(returns) >= 60
    }
    assert fits and {fit.market_id: fit.return_count for fit in fits} == expected_counts
    for fit in fits:
        returns = returns_by_market[fit.market_id]
        assert fit.alpha >= 0 and fit.beta >= 0 and fit.alpha + fit.beta <= 0.99
        fit_metrics = fit.log_likelihood, fit.forecast_vol, fit.mean_square
        assert fit_metrics == pytest.approx(
            evaluate_garch(returns, fit.alpha, fit.beta)
        )
        best_log_likelihood = max(
            evaluate_garch(returns, a / 20, b / 20)[0]
            for a in range(20)
            for b in range(20 - a)
        )
        assert fit.log_likelihood >= best_log_likelihood - 1e-9


@pytest.mark.parametrize(("folder", "width"), [("odd_dir", 512), ("sample_dir", 12)])
def test_factor_loadings_match_full_svd(request, spark, folder, width):
    data_dir = request.getfixturevalue(folder)
    closes = run_sql_definition("index_closes", data_dir).df()
    returns = closes.pivot(index="market_id", columns="trade_day", values="log_return")
    matrix = returns.fillna(0).to_numpy()
    loadings = matrix @ np.linalg.svd(matrix).Vh[0]
    loadings *= np.sign(loadings.sum())
    explained_ratios = loadings**2 / (matrix**2).sum(axis=1)
    actual_df = compute_factor_loadings(
        compute_index_log_returns(read_table(spark, data_dir, "index_store")), width
    )
    assert_rows_equal(
        actual_df, zip(returns.index, returns.count(axis=1), loadings, explained_ratios)
    )


def test_direction_model_beats_baseline_on_holdout_days(spark, sample_dir, out_dir):
    bars = run_sql_definition("front_month_bars", sample_dir).select(
        "product, file_day, bar_end, close_price"
    )
    closes = {bar[:3]: bar[3] for bar in bars.fetchall()}
    examples = [
        (*key, int(closes[next_key] > close))
        for key, close in closes.items()
        if (next_key := (*key[:2], key[2] + dt.timedelta(minutes=1))) in closes
    ]
    split_date = dt.date(2024, 10, 7)
    predictions_df = next_bar_direction(spark, sample_dir, out_dir)
    assert_rows_equal(
        predictions_df.drop("probability_up"),
        [row for row in examples if row[1] >= split_date],
    )

    labels, probabilities = np.array(
        collect_sorted_rows(predictions_df, "went_up", "probability_up")
    ).T
    base_rate = np.mean([row[3] for row in examples if row[1] < split_date])
    log_losses = [
        -np.log(np.where(labels, p, 1 - p)).mean() for p in (probabilities, base_rate)
    ]
    assert (
        0 < probabilities.min()
        and probabilities.max() < 1
        and log_losses[0] < log_losses[1]
    )
    assert_rows_equal(
        read_latest_output(spark, out_dir, "report"),
        [(len(probabilities), *log_losses)],
    )
    assert collect_sorted_rows(
        next_bar_direction(spark, sample_dir)
    ) == collect_sorted_rows(predictions_df)


def test_direction_features_have_no_lookahead_bias(spark, odd_dir):
    bars_df = spark.createDataFrame(
        run_sql_definition("front_month_bars", odd_dir).to_arrow_table()
    )
    early_examples_df = build_direction_examples(
        bars_df.filter("minute(bar_end) <= 50 AND hour(bar_end) IN (8, 13)")
    )
    assert (
        set()
        < set(collect_sorted_rows(early_examples_df))
        < set(collect_sorted_rows(build_direction_examples(bars_df)))
    )


def test_single_class_training_data_falls_back_to_equal_probabilities(
    spark, tables, out_dir
):
    rising_trades = [("90000", "1"), ("90100", "2")]
    ticks = [
        make_tick(*trade, file_day=day(offset))
        for offset in (-30, 0)
        for trade in rising_trades
    ]
    predictions_df = next_bar_direction(spark, tables(ticks=ticks), out_dir)
    assert collect_sorted_rows(predictions_df, "went_up", "probability_up") == [
        (1, 0.5)
    ]
    assert [path.name for path in Path(out_dir).glob("runs/*/*")] == ["report"]


def assert_clusters_converged(clustered_df, num_clusters):
    """Check cluster numbering, distances and convergence, and return the centroids."""
    rows = clustered_df.select("cluster_no", "squared_distance", "profile").collect()
    cluster_ids, distances, profiles = map(np.array, zip(*rows))
    sizes = np.bincount(cluster_ids)[1:].tolist()
    assert (
        len(sizes) == num_clusters
        and min(sizes) > 0
        and sizes == sorted(sizes, reverse=True)
    )
    centroids = np.array(
        [profiles[cluster_ids == n + 1].mean(axis=0) for n in range(num_clusters)]
    )
    centroid_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(rows)), cluster_ids - 1]
    )
    assert np.mean(distances <= centroid_distances.min(axis=1) + 1e-12) >= 0.99
    return centroids


def test_profile_clustering_converges_and_is_deterministic(spark, sample_dir, out_dir):
    clustered_df = intraday_profile_clusters(spark, sample_dir, out_dir)
    daily_trade_hours = run_sql_definition("trades", sample_dir).aggregate(
        "product, file_day, list(hour(tick_time))"
    )
    expected_profiles = [
        (*key, len(hours), [hours.count(hour) / len(hours) for hour in range(24)])
        for *key, hours in daily_trade_hours.fetchall()
        if len(hours) >= 10
    ]
    profiles_df = clustered_df.drop("cluster_no", "squared_distance")
    assert_rows_equal(profiles_df, expected_profiles)
    centroid_rows = collect_sorted_rows(
        read_latest_output(spark, out_dir, "cluster_means")
    )
    assert np.array([centroid for *_, centroid in centroid_rows]) == pytest.approx(
        assert_clusters_converged(clustered_df, 4)
    )
    assert_rows_equal(
        cluster_profiles(profiles_df.repartition(5), 4),
        collect_sorted_rows(clustered_df),
    )


def make_profiles_df(spark, *fractions):
    return create_dataframe(
        spark, profile=[[fraction, 1 - fraction, *[0.0] * 22] for fraction in fractions]
    )


def test_cluster_count_is_capped_at_distinct_profile_count(spark):
    assert_clusters_converged(
        cluster_profiles(make_profiles_df(spark, 0.1, 0.7, 0.7), 4), 2
    )


def test_initially_empty_clusters_are_reseeded(spark, monkeypatch):
    monkeypatch.setattr(KMeansModel, "clusterCenters", lambda model: np.zeros((3, 24)))
    assert_clusters_converged(
        cluster_profiles(make_profiles_df(spark, 0.0, 0.1, 0.5, 0.6, 1.0), 3), 3
    )


def test_injected_anomalies_rank_first_with_expected_signal(spark, tables):
    rng = random.Random(1)
    anomalies = {3: "volume", 8: "volatility", 13: "basis_rate", 18: "position_change"}
    ticks = [make_tick(product="NEW")]
    index_rows = []
    documents = []
    position = 0
    bad_tick = make_tick("91030", "100000", file_day=day(25))
    for offset in range(30):
        signal = anomalies.get(offset)
        for minute in range(60):
            price = 10_000 + rng.randint(-5, 5) * (30 if signal == "volatility" else 1)
            lots = rng.randint(5, 15) * (10 if signal == "volume" else 1)
            trade = make_tick(
                f"9{minute:02}00", str(price), quantity=str(lots), file_day=day(offset)
            )
            ticks.append(trade)
        basis = rng.uniform(-10, 10) + (300 if signal == "basis_rate" else 0)
        index_rows.append(index_day(offset, price - basis))
        position += rng.randint(-50, 50) - (2000 if signal == "position_change" else 0)
        documents.append(document(offset, [entry(net_oi_lots=position)]))
    products = [{"product": "TX", "market_id": 1}]
    data_dir = tables(
        ticks=[*ticks, bad_tick],
        index_store=index_rows,
        oi_store=documents,
        products=products,
    )

    new_product_row, *ranked_days = (
        unusual_trading_days(spark, data_dir).orderBy("product", "rank_no").collect()
    )
    expected = {day(offset): signal for offset, signal in anomalies.items()}
    assert {row.file_day: row.main_signal for row in ranked_days[:4]} == expected
    assert [row.is_unusual for row in ranked_days] == [True] * 4 + [False] * 26
    assert (
        new_product_row.score,
        new_product_row.main_signal,
        new_product_row.is_unusual,
    ) == (None, None, False)
