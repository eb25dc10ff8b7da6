"""Model tests using NumPy references, held-out data and synthetic series with known results."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from tests.support import (
    T0,
    assert_same_rows,
    dataset_path,
    query_duckdb_pandas,
    random_walks,
    tick,
    ticks,
)
from tickloom.functions.times import MINUTE, SECOND, WINDOW
from tickloom.models.anomalies import anomaly_scores
from tickloom.models.clusters import cluster_assets, detect_regimes
from tickloom.models.factor import leading_eigenpair
from tickloom.models.forecasts import direction_forecast, volatility_forecast
from tickloom.plans.dataset import TRAINING_CUTOFF_MS, archived_ticks
from tickloom.plans.models import queries

FEATURE_COLUMNS = ["log_cap", "log_turnover", "log_move"]
OUTPUT_RANGES = {
    "predict_price_direction": ("up_probability", 0, 1),
    "forecast_volatility": ("forecast", 0, 10),
    "cluster_asset_behaviour": ("cluster_no", 0, 3),
    "market_regimes": ("smoothed_stress", -2, 2),
    "tick_anomaly_scores": ("anomaly_score", 0, 1000),
}


def load_log_returns(data_dir):
    return (
        query_duckdb_pandas(data_dir, "SELECT * FROM log_returns")
        .set_index(["id", "start_ms"])
        .r
    )


def earlier(series, offset_ms):
    return series.rename(lambda start: start + offset_ms, level="start_ms").reindex(
        series.index
    )


def roc_auc(labels, scores):
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def to_indexed_pandas(df):
    return df.toPandas().set_index(["id", "start_ms"]).sort_index()


def test_factor_loadings_match_dense_eigendecomposition(spark, data_dir):
    returns_wide = load_log_returns(data_dir).unstack("id")
    returns_wide = returns_wide.loc[
        :, (returns_wide.count() >= 20) & (returns_wide.nunique() > 1)
    ]
    z = (
        ((returns_wide - returns_wide.mean()) / returns_wide.std(ddof=0))
        .fillna(0)
        .to_numpy()
    )
    eigvals, eigvecs = np.linalg.eigh(z.T @ z)

    result = queries.market_factor_loadings(spark, data_dir).toPandas().set_index("id")
    assert result.return_count.to_dict() == returns_wide.count().to_dict()
    error = result.loading[returns_wide.columns] - eigvecs[:, -1] * np.sign(
        eigvecs[:, -1].sum()
    )
    assert np.linalg.norm(error) < 1e-3
    assert result.variance_share.to_numpy() == pytest.approx(
        eigvals[-1] / eigvals.sum(), rel=1e-9
    )


@pytest.mark.parametrize("size, width", [(3, 24), (30, 24), (400, 24), (400, 1)])
def test_leading_eigenpair_converges_with_one_percent_spectral_gap(size, width):
    eigvecs = np.linalg.qr(np.random.default_rng(1).standard_normal((size, size))).Q
    matrix = eigvecs * np.append(1.0, np.linspace(0.99, 0, size - 1)) @ eigvecs.T
    eigval, eigvec = leading_eigenpair(lambda x: matrix @ x, size, width)
    assert eigval == pytest.approx(1.0, rel=1e-9)
    assert (
        np.linalg.norm(eigvec * np.sign(eigvec @ eigvecs[:, 0]) - eigvecs[:, 0]) < 1e-3
    )


def test_autoregression_matches_least_squares(spark, data_dir):
    returns = load_log_returns(data_dir)
    samples = pd.DataFrame(
        {lag: earlier(returns, lag * WINDOW) for lag in range(4)}
    ).dropna()
    samples_by_asset = {
        asset: rows.to_numpy()
        for asset, rows in samples.groupby("id")
        if len(rows) >= 20
    }
    for row in queries.fit_return_autoregression(spark, data_dir).collect():
        rows = samples_by_asset.pop(row.id)
        design = np.vstack([rows[:, 1:], 1e-4 * np.eye(3)])
        target = np.append(rows[:, 0], [0] * 3)
        weights = np.linalg.lstsq(design, target)[0]
        rmse = np.sqrt(np.mean((rows[:, 0] - rows[:, 1:] @ weights) ** 2))
        assert row[1:] == pytest.approx((len(rows), *weights, rmse), rel=1e-5, abs=1e-9)
    assert not samples_by_asset


def test_direction_forecast_on_held_out_returns(spark):
    returns = load_log_returns(dataset_path("sf0.01")).sort_index()
    lagged_returns = earlier(returns, WINDOW)
    is_holdout = returns.index.get_level_values("start_ms") >= TRAINING_CUTOFF_MS
    is_scored = (returns != 0) & lagged_returns.notna() & is_holdout

    result = to_indexed_pandas(
        queries.predict_price_direction(spark, dataset_path("sf0.01"))
    )
    assert result.went_up.to_dict() == (returns[is_scored] > 0).to_dict()
    assert result.up_probability.between(0, 1).all()
    baseline_auc = roc_auc(result.went_up, lagged_returns[is_scored])
    assert roc_auc(result.went_up, result.up_probability) >= baseline_auc


def test_volatility_forecast_on_held_out_periods(spark):
    period_ms = 10 * MINUTE
    squared_returns = load_log_returns(dataset_path("sf0.01")) ** 2
    by_period = squared_returns.rename(
        lambda start: start // period_ms * period_ms, level="start_ms"
    )
    volatility = by_period.groupby(["id", "start_ms"]).sum(min_count=5).dropna() ** 0.5
    lagged_volatility = earlier(volatility, period_ms)
    is_holdout = volatility.index.get_level_values("start_ms") >= TRAINING_CUTOFF_MS
    actual = volatility[lagged_volatility.notna() & is_holdout]

    def mean_abs_log_error(forecast):
        return np.log((forecast + 1e-4) / (actual + 1e-4)).abs().mean()

    result = to_indexed_pandas(
        queries.forecast_volatility(spark, dataset_path("sf0.01"))
    )
    assert result.volatility.to_dict() == pytest.approx(actual.to_dict())
    assert np.isfinite(result.forecast).all() and (result.forecast >= 0).all()
    assert mean_abs_log_error(result.forecast) <= 0.9 * mean_abs_log_error(
        lagged_volatility
    )


@pytest.mark.parametrize("forecast", [direction_forecast, volatility_forecast])
def test_forecasts_have_no_lookahead_bias(spark, forecast):
    archive_df = archived_ticks(spark, dataset_path("sf0.01"))
    shock_ms = T0 + 120 * MINUTE
    multiplier = when(col("timestamp") >= shock_ms, 1.5).otherwise(1.0)
    perturbed_df = archive_df.withColumn("priceUsd", col("priceUsd") * multiplier)
    before, after = (
        to_indexed_pandas(
            forecast(df, TRAINING_CUTOFF_MS).where(col("start_ms") <= shock_ms)
        ).iloc[:, -1]
        for df in (archive_df, perturbed_df)
    )
    assert shock_ms in before.index.get_level_values("start_ms")
    assert after[before.index].to_numpy() == pytest.approx(before.to_numpy(), rel=1e-9)


def test_forecasts_fall_back_without_training_data(spark):
    ticks_df = ticks(spark, random_walks({"a": [0.01, -0.01] * 10}))
    assert {
        row.up_probability for row in direction_forecast(ticks_df, T0).collect()
    } == {0.5}
    result = volatility_forecast(ticks_df, T0).toPandas()
    assert result.forecast.tolist() == pytest.approx([0.01 * 5**0.5] * 2)
    with pytest.raises(ValueError, match="multiple"):
        volatility_forecast(ticks_df, T0 + WINDOW)


@pytest.mark.parametrize("name", OUTPUT_RANGES)
def test_outputs_stay_in_range_on_edge_case_rows(sweep, odd_dir, name):
    column, lower_bound, upper_bound = OUTPUT_RANGES[name]
    _, rows = sweep(name, odd_dir, list(OUTPUT_RANGES))
    assert rows and all(lower_bound <= row[column] <= upper_bound for row in rows)


def test_clusters_have_low_inertia(spark):
    result = queries.cluster_asset_behaviour(spark, dataset_path("sf0.01"))
    expected = query_duckdb_pandas(
        dataset_path("sf0.01"),
        """
        SELECT id, ln(cap), ln(volume / cap), ln(0.0001 + move)
        FROM (
            SELECT
                id,
                avg(marketCapUsd) FILTER (marketCapUsd > 0) AS cap,
                avg(volumeUsd24Hr) FILTER (volumeUsd24Hr > 0) AS volume
            FROM priced GROUP BY id
        )
        JOIN (SELECT id, avg(abs(r)) AS move FROM log_returns GROUP BY id HAVING count(*) >= 20)
        USING (id)
        """,
    )
    assert_same_rows(
        result.drop("cluster_no"), expected.dropna().itertuples(index=False)
    )

    assets = result.toPandas()
    scaled_features = (
        assets[FEATURE_COLUMNS] - assets[FEATURE_COLUMNS].mean()
    ) / assets[FEATURE_COLUMNS].std(ddof=0)
    centroids = scaled_features.groupby(assets.cluster_no).mean()
    sq_distances = (
        (scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert centroids.index.tolist() == [0, 1, 2, 3]
    assert (sq_distances.argmin(axis=1) == assets.cluster_no).all()
    assert sq_distances.min(axis=1).sum() <= 0.6 * scaled_features.size


@pytest.mark.parametrize(
    "caps, clusters", [([5], 1), ([5, 5], 1), ([5] * 30 + [6, 7, 8], 4)]
)
def test_no_cluster_is_empty_given_enough_distinct_assets(spark, caps, clusters):
    rows = [
        tick(f"a{i}", step * WINDOW, marketCapUsd=cap, volumeUsd24Hr=1.0)
        for i, cap in enumerate(caps)
        for step in range(21)
    ]
    cluster_ids = {
        row.cluster_no for row in cluster_assets(ticks(spark, rows)).collect()
    }
    assert cluster_ids == set(range(clusters))


def test_regime_detection_finds_injected_high_volatility_period(spark):
    is_turbulent = np.arange(300) // 60 == 3
    rng = np.random.default_rng(0)
    volatility = np.where(is_turbulent, 0.004, 0.001)
    returns = {f"a{scale}": rng.normal(0, scale * volatility) for scale in range(1, 9)}
    labels = (
        detect_regimes(ticks(spark, random_walks(returns))).sort("start_ms").toPandas()
    )
    assert len(labels) == 300
    assert ((labels.regime == "turbulent") == is_turbulent).mean() > 0.97


def test_injected_anomalies_are_flagged(spark):
    prices = 100 * np.exp(np.random.default_rng(0).normal(0, 0.001, 500).cumsum())
    rows = [
        tick(
            "a",
            step * 5 * SECOND,
            price,
            supply=10.0,
            marketCapUsd=10 * price,
            volumeUsd24Hr=7.0,
        )
        for step, price in enumerate(prices)
    ]
    rows[10] |= {"priceUsd": 0.0, "marketCapUsd": None}
    rows[20] |= {"volumeUsd24Hr": -7.0}
    rows[30] |= {"supply": 20.0, "marketCapUsd": None}
    rows[40] |= {"marketCapUsd": 2000.0}
    rows[50] |= {"priceUsd": np.nan, "supply": None}
    scores = anomaly_scores(ticks(spark, rows)).sort("timestamp").toPandas()
    assert len(scores) == 500 and np.isfinite(scores.anomaly_score).all()
    expected_causes = {
        10: "priceUsd",
        20: "volumeUsd24Hr",
        30: "supply",
        40: "implied_cap",
    }
    assert scores.main_cause[scores.is_anomaly].to_dict() == expected_causes


def test_every_row_is_scored_and_sparse_hours_use_fallback(spark):
    hourly = [tick("a", hour * 60 * MINUTE, 100.0 + hour % 3) for hour in range(24)]
    anomalies = [tick("a", -MINUTE, 100_000.0)] * 6 + [
        tick("a", None, 0.1),
        tick(None, 0, 1e9),
    ]
    anomalies += [tick("lone", 0, 0.0, volumeUsd24Hr=-1.0)]
    scores_df = anomaly_scores(ticks(spark, [*hourly * 2, *anomalies, {}]))
    assert scores_df.count() == 2 * len(hourly) + len(anomalies) + 1
    flagged_df = scores_df.where("is_anomaly").select("id", "priceUsd")
    assert_same_rows(flagged_df, [(row["id"], row["priceUsd"]) for row in anomalies])


def test_factor_loadings_do_not_depend_on_batch_size(spark, odd_dir, request):
    expected = queries.market_factor_loadings(spark, odd_dir).collect()
    request.getfixturevalue("tiny_batches")
    assert_same_rows(queries.market_factor_loadings(spark, odd_dir), expected)


def test_leading_eigenpair_raises_on_non_convergence(monkeypatch):
    monkeypatch.setattr("tickloom.models.factor._MAX_PRODUCTS", 3)
    with pytest.raises(ArithmeticError):
        leading_eigenpair(lambda x: np.arange(50)[:, None] * x, 50, 1)
