"""Tests for fitted models against brute-force references on raw rows and held-out requests."""

from collections import Counter
from math import exp, lgamma, log, pi

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tailgauge.functions.clock import DAY, at
from tailgauge.models import profiles, queries, relevance, risk, segments
from tailgauge.models.additive import AdditiveModel
from tailgauge.models.intervals import poisson_draws
from tailgauge.models.mixture import MIN_SIGMA
from tailgauge.periods import FORECAST_START, TRAINING_END
from tailgauge.sources.tables import read_valid_requests
from tests.support import (
    after,
    assert_same_rows,
    assert_proportion,
    create_dataframe,
    group_rows,
    request,
    collect_rows,
    read_table_rows,
    collect_tuples,
    valid_rows,
    write_tables,
)


@pytest.fixture(params=["medium_tables", "awkward_tables", "shaped_tables"])
def tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def shaped_tables(tmp_path_factory) -> str:
    """Write requests for single-region services with hard-to-fit latency and score distributions."""
    rng = np.random.default_rng(5)
    log_latencies = {
        "two-modes": np.r_[rng.normal(1, 0.3, 700), rng.normal(4, 0.6, 500)],
        "timeouts": np.r_[rng.normal(3, 1, 850), np.full(350, log(15000))],
        "narrow": rng.normal(5, 1e-4, 1200),
        "heavy-tailed": rng.standard_cauchy(1200).clip(-60, 60),
        "steps": np.repeat([2, 2.2, 3, 2, 2, 4], 200) + rng.normal(0, 0.1, 1200),
        "constant": np.full(1200, 0.1),
    }
    beta_params = [(2, 5), (0.05, 0.08), (4000, 30), (1, 1), (0.3, 900), (1e6, 2e6)]
    requests = [
        request(
            service_name=name,
            region=f"near-{name[0]}",
            timestamp=after(minutes=7 * index),
            latency_ms=exp(x),
            relevance_score=rng.beta(*params),
        )
        for (name, values), params in zip(log_latencies.items(), beta_params)
        for index, x in enumerate(values)
    ]
    return write_tables(tmp_path_factory.mktemp("shaped"), requests=requests)


def log_latencies_by_service(data_dir: str) -> dict[str | None, np.ndarray]:
    by_service = group_rows(valid_rows(data_dir), "service_name")
    return {
        name: np.log([row["latency_ms"] for row in rows])
        for name, rows in by_service.items()
    }


def reference_sigma_clip(service_name: str | None, log_latencies: np.ndarray) -> dict:
    inliers = log_latencies
    for _ in range(20):
        if inliers.min() < inliers.max():
            inliers = inliers[np.abs(inliers - inliers.mean()) <= 3 * inliers.std()]
    return {
        "service_name": service_name,
        "request_count": len(log_latencies),
        "kept_count": len(inliers),
        "typical_ms": exp(inliers.mean()),
        "upper_limit_ms": exp(inliers.mean() + 3 * inliers.std()),
    }


def test_clipped_baseline_matches_reference_sigma_clipping(spark, tables):
    expected = [
        reference_sigma_clip(*service)
        for service in log_latencies_by_service(tables).items()
    ]

    assert_same_rows(
        collect_rows(queries.clipped_latency_baseline(spark, tables)), expected
    )


def test_clipping_stops_after_twenty_iterations_and_keeps_boundary_values(spark):
    log_latencies = np.r_[np.zeros(20), 300 * 0.5 ** np.arange(0, 50, 2)]
    requests = [
        request(service_name="ladder", latency_ms=exp(x)) for x in log_latencies
    ]
    requests += [
        request(service_name="limit", latency_ms=ms) for ms in [7.0] * 9 + [123.0]
    ]

    baselines_df = profiles.clipped_baseline(create_dataframe(spark, requests))

    assert dict(collect_tuples(baselines_df, "service_name", "kept_count")) == {
        "ladder": 25,
        "limit": 10,
    }


def test_factor_effects_match_reference_ridge_regression(spark, tables):
    pdf = pd.DataFrame(valid_rows(tables)).dropna(
        subset=["service_name", "region", "timestamp"]
    )
    factors = {
        "service": pdf.service_name,
        "region": pdf.region,
        "hour": pdf.timestamp.dt.hour,
    }
    design = pd.get_dummies(
        pd.DataFrame(factors).astype(str), prefix_sep="=", dtype=float
    )
    y = np.log(pdf.latency_ms) - np.log(pdf.latency_ms).mean()
    effects = np.linalg.solve(design.T @ design + np.eye(design.shape[1]), design.T @ y)

    actual = collect_tuples(queries.latency_factor_effects(spark, tables))

    assert {
        f"{factor}={value}": (count, effect) for factor, value, count, effect in actual
    } == {
        term: (design[term].sum(), pytest.approx(effect, abs=1e-5))
        for term, effect in zip(design, effects)
    }


def reference_segmentation(series: pd.Series) -> list[pd.Series]:
    def sum_squared_errors(split: int) -> float:
        return sum(
            ((side - side.mean()) ** 2).sum()
            for side in np.split(series.values, [split])
        )

    split = min(range(12, len(series) - 11), key=sum_squared_errors, default=None)
    if split is None or abs(series[:split].mean() - series[split:].mean()) < 0.25:
        return [series]
    return reference_segmentation(series[:split]) + reference_segmentation(
        series[split:]
    )


def test_change_points_match_brute_force_binary_segmentation(spark, tables):
    pdf = pd.DataFrame(valid_rows(tables))
    hours = pdf.timestamp.dt.floor("h")
    hourly_means = np.log(pdf.latency_ms).groupby([pdf.service_name, hours]).mean()
    expected = [
        {
            "service_name": name,
            "first_hour": segment.index[0].to_pydatetime(),
            "last_hour": segment.index[-1].to_pydatetime(),
            "hour_count": len(segment),
            "typical_ms": exp(segment.mean()),
        }
        for name in hourly_means.index.unique("service_name")
        for segment in reference_segmentation(hourly_means[name])
    ]

    assert_same_rows(
        collect_rows(queries.latency_change_points(spark, tables)), expected
    )


def test_beta_fit_locally_maximizes_likelihood(spark, tables):
    eligible_rows = [
        row for row in valid_rows(tables) if 0 < row["relevance_score"] < 1
    ]
    by_service = {
        k: v
        for k, v in group_rows(eligible_rows, "service_name").items()
        if len(v) >= 30
    }

    fits = collect_tuples(queries.fit_relevance_beta(spark, tables))

    assert {fit[0] for fit in fits} == set(by_service) - {None}
    for name, count, alpha, beta in fits:
        scores = np.array([row["relevance_score"] for row in by_service[name]])
        mean_logs = np.log(scores).mean(), np.log1p(-scores).mean()
        multipliers = (0.9999, 1, 1.0001) if alpha < 1e5 else (0.999, 1, 1.001)
        log_likelihoods = {
            (a, b): a * mean_logs[0]
            + b * mean_logs[1]
            + lgamma(a + b)
            - lgamma(a)
            - lgamma(b)
            for a in np.multiply(alpha, multipliers)
            for b in np.multiply(beta, multipliers)
        }
        assert count == len(scores)
        assert max(log_likelihoods, key=log_likelihoods.get) == (alpha, beta)


def test_constant_scores_have_no_beta_fit(spark):
    requests = [request(relevance_score=score) for score in [0.3] * 40 + [0.0, 1.0]]

    assert relevance.fit_beta(create_dataframe(spark, requests)).isEmpty()


def mixture_log_densities(x: np.ndarray, components) -> np.ndarray:
    return np.array(
        [
            log(w / s) - ((x - mu) / s) ** 2 / 2 - log(2 * pi) / 2
            for w, mu, s in components
        ]
    )


def log_likelihood_after_refit(x: np.ndarray, responsibilities: np.ndarray) -> float:
    components = []
    for weights in responsibilities:
        mu = np.average(x, weights=weights)
        sigma = max(np.average((x - mu) ** 2, weights=weights) ** 0.5, MIN_SIGMA)
        components.append((weights.mean(), mu, sigma))
    return np.logaddexp(*mixture_log_densities(x, components)).mean()


def test_mixture_is_not_improved_by_em_step_or_threshold_split(spark, tables):
    by_service = {
        k: np.sort(x)
        for k, x in log_latencies_by_service(tables).items()
        if k is not None
    }

    fits = collect_tuples(queries.latency_mixture(spark, tables))

    assert {fit[0] for fit in fits} == {
        k for k, x in by_service.items() if len(set(x)) >= 100
    }
    for (
        name,
        count,
        weight,
        fast_mu,
        fast_sigma,
        slow_mu,
        slow_sigma,
        log_likelihood,
    ) in fits:
        x = by_service[name]
        components = [(weight, fast_mu, fast_sigma), (1 - weight, slow_mu, slow_sigma)]
        log_densities = mixture_log_densities(x, components)
        log_total = np.logaddexp(*log_densities)
        masks = [np.arange(count) < count * decile // 10 for decile in range(1, 10)]
        masks += [
            tie_mask for m in masks for tie_mask in (x <= x[m].max(), x < x[~m].min())
        ]
        candidates = [
            np.exp(log_densities - log_total),
            *([m, ~m] for m in masks if 0 < m.sum() < count),
        ]

        assert count == len(x) and 0 < weight < 1 and fast_mu <= slow_mu
        assert min(fast_sigma, slow_sigma) >= MIN_SIGMA
        assert log_likelihood == pytest.approx(log_total.mean(), abs=1e-9)
        assert (
            max(log_likelihood_after_refit(x, candidate) for candidate in candidates)
            < log_likelihood + 2e-4
        )


def test_confidence_intervals_match_larger_bootstrap(spark, medium_tables):
    pdf = pd.DataFrame(valid_rows(medium_tables))
    pdf = pdf.assign(count=1, failed=100 * pdf.is_success.eq(False))
    user_totals = pdf.groupby(["service_name", "user_id"])[
        ["count", "failed", "latency_ms"]
    ].sum()
    rng = np.random.default_rng(6)

    actual = collect_tuples(queries.metric_confidence_intervals(spark, medium_tables))

    user_counts = user_totals.groupby("service_name").size()
    assert {row[:2] for row in actual} == set(user_counts[user_counts >= 30].items())
    for name, user_count, *metrics in actual:
        sums = user_totals.loc[name].to_numpy()
        resamples = rng.poisson(1, (20_000, user_count)) @ sums
        for column, (estimate, low, high) in ((1, metrics[:3]), (2, metrics[3:])):
            ratios = resamples[:, column] / resamples[:, 0]
            bounds = np.quantile(ratios, [0.002, 0.08, 0.92, 0.998])
            assert estimate == pytest.approx(sums[:, column].sum() / sums[:, 0].sum())
            assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]


def test_resampling_weights_are_independent_poisson_draws():
    keys = np.random.default_rng(7).integers(-(2**63), 2**63, 5000)

    weights = poisson_draws(keys, 50)

    for k in range(6):
        assert_proportion((weights == k).sum(), weights.size, exp(-1 - lgamma(k + 1)))
    assert np.abs(np.corrcoef(weights.T) - np.eye(50)).max() < 5 / len(keys) ** 0.5
    assert (poisson_draws(keys[::-3], 50) == weights[::-3]).all()


def test_confidence_intervals_are_independent_of_row_order(
    spark, medium_tables, tmp_path
):
    reversed_dir = write_tables(
        tmp_path, requests=read_table_rows(medium_tables, "requests")[::-1]
    )

    assert_same_rows(
        collect_rows(queries.metric_confidence_intervals(spark, reversed_dir)),
        collect_rows(queries.metric_confidence_intervals(spark, medium_tables)),
    )


@pytest.mark.parametrize("size", ["small_tables", "medium_tables", "large_tables"])
def test_segments_have_low_inertia_and_assign_users_to_nearest_centroid(
    spark, request, size
):
    data_dir = request.getfixturevalue(size)
    counts = Counter(
        row["user_id"] for row in valid_rows(data_dir) if row["user_id"] is not None
    )

    users = pd.DataFrame(
        collect_rows(queries.user_segments(spark, data_dir))
    ).set_index("user_id")

    assert users.request_count.to_dict() == {
        user: n for user, n in counts.items() if n >= 10
    }
    features = users.assign(request_count=np.log(users.request_count)).drop(
        columns="segment"
    )
    features = (features - features.mean()) / features.std(ddof=0)
    centroids = features.groupby(users.segment).mean()
    squared_distances = (
        (features.to_numpy()[:, None] - centroids.to_numpy()) ** 2
    ).sum(axis=2)
    assert list(centroids.index) == [0, 1, 2, 3]
    assert (squared_distances.argmin(axis=1) == users.segment).mean() >= 0.98
    assert squared_distances.min(axis=1).sum() <= 0.7 * (features**2).to_numpy().sum()


def test_identical_users_form_one_segment(spark):
    requests = [request(user_id=f"user_{n % 5}") for n in range(50)]

    assert (
        collect_tuples(
            segments.segment_users(create_dataframe(spark, requests)), "segment"
        )
        == [(0,)] * 5
    )


@pytest.mark.parametrize(
    "size, auc, gain", [("medium_tables", 0.6, 0.0), ("large_tables", 0.65, 0.04)]
)
def test_risk_model_meets_holdout_auc_and_log_loss_targets(
    spark, request, size, auc, gain
):
    data_dir = request.getfixturevalue(size)
    pdf = pd.DataFrame(valid_rows(data_dir)).dropna(subset=["is_success", "timestamp"])
    base_rate = pdf[pdf.timestamp < TRAINING_END].is_success.eq(False).mean()

    scored = pd.DataFrame(collect_rows(queries.failure_risk_model(spark, data_dir)))

    failed = ~scored.is_success
    ranks = scored.failure_risk.rank()
    log_losses = [
        -np.log(np.where(failed, p, 1 - p)).mean()
        for p in (scored.failure_risk, base_rate)
    ]
    assert len(scored) == (pdf.timestamp >= TRAINING_END).sum()
    assert (ranks[failed].mean() - (failed.sum() + 1) / 2) / (~failed).sum() >= auc
    assert log_losses[0] <= (1 - gain) * log_losses[1]


@pytest.mark.parametrize("size", ["medium_tables", "large_tables"])
def test_quantile_model_is_calibrated_on_holdout_and_beats_global_p95(
    spark, request, size
):
    data_dir = request.getfixturevalue(size)
    pdf = pd.DataFrame(valid_rows(data_dir))
    global_p95 = pdf[pdf.timestamp < TRAINING_END].latency_ms.quantile(0.95)

    scored = pd.DataFrame(collect_rows(queries.latency_quantile_model(spark, data_dir)))

    residuals = [
        scored.latency_ms - threshold
        for threshold in (scored.predicted_p95_ms, global_p95)
    ]
    pinball_losses = [
        np.maximum(0.95 * residual, -0.05 * residual).mean() for residual in residuals
    ]
    assert len(scored) == (pdf.timestamp >= TRAINING_END).sum()
    assert 0.92 <= (residuals[0] <= 0).mean() <= 0.97
    assert pinball_losses[0] <= 0.9 * pinball_losses[1]


@pytest.mark.parametrize(
    "query", [queries.failure_risk_model, queries.latency_quantile_model]
)
@pytest.mark.parametrize("history", [0, 50])
def test_predictions_ignore_labels_and_handle_unseen_categories(
    spark, tmp_path, query, history
):
    null_features = dict.fromkeys(["service_name", "endpoint", "region", "user_id"])
    holdout = [
        {},
        {"is_success": False, "latency_ms": 9e9},
        {"service_name": "new"},
        null_features,
    ]
    requests = [request()] * history + [
        request(request_id=str(n), timestamp=TRAINING_END, **row)
        for n, row in enumerate(holdout)
    ]

    scored_df = query(spark, write_tables(tmp_path, requests=requests)).orderBy(
        "request_id"
    )

    predictions = [row[-1] for row in collect_tuples(scored_df)]
    assert len(predictions) == 4 and predictions[0] == predictions[1]
    assert all(
        0 < value < (1 if "failure_risk" in scored_df.columns else 11)
        for value in predictions
    )


def test_model_predictions_are_unchanged_after_save_and_load(
    spark, small_tables, tmp_path
):
    requests_df = read_valid_requests(spark, small_tables)
    model = risk.fit_failure_risk(
        requests_df.where(F.col("timestamp") < at(TRAINING_END))
    )

    model.save(spark, str(tmp_path))

    assert_same_rows(
        collect_rows(
            risk.with_failure_risk(
                requests_df, AdditiveModel.load(spark, str(tmp_path))
            )
        ),
        collect_rows(risk.with_failure_risk(requests_df, model)),
    )


def test_forecast_covers_all_service_region_pairs_and_beats_hourly_mean(
    spark, large_tables
):
    pdf = pd.DataFrame(read_table_rows(large_tables, "requests"))
    group_keys = ["service_name", "region"]
    in_history = pdf.timestamp.between(
        FORECAST_START - 6 * DAY, FORECAST_START, inclusive="left"
    )
    means = (pdf[in_history].groupby(group_keys).size() / 144).rename("mean")
    counts = (
        pdf.groupby([*group_keys, pdf.timestamp.dt.floor("h")]).size().rename("counted")
    )

    forecast = pd.DataFrame(collect_rows(queries.traffic_forecast(spark, large_tables)))

    forecast = forecast.join(means, on=group_keys).join(
        counts, on=[*group_keys, "hour"]
    )
    errors = (
        forecast[["forecast_requests", "mean"]]
        .sub(forecast.actual_requests, axis=0)
        .abs()
        .sum()
    )
    assert (
        len(forecast) == len(forecast.groupby([*group_keys, "hour"])) == 24 * len(means)
    )
    assert (forecast.actual_requests == forecast.counted.fillna(0)).all()
    assert (forecast.forecast_requests >= 0).all()
    assert errors["forecast_requests"] <= 0.8 * errors["mean"]


def test_forecast_has_no_leakage_from_forecast_day(spark, small_tables, tmp_path):
    requests = read_table_rows(small_tables, "requests")
    history = [
        row
        for row in requests
        if row["timestamp"] and row["timestamp"] < FORECAST_START
    ]
    history_dir = write_tables(tmp_path, requests=history)

    assert_same_rows(
        collect_rows(
            queries.traffic_forecast(spark, history_dir).drop("actual_requests")
        ),
        collect_rows(
            queries.traffic_forecast(spark, small_tables).drop("actual_requests")
        ),
    )
