"""Validate the models against dense linear algebra, brute-force search and held-out data."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from macropanel import schemas
from macropanel.indicators import CPI, GDP, INDUSTRIAL, MAIN_INDICATORS, UNEMPLOYMENT
from macropanel.models import forecast, relations
from macropanel.models.clusters import cluster_economies
from macropanel.models.fixed_effects import fit_two_way_effects
from macropanel.models.imputation import completed_panel
from macropanel.models.peers import find_nearest_peers
from macropanel.models.profiles import build_country_profiles
from macropanel.models.trend_cycle import decompose_trend_cycle
from macropanel.operators.ranking import drop_aggregates
from macropanel.runtime import configured
from macropanel.sources.tables import read_table
from tests.helpers import (
    make_figure,
    make_df,
    make_panel_df,
    collect_sorted_rows,
    series,
)


@pytest.fixture(scope="module")
def given_panel(spark, data_root):
    return read_table(spark, data_root / "sf0.01", "stored_panel")


@pytest.fixture(scope="module")
def economies(spark, data_root):
    return read_table(spark, data_root / "sf0.01", "economies")


def make_point_cloud(shape: str) -> np.ndarray:
    rng = np.random.default_rng(0)
    gaussian = rng.normal(size=(1500, 3))
    return {
        "bell": gaussian,
        "a third identical": np.vstack([gaussian[:1000], np.ones((500, 3))]),
        "one far outlier": np.vstack([gaussian * 1e-4, [[600, 600, 600]]]),
        "flat": gaussian * [1, 0, 1] + 0.1,
        "small far groups": np.vstack(
            [gaussian, *[gaussian[:6] + 60 * axis for axis in np.eye(3)]]
        ),
        "three profiles": np.repeat(gaussian[:3], 4, axis=0),
        "four countries": gaussian[:4],
        "one country": gaussian[:1],
    }[shape]


@pytest.fixture(
    params=[
        "bell",
        "a third identical",
        "one far outlier",
        "flat",
        "small far groups",
        "three profiles",
        "four countries",
        "one country",
    ]
)
def profiled(request, spark):
    """Return Spark country profiles and the same points standardised with NumPy, in country code order."""
    points = make_point_cloud(request.param)
    rows = [make_figure("no unemployment", 2020, 1.0), make_figure("00000", 2019, -5.0)]
    for index, (unemployment, growth, log_gdp) in enumerate(points):
        features = {
            UNEMPLOYMENT: unemployment,
            INDUSTRIAL: growth,
            GDP: np.exp(log_gdp),
        }
        rows += [
            make_figure(f"{index:05d}", 2020, v, indicator_id=i.id)
            for i, v in features.items()
        ]
    stddevs = np.where(np.ptp(points, axis=0) > 0, points.std(axis=0), np.inf)
    return (
        build_country_profiles(make_panel_df(spark, rows)),
        (points - points.mean(axis=0)) / stddevs,
    )


def pairwise_distances(points, other_points):
    return np.linalg.norm(points[:, None] - other_points, axis=2)


def test_nearest_peers_match_brute_force_search(spark, profiled):
    profiles_df, points = profiled
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 333}):
        peers = (
            find_nearest_peers(profiles_df)
            .toPandas()
            .sort_values(["country_code", "position"])
        )
    distances = pairwise_distances(points, points)
    num_peers = min(5, len(points) - 1)
    country_idx = peers.country_code.astype(int)
    peer_idx = peers.peer_code.astype(int)
    assert peers.position.tolist() == list(range(1, num_peers + 1)) * len(points)
    assert (country_idx != peer_idx).all() and not peers.duplicated(
        ["country_code", "peer_code"]
    ).any()
    assert peers.equals(peers.sort_values(["country_code", "distance", "peer_code"]))
    np.testing.assert_allclose(
        peers.distance, distances[country_idx, peer_idx], atol=1e-12
    )
    np.testing.assert_allclose(
        peers.distance, np.sort(distances)[country_idx, peers.position], atol=1e-12
    )


def run_k_means_with_restarts(points, num_clusters):
    rng = np.random.default_rng(1)
    best_inertia = np.inf
    for _ in range(30):
        centroids = points[rng.choice(len(points), 1)]
        while len(centroids) < num_clusters:
            weights = pairwise_distances(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, rng.choice(points, p=weights / weights.sum())]
            )
        for _ in range(30):
            labels = pairwise_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [points[labels == k].mean(axis=0) for k in np.unique(labels)]
            )
        best_inertia = min(
            best_inertia, (pairwise_distances(points, centroids).min(axis=1) ** 2).sum()
        )
    return best_inertia


def test_clustering_converges_to_near_optimal_solution(profiled):
    profiles_df, points = profiled
    assignments = cluster_economies(profiles_df).toPandas().sort_values("country_code")
    num_clusters = min(5, len(np.unique(points, axis=0)))
    assert assignments.cluster.unique().tolist() == list(range(num_clusters))
    centroids = np.array(
        [points[assignments.cluster == k].mean(axis=0) for k in range(num_clusters)]
    )
    distances = pairwise_distances(points, centroids)
    np.testing.assert_allclose(
        assignments.distance,
        distances[range(len(points)), assignments.cluster],
        atol=1e-12,
    )
    assert (distances.argmin(axis=1) == assignments.cluster).mean() >= 0.99
    assert (assignments.distance**2).sum() <= 1.1 * run_k_means_with_restarts(
        points, num_clusters
    ) + 1e-20


def test_clustering_is_independent_of_partitioning(given_panel):
    first_df, second_df = (
        cluster_economies(build_country_profiles(given_panel.repartition(n)))
        for n in (2, 7)
    )
    assert collect_sorted_rows(
        first_df, "country_code", "cluster"
    ) == collect_sorted_rows(second_df, "country_code", "cluster")


def test_constant_growth_over_ten_thousand_years_has_no_cycle(spark):
    panel_df = make_panel_df(spark, series("AAA", 0, 1.01 ** np.arange(10_000)))
    np.testing.assert_allclose(
        collect_sorted_rows(decompose_trend_cycle(panel_df), "cycle_ratio"),
        np.ones((10_000, 1)),
        1e-9,
    )


def assert_least_squares_effects(panel_df):
    fit = fit_two_way_effects(panel_df)
    fitted = fit.fitted.toPandas()
    assert len(fitted) == panel_df.count()
    design_matrix = pd.get_dummies(
        fitted[["country_code", "year"]].astype(str)
    ).to_numpy(float)
    expected = design_matrix @ np.linalg.lstsq(design_matrix, fitted.value)[0]
    np.testing.assert_allclose(fitted.fitted, expected, atol=1e-6)
    country_effects = dict(collect_sorted_rows(fit.country_effects))
    year_effects = dict(collect_sorted_rows(fit.year_effects))
    summed_effects = fitted.country_code.map(country_effects) + fitted.year.map(
        year_effects
    )
    np.testing.assert_allclose(summed_effects, expected, atol=1e-6)


def test_fixed_effects_on_sparsely_connected_panel(spark):
    rng = np.random.default_rng(0)
    connected_rows = [
        row
        for n in range(15)
        for row in series(f"C{n}", 2000 + n, rng.uniform(0, 20, 2))
    ]
    disconnected_rows = series("far", 1900, [1.0, 5.0]) + series("alone", 9999, [7.0])
    assert_least_squares_effects(
        make_panel_df(spark, connected_rows + disconnected_rows)
    )


def test_fixed_effects_on_constant_panel(spark):
    assert_least_squares_effects(
        make_panel_df(spark, series("A", 0, [0.1] * 7) + series("B", 3, [0.1] * 9))
    )


def test_principal_components_match_svd(given_panel):
    wide = drop_aggregates(given_panel).toPandas()
    indicator_ids = sorted(indicator.id for indicator in MAIN_INDICATORS)
    wide = wide.pivot(
        index=["country_code", "year"], columns="indicator_id", values="value"
    )[indicator_ids]
    wide = (
        wide[wide[GDP.id] > 0].dropna().assign(**{GDP.id: lambda w: np.log(w[GDP.id])})
    )
    _, singular_values, vectors = np.linalg.svd(
        (wide - wide.mean()) / wide.std(), full_matrices=False
    )
    expected = [
        (
            loading * np.sign(max(vector, key=abs)),
            singular_value**2 / (singular_values**2).sum(),
            len(wide),
        )
        for singular_value, vector in zip(singular_values, vectors)
        for loading in vector
    ]
    components = collect_sorted_rows(
        relations.compute_principal_components(given_panel)
    )
    np.testing.assert_allclose([row[2:] for row in components], expected, atol=1e-9)


@pytest.mark.parametrize("values", [[1.0, 2.0, 3.0, 4.0, 5.0], [0.1] * 9])
def test_principal_components_are_empty_for_insufficient_or_constant_data(
    spark, values
):
    rows = [
        row
        for i in MAIN_INDICATORS
        for row in series("A", 2000, values, indicator_id=i.id)
    ]
    assert relations.compute_principal_components(make_panel_df(spark, rows)).isEmpty()


def test_regression_with_constant_inflation_has_no_unique_solution(spark):
    rng = np.random.default_rng(0)
    values = {i.id: rng.uniform(1, 9, 12) for i in MAIN_INDICATORS}
    values[CPI.id] = 1.02 ** np.arange(12)
    rows = [
        row
        for id_, v in values.items()
        for row in series("A", 2000, v, indicator_id=id_)
    ]
    actual = collect_sorted_rows(
        relations.fit_unemployment_regression(make_panel_df(spark, rows))
    )
    assert actual == [("North", 11, *[None] * 4)]


def test_forecasts_outperform_last_value_baseline(given_panel):
    errors = forecast.forecast_errors(
        forecast.forecast_with_backtest(drop_aggregates(given_panel, INDUSTRIAL))
    )
    errors = errors.toPandas()
    assert len(errors) == 5
    assert errors.forecast_rmse.mean() < 0.9 * errors.last_value_rmse.mean()


def test_imputation_outperforms_yearly_median_on_held_out_values(
    given_panel, economies
):
    is_series_held_out = F.pmod(F.hash("indicator_id", "country_code"), 8) == 0
    is_held_out = is_series_held_out | (F.pmod(F.hash("country_code", "year"), 10) == 0)
    imputed_df = completed_panel(given_panel.where(~is_held_out), economies)
    held_out_df = given_panel.where(is_held_out).select(
        *schemas.FIGURE_KEY, F.col("value").alias("truth")
    )
    medians_df = given_panel.groupBy("indicator_id", "year").agg(
        F.median("value").alias("median")
    )
    errors_df = (
        imputed_df.join(held_out_df, list(schemas.FIGURE_KEY))
        .join(medians_df, ["indicator_id", "year"])
        .groupBy("basis")
        .agg(
            *[
                F.avg(F.abs(F.asinh(estimate_col) - F.asinh("truth")))
                for estimate_col in ("value", "median")
            ]
        )
    )
    error_ratios = {
        basis: model_error / baseline_error
        for basis, model_error, baseline_error in errors_df.collect()
    }
    assert error_ratios.keys() == {"own_years", "peers"}
    assert error_ratios["own_years"] < 0.6 and error_ratios["peers"] < 0.9


def get_imputed_value(spark, rows, indicator_id, country_code, year):
    economy_rows = [
        {"code": code, "region": "North"}
        for code in {row["country_code"] for row in rows}
    ]
    imputed_df = completed_panel(
        make_panel_df(spark, rows), make_df(spark, schemas.ECONOMY, economy_rows)
    )
    values_by_key = {
        row[:3]: row[3]
        for row in collect_sorted_rows(imputed_df, *schemas.FIGURE_KEY, "value")
    }
    return values_by_key[indicator_id, year, country_code]


def test_imputation_uses_sparsest_indicator_as_predictor(spark):
    values = np.exp(np.random.default_rng(0).normal(3, 1, (11, 100))).tolist()
    rows = [
        make_figure(
            f"C{country_idx}", 2020, value, indicator_id=f"common {indicator_idx}"
        )
        for indicator_idx, indicator_values in enumerate(values)
        for country_idx, value in enumerate(indicator_values)
    ]
    rows += [
        make_figure(f"C{n}", 2020, 2 * values[0][n], indicator_id="rare")
        for n in range(80)
    ]
    rows.append(make_figure("NEW", 2020, 400.0, indicator_id="rare"))
    # A typical country's value is about 20, so an estimate near 200 must come from "rare".
    assert get_imputed_value(spark, rows, "common 0", "NEW", 2020) == pytest.approx(
        200, rel=0.25
    )


@pytest.mark.parametrize("others", [50, 100, 400])
def test_imputation_preserves_negative_series_among_positive_peers(spark, others):
    rows = [
        row for n in range(others) for row in series(f"C{n}", 2019, [5.0 + n % 3] * 3)
    ]
    rows += series("NEG", 2019, [-4.0, None, -4.0])
    assert get_imputed_value(
        spark, rows, rows[0]["indicator_id"], "NEG", 2020
    ) == pytest.approx(-4)


def test_clustering_raises_when_not_converged(given_panel):
    profiles_df = build_country_profiles(drop_aggregates(given_panel))
    with pytest.raises(RuntimeError, match="not settled"):
        cluster_economies(profiles_df, clusters=12, unsettled_share=0, max_iterations=1)
