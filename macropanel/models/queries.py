"""Named queries that fit models to the stored panel."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.indicators import GDP, INDUSTRIAL, UNEMPLOYMENT
from macropanel.models import forecast, income_groups, relations
from macropanel.models.clusters import cluster_economies
from macropanel.models.fixed_effects import fit_two_way_effects
from macropanel.models.imputation import completed_panel, encode_labels
from macropanel.models.peers import find_nearest_peers
from macropanel.models.profiles import build_country_profiles
from macropanel.models.trend_cycle import decompose_trend_cycle
from macropanel.operators.ranking import (
    YEAR_GROUP,
    with_descending_window,
    drop_aggregates,
)
from macropanel.operators.windows import group_mean, rank
from macropanel.runtime import new_folder
from macropanel.sinks.parquet import write_result
from macropanel.sources.tables import read_panel, read_tables

log = logging.getLogger(__name__)


def gdp_trend_cycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose each country's GDP into trend and cycle components."""
    components = decompose_trend_cycle(
        drop_aggregates(read_panel(spark, data_dir), GDP)
    )
    return components.drop("indicator_id").withColumnRenamed("value", "gdp")


def similar_economies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's five nearest peers by size, unemployment and industrial growth."""
    return find_nearest_peers(build_country_profiles(read_panel(spark, data_dir)))


def economy_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group countries into five clusters by size, unemployment and industrial growth."""
    return cluster_economies(build_country_profiles(read_panel(spark, data_dir)))


def indicator_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the principal components of the five main indicators."""
    return relations.compute_principal_components(read_panel(spark, data_dir))


def growth_unemployment_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress the change in unemployment on industrial growth and inflation for each region."""
    return relations.fit_unemployment_regression(read_panel(spark, data_dir))


def country_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and write country and year fixed effects for unemployment, and return the fitted values."""
    model = fit_two_way_effects(
        drop_aggregates(read_panel(spark, data_dir), UNEMPLOYMENT)
    )
    output_dir = new_folder(spark, "unemployment-effects")
    write_result(model.country_effects, f"{output_dir}/country_effects")
    write_result(model.year_effects, f"{output_dir}/year_effects")
    return model.fitted.withColumnRenamed("value", "unemployment")


def next_year_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast next year's industrial growth per country, with a five-year backtest."""
    predictions = forecast.forecast_with_backtest(
        drop_aggregates(read_panel(spark, data_dir), INDUSTRIAL)
    )
    _report_scores(
        forecast.forecast_errors(predictions), new_folder(spark, "forecast-errors")
    )
    return predictions


def income_group_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict income groups for unlabelled economies and cross-validate on labelled ones."""
    panel, economies = read_tables(spark, data_dir, "stored_panel", "economies")
    countries = income_groups.build_labelled_features(panel, economies)
    models = income_groups.fit(countries)
    output_dir = new_folder(spark, "income-groups")
    write_result(
        models.filter(F.col("held_out") == income_groups.NO_FOLD), f"{output_dir}/model"
    )
    predictions = write_result(
        income_groups.predict(countries, models), f"{output_dir}/predictions"
    )
    _report_scores(
        income_groups.accuracy_by_fold(predictions), f"{output_dir}/accuracy"
    )
    return predictions


def impute_unreported_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values for every economy, then add yearly means and ranks over all values."""
    imputed_df = completed_panel(
        *read_tables(spark, data_dir, "stored_panel", "economies")
    )
    stored_df = write_result(imputed_df, new_folder(spark, "completed-panel"))
    encoded_df, label_exprs = encode_labels(stored_df)
    measures = {"avg_by_year": group_mean("value"), "rank_by_year": rank()}
    ranked_df = with_descending_window(encoded_df, YEAR_GROUP, **measures)
    return ranked_df.withColumns(label_exprs).select(*stored_df.columns, *measures)


def _report_scores(scores: DataFrame, path: str) -> None:
    """Write and log a model's scores, which have one row per year or fold."""
    for row in sorted(write_result(scores, path).collect()):
        log.info("%s: %s", path, row.asDict())
