"""One-year-ahead growth rate forecasts from a single model pooled over all countries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.models.least_squares import (
    compute_gram_matrices,
    fit_ridge,
    with_prediction,
)
from macropanel.operators.series import series_window
from macropanel.runtime import checkpoint_reliably

# Growth tends to revert from its last value towards the country's long-run mean.
_FEATURES = ("last_value", "mean_so_far")
_NAIVE_COEFFICIENTS = [0.0, 1.0, 0.0]


def forecast_with_backtest(df: DataFrame, backtest_years: int = 5) -> DataFrame:
    """Forecast one indicator for the year after its last and the preceding `backtest_years`.

    Each year's model is fitted on earlier years only, so the backtest has no look-ahead bias.
    """
    window = series_window()
    next_value = F.max("value").over(window.rangeBetween(1, 1))
    samples = checkpoint_reliably(
        df.select(
            "country_code",
            (F.col("year") + 1).alias("target_year"),
            F.col("value").alias("last_value"),
            next_value.alias("actual"),
            F.avg("value").over(window).alias("mean_so_far"),
        ).withColumnRenamed("target_year", "year")
    )
    gram_matrices = compute_gram_matrices(samples, "year", _FEATURES, "actual")
    forecast_year = samples.agg(F.max("year")).first()[0] or 0
    models = {}
    for year in range(forecast_year - backtest_years, forecast_year + 1):
        training_grams = [
            gram_matrices[past_year]
            for past_year in sorted(gram_matrices)
            if past_year < year
        ]
        coefficients = (
            fit_ridge(sum(training_grams)) if training_grams else _NAIVE_COEFFICIENTS
        )
        # Round so the model does not depend on floating-point summation order.
        models[year] = [round(coefficient, 8) for coefficient in coefficients]
    predictions = with_prediction(samples, "year", _FEATURES, models, "forecast")
    return predictions.select(
        "country_code", "year", "last_value", "actual", "forecast"
    )


def forecast_errors(predictions: DataFrame) -> DataFrame:
    """Return the RMSE of the forecast and of a naive no-change baseline for each backtest year."""
    rmse_cols = [
        F.sqrt(F.avg((F.col(prediction_col) - F.col("actual")) ** 2)).alias(
            f"{prediction_col}_rmse"
        )
        for prediction_col in ("forecast", "last_value")
    ]
    with_actuals = predictions.filter(F.col("actual").isNotNull())
    return with_actuals.groupBy("year").agg(F.count("*").alias("countries"), *rmse_cols)
