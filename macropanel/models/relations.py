"""Regression and principal component analysis of the main indicators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel import schemas
from macropanel.functions.numbers import ZERO_TOLERANCE, spread
from macropanel.indicators import CPI, GDP, INDUSTRIAL, MAIN_INDICATORS, UNEMPLOYMENT
from macropanel.operators.ranking import drop_aggregates
from macropanel.operators.series import (
    pivot_indicators,
    value_for_indicator,
    previous_year_value,
)
from macropanel.runtime import create_local_dataframe

COMPONENT_SCHEMA = schemas.struct(
    component=schemas.INT,
    indicator_id=schemas.STRING,
    loading=schemas.DOUBLE,
    variance_share=schemas.DOUBLE,
    points=schemas.LONG,
)

# Two regressors are collinear if 1 - r ** 2 between them is below this.
_COLLINEARITY_TOLERANCE = 1e-12


def fit_unemployment_regression(panel: DataFrame, min_points: int = 10) -> DataFrame:
    """Regress the change in unemployment on industrial growth and inflation for each region.

    The OLS fit is solved in closed form from one aggregation, and is null where it is not unique.
    """
    indicators = (UNEMPLOYMENT, CPI, INDUSTRIAL)
    region = F.max(value_for_indicator(UNEMPLOYMENT, "region")).alias("region")
    # Repartition by country so the pivot and the lag window share one shuffle.
    wide_df = pivot_indicators(
        drop_aggregates(panel, *indicators).repartition("country_code"),
        indicators,
        region,
    )
    prev_cpi = previous_year_value("cpi", ["country_code"])
    training_df = wide_df.select(
        "region",
        (
            F.col("unemployment")
            - previous_year_value("unemployment", ["country_code"])
        ).alias("y"),
        F.col("industrial").alias("g"),
        F.when(prev_cpi > 0, 100 * (F.try_divide("cpi", prev_cpi) - 1)).alias("p"),
    ).dropna()

    pairs = ("gg", "gp", "pp", "gy", "py", "yy")
    moments = training_df.groupBy("region").agg(
        F.count("*").alias("points"),
        *[F.avg(name).alias(name) for name in "ygp"],
        *[(spread(name) > ZERO_TOLERANCE).alias(f"{name}_varies") for name in "ygp"],
        *[F.covar_pop(*pair).alias(pair) for pair in pairs],
    )
    gg, gp, pp, gy, py, yy = map(F.col, pairs)
    is_full_rank = (
        F.col("g_varies")
        & F.col("p_varies")
        & (gg * pp - gp * gp > _COLLINEARITY_TOLERANCE * gg * pp)
    )
    determinant = F.when(is_full_rank, gg * pp - gp * gp)
    growth_coef = (pp * gy - gp * py) / determinant
    inflation_coef = (gg * py - gp * gy) / determinant
    return moments.filter(F.col("points") >= min_points).select(
        "region",
        "points",
        (F.col("y") - growth_coef * F.col("g") - inflation_coef * F.col("p")).alias(
            "intercept"
        ),
        growth_coef.alias("growth_coef"),
        inflation_coef.alias("inflation_coef"),
        (
            (growth_coef * gy + inflation_coef * py) / F.when(F.col("y_varies"), yy)
        ).alias("r_squared"),
    )


def compute_principal_components(panel: DataFrame, min_points: int = 6) -> DataFrame:
    """Run PCA on the correlation matrix of the main indicators, using log GDP.

    Spark aggregates the covariances; only the 5 by 5 matrix is decomposed on the driver. The result
    is empty if there are too few complete rows or an indicator is constant.
    """
    feature_cols = [indicator.table_name for indicator in MAIN_INDICATORS]
    wide_df = pivot_indicators(drop_aggregates(panel), MAIN_INDICATORS)
    complete_df = wide_df.withColumn(GDP.table_name, F.ln(GDP.table_name)).dropna()
    upper_idx = np.triu_indices(len(feature_cols))
    cov_exprs = [
        F.covar_pop(feature_cols[i], feature_cols[j])
        for i, j in zip(*upper_idx, strict=True)
    ]
    num_points, min_spread, cov_values = complete_df.agg(
        F.count("*"), F.least(*map(spread, feature_cols)), F.array(*cov_exprs)
    ).first()
    if num_points < min_points or min_spread == 0:
        return create_local_dataframe(panel.sparkSession, [], COMPONENT_SCHEMA)

    covariance = np.zeros((len(feature_cols), len(feature_cols)))
    covariance[upper_idx] = covariance.T[upper_idx] = cov_values
    stddevs = np.sqrt(np.diag(covariance))
    eigvals, eigvecs = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
    rows = []
    for component, idx in enumerate(reversed(range(len(feature_cols))), 1):
        loadings = eigvecs[:, idx] * np.sign(max(eigvecs[:, idx], key=abs))
        variance_share = float(eigvals[idx]) / len(feature_cols)
        for indicator, loading in zip(MAIN_INDICATORS, loadings.tolist(), strict=True):
            rows.append((component, indicator.id, loading, variance_share, num_points))
    return create_local_dataframe(panel.sparkSession, rows, COMPONENT_SCHEMA)
