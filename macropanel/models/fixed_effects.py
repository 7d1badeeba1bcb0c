"""Least-squares estimation of country and year fixed effects in an unbalanced panel.

Given the year effects, a country's effect is its mean residual. Substituting that leaves one
equation per year, solved by the conjugate gradient method. Each iteration is an aggregation over
the distinct patterns of reporting years, and collects only one value per year to the driver.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel import schemas
from macropanel.functions.numbers import literal_array
from macropanel.runtime import checkpoint_reliably, create_local_dataframe

YEAR_EFFECT_SCHEMA = schemas.struct(year=schemas.INT, effect=schemas.DOUBLE)

# Convergence tolerance for each year's mean residual, relative to the typical deviation.
_TOLERANCE = 1e-10


@dataclass(frozen=True)
class TwoWayFit:
    """Country effects, zero-mean year effects, and each row's `fitted` value."""

    country_effects: DataFrame
    year_effects: DataFrame
    fitted: DataFrame


def fit_two_way_effects(df: DataFrame) -> TwoWayFit:
    """Fit value = country effect + year effect to the rows of one indicator."""
    series = checkpoint_reliably(
        df.groupBy("country_code").agg(
            F.sort_array(F.collect_list(F.struct("year", "value"))).alias("points"),
            F.avg("value").alias("mean"),
        )
    )
    years, effects = _solve_year_effects(series)

    def get_year_effect(year: Column) -> Column:
        return _lookup_by_year(years, effects, year)

    countries = series.withColumn(
        "effect", F.col("mean") - _array_mean("points.year", get_year_effect)
    )
    fitted_value = (F.col("effect") + get_year_effect(F.col("year"))).alias("fitted")
    points = countries.select("country_code", "effect", F.inline("points"))
    fitted = points.select("country_code", "year", "value", fitted_value)
    year_effects = create_local_dataframe(
        df.sparkSession, zip(years, effects.tolist(), strict=True), YEAR_EFFECT_SCHEMA
    )
    return TwoWayFit(countries.select("country_code", "effect"), year_effects, fitted)


def _solve_year_effects(series: DataFrame) -> tuple[list[int], np.ndarray]:
    deviation = F.col("value") - F.col("mean")
    totals = sorted(
        series.select("mean", F.inline("points"))
        .groupBy("year")
        .agg(
            F.count("*"),
            F.sum(deviation),
            F.sum(F.abs(deviation) + 1e-4 * F.abs("mean")),
        )
        .collect()
    )
    if not totals:
        return [], np.zeros(0)
    years = [total.year for total in totals]
    _, counts, deviations, magnitudes = np.array(totals).T
    patterns = checkpoint_reliably(
        series.groupBy(F.col("points.year").alias("years")).count()
    )

    def predict_deviations(effects: np.ndarray) -> np.ndarray:
        """Return each year's total deviation from the country means implied by `effects`."""
        mean = _array_mean("years", lambda year: _lookup_by_year(years, effects, year))
        absorbed = dict(
            patterns.select("years", (F.col("count") * mean).alias("absorbed"))
            .select(F.explode("years").alias("year"), "absorbed")
            .groupBy("year")
            .sum("absorbed")
            .collect()
        )
        return counts * effects - np.array([absorbed[year] for year in years])

    tolerance = _TOLERANCE * magnitudes.sum() / counts.sum()
    effects = _conjugate_gradients(predict_deviations, deviations, counts, tolerance)
    return years, effects - effects.mean()


def _conjugate_gradients(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
    tolerance: float,
) -> np.ndarray:
    """Solve matvec(x) = rhs by conjugate gradients with a diagonal `preconditioner`."""
    solution, residual = np.zeros_like(rhs), rhs
    direction = residual / preconditioner
    rho = residual @ direction
    for _ in range(10 * len(rhs)):
        if np.abs(residual / preconditioner).max() <= tolerance:
            return solution
        product = matvec(direction)
        step = rho / (direction @ product)
        solution = solution + step * direction
        residual = residual - step * product
        rho, previous_rho = residual @ (residual / preconditioner), rho
        direction = residual / preconditioner + rho / previous_rho * direction
    raise ArithmeticError("the year effects did not converge")


def _lookup_by_year(years: list[int], values: np.ndarray, year: Column) -> Column:
    first_year = min(years, default=0)
    dense = np.zeros(max(years, default=0) - first_year + 1)
    dense[np.array(years, dtype=int) - first_year] = values
    return F.get(literal_array(dense), year - first_year)


def _array_mean(array_col: str, transform: Callable[[Column], Column]) -> Column:
    return F.aggregate(
        array_col, F.lit(0.0), lambda acc, x: acc + transform(x)
    ) / F.size(array_col)
