"""Standardised country feature vectors of mean unemployment, industrial growth and log GDP."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.indicators import GDP, INDUSTRIAL, UNEMPLOYMENT
from macropanel.operators.ranking import drop_aggregates
from macropanel.operators.series import value_for_indicator
from macropanel.runtime import checkpoint_reliably

AXES = ("unemployment", "growth", "size")

# A standard deviation this small relative to the mean is rounding error in a constant column.
_RELATIVE_TOLERANCE = 1e-13


@dataclass(frozen=True)
class Profiles:
    """Country features. `points` holds `country_code` and the `AXES` as z-scores (0 if constant)."""

    points: DataFrame
    countries: int


def build_country_profiles(panel: DataFrame) -> Profiles:
    """Build standardised profiles for the economies that have all three features."""
    features = (
        value_for_indicator(UNEMPLOYMENT),
        value_for_indicator(INDUSTRIAL),
        F.ln(value_for_indicator(GDP)),
    )
    means = checkpoint_reliably(
        drop_aggregates(panel, UNEMPLOYMENT, INDUSTRIAL, GDP)
        .groupBy("country_code")
        .agg(
            *[
                F.avg(feature).alias(axis)
                for axis, feature in zip(AXES, features, strict=True)
            ]
        )
        .dropna()
    )
    moments = [F.array(F.avg(axis), F.stddev_pop(axis)) for axis in AXES]
    num_countries, *axis_stats = means.agg(F.count("*"), *moments).first()
    z_scores = [
        _standardise(axis, *stats) for axis, stats in zip(AXES, axis_stats, strict=True)
    ]
    return Profiles(means.select("country_code", *z_scores), num_countries)


def _standardise(axis: str, mean: float | None, stddev: float | None) -> Column:
    if not stddev or stddev <= _RELATIVE_TOLERANCE * abs(mean):
        return F.lit(0.0).alias(axis)
    return ((F.col(axis) - mean) / stddev).alias(axis)
