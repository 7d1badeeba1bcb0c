"""Trend-cycle decomposition of time series in levels."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.models.kernels import compute_hp_trends
from macropanel.operators.series import group_consecutive_years
from macropanel.schemas import SERIES_KEY


def decompose_trend_cycle(
    df: DataFrame, smoothing: float = 100.0, min_years: int = 5
) -> DataFrame:
    """Decompose each series into trend and cycle with a Hodrick-Prescott filter on its log values.

    Each run of consecutive years with positive values is filtered separately. The default
    `smoothing` of 100 is conventional for annual data.
    """
    if min_years < 3:
        raise ValueError("a second difference needs at least three years")
    hp_trend_udf = F.pandas_udf(
        lambda log_values: compute_hp_trends(log_values, smoothing), "array<double>"
    )
    trend = F.exp("point.log_trend")
    return (
        group_consecutive_years(df.where(F.col("value") > 0))
        .where(F.size("values") >= min_years)
        .withColumn(
            "log_trend", hp_trend_udf(F.transform("values", lambda value: F.ln(value)))
        )
        .select(
            *SERIES_KEY,
            "first_year",
            F.posexplode(F.arrays_zip("values", "log_trend")).alias("offset", "point"),
        )
        .select(
            *SERIES_KEY,
            (F.col("first_year") + F.col("offset")).alias("year"),
            F.col("first_year").alias("stretch_start"),
            F.col("point.values").alias("value"),
            trend.alias("trend"),
            (F.col("point.values") / trend).alias("cycle_ratio"),
        )
    )
