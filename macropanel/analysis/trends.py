"""Trend analysis for individual time series. Each function shuffles its input once, by series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.numbers import ZERO_TOLERANCE, snap_to_zero
from macropanel.operators.series import (
    series_window,
    group_consecutive_years,
    previous_year_value,
)
from macropanel.schemas import BY_SERIES, SERIES_KEY

# Scales the median absolute deviation to the standard deviation of normal data.
_MAD_TO_SIGMA = 0.6745


def compute_yearly_changes(df: DataFrame) -> DataFrame:
    """Compare each value with the previous calendar year and with the first value in its series."""
    change = F.col("value") - F.col("previous")
    return df.withColumn("previous", previous_year_value("value")).select(
        *SERIES_KEY,
        "year",
        "value",
        "previous",
        change.alias("change"),
        F.try_divide(100 * change, "previous").alias("change_pct"),
        F.try_divide("value", F.first("value").over(series_window())).alias(
            "times_first"
        ),
    )


def summarize_growth(df: DataFrame) -> DataFrame:
    """Summarise each series of growth rates: mean, linear trend, and best and worst year."""
    slope = F.try_divide(F.covar_pop("value", "year"), F.var_pop("year"))
    return df.groupBy(*BY_SERIES).agg(
        F.max_by("country_name", "year").alias("country_name"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count("*").cast("int").alias("years"),
        snap_to_zero(F.avg("value")).alias("mean_growth"),
        snap_to_zero(slope).alias("slope"),
        F.count_if(F.col("value") < 0).cast("int").alias("negative_years"),
        F.min(F.struct(-F.col("value"), "year"))["year"].alias("best_year"),
        F.min(F.struct("value", "year"))["year"].alias("worst_year"),
    )


def detect_level_shifts(
    df: DataFrame, min_rows: int = 8, min_segment_rows: int = 3
) -> DataFrame:
    """Find the best-fitting single change point in each series' mean, breaking ties by earliest year."""
    before_window = series_window().rowsBetween(Window.unboundedPreceding, -1)
    after_window = Window.partitionBy(*BY_SERIES).orderBy(F.desc("year"))
    n_before, n_after, gain, max_gain = map(
        F.col, ("rows_before", "rows_after", "gain", "best")
    )
    mean_shift = F.col("mean_after") - F.col("mean_before")
    splits_df = (
        df.select(
            *SERIES_KEY,
            F.col("year").alias("break_year"),
            F.count("*").over(before_window).alias("rows_before"),
            F.avg("value").over(before_window).alias("mean_before"),
            F.count("*").over(after_window).alias("rows_after"),
            F.avg("value").over(after_window).alias("mean_after"),
        )
        .filter(
            (n_before >= min_segment_rows)
            & (n_after >= min_segment_rows)
            & (n_before + n_after >= min_rows)
        )
        .withColumn(
            "gain", n_before * n_after / (n_before + n_after) * mean_shift * mean_shift
        )
        .withColumn("best", F.max(gain).over(Window.partitionBy(*BY_SERIES)))
    )
    agg_exprs = [
        snap_to_zero(F.min_by(name, "break_year")).alias(name)
        for name in ("mean_before", "mean_after", "gain")
    ]
    return (
        splits_df.filter(
            gain >= max_gain - ZERO_TOLERANCE * F.greatest(F.lit(1.0), max_gain)
        )
        .groupBy(*BY_SERIES)
        .agg(F.min("break_year").alias("break_year"), *agg_exprs)
    )


def compute_rolling_statistics(df: DataFrame, years: int = 5) -> DataFrame:
    """Compute mean, max and stddev over the last `years` calendar years; gaps do not extend the window."""
    window = series_window().rangeBetween(1 - years, 0)
    return df.select(
        *SERIES_KEY,
        "year",
        "value",
        F.count("*").over(window).cast("int").alias("years_used"),
        F.avg("value").over(window).alias("moving_mean"),
        F.max("value").over(window).alias("moving_max"),
        F.stddev_samp("value").over(window).alias("moving_sd"),
    ).withColumns(
        {name: snap_to_zero(F.col(name)) for name in ("moving_mean", "moving_sd")}
    )


def fill_series_gaps(df: DataFrame) -> DataFrame:
    """Return every year in each series' range, with linearly interpolated and forward-filled values."""
    known_year = F.col("known_year")
    next_year = F.col("next_year")
    value = F.col("value")
    fraction = (F.col("year") - known_year) / (next_year - known_year)
    interpolated = snap_to_zero(value + (F.col("next_value") - value) * fraction)
    is_filled = F.col("year") > known_year
    return (
        df.select(
            *SERIES_KEY,
            "value",
            F.col("year").alias("known_year"),
            F.lead("year").over(series_window()).alias("next_year"),
            F.lead("value").over(series_window()).alias("next_value"),
        )
        .withColumn(
            "year",
            F.explode(F.sequence(known_year, F.coalesce(next_year - 1, known_year))),
        )
        .select(
            *SERIES_KEY,
            "year",
            is_filled.alias("filled"),
            F.when(is_filled, interpolated).otherwise(value).alias("linear_value"),
            value.alias("carried_value"),
        )
    )


def detect_outliers(
    df: DataFrame, min_rows: int = 8, threshold: float = 3.5
) -> DataFrame:
    """Return rows whose absolute modified z-score within their series exceeds `threshold`.

    The score uses the median and the median absolute deviation, which are robust to outliers.
    """
    median = F.col("series_median")
    mad = F.col("series_mad")
    window = Window.partitionBy(*BY_SERIES)
    return (
        df.withColumn("rows", F.count("*").over(window))
        .filter(F.col("rows") >= min_rows)
        .withColumn("series_median", F.median("value").over(window))
        .withColumn("series_mad", F.median(F.abs(F.col("value") - median)).over(window))
        .withColumn(
            "score", F.try_divide(_MAD_TO_SIGMA * (F.col("value") - median), mad)
        )
        .filter(F.abs("score") > threshold)
        .select(*SERIES_KEY, "year", "value", median, mad, "score")
    )


def find_contractions(df: DataFrame) -> DataFrame:
    """Find periods of negative growth (in percent), their depth and the year the level recovered."""
    values = F.col("values")
    start_idx = F.col("start")
    duration = F.col("spell.years")
    start_indices = F.filter(
        F.sequence(F.lit(0), F.size(values) - 1),
        lambda i: (F.get(values, i) < 0)
        & ~F.coalesce(F.get(values, i - 1) < 0, F.lit(False)),
    )
    start_year = F.col("first_year") + start_idx
    return (
        group_consecutive_years(df)
        .withColumn("start", F.explode(start_indices))
        .withColumn(
            "spell", _track_contraction(F.slice(values, start_idx + 1, F.size(values)))
        )
        .select(
            *SERIES_KEY,
            start_year.alias("start_year"),
            (start_year + duration - 1).alias("end_year"),
            duration,
            (100 * (F.col("spell.trough") - 1)).alias("total_pct"),
            (start_year + F.col("spell.recovered_after")).alias("recovered_year"),
        )
    )


def _track_contraction(rates: Column) -> Column:
    """Compound growth rates from a contraction's first year, tracking duration, trough and recovery."""

    def build_state(
        index: Column,
        level: Column,
        duration: Column,
        trough: Column,
        recovery_offset: Column,
    ) -> Column:
        return F.struct(
            index.alias("seen"),
            level.alias("level"),
            duration.alias("years"),
            trough.alias("trough"),
            recovery_offset.alias("recovered_after"),
        )

    def update_state(acc: Column, rate: Column) -> Column:
        level = acc.level * (1 + rate / 100)
        in_contraction = (acc.years == acc.seen) & (rate < 0)
        recovery_offset = F.when(
            ~in_contraction & (level >= 1 - ZERO_TOLERANCE), acc.seen
        )
        return build_state(
            acc.seen + 1,
            level,
            acc.years + in_contraction.cast("int"),
            F.when(in_contraction, level).otherwise(acc.trough),
            F.coalesce(acc.recovered_after, recovery_offset),
        )

    initial_state = build_state(
        F.lit(0), F.lit(1.0), F.lit(0), F.lit(1.0), F.lit(None).cast("int")
    )
    return F.aggregate(rates, initial_state, update_state)
