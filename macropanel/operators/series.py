"""Time series helpers. A series covers one indicator and country, with at most one row per year.

Years have four digits, so a series has a bounded length, and plain windows and arrays are safe.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from macropanel.indicators import Indicator
from macropanel.schemas import BY_SERIES, SERIES_KEY


def series_window(partition_cols: Sequence[str] = BY_SERIES) -> WindowSpec:
    return Window.partitionBy(*partition_cols).orderBy("year")


def previous_year_value(
    column: str, partition_cols: Sequence[str] = BY_SERIES
) -> Column:
    """Return the column's value in the previous calendar year, or null if that year is missing."""
    window = series_window(partition_cols)
    return F.when(
        F.lag("year").over(window) == F.col("year") - 1, F.lag(column).over(window)
    )


def group_consecutive_years(df: DataFrame) -> DataFrame:
    """Collapse consecutive years of a series into one row with `first_year` and ordered `values`."""
    points = F.sort_array(F.collect_list(F.struct("year", "value")))
    return (
        df.withColumn("stretch", F.col("year") - F.row_number().over(series_window()))
        .groupBy(*BY_SERIES, "stretch")
        .agg(F.min("year").alias("first_year"), points["value"].alias("values"))
        .drop("stretch")
    )


def missing_years(df: DataFrame) -> DataFrame:
    """Return one row per missing `year` within a series, with the bounds of its gap."""
    gaps = df.select(
        *SERIES_KEY,
        (F.lag("year").over(series_window()) + 1).alias("gap_from"),
        (F.col("year") - 1).alias("gap_to"),
    ).filter(F.col("gap_from") <= F.col("gap_to"))
    return gaps.withColumn("year", F.explode(F.sequence("gap_from", "gap_to")))


def value_for_indicator(indicator: Indicator, column: str = "value") -> Column:
    """Return `column` for rows of the given indicator, and null otherwise."""
    return F.when(F.col("indicator_id") == indicator.id, F.col(column))


def pivot_indicators(
    df: DataFrame, indicators: Sequence[Indicator], *extra_aggs: Column
) -> DataFrame:
    """Pivot to one row per country and year, with a column per indicator plus `extra_aggs`."""
    value_aggs = [
        F.max(value_for_indicator(indicator)).alias(indicator.table_name)
        for indicator in indicators
    ]
    filtered = df.filter(
        F.col("indicator_id").isin([indicator.id for indicator in indicators])
    )
    return filtered.groupBy("country_code", "year").agg(*value_aggs, *extra_aggs)
