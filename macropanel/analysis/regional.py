"""Summaries by region and income group. `df` holds panel rows with aggregate economies excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.numbers import snap_to_zero
from macropanel.functions.regions import UNRATED, has_region
from macropanel.indicators import MAIN_INDICATORS, Indicator
from macropanel.operators.cleaning import deduplicate_economies
from macropanel.operators.series import pivot_indicators
from macropanel.operators.skew import join_lookup
from macropanel.operators.windows import SplitWindow, group_size, median_of, position
from macropanel.runtime import checkpoint_reliably
from macropanel.schemas import TABLE_KEY

_GROUPING_LEVELS = {
    "region_income": ("region", "income_group"),
    "region": ("region",),
    "income": ("income_group",),
    "world": (),
}


def find_regional_extremes(df: DataFrame) -> DataFrame:
    """Return the countries with the highest and lowest value per region and year, including ties."""
    group_cols = ["indicator_id", "year", "region"]
    stats_df = checkpoint_reliably(
        df.groupBy(*group_cols).agg(
            F.max("value").alias("highest"),
            F.min("value").alias("lowest"),
            F.count("*").alias("countries"),
            F.avg("value").alias("region_mean"),
        )
    )
    country_cols = ["country_code", "country_name", "value"]
    extreme_labels = [
        F.when(F.col("value") == F.col(bound), bound) for bound in ("highest", "lowest")
    ]
    return (
        join_lookup(df, stats_df, group_cols)
        .withColumn("extreme", F.explode(F.array(*extreme_labels)))
        .filter(F.col("extreme").isNotNull())
        .select(*group_cols, "extreme", *country_cols, "countries", "region_mean")
    )


def summarize_by_level(df: DataFrame, economies_df: DataFrame) -> DataFrame:
    """Compute count, mean, exact median, min and max per indicator and year at four grouping levels."""
    dimensions = _GROUPING_LEVELS["region_income"]
    enriched_df = join_lookup(
        df,
        deduplicate_economies(economies_df, "income_group"),
        ["country_code"],
        "left",
    )
    window_exprs = {}
    for level, group_cols in _GROUPING_LEVELS.items():
        window_exprs[f"place_{level}"] = position(*group_cols)
        window_exprs[f"size_{level}"] = group_size(*group_cols)
    # The levels are subgroups of one window, so the rows are shuffled once instead of four times.
    window = SplitWindow.fitted_to(
        df, ["indicator_id", "year"], F.col("value"), ["country_code"]
    )
    ranked_df = window.apply(
        enriched_df.fillna(UNRATED, ["income_group"]), **window_exprs
    )
    level_structs = [
        F.struct(
            F.lit(level).alias("level"),
            *[
                F.when(F.lit(name in group_cols), F.col(name)).alias(name)
                for name in dimensions
            ],
            F.col(f"place_{level}").alias("place"),
            F.col(f"size_{level}").alias("size"),
        )
        for level, group_cols in _GROUPING_LEVELS.items()
    ]
    return (
        ranked_df.select(
            "indicator_id", "year", "value", F.inline(F.array(*level_structs))
        )
        .groupBy("indicator_id", "year", "level", *dimensions)
        .agg(
            F.count("*").alias("countries"),
            snap_to_zero(F.avg("value")).alias("mean_value"),
            snap_to_zero(median_of("value", "place", "size")).alias("median_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def compute_weighted_means(df: DataFrame, weight_indicator: Indicator) -> DataFrame:
    """Compute other indicators' regional means, unweighted and weighted by same-year `weight_indicator`."""
    is_weight = F.col("indicator_id") == weight_indicator.id
    weights_df = df.filter(is_weight & (F.col("value") > 0))
    weighted_mean = F.try_divide(
        F.sum(F.col("weight") * F.col("value")), F.sum("weight")
    )
    return (
        df.filter(~is_weight)
        .join(
            weights_df.select(*TABLE_KEY, F.col("value").alias("weight")),
            list(TABLE_KEY),
            "left",
        )
        .groupBy("indicator_id", "year", "region")
        .agg(
            F.count("*").alias("countries"),
            snap_to_zero(F.avg("value")).alias("plain_mean"),
            F.count("weight").alias("weighted_countries"),
            snap_to_zero(weighted_mean).alias("weighted_mean"),
        )
    )


def build_wide_profile(panel_df: DataFrame, economies_df: DataFrame) -> DataFrame:
    """Pivot the main indicators into columns, with one row per listed economy and year."""
    indicator_cols = [indicator.table_name for indicator in MAIN_INDICATORS]
    economy_cols = ("economy", "region", "income_group")
    countries_df = deduplicate_economies(
        economies_df.filter(has_region()), *economy_cols
    )
    wide_df = pivot_indicators(
        panel_df, MAIN_INDICATORS, F.count("value").cast("int").alias("present")
    )
    return join_lookup(wide_df, countries_df, ["country_code"]).select(
        "country_code", "year", *economy_cols, *indicator_cols, "present"
    )
