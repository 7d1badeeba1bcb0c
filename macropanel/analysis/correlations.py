"""Correlations between indicators. Inputs are panel rows with aggregate economies excluded."""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.analysis import moments
from macropanel.functions.numbers import ZERO_TOLERANCE, pearson, snap_to_zero, spread
from macropanel.indicators import Indicator
from macropanel.operators.series import previous_year_value
from macropanel.operators.skew import join_lookup
from macropanel.operators.windows import mean_rank, rank, with_window
from macropanel.runtime import checkpoint_reliably, get_shuffle_partitions
from macropanel.schemas import TABLE_KEY

# Pickle the module by value so executors do not need this package installed.
cloudpickle.register_pickle_by_value(moments)

# Number of balances (centred ranks) a task holds in memory if every point has every indicator.
_BALANCES_PER_BLOCK = 1 << 23

_BUNDLE_SCHEMA = """
    block long, number int, level long, slice long,
    figures array<struct<point long, value double, {}>>
"""
_MOMENTS_SCHEMA = """
    a long, b long, points long, mean_a double, mean_b double, rest_a double, rest_b double,
    value_aa double, value_ab double, value_bb double,
    rank_aa double, rank_ab double, rank_bb double
"""


def compute_pairwise_correlations(df: DataFrame, min_points: int = 3) -> DataFrame:
    """Compute Pearson and Spearman correlations for each indicator pair over its shared points.

    A point is a (country, year) key. Spearman ranks differ by pair, but sorting an indicator's
    observations once yields their ranks for all pairs. This avoids a self-join, and tasks emit
    pairwise results only as partial aggregates over a block of points.
    """
    row_counts = dict(df.groupBy("indicator_id").count().collect())
    indicator_ids = F.lit(sorted(row_counts)).cast("array<string>")
    indicator_idx = (F.array_position(indicator_ids, F.col("indicator_id")) - 1).cast(
        "int"
    )
    min_blocks = math.ceil(
        sum(row_counts.values()) * len(row_counts) / _BALANCES_PER_BLOCK
    )
    block_id = F.pmod(
        F.xxhash64(*TABLE_KEY),
        max(min_blocks, 4 * get_shuffle_partitions(df.sparkSession)),
    )
    observations_df = df.select(
        *TABLE_KEY, indicator_idx.alias("number"), "value", block_id.alias("block")
    )
    rows_per_slice = math.ceil(_BALANCES_PER_BLOCK / max(len(row_counts), 1))
    needs_slicing = max(row_counts.values(), default=0) > rows_per_slice
    by_block = _add_rank_offsets(
        observations_df, rows_per_slice if needs_slicing else None
    ).groupBy("block")
    moments_df = checkpoint_reliably(
        by_block.applyInArrow(moments.pair_moments, _MOMENTS_SCHEMA)
    )
    correlations_df = _merge_block_moments(moments_df).filter(
        F.col("points") >= min_points
    )
    id_cols = [
        F.get(indicator_ids, F.col(side).cast("int")).alias(f"indicator_{side}")
        for side in "ab"
    ]
    return correlations_df.select(*id_cols, "points", "pearson", "spearman")


def assign_slices(observations_df: DataFrame, rows_per_slice: int) -> DataFrame:
    """Split each indicator, regardless of size, into slices of at most about `2 * rows_per_slice` rows.

    Boundaries use exact ranks from windows that can spill to disk. `level` increases with the value
    and is shared by ties. A value with more rows than fit in a slice is salted across several.
    """
    ranked_df = with_window(
        observations_df,
        ["number"],
        F.col("value"),
        TABLE_KEY,
        first=rank(),
        middle=mean_rank(),
    )
    rank_bucket = F.floor((F.col("first") - 1) / rows_per_slice)
    num_salts = F.floor((2 * (F.col("middle") - F.col("first")) + 1) / rows_per_slice)
    level = 2 * rank_bucket + (num_salts > 0).cast("long")
    salt = F.pmod(F.xxhash64("number", *TABLE_KEY), F.greatest(num_salts, F.lit(1)))
    return ranked_df.select(
        *observations_df.columns,
        level.alias("level"),
        (level + 2 * salt).alias("slice"),
    )


def _add_rank_offsets(
    observations_df: DataFrame, rows_per_slice: int | None
) -> DataFrame:
    """Apply `moments.with_balances` per slice, or per indicator if `rows_per_slice` is None."""
    single_slice_df = observations_df.withColumns(
        dict.fromkeys(("level", "slice"), F.lit(0).cast("long"))
    )
    by_block = (
        assign_slices(observations_df, rows_per_slice)
        if rows_per_slice
        else single_slice_df
    ).groupBy("block")
    bundles_df = by_block.applyInArrow(
        moments.with_partners, _BUNDLE_SCHEMA.format("present array<int>")
    )
    if rows_per_slice:
        bundles_df = checkpoint_reliably(bundles_df)
    offsets_df = _compute_slice_rank_offsets(
        bundles_df.filter(F.lit(rows_per_slice is not None))
    )
    by_slice = bundles_df.groupBy("number", "slice").cogroup(
        offsets_df.groupBy("number", "slice")
    )
    return by_slice.applyInArrow(
        moments.with_balances, _BUNDLE_SCHEMA.format("balances array<double>")
    )


def _compute_slice_rank_offsets(bundles_df: DataFrame) -> DataFrame:
    """Count shared points in lower levels minus those in higher levels, per slice and `partner`."""
    slice_key = ["number", "level", "slice"]
    level_window = Window.partitionBy("number", "partner").orderBy("level")
    start = Window.unboundedPreceding
    end = Window.unboundedFollowing

    def count_points_up_to(offset: int) -> Column:
        return F.zeroifnull(
            F.sum("points").over(level_window.rangeBetween(start, offset))
        )

    rank_offset = count_points_up_to(-1) - (
        count_points_up_to(end) - count_points_up_to(0)
    )
    return (
        bundles_df.select(
            *slice_key, F.explode(F.flatten("figures.present")).alias("partner")
        )
        .groupBy(*slice_key, "partner")
        .agg(F.count("*").alias("points"))
        .select("number", "slice", "partner", rank_offset.alias("balance"))
    )


def _merge_block_moments(blocks: DataFrame) -> DataFrame:
    """Recentre per-block moments on the overall means and merge them into per-pair correlations."""
    num_points, sides = F.col("points"), ["a", "b"]
    overall_means = [
        (F.sum(num_points * F.col(f"mean_{s}")) / F.sum(num_points)).alias(f"all_{s}")
        for s in sides
    ]
    mean_delta = {side: F.col(f"mean_{side}") - F.col(f"all_{side}") for side in sides}

    def sum_value_products(x: str, y: str) -> Column:
        correction = mean_delta[x] * F.col(f"rest_{y}") + mean_delta[y] * F.col(
            f"rest_{x}"
        )
        return F.sum(
            F.col(f"value_{x}{y}")
            + num_points * mean_delta[x] * mean_delta[y]
            + correction
        )

    def sum_rank_products(x: str, y: str) -> Column:
        return F.sum(f"rank_{x}{y}")

    def compute_correlation(sum_products: Callable[[str, str], Column]) -> Column:
        scale = F.sqrt(sum_products("a", "a")) * F.sqrt(sum_products("b", "b"))
        both_vary = (sum_rank_products("a", "a") > 0) & (
            sum_rank_products("b", "b") > 0
        )
        return F.when(
            both_vary, snap_to_zero(F.try_divide(sum_products("a", "b"), scale))
        )

    return (
        join_lookup(blocks, blocks.groupBy(*sides).agg(*overall_means), sides)
        .groupBy(*sides)
        .agg(
            F.sum(num_points).alias("points"),
            compute_correlation(sum_value_products).alias("pearson"),
            compute_correlation(sum_rank_products).alias("spearman"),
        )
    )


def compute_lagged_correlations(
    df: DataFrame, base: Indicator, max_lead: int = 2, min_points: int = 10
) -> DataFrame:
    """Correlate the log growth of `base` with every other indicator's year-over-year change.

    A positive `lead_years` means the change precedes the growth by that many years.
    """
    value = F.col("value")
    prev_value = F.col("before")
    is_base = F.col("indicator_id") == base.id
    lagged_df = df.withColumn("before", previous_year_value("value")).filter(
        prev_value.isNotNull()
    )
    changes_df = lagged_df.filter(~is_base).select(
        *TABLE_KEY, "indicator_id", (value - prev_value).alias("change")
    )
    growth_df = (
        lagged_df.filter(is_base & (value > 0) & (prev_value > 0))
        .withColumn(
            "lead_years", F.explode(F.sequence(F.lit(-max_lead), F.lit(max_lead)))
        )
        .withColumn("year", F.col("year") - F.col("lead_years"))
        .select(*TABLE_KEY, "lead_years", F.ln(value / prev_value).alias("growth"))
    )
    both_vary = (spread("growth") >= ZERO_TOLERANCE) & (
        spread("change") >= ZERO_TOLERANCE
    )
    return (
        changes_df.join(growth_df, list(TABLE_KEY))
        .groupBy("indicator_id", "lead_years")
        .agg(
            F.count("*").alias("points"),
            F.when(both_vary, pearson("growth", "change")).alias("correlation"),
        )
        .filter(F.col("points") >= min_points)
    )
