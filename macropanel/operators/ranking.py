"""Build the ranked table: each economy's figure with yearly and regional means and ranks."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel import schemas
from macropanel.functions.regions import has_region
from macropanel.indicators import Indicator
from macropanel.operators.ordering import (
    RANGE_ID_COLUMN,
    sort_by_keys,
    repartition_by_key_range,
)
from macropanel.operators.skew import (
    GroupSizes,
    Lookup,
    group_hash,
    group_sizes_from_counts,
)
from macropanel.operators.windows import Measure, SplitWindow, group_mean, rank
from macropanel.runtime import checkpoint_reliably, run_in_background

YEAR_GROUP = ("indicator_id", "year")
REGION_GROUP = ("indicator_id", "region")


def drop_aggregates(panel: DataFrame, *indicators: Indicator) -> DataFrame:
    """Keep only individual economies, optionally filtered to the given indicators."""
    rows = panel.filter(has_region())
    if indicators:
        rows = rows.filter(
            F.col("indicator_id").isin([indicator.id for indicator in indicators])
        )
    return rows


def descending_window(
    rows: DataFrame,
    group: Sequence[str],
    value: str = "value",
    sizes: GroupSizes | None = None,
) -> SplitWindow:
    """Build a window over each group's countries, ordered by `value` descending, nulls first."""
    return SplitWindow.fitted_to(
        rows, group, -F.col(value), ["country_code"], sizes=sizes
    )


def with_descending_window(
    rows: DataFrame, group: Sequence[str], value: str = "value", **measures: Measure
) -> DataFrame:
    """Add measures computed over the `descending_window` of `rows`."""
    return descending_window(rows, group, value).apply(rows, **measures)


def group_means(rows: DataFrame, group: Sequence[str], name: str) -> Lookup:
    """Build a lookup of group means that can be joined without shuffling `rows` by group."""
    return Lookup.stored(rows.groupBy(*group).agg(F.avg("value").alias(name)), group)


def with_group_mean(rows: DataFrame, group: Sequence[str], name: str) -> DataFrame:
    return group_means(rows, group, name).join(rows).select(*rows.columns, name)


def rank_panel(panel: DataFrame, ordered: bool = False) -> DataFrame:
    """Build the ranked table for every indicator in `panel`, excluding aggregates throughout.

    Rank 1 is the highest value and ties leave gaps (1, 2, 2, 4). The regional columns differ in
    scope: `avg_by_region` covers all years, while `rank_by_region` compares within one year. If
    `ordered`, the result is sorted by indicator, year and country code.
    """
    spark = panel.sparkSession
    rows = drop_aggregates(panel)
    by_year, by_region = _summarize_by_year_and_region(rows)
    compute_regional_means = partial(
        group_means, by_region, REGION_GROUP, "avg_by_region"
    )
    regional_means = run_in_background(spark, compute_regional_means)
    year_stats = by_year.withColumn("hash", group_hash(YEAR_GROUP)).collect()
    sizes = group_sizes_from_counts(
        spark, {stat.hash: stat.rows for stat in year_stats}
    )
    window = descending_window(rows, YEAR_GROUP, sizes=sizes)
    # Range-partition by whole years so the window and the output sort share one shuffle.
    can_sort_locally = ordered and not window.hot and regional_means.result().is_small
    if can_sort_locally:
        rows = repartition_by_key_range(
            rows,
            YEAR_GROUP,
            {(stat.indicator_id, stat.year): stat.rows for stat in year_stats},
        )
        window = replace(window, group=(*YEAR_GROUP, RANGE_ID_COLUMN), tasks=0)
    elif not window.hot:
        # A caller's `orderBy` can reuse only Spark's built-in range partitioning.
        partition_args = [window.tasks] if window.tasks else []
        rows = rows.repartitionByRange(*partition_args, *YEAR_GROUP)
        window = replace(window, tasks=0)
    ranked = window.apply(
        rows,
        avg_by_year=group_mean("value"),
        rank_by_year=rank(),
        rank_by_region=rank("region"),
    )
    ranked = regional_means.result().join(ranked).select(*schemas.RANKED.names)
    if not ordered:
        return ranked
    keys = schemas.FIGURE_KEY
    if window.hot:
        return sort_by_keys(ranked, keys, like=rows, size=sizes.total)
    return (
        ranked.sortWithinPartitions(*keys)
        if can_sort_locally
        else ranked.orderBy(*keys)
    )


def _summarize_by_year_and_region(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Compute the row count and mean `value` by year and by region in a single scan."""
    grouped = rows.groupingSets(
        [list(YEAR_GROUP), list(REGION_GROUP)], *YEAR_GROUP, "region"
    )
    summaries = checkpoint_reliably(
        grouped.agg(F.count("*").alias("rows"), F.avg("value").alias("value"))
    )
    # Every ranked row has a region, so a null region identifies a yearly summary.
    is_year_summary = F.col("region").isNull()
    return summaries.filter(is_year_summary), summaries.filter(~is_year_summary)


def get_published_names(indicator: Indicator) -> dict[str, str]:
    """Map the measure columns of an indicator's ranked table to their published names."""
    name = indicator.table_name
    return {
        "value": name,
        "avg_by_year": f"avg_{name}_by_year",
        "avg_by_region": f"avg_{name}_by_region",
        "rank_by_year": f"rank_{name}_by_year",
        "rank_by_region": f"rank_{name}_by_region",
    }


def to_published_table(ranked: DataFrame, indicator: Indicator) -> DataFrame:
    """Filter to one indicator and rename the measure columns to their published names."""
    rows = ranked.filter(F.col("indicator_id") == indicator.id).drop("indicator_id")
    return rows.withColumnsRenamed(get_published_names(indicator))
