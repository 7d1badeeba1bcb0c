"""Data quality checks for coverage, gaps and inconsistent country labels in the stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.numbers import is_finite
from macropanel.functions.regions import has_region, region_or_null
from macropanel.operators.cleaning import deduplicate_economies, normalize_records
from macropanel.operators.series import series_window, missing_years
from macropanel.operators.skew import join_lookup
from macropanel.runtime import checkpoint_reliably
from macropanel.schemas import FIGURE_KEY, SERIES_KEY


def compute_regional_coverage(panel: DataFrame, economies: DataFrame) -> DataFrame:
    """Compute the share of each region's economies with a value, for every year an indicator spans."""
    region_lookup = deduplicate_economies(economies.filter(has_region()), "region")
    group_keys = ["indicator_id", "year", "region"]
    reported_counts = checkpoint_reliably(
        join_lookup(panel.select(*FIGURE_KEY), region_lookup, ["country_code"], "left")
        .groupBy(*group_keys)
        .agg(F.count("*").alias("reported"))
    )
    expected_counts = region_lookup.groupBy("region").agg(
        F.count("*").alias("expected")
    )
    regions = expected_counts.agg(
        F.collect_list(F.struct("region", "expected"))
    ).scalar()
    return (
        reported_counts.groupBy("indicator_id")
        .agg(F.sequence(F.min("year"), F.max("year")).alias("years"))
        .select(
            "indicator_id", F.explode("years").alias("year"), regions.alias("regions")
        )
        .select("indicator_id", "year", F.inline("regions"))
        .join(reported_counts, group_keys, "left")
        .fillna(0, ["reported"])
        .withColumn("coverage", F.col("reported") / F.col("expected"))
    )


def gaps(panel: DataFrame, observations: DataFrame) -> DataFrame:
    """Find the gaps within each series and count the missing years the landed data could backfill."""
    landed_keys = (
        normalize_records(observations.filter(is_finite("value")))
        .select(*FIGURE_KEY)
        .dropna()
        .distinct()
    )
    return (
        missing_years(panel)
        .join(landed_keys.withColumn("landed", F.lit(True)), list(FIGURE_KEY), "left")
        .groupBy(*SERIES_KEY, "gap_from", "gap_to")
        .agg(
            F.count("*").cast("int").alias("missing_years"),
            F.count("landed").cast("int").alias("fillable_years"),
        )
    )


def find_label_changes(panel: DataFrame) -> DataFrame:
    """Find the years in which a country's name or region changes, and count the affected indicators.

    Rows keep the labels they had at load time, so a report that groups by name or by region
    double-counts such a country. Null labels are ignored.
    """
    preceding_window = series_window().rowsBetween(Window.unboundedPreceding, -1)
    labels = {"country_name": F.col("country_name"), "region": region_or_null()}
    label_pairs = [
        F.struct(
            F.lit(attribute).alias("attribute"),
            F.last(label, ignorenulls=True).over(preceding_window).alias("old_label"),
            label.alias("new_label"),
        )
        for attribute, label in labels.items()
    ]
    return (
        panel.select("country_code", "year", F.array(*label_pairs).alias("compared"))
        .select("country_code", "year", F.inline("compared"))
        .filter(F.col("old_label") != F.col("new_label"))
        .groupBy("country_code", "year", "attribute", "old_label", "new_label")
        .agg(F.count("*").alias("indicators"))
    )
