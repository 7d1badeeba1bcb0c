"""Named cleaning and ranking queries, both end to end and step by step for inspection."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel import schemas
from macropanel.indicators import (
    CPI,
    EXPORT_COUNTRIES,
    EXPORTS,
    GDP,
    INDUSTRIAL,
    UNEMPLOYMENT,
    Indicator,
)
from macropanel.operators import cleaning, ranking, windows
from macropanel.runtime import new_folder
from macropanel.sinks.parquet import write_result
from macropanel.sinks.warehouse import Warehouse
from macropanel.sources.tables import read_panel, read_table, read_tables

log = logging.getLogger(__name__)


def clean_and_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the seven-column panel from observations with a year, a value and a known code."""
    observations, economies = read_tables(spark, data_dir, "observations", "economies")
    if skipped_count := cleaning.count_non_annual_records(observations):
        log.warning(
            "%d observations are left out because their date is not a year",
            skipped_count,
        )
    return cleaning.clean(observations, economies)


def clean_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the six-column panel from annual observations of the exports job's countries."""
    return cleaning.clean_countries(
        _read_observations(spark, data_dir), EXPORT_COUNTRIES
    )


def quarantine_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the full rejected observations by reason, and list them with their row counts."""
    quarantined = _write_quarantine(spark, data_dir)
    indicator_id = F.col("indicator.id").alias("indicator_id")
    grouped = quarantined.groupBy(
        "obs_id", "reason", indicator_id, "countryiso3code", "date"
    )
    return grouped.agg(F.count("*").alias("copies"))


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover panel rows from quarantine by trimming and uppercasing their country codes."""
    economies = read_table(spark, data_dir, "economies")
    recovered = cleaning.recover_quarantined(
        _write_quarantine(spark, data_dir), economies
    )
    return cleaning.add_region(
        cleaning.normalize_records(recovered, "obs_id", "code_as_sent"), economies
    )


def gdp_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ranked GDP table."""
    return _publish(spark, data_dir, GDP)


def cpi_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ranked consumer price table."""
    return _publish(spark, data_dir, CPI)


def unemployment_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ranked unemployment table, in which rank 1 is the highest rate."""
    return _publish(spark, data_dir, UNEMPLOYMENT)


def exports_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ranked export index table."""
    return _publish(spark, data_dir, EXPORTS)


def industrial_ranked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ranked industrial growth table."""
    return _publish(spark, data_dir, INDUSTRIAL)


def flatten_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first cleaning step: flatten the observations' nested fields into columns."""
    return cleaning.flatten(_read_observations(spark, data_dir))


def select_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run cleaning through the step that selects the six panel fields."""
    return cleaning.select_fields(_read_observations(spark, data_dir))


def rename_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run cleaning through the step that applies the panel's column names."""
    return cleaning.rename_fields(select_fields(spark, data_dir))


def drop_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run cleaning through the step that drops rows without a period or a value."""
    return cleaning.drop_missing(rename_fields(spark, data_dir))


def filter_countries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the exports job's cleaning through the step that filters by country."""
    return cleaning.filter_by_country_name(
        drop_missing(spark, data_dir), EXPORT_COUNTRIES
    )


def cast_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run cleaning through the year cast. A null year marks a period that would fail a refresh."""
    return cleaning.cast_year(drop_missing(spark, data_dir))


def join_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run cleaning through the step that joins regions on known country codes."""
    return cleaning.add_region(
        cast_year(spark, data_dir), read_table(spark, data_dir, "economies")
    )


def filter_real_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the first ranking step: read all indicators' stored figures, excluding aggregates."""
    df = ranking.drop_aggregates(read_panel(spark, data_dir))
    return df.select(*schemas.FIGURE_KEY, "region", "value")


def avg_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each figure with the mean for its indicator and year."""
    df = filter_real_regions(spark, data_dir)
    return ranking.with_group_mean(df, ranking.YEAR_GROUP, "avg_by_year")


def avg_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each figure with the mean for its indicator and region across all years."""
    df = filter_real_regions(spark, data_dir)
    return ranking.with_group_mean(df, ranking.REGION_GROUP, "avg_by_region")


def rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank figures worldwide, per indicator and year."""
    df = filter_real_regions(spark, data_dir)
    return ranking.with_descending_window(
        df, ranking.YEAR_GROUP, rank_by_year=windows.rank()
    )


def rank_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank figures within their region, per indicator and year."""
    df = filter_real_regions(spark, data_dir)
    group_cols = [*ranking.YEAR_GROUP, "region"]
    return ranking.with_descending_window(df, group_cols, rank_by_region=windows.rank())


def _read_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "observations")


def _write_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    rejected = cleaning.find_rejected_observations(
        *read_tables(spark, data_dir, "observations", "economies")
    )
    return write_result(rejected, new_folder(spark, "quarantine"), "reason")


def _publish(spark: SparkSession, data_dir: str, indicator: Indicator) -> DataFrame:
    warehouse = Warehouse.scratch(spark, indicator.ranked_name)
    ranked = ranking.rank_panel(read_panel(spark, data_dir, indicator), ordered=True)
    warehouse.ranked.only(indicator.id).overwrite(ranked, cluster=False)
    return warehouse.published(indicator)
