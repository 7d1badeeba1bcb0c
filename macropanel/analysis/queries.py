"""Named analytical queries over the stored panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macropanel.analysis import approximate, correlations, regional, standings, trends
from macropanel.indicators import CPI, EXPORTS, GDP, INDUSTRIAL, UNEMPLOYMENT, Indicator
from macropanel.operators.ranking import drop_aggregates
from macropanel.runtime import new_folder
from macropanel.sinks.parquet import write_result
from macropanel.sources.tables import read_panel, read_table, read_tables


def top_economies_by_gdp(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest economies per year, with their share of total GDP."""
    top_df = standings.leaders(_read_country_values(spark, data_dir, GDP))
    return top_df.withColumnsRenamed({"value": "gdp", "rank": "gdp_rank"})


def rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten largest five-year gains and drops in GDP rank for each year."""
    return standings.find_top_movers(_read_country_values(spark, data_dir, GDP))


def gdp_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly GDP concentration metrics across economies."""
    metrics_df = standings.compute_concentration(
        _read_country_values(spark, data_dir, GDP)
    )
    return metrics_df.withColumnRenamed("total", "total_gdp")


def fastest_cpi_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all countries by the compound annual growth rate of consumer prices."""
    growth_df = standings.compute_compound_growth(
        _read_country_values(spark, data_dir, CPI)
    ).drop("indicator_id")
    return growth_df.withColumnsRenamed(
        {"first_value": "first_cpi", "last_value": "last_cpi"}
    )


def latest_known_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest value per country and indicator, with its age and, if recent, its ranks."""
    return standings.rank_latest_values(_read_country_values(spark, data_dir))


def quintile_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often countries move between quintiles of each world ranking."""
    return standings.compute_quintile_transitions(_read_country_values(spark, data_dir))


def exports_yearly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each country's exports with the previous year and with its first observation."""
    changes_df = trends.compute_yearly_changes(
        _read_country_values(spark, data_dir, EXPORTS)
    )
    return changes_df.drop("indicator_id").withColumnRenamed("value", "exports")


def industrial_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each country's industrial growth: mean, trend, and best and worst year."""
    return trends.summarize_growth(
        _read_country_values(spark, data_dir, INDUSTRIAL)
    ).drop("indicator_id")


def industrial_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the year of the strongest level shift in each country's industrial growth."""
    return trends.detect_level_shifts(
        _read_country_values(spark, data_dir, INDUSTRIAL)
    ).drop("indicator_id")


def contraction_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each country's periods of industrial contraction, with their depth and recovery year."""
    return trends.find_contractions(
        _read_country_values(spark, data_dir, INDUSTRIAL)
    ).drop("indicator_id")


def rolling_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' trailing five-year mean, maximum and standard deviation."""
    return trends.compute_rolling_statistics(read_panel(spark, data_dir))


def fill_missing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each series by linear interpolation and by forward fill."""
    return trends.fill_series_gaps(read_panel(spark, data_dir))


def value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outliers within each stored series, such as values with a misplaced decimal point."""
    return trends.detect_outliers(read_panel(spark, data_dir))


def unemployment_extremes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the highest and lowest unemployment per region and year."""
    extremes_df = regional.find_regional_extremes(
        _read_country_values(spark, data_dir, UNEMPLOYMENT)
    )
    return extremes_df.drop("indicator_id").withColumnRenamed("value", "unemployment")


def region_income_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each indicator and year by region, by income group, by both and worldwide."""
    economies_df = read_table(spark, data_dir, "economies")
    return regional.summarize_by_level(
        _read_country_values(spark, data_dir), economies_df
    )


def gdp_weighted_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute GDP-weighted and unweighted regional means."""
    return regional.compute_weighted_means(_read_country_values(spark, data_dir), GDP)


def country_year_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a wide table of the five main indicators, with one row per economy and year."""
    wide_df = regional.build_wide_profile(
        *read_tables(spark, data_dir, "stored_panel", "economies")
    )
    return write_result(wide_df, new_folder(spark, "country-year-profile"))


def indicator_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations per indicator pair across countries and years."""
    return correlations.compute_pairwise_correlations(
        _read_country_values(spark, data_dir)
    )


def lead_lag_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate GDP growth with changes in other indicators at leads and lags of up to two years."""
    return correlations.compute_lagged_correlations(
        _read_country_values(spark, data_dir), GDP
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate five percentiles for each indicator, per year and across all years."""
    return approximate.compute_approx_quantiles(_read_country_values(spark, data_dir))


def approx_year_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each value's yearly world rank to within 1%, without sorting."""
    return approximate.compute_approx_year_ranks(_read_country_values(spark, data_dir))


def _read_country_values(
    spark: SparkSession, data_dir: str, *indicators: Indicator
) -> DataFrame:
    return drop_aggregates(read_panel(spark, data_dir), *indicators)
