"""Named queries on the feed, its revisions, table coverage and the audit trail."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.indicators import GDP
from macropanel.monitoring import coverage, feed, revisions, runs, settings
from macropanel.operators.versions import select_valid_versions
from macropanel.runtime import new_folder
from macropanel.sinks.audit import get_next_run_ids
from macropanel.sinks.parquet import write_result
from macropanel.sources.tables import read_panel, read_table, read_tables

PUBLICATION_DAYS = tuple(date(year, 1, 1) for year in range(2023, 2027))


def extract_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the raw periods that the source delivered for each registered indicator."""
    observations, registry = read_tables(
        spark, data_dir, "observations", "indicator_registry"
    )
    return feed.summarize_delivered_periods(observations, registry)


def unmatched_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the country codes dropped by the region join, with suggested corrections."""
    return feed.find_unmatched_codes(
        *read_tables(spark, data_dir, "observations", "economies")
    )


def approx_distinct_economies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write monthly sketches and estimate monthly and cumulative distinct codes per indicator."""
    sketches = feed.monthly_code_sketches(read_table(spark, data_dir, "observations"))
    return feed.estimate_distinct_codes(
        write_result(sketches, new_folder(spark, "monthly-sketches"))
    )


def approx_most_polled_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the series that each account for at least 0.1% of the feed's rows."""
    return feed.find_heavy_hitters(read_table(spark, data_dir, "observations"))


def compact_observations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest version of each source record, including withdrawals."""
    latest = revisions.get_latest_records(read_table(spark, data_dir, "observations"))
    return write_result(latest, new_folder(spark, "latest-observations"))


def revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the revision history of each data point, with the validity period of each value."""
    history = revisions.build_value_history(_read_versions(spark, data_dir))
    return write_result(history, new_folder(spark, "revision-history"))


def revision_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the frequency and size of revisions to each indicator's first releases."""
    return revisions.compute_revision_sizes(_read_versions(spark, data_dir))


def release_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay between year end and first release for each indicator."""
    return revisions.compute_release_delays(_read_versions(spark, data_dir))


def reconcile_stored_with_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that are missing or stale in the stored tables, or absent from the source."""
    panel = read_panel(spark, data_dir)
    return revisions.diff_against_source(panel, _read_versions(spark, data_dir))


def gdp_ranking_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute point-in-time GDP rankings as of 1 January of each year from 2023 to 2026."""
    versions = _read_versions(spark, data_dir, "landed_at").filter(
        F.col("indicator_id") == GDP.id
    )
    return revisions.compute_rankings_as_of(
        versions, PUBLICATION_DAYS
    ).withColumnRenamed("value", "gdp")


def rank_changes_after_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the published GDP ranks that would change after upserting the latest source values."""
    versions = _read_versions(spark, data_dir).filter(F.col("indicator_id") == GDP.id)
    return revisions.find_rank_changes(read_panel(spark, data_dir, GDP), versions)


def coverage_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the economies with a value per region, indicator and year."""
    return coverage.compute_regional_coverage(
        *read_tables(spark, data_dir, "stored_panel", "economies")
    )


def series_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in the stored series and how much of each the landed data could backfill."""
    return coverage.gaps(*read_tables(spark, data_dir, "stored_panel", "observations"))


def country_label_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the country codes whose stored name or region changes between years."""
    return coverage.find_label_changes(read_panel(spark, data_dir))


def run_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per audited run, with its indicator, outcome and duration."""
    return runs.runs(read_table(spark, data_dir, "run_log"))


def next_run_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next run ID for each job."""
    return get_next_run_ids(read_table(spark, data_dir, "run_log"))


def failure_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed runs by indicator and cause."""
    return runs.count_failures_by_cause(read_table(spark, data_dir, "run_log"))


def stage_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stage durations for each job."""
    return runs.summarize_stage_durations(read_table(spark, data_dir, "run_log"))


def outage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of two or more failed runs, and when each job recovered."""
    return runs.find_failure_streaks(read_table(spark, data_dir, "run_log"))


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find concurrent runs of the same job."""
    return runs.find_concurrent_runs(read_table(spark, data_dir, "run_log"))


def settings_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each job's settings history, with the validity period and run outcomes of each version."""
    return settings.build_settings_history(read_table(spark, data_dir, "run_log"))


def _read_versions(spark: SparkSession, data_dir: str, *extra_cols: str) -> DataFrame:
    return select_valid_versions(
        *read_tables(spark, data_dir, "observations", "economies"), *extra_cols
    )
