"""Named queries that replay an input table through a streaming job, with one restart."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macropanel.runtime import new_folder
from macropanel.sources.tables import read_registry, read_table, table_path
from macropanel.streaming.completion import RequestCompletion
from macropanel.streaming.observations import (
    ArrivalCounts,
    CleanAppend,
    LiveRefresh,
    RevisionAlerts,
)
from macropanel.streaming.watchdog import RunWatchdog


def stream_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the ranked tables of the enabled indicators as observations arrive."""
    indicator_ids = [indicator.id for indicator in read_registry(spark, data_dir)]
    economies = read_table(spark, data_dir, "economies")
    job = LiveRefresh(
        spark, new_folder(spark, "live-refresh"), economies, indicator_ids
    )
    return job.replay(table_path(data_dir, "observations"))


def stream_clean_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean and append each valid observation exactly once."""
    economies = read_table(spark, data_dir, "economies")
    job = CleanAppend(spark, new_folder(spark, "clean-append"), economies)
    return job.replay(table_path(data_dir, "observations"))


def stream_revision_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active alerts for figures revised by more than 5% since their first release."""
    economies = read_table(spark, data_dir, "economies")
    job = RevisionAlerts(spark, new_folder(spark, "revision-alerts"), economies)
    return job.replay(table_path(data_dir, "observations"))


def stream_arrival_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count deliveries, missing values and late arrivals per day and indicator."""
    job = ArrivalCounts(spark, new_folder(spark, "arrival-counts"))
    return job.replay(table_path(data_dir, "observations"))


def stream_request_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit each request exactly once, after all of its pages have arrived."""
    job = RequestCompletion(spark, new_folder(spark, "request-completion"))
    return job.replay(table_path(data_dir, "api_pages"))


def stream_run_watchdog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each run's start to its end event, or mark it overdue if none is within a minute."""
    job = RunWatchdog(spark, new_folder(spark, "run-watchdog"))
    return job.replay(table_path(data_dir, "run_log"))
