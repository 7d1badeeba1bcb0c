"""Named queries that read the saved pages and the classification files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from macropanel.indicators import YearRange
from macropanel.operators.cleaning import flatten
from macropanel.runtime import checkpoint_reliably, new_folder
from macropanel.sinks.parquet import write_result
from macropanel.sources import pages
from macropanel.sources.tables import read_registry, read_table, table_path

log = logging.getLogger(__name__)


def paged_scan(
    spark: SparkSession,
    data_dir: str,
    indicator_id: str | None = None,
    years: YearRange | None = None,
) -> DataFrame:
    """Return flattened records from complete requests. Skip and report incomplete requests."""
    raw_pages = _open_saved_pages(data_dir).read(spark, indicator_id, years)
    report_dir = new_folder(spark, "request-stops")
    stop_pages = write_result(
        pages.find_stop_pages(pages.extract_page_metadata(raw_pages)), report_dir
    )
    if incomplete_count := stop_pages.filter(~pages.is_complete()).count():
        log.warning(
            "%d requests are incomplete; see their stop pages in %s",
            incomplete_count,
            report_dir,
        )
    return flatten(pages.decode(pages.select_delivered_pages(raw_pages, stop_pages)))


def paged_scan_checked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened records up to each request's stop page, regardless of the stop reason."""
    raw_pages = _open_saved_pages(data_dir).read(spark)
    stop_pages = checkpoint_reliably(
        pages.find_stop_pages(pages.extract_page_metadata(raw_pages))
    )
    return flatten(
        pages.decode(pages.select_delivered_pages(raw_pages, stop_pages, partial=True))
    )


def decode_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return flattened records from every valid page, including those after a failed page."""
    raw_pages = _open_saved_pages(data_dir).read(spark)
    return flatten(pages.decode(pages.data_pages(raw_pages)))


def request_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's stop page, stop reason, and delivered and announced record counts."""
    page_metadata = checkpoint_reliably(
        pages.extract_page_metadata(_open_saved_pages(data_dir).read(spark))
    )
    return pages.summarize_requests(page_metadata).drop("stopped_at")


def _open_saved_pages(data_dir: str) -> pages.SavedPages:
    return pages.SavedPages(table_path(data_dir, "api_pages"))
