"""Named queries that run the end-to-end jobs, each in an isolated warehouse."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel import schemas
from macropanel.indicators import (
    CPI,
    EXPORTS,
    FIRST_LOAD_YEARS,
    GDP,
    MAIN_INDICATORS,
    UNEMPLOYMENT,
)
from macropanel.operators.cleaning import flatten, filter_by_country_name
from macropanel.operators.skew import join_lookup
from macropanel.plans.catch_up import catch_up
from macropanel.plans.exports import ExportsRefresh
from macropanel.plans.landing import land_observations
from macropanel.plans.maintenance import Maintenance
from macropanel.plans.reclassify import reclassify
from macropanel.runtime import new_folder
from macropanel.sinks.audit import START
from macropanel.sinks.parquet import write_result
from macropanel.sinks.warehouse import AUDIT_TABLE, Warehouse
from macropanel.sources import pages
from macropanel.sources.tables import (
    read_panel,
    read_registry,
    read_table,
    read_tables,
    table_path,
)

log = logging.getLogger(__name__)

MAIN_FIGURES_SQL = """
    SELECT g.year, g.country_code, g.country_name, g.region,
           g.value AS gdp, c.value AS cpi, u.value AS unemployment
    FROM gdp g
    LEFT JOIN cpi c ON c.year = g.year AND c.country_code = g.country_code
    LEFT JOIN unemployment u ON u.year = g.year AND u.country_code = g.country_code
    WHERE g.year BETWEEN :first_year AND :last_year AND g.region <> 'nan'
"""


def catch_up_refresh(
    spark: SparkSession, data_dir: str, look_back_years: int = 2
) -> DataFrame:
    """Load landed years past each high-water mark, recheck recent stored years and flag changes."""
    ids = [indicator.id for indicator in read_registry(spark, data_dir)]
    warehouse = Warehouse.scratch(spark, "catch-up")
    warehouse.import_panel(read_panel(spark, data_dir), ids)
    observations, economies = read_tables(spark, data_dir, "observations", "economies")
    return catch_up(warehouse, observations, economies, ids, look_back_years)


def land_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store complete requests' records as numbered observations, and report incomplete requests."""
    saved_pages = pages.SavedPages(table_path(data_dir, "api_pages")).read(spark)
    result = land_observations(saved_pages, new_folder(spark, "observations"))
    report_path = new_folder(spark, "request-stops")
    if num_incomplete := write_result(result.cut_short, report_path).count():
        log.warning(
            "%d requests are incomplete; see their stop pages in %s",
            num_incomplete,
            report_path,
        )
    return flatten(result.observations).drop("landed_at")
