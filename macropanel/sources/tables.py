"""Readers for the input tables, each a Parquet file or directory named `<table>.parquet`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel import schemas
from macropanel.indicators import Indicator

TABLE_SCHEMAS = {
    "api_pages": schemas.PAGE,
    "page_attempts": schemas.PAGE_ATTEMPT,
    "observations": schemas.OBSERVATION,
    "economies": schemas.ECONOMY,
    "class_lines": schemas.CLASS_LINE,
    "indicator_registry": schemas.REGISTRY,
    "stored_panel": schemas.PANEL,
    "load_batches": schemas.LOAD_BATCH,
    "staged_rows": schemas.STAGED_ROW,
    "run_log": schemas.RUN_EVENT,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_panel(spark: SparkSession, data_dir: str, *indicators: Indicator) -> DataFrame:
    """Read the stored panel, optionally filtered to the given indicators."""
    panel = read_table(spark, data_dir, "stored_panel")
    indicator_ids = [indicator.id for indicator in indicators]
    return (
        panel.filter(F.col("indicator_id").isin(indicator_ids))
        if indicator_ids
        else panel
    )


def read_registry(
    spark: SparkSession, data_dir: str, enabled_only: bool = True
) -> list[Indicator]:
    """Return the indicators in run order. The registry is a small config table, safe to collect."""
    registry = read_table(spark, data_dir, "indicator_registry")
    entries = (registry.filter("enabled") if enabled_only else registry).collect()
    entries.sort(key=lambda entry: (entry.run_order, entry.indicator_id))
    return [Indicator(entry.indicator_id, entry.table_name) for entry in entries]
