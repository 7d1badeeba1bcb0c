"""Named queries that write the indicator tables and load pending batches into them."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel import schemas
from macropanel.runtime import concurrently, new_folder, create_local_dataframe
from macropanel.sinks.loading import (
    INSERT,
    OVERWRITE,
    UPSERT,
    find_key_violations,
    load_queue,
)
from macropanel.sinks.parquet import write_result
from macropanel.sinks.warehouse import Warehouse
from macropanel.sources.tables import read_panel, read_table, read_tables


def stored_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all indicator tables partitioned by indicator and year, and read them back."""
    warehouse = Warehouse.scratch(spark, "stored")
    warehouse.import_panel(read_panel(spark, data_dir))
    return warehouse.indicators.read()


def load_insert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the insert batches and return the tables. A key conflict rejects the entire batch."""
    return _load_and_read_tables(spark, data_dir, INSERT)


def load_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the upsert batches and return the tables. Rows are added or replaced, never deleted."""
    return _load_and_read_tables(spark, data_dir, UPSERT)


def load_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the overwrite batches and return the tables. Empty or invalid batches are skipped."""
    return _load_and_read_tables(spark, data_dir, OVERWRITE)


def load_by_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each batch using its load method, and report its outcome and the control totals."""
    batches_df, staged_df = read_tables(spark, data_dir, "load_batches", "staged_rows")
    warehouse = _create_target_warehouse(batches_df, data_dir)
    return load_queue(
        batches_df, staged_df, warehouse.indicators.only, control_totals=True
    )


def batch_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null and duplicate keys that would cause a pending batch to be rejected."""
    return find_key_violations(read_table(spark, data_dir, "staged_rows"))


def _load_and_read_tables(spark: SparkSession, data_dir: str, method: str) -> DataFrame:
    batches_df, staged_df = read_tables(spark, data_dir, "load_batches", "staged_rows")
    batches_df = batches_df.filter(F.col("load_method") == method)
    warehouse = _create_target_warehouse(batches_df, data_dir)
    report_df = load_queue(batches_df, staged_df, warehouse.indicators.only)
    write_result(report_df.hint("rebalance"), f"{warehouse.root}/load_report")
    return warehouse.indicators.read()


def _create_target_warehouse(batches_df: DataFrame, data_dir: str) -> Warehouse:
    """Create a scratch warehouse seeded with the batches' target tables."""
    warehouse = Warehouse.scratch(batches_df.sparkSession, "load")
    warehouse.import_panel(
        read_panel(warehouse.spark, data_dir), _collect_indicator_ids(batches_df)
    )
    return warehouse


def _collect_indicator_ids(batches_df: DataFrame) -> list[str]:
    return sorted({batch.indicator_id for batch in batches_df.collect()})
