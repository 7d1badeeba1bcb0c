"""Tests for the load methods against Parquet directories and an in-process database."""

import uuid

import pytest
from pyspark.errors import PySparkException
from macropanel.indicators import CPI, GDP
from macropanel.sinks.loading import load
from macropanel.sinks.parquet import write_result
from macropanel.sinks.warehouse import Warehouse
from tests.helpers import make_figure, make_panel_df

STORED_ROWS = [
    ("AAA", 2020, 1.0, "North"),
    ("AAA", 2021, 2.0, "North"),
    ("BBB", 2021, 3.0, "South"),
]
LOAD_METHODS = ["insert", "upsert", "overwrite"]


def batch(spark, *rows):
    return make_panel_df(spark, [make_figure(*row) for row in rows])


def test_writes_modify_only_target_partitions(spark, tmp_path):
    tables = Warehouse(spark, str(tmp_path)).indicators
    tables.append(batch(spark, *STORED_ROWS, ("AAA", 2021, 9.0, "North", CPI.id)))

    def list_files(pattern):
        return set(tmp_path.glob(f"indicators/{pattern}/*.parquet"))

    other_year_files = list_files("*/year=2020")
    other_table_files = list_files(f"indicator_id={CPI.id}/*")
    tables.only(GDP.id).upsert(batch(spark, ("CCC", 2021, 4.0)))
    assert list_files("*/year=2020") == other_year_files
    tables.only(GDP.id).overwrite(batch(spark, ("CCC", 2022, 4.0)))
    assert list_files(f"indicator_id={CPI.id}/*") == other_table_files
    assert len(other_year_files) == len(other_table_files) == 1


def test_write_result_fails_if_path_exists(spark, tmp_path):
    with pytest.raises(PySparkException, match="PATH_ALREADY_EXISTS"):
        write_result(spark.range(1), str(tmp_path))


def count_spark_jobs(spark, action) -> int:
    job_group_id = uuid.uuid4().hex
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    return len(spark.sparkContext.statusTracker().getJobIdsForGroup(job_group_id))
