"""Check that memory-bound operations scale their task count with input size without changing results."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from macropanel import catalog, schemas
from macropanel.indicators import GDP
from macropanel.models.imputation import completed_panel
from macropanel.monitoring.revisions import get_latest_records
from macropanel.operators.ranking import rank_panel
from macropanel.runtime import (
    TASK_ROWS,
    checkpoint_reliably,
    configured,
    estimate_num_partitions,
)
from macropanel.sinks.parquet import ParquetTable
from macropanel.sinks.warehouse import Warehouse
from macropanel.sources.tables import read_table
from tests.helpers import (
    assert_same_rows,
    make_figure,
    make_df,
    make_observation,
    make_panel_df,
    run_sql,
    write_tables,
)

QUERIES = catalog.queries()
EXPECTED_SQL = catalog.load_expected_sql()

REGIONS = ("North", "South")
ECONOMIES = [
    {"code": f"C{n}", "region": REGIONS[n % 2], "income_group": f"G{n % 3}"}
    for n in range(20)
]
REGISTRY = [
    {"indicator_id": GDP.id, "table_name": "gdp", "enabled": True, "run_order": 1}
]
PANEL = [
    make_figure(f"C{n}", year, float(n * year % 17), REGIONS[n % 2])
    for n in range(20)
    for year in range(1990, 2020)
]


@pytest.fixture(autouse=True)
def small_tasks(spark):
    """Target 40 rows per task, so the 600 rows of `PANEL` need 15 tasks."""
    with configured(spark, {TASK_ROWS: 40}):
        yield


@pytest.fixture
def shuffles_of(capsys):
    def get_hash_partitionings(df) -> list[str]:
        capsys.readouterr()
        df.explain()
        plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
        return re.findall(r"Exchange hashpartitioning\((.*)\), [A-Z_]+,", plan)

    return get_hash_partitionings


@pytest.fixture
def written(monkeypatch, shuffles_of):
    """Record the shuffles in the plan of each table write."""
    shuffles = []
    original_write = ParquetTable._write_over

    def record_and_write(table, df):
        shuffles.append(shuffles_of(df))
        original_write(table, df)

    monkeypatch.setattr(ParquetTable, "_write_over", record_and_write)
    return shuffles


def test_summary_sort_has_bounded_task_size(spark, either_size, shuffles_of, tmp_path):
    data_dir = write_tables(tmp_path, stored_panel=PANEL, economies=ECONOMIES)
    summary_df = QUERIES["region_income_summary"](spark, data_dir)
    assert {"indicator_id, year, 15", "indicator_id, year, _slice, 15"} & set(
        shuffles_of(summary_df)
    )
    assert_same_rows(
        summary_df, run_sql(EXPECTED_SQL["region_income_summary"], data_dir)
    )


def test_partition_count_is_capped_at_bypass_merge_threshold_until_tasks_are_oversized(
    spark,
):
    assert [
        estimate_num_partitions(spark, row_count)
        for row_count in (40, 600, 80_000, 1_280_000)
    ] == [0, 15, 200, 1000]


def test_ordered_ranking_has_bounded_task_size(spark, either_size):
    ranked_df = rank_panel(make_panel_df(spark, PANEL), ordered=True)
    keys = ranked_df.select(
        *schemas.FIGURE_KEY, F.spark_partition_id().alias("task")
    ).collect()
    partition_ids = [key.task for key in keys]
    assert keys == sorted(keys) and len(keys) == len(PANEL)
    assert max(map(partition_ids.count, partition_ids)) <= 60


def test_panel_import_has_bounded_task_size(spark, written, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.import_panel(make_panel_df(spark, PANEL))
    assert written == [["indicator_id, year, 15"]]
    assert_same_rows(warehouse.indicators.read(), make_panel_df(spark, PANEL).toArrow())


def test_history_compaction_has_bounded_task_size(
    spark, either_size, shuffles_of, tmp_path
):
    observations = [
        make_observation(
            n, f"C{n % 200 if n % 5 else 0}", 2020, float(n) if n % 3 else None, n % 7
        )
        for n in range(550)
    ]
    data_dir = write_tables(tmp_path, observations=observations + observations[:50])
    latest_df = get_latest_records(read_table(spark, data_dir, "observations"))
    assert "countryiso3code, date, indicator_id, 15" in shuffles_of(latest_df)
    assert_same_rows(latest_df, run_sql(EXPECTED_SQL["compact_observations"], data_dir))


def test_versioned_upsert_has_bounded_task_size(spark, either_size, written, tmp_path):
    versions_df = spark.range(700).selectExpr(
        "2020 AS year", "least(id % 350, 299) AS code", "id"
    )
    table = ParquetTable(
        spark, str(tmp_path), versions_df.schema, ("code", "year"), ("year",)
    )
    table.upsert(
        checkpoint_reliably(versions_df.filter("id BETWEEN 350 AND 549")),
        newer_by=["id"],
    )
    table.upsert(
        checkpoint_reliably(versions_df.filter("id < 250 OR id >= 550")),
        newer_by=["id"],
    )
    assert "code, year, 15" in written[-1]
    assert sorted(row.id for row in table.read().collect()) == [*range(350, 649), 699]


def test_imputation_does_not_reshuffle_by_country(spark, shuffles_of):
    panel_df = make_panel_df(spark, PANEL[45:])
    economies_df = make_df(spark, schemas.ECONOMY, ECONOMIES)
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        imputed_df = completed_panel(panel_df, economies_df)
        assert not any("country_code" in keys for keys in shuffles_of(imputed_df))
    assert imputed_df.count() == len(PANEL)


def test_ranking_preserves_imputation_labels(spark, either_size, tmp_path):
    stored_rows = PANEL[45:] + [{**row, "indicator_id": "A"} for row in PANEL[:300]]
    data_dir = write_tables(tmp_path, stored_panel=stored_rows, economies=ECONOMIES)
    year_window = Window.partitionBy("indicator_id", "year")
    imputed_df = completed_panel(
        make_panel_df(spark, stored_rows), make_df(spark, schemas.ECONOMY, ECONOMIES)
    )
    ranked_df = checkpoint_reliably(
        QUERIES["impute_unreported_indicators"](spark, data_dir)
    )
    assert_same_rows(ranked_df.select(*imputed_df.columns), imputed_df.toArrow())
    expected_df = ranked_df.withColumn(
        "rank_by_year", F.rank().over(year_window.orderBy(F.desc("value")))
    )
    assert_same_rows(ranked_df, expected_df.to(ranked_df.schema).toArrow())
