"""Check physical plans for scalability: shuffle counts, join strategies, pruning and pushdown."""

import re

import pytest
from pyspark.sql import functions as F

from macropanel import catalog, schemas
from macropanel.analysis.standings import get_top_ranked
from macropanel.indicators import GDP, YearRange
from macropanel.operators.ranking import rank_panel
from macropanel.plans.catch_up import LookBack
from macropanel.runtime import BROADCAST_BYTES, checkpoint_reliably, configured
from macropanel.sinks.warehouse import Warehouse
from macropanel.sources.pages import (
    SavedPages,
    select_delivered_pages,
    find_stop_pages,
    extract_page_metadata,
)
from macropanel.sources.tables import read_panel, read_tables, table_path
from tests.helpers import make_record, make_request_pages, write_rows

QUERIES = catalog.queries()


@pytest.fixture
def data_dir(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        capsys.readouterr()
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_cleaning_prunes_columns_and_uses_broadcast_join(spark, data_dir, plan_of):
    plan = plan_of(QUERIES["clean_and_enrich"](spark, data_dir))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
    assert "country:struct<value:string>" in plan and "obs_status" not in plan


def test_no_broadcast_above_size_threshold(spark, data_dir, plan_of):
    with configured(
        spark, {BROADCAST_BYTES: 0, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        assert "Broadcast" not in plan_of(QUERIES["clean_and_enrich"](spark, data_dir))


def test_ranking_uses_single_shuffle(spark, data_dir, plan_of):
    assert count_shuffles(plan_of(rank_panel(read_panel(spark, data_dir)))) == 1


def test_sorting_ranking_for_storage_adds_no_shuffle(spark, data_dir, plan_of):
    ranked_df = rank_panel(read_panel(spark, data_dir))
    assert (
        count_shuffles(
            plan_of(ranked_df.orderBy("indicator_id", "year", "country_code"))
        )
        == 1
    )


def test_sliced_ranking_is_sorted_without_range_partitioning(
    spark, as_if_huge, data_dir, plan_of
):
    ranked_df = rank_panel(read_panel(spark, data_dir), ordered=True)
    assert "rangepartitioning" not in plan_of(ranked_df)
    keys = ranked_df.select(*schemas.FIGURE_KEY, F.spark_partition_id()).collect()
    assert keys == sorted(keys) and keys[-1][-1] > 1


def test_page_bodies_are_not_shuffled_when_few_requests_are_incomplete(
    spark, plan_of, tmp_path
):
    page_rows = [
        page
        for n in range(200)
        for page in make_request_pages(n, 2020, [make_record("A", 2020, 1.0)], [])
    ]
    pages_df = spark.read.parquet(
        write_rows(tmp_path / "pages.parquet", schemas.PAGE, page_rows[:-1])
    )
    with configured(
        spark, {BROADCAST_BYTES: 500, "spark.sql.autoBroadcastJoinThreshold": -1}
    ):
        delivered_df = select_delivered_pages(
            pages_df,
            checkpoint_reliably(find_stop_pages(extract_page_metadata(pages_df))),
        )
        assert count_shuffles(plan_of(delivered_df)) == 0
    assert delivered_df.select("request_id").distinct().count() == 199


def test_catch_up_reads_only_years_in_lookback_window(
    spark, data_dir, plan_of, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.import_panel(read_panel(spark, data_dir, GDP).filter("year <= 2020"))
    stored_df = warehouse.indicators.read()
    source_dfs = read_tables(spark, data_dir, "observations", "economies")
    plan = plan_of(
        LookBack(stored_df, [GDP.id], 2, 2000).compare(stored_df, *source_dfs)
    )
    assert re.search(r"PartitionFilters:.*year#\d+ >= 2019", plan)
    assert re.search(
        r"PushedFilters:.*EqualTo\(indicator.id.*GreaterThanOrEqual\(date,2019", plan
    )


def test_top_ranked_applies_partial_limit_before_shuffle(spark, data_dir, plan_of):
    plan = plan_of(get_top_ranked(read_panel(spark, data_dir), 10))
    assert re.search(r"rank\(.*\), 10, Partial", plan)


def test_indicator_and_year_filters_are_pushed_down(spark, data_dir, plan_of):
    source = SavedPages(table_path(data_dir, "api_pages"))
    plan = plan_of(
        source.extract(
            spark, {GDP.id: YearRange(2022, 2022), "X": YearRange(2019, 2021)}
        )
    )
    assert re.search(
        r"PushedFilters:.*EqualTo\(indicator_id,X\).*request_year,2019", plan
    )


def test_single_year_read_prunes_partitions(spark, data_dir, plan_of, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.import_panel(read_panel(spark, data_dir, GDP))
    df = warehouse.indicators.read().filter(
        f"year = 2020 AND indicator_id = '{GDP.id}'"
    )
    assert re.search(r"PartitionFilters:.*year#\d+ = 2020.*indicator_id", plan_of(df))


def test_rank_movers_applies_partial_limit_before_shuffle(
    spark, as_if_huge, data_dir, plan_of
):
    assert "row_number(), 10, Partial" in plan_of(
        QUERIES["rank_movers"](spark, data_dir)
    )


@pytest.mark.parametrize(
    "name",
    [
        "contraction_spells",
        "exports_yearly_change",
        "fill_missing_years",
        "gdp_concentration",
        "gdp_trend_cycle",
        "industrial_breaks",
        "industrial_trend",
        "rolling_statistics",
        "run_history",
        "value_outliers",
    ],
)
def test_query_uses_single_shuffle(spark, data_dir, plan_of, name):
    assert count_shuffles(plan_of(QUERIES[name](spark, data_dir))) == 1
