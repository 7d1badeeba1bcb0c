"""Tests for catch-up loads, reclassification and building tables from SQL files."""

from dataclasses import replace

import pytest

from macropanel import schemas
from macropanel.indicators import CPI, GDP
from macropanel.operators.ranking import rank_panel
from macropanel.plans.catch_up import catch_up, change_table
from macropanel.plans.reclassify import reclassify
from macropanel.sinks.warehouse import Warehouse
from macropanel.sources.pages import SavedPages
from tests.helpers import (
    make_figure,
    make_df,
    make_observation,
    make_panel_df,
    collect_sorted_rows,
    series,
)

ASCENDING_RANK_SQL = """
    SELECT year, country_code, country_name, region, value AS "cpi",
           row_number() OVER (PARTITION BY year ORDER BY value) AS rank_cpi_by_year
    FROM cpi;
"""


@pytest.fixture
def warehouse(spark, tmp_path):
    store = Warehouse(spark, str(tmp_path / "warehouse"))
    cpi_rows = [
        make_figure("AAA", 2020, 5.0, "North", CPI.id),
        make_figure("BBB", 2020, 6.0, "South", CPI.id),
    ]
    store.import_panel(
        make_panel_df(spark, series("AAA", 2018, [1.0, 2.0, 3.0]) + cpi_rows)
    )
    return store


def get_load_results(runs):
    return [run.error or run.rows_loaded for run in runs]


@pytest.mark.parametrize(
    "look_back, updated", [(0, []), (2, [2019, 2020]), (9, [2018, 2019, 2020])]
)
def test_catch_up_skips_missing_years_and_records_each_change_once(
    spark, warehouse, look_back, updated
):
    rows = [
        make_observation(year, "AAA", year, 9.0) for year in (2018, 2019, 2020, 2024)
    ]
    economies = make_df(spark, schemas.ECONOMY, [{"code": "AAA", "region": "North"}])
    observations = make_df(spark, schemas.OBSERVATION, rows)
    for _ in range(2):
        catch_up(warehouse, observations, economies, [GDP.id], look_back)
    changes = collect_sorted_rows(change_table(warehouse).read(), "year", "action")
    assert changes == [(year, "updated") for year in updated] + [(2024, "inserted")]
    stored_df = warehouse.indicators.only(GDP.id).read()
    assert collect_sorted_rows(stored_df.filter("value = 9"), "year") == [
        (year,) for year in [*updated, 2024]
    ]
    assert stored_df.count() == 4


def test_reclassifying_in_place_updates_regions_and_ranks(spark, warehouse):
    warehouse.rebuild_ranked()
    result = reclassify(
        warehouse, make_df(spark, schemas.ECONOMY, [{"code": "AAA", "region": None}])
    )
    changes = result.select("country_code", "old_region", "region", "change").distinct()
    actual = collect_sorted_rows(changes)
    assert actual == [
        ("AAA", "North", None, "moved"),
        ("BBB", "South", "South", "unlisted"),
    ]
    assert (
        collect_sorted_rows(warehouse.indicators.read(), "region")
        == [("South",)] + [(None,)] * 4
    )
    assert collect_sorted_rows(
        warehouse.ranked.read(), "indicator_id", "country_code"
    ) == [(CPI.id, "BBB")]


def test_reclassify_rejects_conflicting_regions_for_same_code(spark, warehouse):
    conflicting_rows = [
        {"code": "AAA", "region": region} for region in ("East", "West")
    ]
    with pytest.raises(ValueError, match="more than one region"):
        reclassify(warehouse, make_df(spark, schemas.ECONOMY, conflicting_rows))
    assert warehouse.indicators.read().count() == 5
