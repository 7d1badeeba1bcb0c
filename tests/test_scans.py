"""Check that stored tables are scanned only for processing, with no extra scans for planning."""

import pytest
from pyspark.sql import functions as F

from macropanel import catalog
from macropanel.indicators import GDP
from macropanel.operators.ranking import rank_panel
from macropanel.sinks.parquet import ParquetTable
from macropanel.sinks.warehouse import Warehouse
from tests.helpers import (
    make_figure,
    make_observation,
    make_panel_df,
    collect_sorted_rows,
    write_tables,
)

PANEL = [
    make_figure(f"C{n}", year, float(n))
    for n in range(10)
    for year in range(2015, 2021)
]


@pytest.fixture
def rows_read(spark, monkeypatch):
    """Return an accumulator that counts the rows read from any ParquetTable."""
    counter = spark.sparkContext.accumulator(0)
    original_read = ParquetTable._read
    count_row_udf = F.udf(
        lambda year: counter.add(1) or True, "boolean"
    ).asNondeterministic()
    monkeypatch.setattr(
        ParquetTable,
        "_read",
        lambda table, paths: original_read(table, paths).filter(count_row_udf("year")),
    )
    return counter


def test_rebuild_scans_source_twice_and_skips_existing_ranking(
    spark, rows_read, tmp_path
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.import_panel(make_panel_df(spark, PANEL))
    for rebuild_count in (1, 2):
        warehouse.rebuild_ranked([GDP.id])
        assert rows_read.value == rebuild_count * 2 * len(PANEL)


def test_overwrite_clears_stale_partition_only_once(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path)).indicators
    old_row, new_row = (
        make_figure("AAA", year, 1.0, indicator_id="a b/c=%20*")
        for year in (2020, 2021)
    )
    table.overwrite(make_panel_df(spark, [old_row]))
    table.overwrite(make_panel_df(spark, [new_row]))
    empty_files = set(tmp_path.glob("indicators/*/year=2020/*.parquet"))
    table.overwrite(make_panel_df(spark, [new_row]))
    assert empty_files and empty_files == set(
        tmp_path.glob("indicators/*/year=2020/*.parquet")
    )
    assert collect_sorted_rows(table.read(), "year") == [(2021,)]


def test_ordered_ranking_preserves_null_keys_and_duplicates(spark, capsys):
    duplicate_rows = [make_figure("AAA", 2020, 3.0)] * 2
    rows_with_nulls = [
        make_figure(None, None, 6.0),
        make_figure("BBB", 2021, None),
        make_figure("CCC", 2021, None, "South"),
    ]
    panel_df = make_panel_df(
        spark,
        [
            *duplicate_rows,
            *rows_with_nulls,
            make_figure("DDD", 2020, 1.0, indicator_id=None),
        ],
    )
    ranked_df = rank_panel(panel_df, ordered=True)
    ranked_df.explain()
    assert capsys.readouterr().out.count(" Exchange ") == 1
    assert ranked_df.select(
        "country_code", "avg_by_region", "rank_by_year"
    ).collect() == [
        (None, 4.0, 1),
        ("AAA", 4.0, 1),
        ("AAA", 4.0, 1),
        ("BBB", 4.0, 1),
        ("CCC", None, 1),
    ]
    assert rank_panel(make_panel_df(spark, []), ordered=True).collect() == []


def test_live_refresh_handles_hot_key_nulls_and_duplicates(spark, as_if_huge, tmp_path):
    hot_key_rows = [make_observation(n, "AAA", 2020, float(n), n) for n in range(20)]
    null_key_rows = [
        make_observation(30, None, 2020, 1.0),
        make_observation(31, "AAA", None, 1.0),
    ]
    data_dir = write_tables(
        tmp_path,
        observations=[
            make_observation(40, "BBB", 2020, 1.0, country=None),
            *hot_key_rows,
            *null_key_rows,
            *hot_key_rows[:9],
        ],
        economies=[
            {"code": code, "region": "North"} for code in ("AAA", "BBB", "BBB", None)
        ],
        indicator_registry=[
            {
                "indicator_id": GDP.id,
                "table_name": "gdp",
                "enabled": True,
                "run_order": 1,
            }
        ],
    )
    ranked_df = catalog.queries()["stream_refresh"](spark, data_dir)
    assert collect_sorted_rows(
        ranked_df, "country_code", "value", "avg_by_region", "rank_by_year"
    ) == [
        ("AAA", 19.0, 10.0, 1),
        ("BBB", 1.0, 10.0, 2),
    ]
