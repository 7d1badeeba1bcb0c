from random import Random

import pyarrow.parquet as pq

from macropanel.indicators import CPI, GDP
from macropanel.operators.ranking import to_published_table, rank_panel
from macropanel.runtime import configured
from macropanel.sinks.warehouse import Warehouse
from tests.helpers import make_figure, make_panel_df, collect_sorted_rows

MEASURES = ("avg_by_year", "avg_by_region", "rank_by_year", "rank_by_region")

# Expected rows, computed by hand: country code, year, value, region, then the four MEASURES.
RANKED_ROWS = [
    ("AAA", 2020, 10, "North", 10, 8, 2, 1),
    ("AAA", 2021, 15, "North", 4, 8, 1, 1),
    ("BBB", 2020, 10, "North", 10, 8, 2, 1),
    ("BBB", 2021, 0, "North", 4, 8, 2, 2),
    ("BBB", 2022, 9, "North", 8.5, 8, 1, 1),
    ("CCC", 2020, 4, "North", 10, 8, 4, 3),
    ("CCC", 2022, 8, "North", 8.5, 8, 2, 2),
    ("DDD", 2020, 16, "South", 10, 6.5, 1, 1),
    ("DDD", 2021, -3, "South", 4, 6.5, 3, 1),
]


def test_means_and_ranks_exclude_aggregates(spark, either_size):
    aggregates = [
        make_figure("WLD", 2020, 1000, None),
        make_figure("EUU", 2020, 500, "nan"),
    ]
    ranked_df = rank_panel(
        make_panel_df(
            spark, [make_figure(*row[:4]) for row in RANKED_ROWS] + aggregates
        )
    )
    assert (
        collect_sorted_rows(
            ranked_df, "country_code", "year", "value", "region", *MEASURES
        )
        == RANKED_ROWS
    )


def test_null_values_rank_first_and_are_excluded_from_means(spark, either_size):
    values = [None, None, 3.0, 2.0, 1.0]
    ranked_df = rank_panel(
        make_panel_df(
            spark, [make_figure(f"C{n}", 2020, v) for n, v in enumerate(values)]
        )
    )
    assert collect_sorted_rows(ranked_df, "rank_by_year", "avg_by_year") == [
        (n, 2.0) for n in (1, 1, 3, 4, 5)
    ]


def test_published_columns_are_named_after_indicator(spark):
    rows = [
        make_figure("AAA", 2020, 1.0),
        make_figure("AAA", 2020, 7.0, indicator_id=CPI.id),
    ]
    (row,) = to_published_table(rank_panel(make_panel_df(spark, rows)), CPI).collect()
    assert (row.cpi, row.avg_cpi_by_region, row.rank_cpi_by_year) == (7.0, 7.0, 1)


def test_ranked_files_are_sorted_by_year_and_country_code(spark, tmp_path):
    keys = [
        (year, f"C{index:03d}") for year in range(2015, 2021) for index in range(50)
    ]
    warehouse = Warehouse(spark, str(tmp_path))
    rows = [make_figure(code, year, Random(code).random()) for year, code in keys]
    warehouse.import_panel(make_panel_df(spark, rows))
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        warehouse.rebuild_ranked([GDP.id])
    files = sorted(tmp_path.glob("ranked/*/*.parquet"))
    stored_rows = [
        row for file in files for row in pq.ParquetFile(file).read().to_pylist()
    ]
    assert len(files) > 1
    assert [(row["year"], row["country_code"]) for row in stored_rows] == keys
