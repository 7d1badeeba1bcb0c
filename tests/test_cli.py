"""Tests for the CLI, its settings files and its Spark session requirements."""

import json
from pathlib import Path
from types import SimpleNamespace

import pytest

from macropanel import schemas
from macropanel.cli import BAD_SETTINGS, RUN_FAILED, SUCCEEDED, main
from macropanel.indicators import CPI, GDP
from macropanel.runtime import get_shared_folder
from macropanel.sinks.warehouse import Warehouse
from tests.helpers import (
    make_event,
    make_observation,
    make_panel_df,
    make_record,
    make_response_body,
    collect_sorted_rows,
    series,
    write_rows,
    write_tables,
)

EXAMPLES_DIR = Path(__file__).parents[1] / "examples"


@pytest.fixture
def settings(tmp_path):
    """Return a function that writes settings for a job whose API is stubbed with local files."""
    for year in (2020, 2021):
        records = [
            make_record("AAA", year, 1.0, name="Italy"),
            make_record("BBB", year, 2.0),
        ]
        (tmp_path / f"{year}-1.json").write_text(make_response_body(records, pages=1))
        (tmp_path / f"{year}-2.json").write_text(make_response_body([]))
    (tmp_path / "2022-1.json").write_text(make_response_body(None))
    (tmp_path / "lookup.csv").write_text(
        "Economy,Code,Region\nA,AAA,North\nB,BBB,South\n"
    )

    def write_settings(**overrides) -> str:
        defaults = {
            "name": "job",
            "warehouse": str(tmp_path / "warehouse"),
            "source": {"url": tmp_path.as_uri() + "/{year}-{page}.json", "attempts": 1},
            "config": {
                "date_range": "2020:2020",
                "region_classification_path": str(tmp_path / "lookup.csv"),
            },
            "table_names": {GDP.id: "gdp"},
        }
        (tmp_path / "job.json").write_text(json.dumps(defaults | overrides))
        return str(tmp_path / "job.json")

    return write_settings


def test_refresh_materialize_and_query_tables(spark, settings, tmp_path, capsys):
    path = settings()
    output = str(tmp_path / "output")
    assert main(["refresh", path, "--until-current"], spark) == SUCCEEDED
    sql_folder = str(tmp_path / "sql")
    assert (
        main(["materialize", path, sql_folder, "--create-missing"], spark) == SUCCEEDED
    )
    top_ranked_sql = (
        "SELECT year, country_code FROM gdp_ranked WHERE rank_gdp_by_year <= :top"
    )
    assert (
        main(
            ["sql", path, top_ranked_sql, "--param", "top=1", "--output", output], spark
        )
        == SUCCEEDED
    )
    assert collect_sorted_rows(spark.read.parquet(output)) == [
        (2020, "BBB"),
        (2021, "BBB"),
    ]
    assert main(["exports", path], spark) == SUCCEEDED
    assert main(["runs", path], spark) == SUCCEEDED
    # Three refresh runs, the rebuild from SQL files and the exports run.
    assert capsys.readouterr().out.count("success") == 5


def test_single_table_can_be_refetched_without_editing_settings(
    spark, settings, tmp_path
):
    path = settings(table_names={CPI.id: "cpi", GDP.id: "gdp"})
    assert main(["refresh", path, "--only", "gpd"], spark) == BAD_SETTINGS
    assert (
        main(["refresh", path, "--only", "gdp", "--full", "2021:2021"], spark)
        == SUCCEEDED
    )
    stored_df = Warehouse(spark, str(tmp_path / "warehouse")).indicators.read()
    assert (
        collect_sorted_rows(stored_df, "indicator_id", "year") == [(GDP.id, 2021)] * 2
    )


def test_failed_run_returns_failure_exit_code(spark, settings, tmp_path):
    (tmp_path / "2020-2.json").write_text("made up for the test: not JSON")
    assert main(["refresh", settings()], spark) == RUN_FAILED


def test_stream_then_query_tables(spark, settings, tmp_path, capsys):
    write_rows(
        tmp_path / "landing/1.parquet",
        schemas.OBSERVATION,
        [make_observation(1, "AAA", 2020, 12.5)],
    )
    assert main(["stream", settings(), str(tmp_path / "landing")], spark) == SUCCEEDED
    main(
        ["sql", settings(), "SELECT value + gdp FROM gdp JOIN gdp_ranked USING (year)"],
        spark,
    )
    assert "25.0" in capsys.readouterr().out


def test_commands_do_not_allow_stale_updates_to_streamed_table(
    spark, settings, tmp_path
):
    path = settings()
    landing_dir = tmp_path / "landing"
    late_dir = tmp_path / "late"

    def write_and_stream(name, *observations):
        write_rows(
            landing_dir / f"{name}.parquet", schemas.OBSERVATION, list(observations)
        )
        assert main(["stream", path, str(landing_dir)], spark) == SUCCEEDED

    streamed_keys = [("AAA", 2020), ("BBB", 2020), ("AAA", 2022)]
    write_and_stream(
        "first",
        *(
            make_observation(n, *key, 2.0, second=60)
            for n, key in enumerate(streamed_keys)
        ),
    )
    (tmp_path / "lookup.csv").write_text("Code,Region\nAAA,North\nBBB,West\n")
    write_rows(
        late_dir / "1.parquet",
        schemas.OBSERVATION,
        [make_observation(7, "AAA", 2021, 2.0, 60)],
    )
    assert main(["reclassify", path], spark) == SUCCEEDED
    assert main(["backfill", path, str(late_dir)], spark) == SUCCEEDED
    assert main(["refresh", path], spark) == BAD_SETTINGS
    assert main(["catch-up", path, str(late_dir)], spark) == BAD_SETTINGS

    write_and_stream(
        "older",
        *(make_observation(9, *key, 999.0) for key in [*streamed_keys, ("AAA", 2021)]),
    )
    stored_df = Warehouse(spark, str(tmp_path / "warehouse")).indicators.read()
    assert collect_sorted_rows(stored_df, "region", "value") == [("North", 2.0)] * 3 + [
        ("West", 2.0)
    ]


def test_land_reports_and_audits_failed_request(spark, settings, tmp_path):
    (tmp_path / "2020-2.json").write_text("made up for the test: not JSON")
    assert main(["land", settings(), str(tmp_path / "landing")], spark) == RUN_FAILED
    incomplete_requests = spark.read.parquet(
        str(tmp_path / "warehouse" / "cut_short_requests")
    )
    assert collect_sorted_rows(
        incomplete_requests, "run_id", "stop_page", "stop_reason"
    ) == [(1, 2, "bad_body")]
    events = Warehouse(spark, str(tmp_path / "warehouse")).run_log.read()
    assert collect_sorted_rows(events, "run_id", "status") == [
        (1, "fail"),
        (1, "start"),
    ]


def test_build_and_query_example_tables(spark, settings, tmp_path):
    rows = series("AAA", 2020, [1.0]) + series("BBB", 2020, [4.5])
    Warehouse(spark, str(tmp_path / "warehouse")).import_panel(
        make_panel_df(spark, rows)
    )
    tables = ["region_summary", "leader_gaps"]
    output = str(tmp_path / "output")
    assert (
        main(["build", settings(), str(EXAMPLES_DIR / "sql"), *tables], spark)
        == SUCCEEDED
    )
    sql_args = [
        "SELECT leader, gap FROM leader_gaps",
        "--table",
        "leader_gaps",
        "--output",
        output,
    ]
    assert main(["sql", settings(), *sql_args], spark.newSession()) == SUCCEEDED
    assert collect_sorted_rows(spark.read.parquet(output)) == [
        ("BBB", 0.0),
        ("BBB", 3.5),
    ]


def test_import_example_lookup(spark, tmp_path, capsys):
    command = [
        "import-lookup",
        str(EXAMPLES_DIR / "classification.csv"),
        str(tmp_path / "lookup"),
    ]
    assert main(command, spark) == SUCCEEDED
    assert "8 codes stored" in capsys.readouterr().out


def test_catch_up_and_reclassify(spark, settings, tmp_path):
    landing_dir = tmp_path / "landing"
    write_rows(
        landing_dir / "1.parquet",
        schemas.OBSERVATION,
        [make_observation(1, "AAA", 2024, 12.5)],
    )
    ranked = Warehouse(spark, str(tmp_path / "warehouse")).ranked
    assert main(["catch-up", settings(), str(landing_dir)], spark) == SUCCEEDED
    assert collect_sorted_rows(ranked.read(), "year", "region") == [(2024, "North")]
    (tmp_path / "lookup.csv").write_text("Economy,Code,Region\nA,AAA,West\n")
    assert main(["reclassify", settings()], spark) == SUCCEEDED
    assert collect_sorted_rows(ranked.read(), "year", "region") == [(2024, "West")]


def test_backfill_adds_late_arriving_year(spark, settings, tmp_path):
    landing_dir = tmp_path / "landing"
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.import_panel(make_panel_df(spark, series("AAA", 2010, [1.0, None, 3.0])))
    write_rows(
        landing_dir / "1.parquet",
        schemas.OBSERVATION,
        [make_observation(1, "AAA", 2011, 2.0)],
    )
    assert main(["backfill", settings(), str(landing_dir)], spark) == SUCCEEDED
    assert collect_sorted_rows(warehouse.ranked.read(), "value") == [
        (1.0,),
        (2.0,),
        (3.0,),
    ]


def test_stream_rejects_database_it_would_leave_stale(spark, settings, tmp_path):
    path = settings(database={"url": "jdbc:postgresql://db.example.org/x"})
    assert main(["stream", path, str(tmp_path)], spark) == BAD_SETTINGS


def test_land_continues_obs_id_sequence_across_runs(spark, settings, tmp_path):
    landing_dir = str(tmp_path / "landing")
    assert [main(["land", settings(), landing_dir], spark) for _ in range(2)] == [
        SUCCEEDED
    ] * 2
    actual = collect_sorted_rows(
        spark.read.parquet(landing_dir), "obs_id", "countryiso3code"
    )
    assert actual == [(1, "AAA"), (2, "BBB"), (3, "AAA"), (4, "BBB")]


def test_runs_named_query(spark, tmp_path, capsys):
    data_dir = write_tables(tmp_path, run_log=[make_event(41, "start", 0)])
    assert main(["query", "next_run_id", data_dir], spark) == SUCCEEDED
    assert "42" in capsys.readouterr().out


@pytest.mark.parametrize(
    "change",
    [
        {"extract": {"extract_type": "partial"}},
        {"extract": {"incremental_column": "value"}},
        {"config": {"date_range": "2021:2019"}},
        {"config": {}},
        {"source": {"url": "a", "saved_pages": "b"}},
        {"source": {"url": "a", "atempts": 3}},
        {"warehouse": None},
    ],
)
def test_invalid_settings_fail_fast(spark, settings, tmp_path, change):
    assert main(["refresh", settings(**change)], spark) == BAD_SETTINGS
    assert not (tmp_path / "warehouse").exists()


def test_rejects_missing_settings_file(spark, tmp_path):
    assert main(["refresh", str(tmp_path / "absent.yaml")], spark) == BAD_SETTINGS


def make_fake_session(master: str, conf: dict):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


def test_cluster_requires_shared_checkpoint_dir():
    session, checkpoint_dirs = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert [get_shared_folder(session)] == checkpoint_dirs == ["hdfs:///shared"]
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session("yarn", {})[0])
