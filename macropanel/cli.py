"""Command-line interface. Each command runs once and exits, so a scheduler can invoke it."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from macropanel import catalog, schemas
from macropanel.indicators import YearRange
from macropanel.monitoring import runs as run_reports
from macropanel.plans import statements
from macropanel.plans.config import FULL, JobConfig, SettingsError
from macropanel.plans.exports import ExportsRefresh
from macropanel.plans.job import AuditedJob
from macropanel.plans.landing import Landing
from macropanel.plans.maintenance import Maintenance
from macropanel.plans.refresh import Refresh, progress_report
from macropanel.session import build_session
from macropanel.sinks.audit import Run
from macropanel.sinks.parquet import write_result
from macropanel.sinks.warehouse import Warehouse
from macropanel.sources.classification import LookupRefused, import_lookup, read_lookup
from macropanel.streaming.observations import LiveRefresh

SUCCEEDED, RUN_FAILED, BAD_SETTINGS = 0, 1, 2


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return the process exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s - %(levelname)s - %(message)s")
    logging.getLogger("macropanel").setLevel(logging.INFO)
    spark = spark or build_session(f"macropanel {args.command}")
    try:
        if "settings" in args:
            args.config = JobConfig.from_file(spark, args.settings)
        return args.action(spark, args)
    except (SettingsError, LookupRefused, FileNotFoundError) as error:
        print(f"macropanel: {error}", file=sys.stderr)
        return BAD_SETTINGS


def _refresh(spark: SparkSession, args: argparse.Namespace) -> int:
    """Refresh the base and ranked tables of the configured indicators."""
    config = (
        replace(args.config, extract_type=FULL, years=args.full)
        if args.full
        else args.config
    )
    indicators = config.indicators_of(args.only)
    job = Refresh(spark, config)
    if not args.until_current:
        return _get_exit_code(job.run(indicators))
    runs = job.run_until_current(indicators)
    progress_report(spark, runs).show(len(runs), truncate=False)
    return _get_exit_code(runs)


def _upsert_exports(spark: SparkSession, args: argparse.Namespace) -> int:
    """Upsert one indicator's values for the configured countries."""
    return _get_exit_code(ExportsRefresh(spark, args.config).run())


def _land_observations(spark: SparkSession, args: argparse.Namespace) -> int:
    """Fetch the configured years of every indicator and append them to the landing directory."""
    return _get_exit_code(Landing(spark, args.config).run(args.landing))


def _catch_up(spark: SparkSession, args: argparse.Namespace) -> int:
    """Merge landed observations past each high-water mark or within the lookback window."""
    job = Maintenance(spark, args.config)
    return _get_exit_code(
        job.catch_up(_read_landed_observations(spark, args), args.look_back)
    )


def _backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Backfill missing years within the stored series from landed observations."""
    return _get_exit_code(
        Maintenance(spark, args.config).backfill(_read_landed_observations(spark, args))
    )


def _reclassify(spark: SparkSession, args: argparse.Namespace) -> int:
    """Update the regions of stored rows from the configured classification file."""
    return _get_exit_code(Maintenance(spark, args.config).reclassify())


def _stream(spark: SparkSession, args: argparse.Namespace) -> int:
    """Stream observation files from the landing directory into the tables."""
    config = args.config
    if config.database or config.sql_folder:
        raise SettingsError("a stream keeps no database and reads no sql_folder")
    economies = read_lookup(spark, config.required_classification_path())
    job = LiveRefresh(spark, config.warehouse, economies, config.indicator_ids)
    job.start(args.landing, args.every).awaitTermination()
    return SUCCEEDED


def _run_sql(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a SQL statement against the stored tables, such as gdp and gdp_ranked."""
    warehouse = Warehouse(spark, args.config.warehouse)
    indicators = args.config.indicators
    extra_tables = {
        indicator.ranked_name: warehouse.published(indicator)
        for indicator in indicators
    }
    extra_tables |= {name: warehouse.sql_table(name) for name in args.table}
    panel_df = warehouse.indicators.read()
    parameters = dict(args.param)
    result_df = statements.run_statement(
        panel_df, indicators, args.statement, parameters, extra_tables
    )
    return _output_result(result_df, args)


def _materialize(spark: SparkSession, args: argparse.Namespace) -> int:
    """Rebuild each ranked table from the SQL file of the same name."""
    config = replace(args.config, sql_folder=args.sql_folder)
    if args.create_missing:
        statements.write_ranked_statements(spark, args.sql_folder, config.indicators)
    return _get_exit_code(Maintenance(spark, config).republish())


def _build(spark: SparkSession, args: argparse.Namespace) -> int:
    """Build tables with arbitrary schemas, in order, from SQL files of the same names."""
    warehouse = Warehouse(spark, args.config.warehouse)
    panel_df = warehouse.indicators.read()
    indicators = args.config.indicators
    statements.materialize_tables(
        warehouse, panel_df, args.tables, args.sql_folder, indicators
    )
    return SUCCEEDED


def _import_lookup(spark: SparkSession, args: argparse.Namespace) -> int:
    """Import the code-to-region lookup from classification files with any column layout."""
    print(f"{import_lookup(spark, args.files, args.target).count()} codes stored")
    return SUCCEEDED


def _list_runs(spark: SparkSession, args: argparse.Namespace) -> int:
    """List audited runs, newest first, or only runs that overlapped with a concurrent writer."""
    events_df = AuditedJob(spark, args.config).audit.table.read()
    if args.overlaps:
        return _output_result(
            run_reports.find_concurrent_runs(events_df, across_cycles=True), args
        )
    return _output_result(
        run_reports.runs(events_df).orderBy("started_at", "run_id", ascending=False),
        args,
    )


def _run_query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a named query against a directory of input tables."""
    return _output_result(catalog.queries()[args.name](spark, args.data_dir), args)


def _read_landed_observations(
    spark: SparkSession, args: argparse.Namespace
) -> DataFrame:
    return spark.read.schema(schemas.OBSERVATION).parquet(args.landing)


def _get_exit_code(runs: Sequence[Run]) -> int:
    return RUN_FAILED if any(run.failed for run in runs) else SUCCEEDED


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> int:
    if args.output:
        write_result(result_df, args.output)
    else:
        result_df.show(args.show, truncate=False)
    return SUCCEEDED


def _parse_parameter(text: str) -> tuple[str, object]:
    """Parse `name=value`, decoding the value as JSON and falling back to the raw string."""
    name, value = text.split("=", 1)
    try:
        return name, json.loads(value)
    except ValueError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    settings_parser = argparse.ArgumentParser(add_help=False)
    settings_parser.add_argument(
        "settings", help="the job's YAML or JSON settings file"
    )
    landing_parser = argparse.ArgumentParser(add_help=False)
    landing_parser.add_argument(
        "landing", help="the folder in which Parquet files of observations land"
    )
    output_parser = argparse.ArgumentParser(add_help=False)
    output_parser.add_argument(
        "--output", help="write the whole result to this new Parquet folder"
    )
    output_parser.add_argument(
        "--show", type=int, default=20, help="rows to print otherwise"
    )

    parser = argparse.ArgumentParser(prog="macropanel", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str, action, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=action.__doc__, parents=parents)
        subparser.set_defaults(action=action)
        return subparser

    refresh = add_command("refresh", _refresh, settings_parser)
    refresh.add_argument(
        "--only", nargs="+", default=[], metavar="TABLE", help="skip the others"
    )
    mode_group = refresh.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--until-current", action="store_true", help="repeat while years arrive"
    )
    mode_group.add_argument(
        "--full", type=YearRange.parse, metavar="FIRST:LAST", help="refetch years"
    )
    add_command("exports", _upsert_exports, settings_parser)
    add_command("land", _land_observations, settings_parser, landing_parser)
    catch_up = add_command("catch-up", _catch_up, settings_parser, landing_parser)
    catch_up.add_argument(
        "--look-back", type=int, default=2, help="stored years to recheck"
    )
    add_command("backfill", _backfill, settings_parser, landing_parser)
    add_command("reclassify", _reclassify, settings_parser)
    stream = add_command("stream", _stream, settings_parser, landing_parser)
    stream.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )
    sql = add_command("sql", _run_sql, settings_parser, output_parser)
    sql.add_argument("statement")
    sql.add_argument(
        "--param",
        type=_parse_parameter,
        action="append",
        default=[],
        metavar="NAME=VALUE",
    )
    sql.add_argument(
        "--table", action="append", default=[], help="also read this built table"
    )
    materialize = add_command("materialize", _materialize, settings_parser)
    materialize.add_argument("sql_folder")
    materialize.add_argument(
        "--create-missing", action="store_true", help="add standard files"
    )
    build = add_command("build", _build, settings_parser)
    build.add_argument("sql_folder")
    build.add_argument("tables", nargs="+")
    lookup = add_command("import-lookup", _import_lookup)
    lookup.add_argument(
        "files", help="a CSV file or folder with the columns Code and Region"
    )
    lookup.add_argument("target", help="a new Parquet folder")
    runs = add_command("runs", _list_runs, settings_parser, output_parser)
    runs.add_argument(
        "--overlaps", action="store_true", help="only runs of overlapping cycles"
    )
    query = add_command("query", _run_query, output_parser)
    query_names = sorted(catalog.queries())
    query.add_argument("name", choices=query_names, metavar="name", help="%(choices)s")
    query.add_argument("data_dir")
    return parser
