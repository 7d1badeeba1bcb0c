"""Helpers for building small test inputs and comparing results against reference SQL."""

from __future__ import annotations

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from macropanel import schemas
from macropanel.indicators import GDP
from macropanel.runtime import BROADCAST_BYTES, HOT_GROUP_ROWS
from macropanel.sources.tables import TABLE_SCHEMAS

EPOCH = datetime(2024, 1, 1, tzinfo=timezone.utc)

# Force small inputs through the large-scale code paths: sliced windows and salted joins.
LARGE_SCALE_CONF = {HOT_GROUP_ROWS: 4, BROADCAST_BYTES: 0}


def at(seconds: float) -> datetime:
    return EPOCH + timedelta(seconds=seconds)


def make_df(spark: SparkSession, schema: StructType, rows: list[dict]) -> DataFrame:
    """Create a DataFrame from dicts, filling missing fields with null."""
    return spark.createDataFrame(
        pa.Table.from_pylist(rows, to_arrow_schema(schema)), schema
    )


def make_panel_df(spark: SparkSession, rows: list[dict]) -> DataFrame:
    return make_df(spark, schemas.PANEL, rows)


def write_rows(path: Path, schema: StructType, rows: list[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return str(path)


def write_tables(data_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables to `data_dir`. Tables that are not given are written empty."""
    for name, schema in TABLE_SCHEMAS.items():
        write_rows(data_dir / f"{name}.parquet", schema, tables.get(name, []))
    return str(data_dir)


def make_figure(
    code, year, value, region="North", indicator_id=GDP.id, **overrides
) -> dict:
    key = {"indicator_id": indicator_id, "year": year, "country_code": code}
    return {**key, "value": value, "region": region, **overrides}


def series(code, first_year, values, **overrides) -> list[dict]:
    """Build figures for consecutive years, skipping years whose value is None."""
    year_values = enumerate(values, first_year)
    return [
        make_figure(code, year, value, **overrides)
        for year, value in year_values
        if value is not None
    ]


def make_record(code, date, value, indicator_id=GDP.id, name=None) -> dict:
    return {
        "indicator": {"id": indicator_id, "value": "a label"},
        "country": {"id": "ZZ", "value": name or f"Land of {code}"},
        "countryiso3code": code,
        "date": None if date is None else str(date),
        "value": value,
    }


def make_observation(obs_id, code, date, value, second=0, **overrides) -> dict:
    timestamps = {"fetched_at": at(second), "landed_at": at(second)}
    return {
        "obs_id": obs_id,
        **timestamps,
        **make_record(code, date, value),
        **overrides,
    }


def make_response_body(records: list[dict] | None, **header) -> str:
    return json.dumps([header, records])


def make_request_pages(request_id, year, *bodies, indicator_id=GDP.id) -> list[dict]:
    """Build a request's pages, numbered from 1.

    Each item in `bodies` is a list of records, a raw body, a (status, body) tuple, or None for a
    missing page.
    """
    pages = []
    for page, body in enumerate(bodies, 1):
        if body is not None:
            status, body = body if isinstance(body, tuple) else (200, body)
            pages.append(
                {
                    "request_id": request_id,
                    "page": page,
                    "indicator_id": indicator_id,
                    "request_year": year,
                    "fetched_at": at(page),
                    "status": status,
                    "body": (
                        make_response_body(body) if isinstance(body, list) else body
                    ),
                }
            )
    return pages


def make_event(run_id, status, second, job_name="job", **overrides) -> dict:
    key = {"job_name": job_name, "run_id": run_id}
    return {**key, "status": status, "logged_at": at(second), **overrides}


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps in UTC."""
    table = _sort_table(
        (df.select(*columns) if columns else df).toArrow(), floats_last=False
    )
    return [tuple(row.values()) for row in table.to_pylist()]


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual_df: DataFrame, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, in any row order and within a float tolerance."""
    actual = actual_df.toArrow()
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    actual, expected = _sort_table(actual), _sort_table(expected)
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-9, 1e-9, err_msg=name
            )
        else:
            assert actual[name].to_pylist() == expected[name].to_pylist(), name


def _sort_table(table: pa.Table, floats_last: bool = True) -> pa.Table:
    fields = sorted(
        table.schema, key=lambda f: floats_last and pa.types.is_floating(f.type)
    )
    return table.sort_by([(field.name, "ascending") for field in fields])
