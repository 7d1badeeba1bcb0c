"""Explicit schemas. No schema is inferred, so an empty folder reads as an empty table."""

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `bases`, followed by `fields` as nullable columns."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in fields.items()]
    )


def subset(schema: StructType, *names: str) -> StructType:
    return StructType([schema[name] for name in names])


# A raw record as returned by the API.
RECORD = struct(
    indicator=struct(id=STRING, value=STRING),
    country=struct(id=STRING, value=STRING),
    countryiso3code=STRING,
    date=STRING,
    value=DOUBLE,
    unit=STRING,
    obs_status=STRING,
    decimal=INT,
)

OBSERVATION = struct(
    struct(obs_id=LONG, fetched_at=TIMESTAMP, landed_at=TIMESTAMP), RECORD
)

REQUEST = struct(request_id=LONG, indicator_id=STRING, request_year=INT)

PAGE = struct(
    request_id=LONG,
    page=INT,
    indicator_id=STRING,
    request_year=INT,
    fetched_at=TIMESTAMP,
    status=INT,
    body=STRING,
)

PAGE_ATTEMPT = struct(PAGE, attempt=INT)

# Field order matches the columns of the classification file.
ECONOMY = struct(
    economy=STRING,
    code=STRING,
    region=STRING,
    income_group=STRING,
    lending_category=STRING,
)

CLASS_LINE = struct(file_id=LONG, edition=INT, line_no=INT, line=STRING)

REGISTRY = struct(
    indicator_id=STRING, table_name=STRING, enabled=BOOLEAN, run_order=INT
)

# `indicator_value` is the indicator's label; the numeric measurement is `value`.
EXPORT = struct(
    year=INT,
    country_code=STRING,
    country_name=STRING,
    indicator_id=STRING,
    indicator_value=STRING,
    value=DOUBLE,
)

PANEL = struct(EXPORT, region=STRING)

# Tables written by a streaming job also store the version of each record.
VERSIONED_PANEL = struct(subset(OBSERVATION, "obs_id", "fetched_at"), PANEL)

RANKED = struct(
    indicator_id=STRING,
    year=INT,
    country_code=STRING,
    country_name=STRING,
    region=STRING,
    value=DOUBLE,
    avg_by_year=DOUBLE,
    avg_by_region=DOUBLE,
    rank_by_year=LONG,
    rank_by_region=LONG,
)

LOAD_BATCH = struct(batch_id=LONG, indicator_id=STRING, load_method=STRING)

STAGED_ROW = struct(
    batch_id=LONG,
    year=INT,
    country_code=STRING,
    country_name=STRING,
    indicator_value=STRING,
    value=DOUBLE,
    region=STRING,
)

RUN_EVENT = struct(
    job_name=STRING,
    run_id=LONG,
    logged_at=TIMESTAMP,
    status=STRING,
    config=STRING,
    logs=STRING,
)

# Concurrent runs from the same job invocation share a `cycle_id`.
AUDIT = struct(RUN_EVENT, indicator_id=STRING, rows_loaded=LONG, cycle_id=STRING)

# Keys identifying a row in one indicator's table, a row across all indicators, and a time series.
TABLE_KEY = ("year", "country_code")
FIGURE_KEY = ("indicator_id", "year", "country_code")
SERIES_KEY = ("indicator_id", "country_code")

# The same keys, ordered for grouping and windows. Spark's sorts compare the first column much
# faster than the rest, so the highest-cardinality column goes first.
BY_FIGURE = ("country_code", "year", "indicator_id")
BY_SERIES = ("country_code", "indicator_id")
