"""Clean raw source records into rows of the indicator panel."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from macropanel.functions.numbers import is_reported
from macropanel.functions.periods import is_year, parse_year
from macropanel.functions.regions import normalize_code
from macropanel.operators.skew import Lookup, join_lookup

# Maps the retained source fields to their panel column names.
PANEL_COLUMN_MAPPING = {
    "date": "year",
    "countryiso3code": "country_code",
    "country_value": "country_name",
    "indicator_id": "indicator_id",
    "indicator_value": "indicator_value",
    "value": "value",
}


def flatten(records: DataFrame) -> DataFrame:
    """Flatten struct fields into top-level columns: `country.id` becomes `country_id`.

    Dotted column names already flattened by another tool are renamed the same way.
    """
    columns = []
    for field in records.schema:
        column, name = F.col(f"`{field.name}`"), field.name.replace(".", "_")
        if isinstance(field.dataType, StructType):
            columns += [
                column[child].alias(f"{name}_{child}") for child in field.dataType.names
            ]
        else:
            columns.append(column.alias(name))
    return records.select(*columns)


def select_fields(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Flatten the records and select `extra_cols` and the six panel fields."""
    return flatten(records).select(*extra_cols, *PANEL_COLUMN_MAPPING)


def rename_fields(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(PANEL_COLUMN_MAPPING)


def drop_missing(df: DataFrame) -> DataFrame:
    """Drop rows without a period or a value. Zero and negative values are kept."""
    return df.filter(F.col("year").isNotNull() & is_reported("value"))


def cast_year(df: DataFrame) -> DataFrame:
    """Cast the period to a year. Non-annual periods become null, for the caller to check."""
    return df.withColumn("year", parse_year("year"))


def normalize_records(records: DataFrame, *extra_cols: str) -> DataFrame:
    """Convert records that report a value to the panel's column names and types."""
    return cast_year(drop_missing(rename_fields(select_fields(records, *extra_cols))))


def filter_by_country_name(df: DataFrame, country_names: Sequence[str]) -> DataFrame:
    """Keep rows whose country name exactly matches one of `country_names`."""
    return df.filter(F.col("country_name").isin(list(country_names)))


def deduplicate_economies(economies: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the economy classification into a lookup table keyed by `country_code`."""
    with_code = economies.filter(F.col("code").isNotNull())
    return with_code.select(F.col("code").alias("country_code"), *columns).distinct()


def region_lookup(economies: DataFrame) -> Lookup:
    return Lookup(deduplicate_economies(economies, "region"), ["country_code"])


def add_region(df: DataFrame, economies: DataFrame) -> DataFrame:
    """Add each row's region. Unknown codes are dropped; aggregates are kept with a null region."""
    return region_lookup(economies).join(df).select(*df.columns, "region")


def clean(records: DataFrame, economies: DataFrame) -> DataFrame:
    """Return panel rows, with regions, for records that have a year, a value and a known code."""
    return add_region(normalize_records(records.filter(is_year("date"))), economies)


def clean_countries(records: DataFrame, country_names: Sequence[str]) -> DataFrame:
    """Return panel rows for the given countries, without regions."""
    return filter_by_country_name(
        normalize_records(records.filter(is_year("date"))), country_names
    )


def count_non_annual_records(records: DataFrame) -> int:
    """Count the records that `clean` drops because their date is not a year."""
    return records.filter(~is_year("date")).count()


def find_rejected_observations(
    observations: DataFrame, economies: DataFrame
) -> DataFrame:
    """Return the full observations that `clean` drops, each with the first matching `reason`."""
    known_codes = (
        deduplicate_economies(economies)
        .toDF("countryiso3code")
        .withColumn("listed", F.lit(True))
    )
    reason = (
        F.when(F.col("date").isNull(), "no_date")
        .when(~is_reported("value"), "no_value")
        .when(~is_year("date"), "bad_date")
        .when(F.coalesce("countryiso3code", F.lit("")) == "", "no_code")
        .when(F.col("listed").isNull(), "unknown_code")
    )
    return (
        join_lookup(observations, known_codes, ["countryiso3code"], "left")
        .select(*observations.columns, reason.alias("reason"))
        .filter(F.col("reason").isNotNull())
    )


def recover_quarantined(quarantined: DataFrame, economies: DataFrame) -> DataFrame:
    """Recover observations rejected only for an unknown code that `economies` can now resolve.

    A code is used as is if the classification now lists it; otherwise it is trimmed and uppercased.
    The result is deduplicated by `obs_id` and keeps the original code in `code_as_sent`.
    """
    code_col = "countryiso3code"
    known_codes = Lookup(
        deduplicate_economies(economies)
        .toDF(code_col)
        .withColumn("listed", F.lit(True)),
        [code_col],
    )
    unmatched = quarantined.filter(F.col("reason") == "unknown_code").drop("reason")
    resolved_code = F.when(F.col("listed"), F.col(code_col)).otherwise(
        normalize_code(code_col)
    )
    corrected = known_codes.join(unmatched, "left").withColumns(
        {"code_as_sent": F.col(code_col), code_col: resolved_code}
    )
    return known_codes.join(corrected.drop("listed"), "left_semi").dropDuplicates(
        ["obs_id"]
    )
