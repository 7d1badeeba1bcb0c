"""Version selection for figures that repeated polling has ingested many times.

Versions are ordered by fetch time, then by observation ID. Selection uses aggregates rather than
windows, so a figure with many versions is partially aggregated before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions.numbers import is_finite
from macropanel.functions.periods import is_year
from macropanel.operators.cleaning import add_region, normalize_records
from macropanel.schemas import BY_FIGURE, FIGURE_KEY

VERSION_ORDER = ("fetched_at", "obs_id")

# Panel columns that can differ between versions of a figure.
DETAIL_COLUMNS = ("country_name", "indicator_value", "value", "region")


def version(*columns: str | Column) -> Column:
    """Build a struct that sorts in version order, with `columns` as its payload."""
    return F.struct(*VERSION_ORDER, *columns)


def select_well_formed(observations: DataFrame, *extra_columns: str) -> DataFrame:
    """Select observations with an indicator, a year and a finite value, renamed to panel columns."""
    is_well_formed = (
        F.col("indicator.id").isNotNull() & is_year("date") & is_finite("value")
    )
    return normalize_records(
        observations.filter(is_well_formed), *VERSION_ORDER, *extra_columns
    )


def select_valid_versions(
    observations: DataFrame, economies: DataFrame, *extra_columns: str
) -> DataFrame:
    """Select well-formed observations whose country code is in `economies`, adding the region."""
    return add_region(select_well_formed(observations, *extra_columns), economies)


def get_latest_versions(versions: DataFrame, *columns: str) -> DataFrame:
    """Return the key, version order columns and `columns` of each figure's latest version."""
    latest = versions.groupBy(*BY_FIGURE).agg(F.max(version(*columns)).alias("newest"))
    return latest.select(*FIGURE_KEY, "newest.*")


def get_first_and_last_versions(versions: DataFrame) -> DataFrame:
    """Return each figure's earliest and latest versions as `version` structs `first` and `last`."""
    return versions.groupBy(*BY_FIGURE).agg(
        F.min(version("value")).alias("first"), F.max(version("value")).alias("last")
    )
