"""Expressions for economy codes and regions. Aggregates such as "World" have no region."""

import string

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel for a missing region in tables written by pandas.
MISSING_REGION = "nan"

# Default income group used in summaries for economies that have none.
UNRATED = "unrated"


def has_region(region_col: str = "region") -> Column:
    """Return true for an individual economy, and false or null for an aggregate."""
    return F.col(region_col) != MISSING_REGION


def region_or_null(region_col: str = "region") -> Column:
    return F.when(has_region(region_col), F.col(region_col))


def normalize_code(code_col: str) -> Column:
    """Normalize a possibly mistyped code by trimming spaces and uppercasing ASCII letters."""
    return F.translate(F.trim(code_col), string.ascii_lowercase, string.ascii_uppercase)
