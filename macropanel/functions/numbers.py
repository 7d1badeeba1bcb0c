"""Numeric expressions that return null instead of raising when a result is undefined."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Differences below this are floating-point noise.
ZERO_TOLERANCE = 1e-9


def is_reported(value: str) -> Column:
    """Return whether the value is neither null nor NaN. The result is never null."""
    return F.col(value).isNotNull() & ~F.isnan(value)


def is_finite(value: str) -> Column:
    """Return whether the value is finite. NaN gives false, as Spark orders it above infinity."""
    return F.abs(F.col(value)) < float("inf")


def snap_to_zero(column: Column) -> Column:
    """Replace values within `ZERO_TOLERANCE` of zero with exactly zero."""
    return F.when(F.abs(column) <= ZERO_TOLERANCE, 0.0).otherwise(column)


def spread(value: str) -> Column:
    """Return an aggregate expression for the range (max minus min)."""
    return F.max(value) - F.min(value)


def pearson(x: str, y: str) -> Column:
    """Return a Pearson correlation aggregate. Unlike `corr`, it won't raise on constant input."""
    return snap_to_zero(
        F.try_divide(F.covar_pop(x, y), F.stddev_pop(x) * F.stddev_pop(y))
    )


def literal_array(numbers: Iterable[float], element_type: str = "double") -> Column:
    """Build an array literal, sending all elements to the JVM in a single call."""
    text = ",".join(str(number) for number in numbers)
    return F.split(F.lit(text), ",").cast(f"array<{element_type}>")
