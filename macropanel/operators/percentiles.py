"""Exact percentiles of low-cardinality columns, such as integer durations."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from macropanel.operators.windows import group_total, running_sum, with_window
from macropanel.runtime import checkpoint_reliably


def group_value_counts(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> GroupedData:
    """Return each group's distinct values with their `count`, for aggregates like `percentile`."""
    histogram = checkpoint_reliably(df.groupBy(*group_cols, value_col).count())
    measures = {"up_to": running_sum("count"), "of": group_total("count")}
    return with_window(
        histogram, group_cols, F.col(value_col), [value_col], **measures
    ).groupBy(*group_cols)


def percentile(value_col: str, percent: int) -> Column:
    """Aggregate to the smallest value with at least `percent`% of the rows at or below it."""
    return F.min(
        F.when(100 * F.col("up_to") >= percent * F.col("of"), F.col(value_col))
    )
