"""Binary search in a sorted array column."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_bisect_right(
    df: DataFrame, output_col: str, sorted_array: Column, value: Column, array_size: int
) -> DataFrame:
    """Add the number of `sorted_array` entries <= `value` as `output_col`; 0 if `value` is null.

    Each search step is a separate projection, which keeps the search in generated code. A fold over
    the array would be interpreted, and would copy the array into every row.
    """
    index = F.col(output_col)
    df = df.withColumn(output_col, F.lit(0))
    for bit in reversed(range(array_size.bit_length())):
        stride = 1 << bit
        can_advance = F.get(sorted_array, index + (stride - 1)) <= value
        df = df.withColumn(output_col, index + F.when(can_advance, stride).otherwise(0))
    return df
