"""Interval overlap detection whose cost scales with the number of overlaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.operators.windows import running_sum, with_window
from macropanel.runtime import checkpoint_reliably

_BLOCK_BITS = 10


def find_overlapping_pairs(
    intervals: DataFrame, group_col: str, key_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Find the unique pairs of time intervals in a group that overlap for a positive duration.

    Returns the columns of the interval that starts first, and the other's with the prefix `later_`.

    With intervals numbered by start time, each one's later matches run from the next number up to
    the last interval that starts before it ends. That range is split into blocks and resolved with
    an equi-join, so non-overlapping pairs are never generated, and the work for an interval that
    spans the whole group is distributed across tasks.
    """
    interval_cols = (key_col, start_col, end_col)
    events = F.array(
        F.struct(F.unix_micros(start_col).alias("at"), F.lit(1).alias("opens")),
        F.struct(F.unix_micros(end_col).alias("at"), F.lit(0).alias("opens")),
    )
    timeline = intervals.filter(F.col(start_col) < F.col(end_col)).select(
        group_col, *interval_cols, F.inline(events)
    )
    # Ends sort before starts at the same timestamp, so adjacent intervals do not match.
    running_counts = with_window(
        timeline,
        [group_col],
        2 * F.col("at") + F.col("opens"),
        [key_col],
        begun=running_sum("opens"),
    )
    numbered = checkpoint_reliably(
        running_counts.groupBy(group_col, *interval_cols).agg(
            F.min("begun").alias("number"), F.max("begun").alias("last_partner")
        )
    )

    first = F.col("number") + 1
    last = F.col("last_partner")
    blocks = F.sequence(
        F.shiftright(first, _BLOCK_BITS), F.shiftright(last, _BLOCK_BITS)
    )
    block_start = F.shiftleft("block", _BLOCK_BITS)
    block_end = block_start + (1 << _BLOCK_BITS) - 1
    match_numbers = F.sequence(F.greatest(first, block_start), F.least(last, block_end))
    earlier_df = (
        numbered.filter(first <= last)
        .withColumn("block", F.explode(blocks))
        .repartition(group_col, "number", "block")
        .select(group_col, *interval_cols, F.explode(match_numbers).alias("number"))
    )
    later_cols = [F.col(name).alias(f"later_{name}") for name in interval_cols]
    later_df = numbered.select(group_col, "number", *later_cols)
    return earlier_df.join(later_df, [group_col, "number"]).drop("number")
