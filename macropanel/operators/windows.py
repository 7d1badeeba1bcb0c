"""Exact window functions for groups of any size.

Spark evaluates each window partition in a single task, so a year or a job with a third of a
table's rows stalls the stage. `SplitWindow` estimates group sizes first. If all are small it uses
a plain window. Otherwise it splits each hot group into *slices*, consecutive ranges of the
ordering value, and

1. evaluates the window within each slice, in parallel;
2. aggregates one summary row per slice, and derives from these the *carry*, the contribution of
   the other slices (for a rank: the number of preceding rows they contain);
3. combines the local result with the carry.

A very frequent value, such as an index of 100 in its base year, gets its own *level*, which is
salted across several slices by row key. Slice boundaries affect only the load balance between
tasks, never the results. The number of tasks scales with the row count to bound per-task memory.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from macropanel.functions.numbers import literal_array
from macropanel.operators.search import with_bisect_right
from macropanel.operators.skew import (
    GroupSizes,
    fits_broadcast,
    group_hash,
    estimate_group_sizes,
)
from macropanel.runtime import (
    HOT_GROUP_ROWS,
    TASK_ROWS,
    checkpoint_reliably,
    repartition_by_keys,
    setting,
    estimate_num_partitions,
)

_ORDER = "_order"
_LEVEL = "_level"
_SLICE = "_slice"
_CELL = "_cell"
_FIRST = Window.unboundedPreceding
_LAST = Window.unboundedFollowing
_SAMPLES_PER_SLICE = 100
_SLICES_PER_TASK = 32


@dataclass(frozen=True)
class Measure:
    """A window function decomposed for per-slice evaluation.

    `local` evaluates it over the ordered rows of one slice. `summary` aggregates a slice.
    `carry` derives the other slices' contribution from the summaries of a group, and `combine`
    merges that into the local result. `within` lists additional partition columns.
    """

    local: Callable[[WindowSpec], Column]
    summary: Column
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]
    within: tuple[str, ...] = ()


def rank(*within: str) -> Measure:
    """Compute the rank, one plus the number of strictly preceding rows, e.g. 1, 2, 2, 4."""
    return Measure(
        _as_long(F.rank()), F.count("*"), _sum_preceding_levels, _add_carry, within
    )


def mean_rank() -> Measure:
    """Compute the fractional rank, averaging the positions of ties, e.g. 1, 2.5, 2.5, 4."""

    def carry(count: Column, window: WindowSpec) -> Column:
        level_count = F.sum(count).over(window.orderBy(_LEVEL).rangeBetween(0, 0))
        slice_count = F.sum(count).over(window.orderBy(_SLICE).rangeBetween(0, 0))
        return _add_carry(
            (level_count - slice_count) / 2, _sum_preceding_levels(count, window)
        )

    return Measure(
        lambda window: (F.rank().over(window) + F.count("*").over(window)) / 2,
        F.count("*"),
        carry,
        _add_carry,
    )


def position(*within: str) -> Measure:
    """Compute the 1-based row number. Ties are ordered arbitrarily."""
    return Measure(
        _as_long(F.row_number()),
        F.count("*"),
        _sum_preceding_slices,
        _add_carry,
        within,
    )


def running_sum(column: str) -> Measure:
    """Compute the cumulative sum of a non-null column, up to and including the row's `position`."""
    return Measure(
        lambda window: F.sum(column).over(window.rowsBetween(_FIRST, 0)),
        F.sum(column),
        _sum_preceding_slices,
        _add_carry,
    )


def group_size(*within: str) -> Measure:
    return _group_sum(F.count("*"), within)


def group_total(column: str) -> Measure:
    return _group_sum(F.sum(column))


def group_mean(column: str) -> Measure:
    def carry(summary: Column, window: WindowSpec) -> Column:
        return F.try_divide(
            F.sum(summary.total).over(window), F.sum(summary.rows).over(window)
        )

    return Measure(
        lambda window: F.avg(column).over(window.rowsBetween(_FIRST, _LAST)),
        F.struct(F.sum(column).alias("total"), F.count(column).alias("rows")),
        carry,
        _coalesce_carry,
    )


def previous(column: str) -> Measure:
    """Get a non-null column's value in the previous row (lag). The ordering must have no ties."""

    def carry(last_row: Column, window: WindowSpec) -> Column:
        return F.max(last_row).over(window.orderBy(_SLICE).rangeBetween(_FIRST, -1))[
            column
        ]

    return Measure(
        F.lag(column).over, F.max(F.struct(_ORDER, column)), carry, F.coalesce
    )


def lead_value(column: str) -> Measure:
    """Get a non-null column's value in the next row (lead). The ordering must have no ties."""

    def carry(first_row: Column, window: WindowSpec) -> Column:
        following_slices = window.orderBy(F.desc(_SLICE)).rangeBetween(_FIRST, -1)
        return F.min(first_row).over(following_slices)[column]

    return Measure(
        F.lead(column).over, F.min(F.struct(_ORDER, column)), carry, F.coalesce
    )


@dataclass(frozen=True)
class SplitWindow:
    """A window partitioned by `group` and sorted by the numeric `order`, ascending, nulls first.

    `row_key` distinguishes tied rows. `hot` holds the sizes of the groups to slice, keyed by hash.
    `cuts` holds the quantiles of their ordering values, where a frequent value appears repeatedly.
    `tasks` is the number of shuffle partitions, or 0 to let Spark decide.
    """

    group: tuple[str, ...]
    order: Column
    row_key: tuple[str, ...]
    hot: Mapping[int, int]
    cuts: tuple[float, ...] = ()
    tasks: int = 0

    @classmethod
    def fitted_to(
        cls,
        df: DataFrame,
        group: Sequence[str],
        order: Column,
        row_key: Sequence[str],
        max_slices: int | None = None,
        sizes: GroupSizes | None = None,
    ) -> SplitWindow:
        """Fit slice boundaries to `df`. The window remains exact on any other DataFrame.

        `max_slices` defaults to 32 per task that the largest group would fill. All groups share
        the boundaries, so a group with its own value range uses only some of them.
        Group `sizes` are estimated from `df` unless provided.
        """
        total, hot_groups = sizes or estimate_group_sizes(df, group)
        num_partitions = estimate_num_partitions(df.sparkSession, total)
        window = cls(
            tuple(group), order, tuple(row_key), hot_groups, tasks=num_partitions
        )
        if not window.hot:
            return window
        return replace(window, cuts=window._quantiles(df, max_slices))

    def _quantiles(self, df: DataFrame, max_slices: int | None) -> tuple[float, ...]:
        spark = df.sparkSession
        hot_rows = sum(self.hot.values())
        target_slices = math.ceil(4 * hot_rows / setting(spark, HOT_GROUP_ROWS))
        largest_group_tasks = math.ceil(
            max(self.hot.values()) / setting(spark, TASK_ROWS)
        )
        num_slices = min(
            target_slices, max_slices or _SLICES_PER_TASK * largest_group_tasks
        )
        probabilities = literal_array(
            step / num_slices for step in range(1, num_slices)
        )
        # As in Spark's range partitioning, a small sample per slice is enough to set boundaries.
        sample = df.filter(self.is_hot()).sample(
            min(1.0, _SAMPLES_PER_SLICE * num_slices / hot_rows), 0
        )
        cuts = sample.agg(
            F.percentile_approx(self.order, probabilities, 20 * num_slices)
        ).first()[0]
        return tuple(cuts or [0] * num_slices)

    def apply(self, df: DataFrame, **measures: Measure) -> DataFrame:
        """Add a column for each measure. If there are hot groups, `df` is read twice."""
        if not self.hot:
            return self._with_local(df, measures)

        subgroup_keys = sorted(
            {column for measure in measures.values() for column in measure.within}
        )
        cell_keys = [*self.group, *subgroup_keys, _SLICE]
        sliced_df = self._slice(df.withColumn(_ORDER, self.order))
        carry_df = checkpoint_reliably(self._carried(sliced_df, cell_keys, measures))
        combined_columns = {
            name: measure.combine(F.col(name), F.col(f"_carried_{name}"))
            for name, measure in measures.items()
        }
        local_df = self._with_local(
            sliced_df.select(_SLICE, *df.columns), measures, _SLICE
        )
        local_df = local_df.withColumn(_CELL, F.struct(*cell_keys))
        if fits_broadcast(carry_df):
            carry_df = F.broadcast(carry_df)
        else:
            local_df = self._spread(local_df, _CELL)
            carry_df = self._spread(carry_df, _CELL)
        joined_df = local_df.join(carry_df, _CELL, "left")
        return joined_df.withColumns(combined_columns).drop(_SLICE, *carry_df.columns)

    def is_hot(self) -> Column:
        """Return a predicate for rows in the hot groups, which are the ones that get sliced."""
        return group_hash(self.group).isin(list(self.hot))

    def with_slices(
        self, df: DataFrame, level_column: str, slice_column: str
    ) -> DataFrame:
        """Add level and slice columns, for computations that are not expressed as a `Measure`.

        Levels increase with the ordering value, and tied rows share a level. A group that is not
        hot has a single slice.
        """
        if not self.hot:
            single_slice = dict.fromkeys(
                (level_column, slice_column), F.lit(0).cast("long")
            )
            return self._spread(df, *self.group).withColumns(single_slice)
        # The generator blocks predicate pushdown. Otherwise a filter on these columns, which any
        # join on them implies, would inline the binary search and double in size with each step.
        ids = F.struct(
            F.col(_LEVEL).alias(level_column), F.col(_SLICE).alias(slice_column)
        )
        sliced_df = self._slice(df.withColumn(_ORDER, self.order))
        sliced_df = sliced_df.select("*", F.inline(F.array(ids))).drop(
            _ORDER, _LEVEL, _SLICE
        )
        return self._spread(sliced_df, *self.group, slice_column)

    def _spread(self, df: DataFrame, *keys: str) -> DataFrame:
        return repartition_by_keys(df, self.tasks, *keys) if self.tasks and keys else df

    def _with_local(
        self, df: DataFrame, measures: dict[str, Measure], *slice_keys: str
    ) -> DataFrame:
        local_columns = {
            name: measure.local(
                Window.partitionBy(*self.group, *slice_keys, *measure.within).orderBy(
                    _ORDER
                )
            )
            for name, measure in measures.items()
        }
        partitioned_df = self._spread(df, *self.group, *slice_keys)
        return (
            partitioned_df.withColumn(_ORDER, self.order)
            .withColumns(local_columns)
            .drop(_ORDER)
        )

    def _slice(self, df: DataFrame) -> DataFrame:
        """Assign level IDs (even between cut points, odd on one) and slice IDs within each level."""
        cut_counts = Counter(self.cuts)
        max_salts = len(self.cuts) + 1
        order = F.col(_ORDER)
        cut_index = F.col("_cuts_passed")
        cuts = literal_array(cut_counts, df.schema[_ORDER].dataType.simpleString())
        on_cut = order.eqNullSafe(F.get(cuts, cut_index - 1))
        num_salts = F.coalesce(
            F.get(literal_array(cut_counts.values(), "int"), cut_index - 1),
            F.lit(max_salts),
        )
        salt = F.when(on_cut, F.pmod(F.xxhash64(*self.row_key), num_salts)).otherwise(0)
        level = 2 * cut_index - on_cut.cast("long")

        def if_hot(value: Column) -> Column:
            return F.when(F.col("_hot"), value).otherwise(0)

        return (
            with_bisect_right(df, "_cuts_passed", cuts, order, len(cut_counts))
            .withColumn("_hot", self.is_hot())
            .withColumns(
                {_LEVEL: if_hot(level), _SLICE: if_hot(level * max_salts + salt)}
            )
            .drop("_hot", "_cuts_passed")
        )

    def _carried(
        self, sliced_df: DataFrame, cell_keys: list[str], measures: dict[str, Measure]
    ) -> DataFrame:
        """Compute each slice's carry from its group, keyed by a struct for a null-safe join."""
        summaries = (
            sliced_df.filter(self.is_hot())
            .groupBy(*cell_keys, _LEVEL)
            .agg(*[m.summary.alias(f"_summary_{name}") for name, m in measures.items()])
        )
        carry_columns = [
            measure.carry(
                F.col(f"_summary_{name}"),
                Window.partitionBy(*self.group, *measure.within),
            ).alias(f"_carried_{name}")
            for name, measure in measures.items()
        ]
        return summaries.select(F.struct(*cell_keys).alias(_CELL), *carry_columns)


def with_window(
    df: DataFrame,
    group: Sequence[str],
    order: Column,
    row_key: Sequence[str],
    **measures: Measure,
) -> DataFrame:
    """Fit a `SplitWindow` to `df` and add a column for each measure."""
    return SplitWindow.fitted_to(df, group, order, row_key).apply(df, **measures)


def median_of(value_column: str, position_column: str, size_column: str) -> Column:
    """Aggregate to the exact median, given each row's `position` by value and its `group_size`."""
    is_middle = (2 * F.col(position_column) - F.col(size_column)).between(0, 2)
    return F.avg(F.when(is_middle, F.col(value_column)))


def _as_long(window_function: Column) -> Callable[[WindowSpec], Column]:
    return lambda window: window_function.over(window).cast("long")


def _group_sum(aggregate: Column, within: tuple[str, ...] = ()) -> Measure:
    return Measure(
        lambda window: aggregate.over(window.rowsBetween(_FIRST, _LAST)),
        aggregate,
        lambda summary, window: F.sum(summary).over(window),
        _coalesce_carry,
        within,
    )


def _sum_preceding_levels(summary: Column, window: WindowSpec) -> Column:
    return F.sum(summary).over(window.orderBy(_LEVEL).rangeBetween(_FIRST, -1))


def _sum_preceding_slices(summary: Column, window: WindowSpec) -> Column:
    return F.sum(summary).over(window.orderBy(_SLICE).rangeBetween(_FIRST, -1))


def _add_carry(local: Column, carry: Column) -> Column:
    return local + F.coalesce(carry, F.lit(0))


def _coalesce_carry(local: Column, carry: Column) -> Column:
    return F.coalesce(carry, local)
