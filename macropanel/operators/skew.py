"""Hot key detection and skew-aware repartitioning, aggregation and lookup joins."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from macropanel.functions.numbers import literal_array
from macropanel.runtime import (
    BROADCAST_BYTES,
    HOT_GROUP_ROWS,
    TASK_ROWS,
    checkpoint_reliably,
    repartition_by_keys,
    setting,
    get_shuffle_partitions,
    estimate_num_partitions,
)

_WORD_BYTES = 8
_HASH_ENTRY_BYTES = 48
_HOT_PER_TASK = 4

# Expected sample count for a group at the threshold, which estimates its size to within about 3%.
_SAMPLES_AT_THRESHOLD = 1000


class GroupSizes(NamedTuple):
    """A table's `total` row count and the row counts of its `hot` groups, keyed by `group_hash`."""

    total: int
    hot: dict[int, int]


def group_hash(keys: Sequence[str]) -> Column:
    """Return a 64-bit hash of the key. A collision only makes a small group count as hot."""
    return F.xxhash64(F.lit(0), *keys)


def estimate_group_sizes(
    df: DataFrame, keys: Sequence[str], row_weight: int = 1
) -> GroupSizes:
    """Estimate the row counts of the table and of the groups that are too large for one task.

    The estimates only affect partitioning, so they come from a sample, which avoids shuffling the
    many small groups. Only the largest groups are returned, up to four per shuffle partition. Any
    other group has less than a quarter of an average task's rows and cannot cause a straggler.
    `row_weight` is the potential byte size of a row, as a multiple of a typical row's.
    """
    spark = df.sparkSession
    threshold = setting(spark, HOT_GROUP_ROWS) / row_weight
    fraction = _SAMPLES_AT_THRESHOLD / max(
        min(threshold, setting(spark, TASK_ROWS)), _SAMPLES_AT_THRESHOLD
    )
    largest_groups = (
        df.sample(fraction, seed=0)
        .select(group_hash(keys).alias("hash"))
        .rollup("hash")
        .count()
        .filter(F.col("hash").isNull() | (F.col("count") > threshold * fraction))
        .orderBy(F.desc("count"), "hash")
    )

    def collect_sizes(limit: int) -> GroupSizes:
        counts = {
            group: round(count / fraction)
            for group, count in largest_groups.take(1 + limit)
        }
        return GroupSizes(counts.pop(None, 0), counts)

    limit = _HOT_PER_TASK * get_shuffle_partitions(spark)
    sizes = collect_sizes(limit)
    scaled_limit = _HOT_PER_TASK * estimate_num_partitions(spark, sizes.total)
    return (
        collect_sizes(scaled_limit) if len(sizes.hot) == limit < scaled_limit else sizes
    )


def find_hot_groups(
    df: DataFrame, keys: Sequence[str], row_weight: int = 1
) -> dict[int, int]:
    """Return only the `hot` groups from `estimate_group_sizes`."""
    return estimate_group_sizes(df, keys, row_weight).hot


def group_sizes_from_counts(
    spark: SparkSession, sizes: Mapping[int, int]
) -> GroupSizes:
    """Build the equivalent of `estimate_group_sizes` from known row counts of all groups."""
    threshold = setting(spark, HOT_GROUP_ROWS)
    total = sum(sizes.values())
    num_partitions = max(
        get_shuffle_partitions(spark), estimate_num_partitions(spark, total)
    )
    largest_groups = Counter(sizes).most_common(_HOT_PER_TASK * num_partitions)
    return GroupSizes(
        total, {group: size for group, size in largest_groups if size > threshold}
    )


def repartition_with_salt(
    df: DataFrame,
    keys: Sequence[str],
    row_key: Sequence[str],
    hot_groups: Mapping[int, int],
    total: int = 0,
) -> DataFrame:
    """Repartition by `keys`, salting `hot_groups` into buckets of half a task's rows.

    If the `total` row count is given, the number of partitions scales with it.
    """
    spark = df.sparkSession
    num_partitions = max(
        get_shuffle_partitions(spark), estimate_num_partitions(spark, total)
    )
    if not hot_groups:
        return df.repartition(num_partitions, *keys)
    bucket_size = (
        max(setting(spark, HOT_GROUP_ROWS), sum(hot_groups.values()) / num_partitions)
        / 2
    )
    counts = literal_array(
        (math.ceil(size / bucket_size) for size in hot_groups.values()), "int"
    )
    buckets_by_hash = F.map_from_arrays(literal_array(hot_groups, "long"), counts)
    num_buckets = F.try_element_at(buckets_by_hash, group_hash(keys))
    return df.repartition(
        num_partitions, *keys, F.pmod(F.xxhash64(*row_key), num_buckets)
    )


def aggregate_small_groups(
    df: DataFrame, keys: Sequence[str], row_key: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Run a sort-based `groupBy(keys).agg(...)` over mostly small groups.

    Spark's partial aggregation would sort every input split while barely reducing the shuffle.
    Instead, a large table is repartitioned first, so only partitions of bounded size are sorted.
    Hot groups are also partitioned by `row_key` and partially aggregated.
    """
    total, hot_groups = estimate_group_sizes(df, keys)
    if not (num_partitions := estimate_num_partitions(df.sparkSession, total)):
        return df.groupBy(*keys).agg(*aggregates)
    is_hot = group_hash(keys).isin(list(hot_groups))
    parts = [repartition_by_keys(df.filter(~is_hot), num_partitions, *keys)]
    if hot_groups:
        num_hot_partitions = estimate_num_partitions(
            df.sparkSession, sum(hot_groups.values())
        )
        parts.append(
            repartition_by_keys(df.filter(is_hot), num_hot_partitions, *keys, *row_key)
        )
    return reduce(
        lambda a, b: a.union(b),
        (part.groupBy(*keys).agg(*aggregates) for part in parts),
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Scan `df` to check whether its size as a hash table is within the broadcast threshold."""
    widths = [_byte_width(df[field.name], field.dataType) for field in df.schema]
    size_bytes = df.agg(F.sum(reduce(add, widths) + _HASH_ENTRY_BYTES)).first()[0] or 0
    return size_bytes <= setting(df.sparkSession, BROADCAST_BYTES)


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to `df` if its measured size is within the broadcast threshold."""
    return F.broadcast(df) if fits_broadcast(df) else df


class Lookup:
    """A lookup table with one row per join key. Its size is measured once.

    A table within the broadcast threshold is broadcast. A larger one uses a shuffle join, with
    each hot key salted across all tasks and its lookup row replicated for every salt value.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str]):
        self.table = table
        self.keys = list(keys)
        self.is_small = fits_broadcast(table)

    @classmethod
    def stored(cls, table: DataFrame, keys: Sequence[str]) -> Lookup:
        """Create a checkpointed lookup, so sizing and joining do not recompute a costly table."""
        return cls(checkpoint_reliably(table), keys)

    def join(self, df: DataFrame, how: str = "inner", row_weight: int = 1) -> DataFrame:
        """Join with `df` as the left side. Supports inner, left, left_semi and left_anti joins."""
        if self.is_small:
            return df.join(F.broadcast(self.table), self.keys, how)
        return salted_join(df, self.table, self.keys, how, row_weight)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    row_weight: int = 1,
) -> DataFrame:
    """Join to a large table with one row per key, salting each hot key across all tasks.

    `row_weight` is passed to `find_hot_groups`. A streaming DataFrame is not salted because its
    key distribution cannot be measured.
    """
    hot_groups = {} if df.isStreaming else find_hot_groups(df, keys, row_weight)
    if not hot_groups:
        return df.join(lookup, list(keys), how)

    is_hot = group_hash(keys).isin(list(hot_groups))
    num_salts = F.when(is_hot, 4 * get_shuffle_partitions(df.sparkSession)).otherwise(1)
    # Salting by input partition ID separates even identical rows and is stable across task retries.
    salted_df = df.withColumn("_salt", F.spark_partition_id() % num_salts)
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")


def join_lookup(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a single-use `Lookup`."""
    return Lookup(lookup, keys).join(df, how)


def _byte_width(column: Column, dtype: DataType) -> Column:
    slot = F.lit(_WORD_BYTES).cast("long")
    if isinstance(dtype, (StringType, BinaryType)):
        return slot + F.coalesce(F.octet_length(column) + _WORD_BYTES, F.lit(0))
    if isinstance(dtype, StructType):
        return reduce(
            add, (_byte_width(column[f.name], f.dataType) for f in dtype), slot
        )
    if isinstance(dtype, ArrayType):
        item_bytes = F.aggregate(
            column, slot, lambda acc, x: acc + _byte_width(x, dtype.elementType)
        )
        return slot + F.coalesce(item_bytes, F.lit(0))
    if isinstance(dtype, MapType):
        key_bytes = _byte_width(F.map_keys(column), ArrayType(dtype.keyType))
        return key_bytes + _byte_width(F.map_values(column), ArrayType(dtype.valueType))
    return slot
