"""A keyed table stored as plain partitioned Parquet, readable by any Spark job."""

from __future__ import annotations

import posixpath
import re
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from macropanel import files, schemas
from macropanel.operators.skew import (
    GroupSizes,
    group_hash,
    group_sizes_from_counts,
    estimate_group_sizes,
    aggregate_small_groups,
    repartition_with_salt,
)
from macropanel.runtime import concurrently, create_local_dataframe

# Characters that Spark percent-encodes in partition folder names, and its placeholder for "".
_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")
_EMPTY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Low estimate of the on-disk row size. It only affects how many tasks rewrite a partition.
_STORED_ROW_BYTES = 16


class _AffectedPartition(NamedTuple):
    """The folder, `group_hash` and incoming row count of a partition affected by a write."""

    folder: str
    hash: int
    rows: int


@dataclass(frozen=True)
class ParquetTable:
    """A Parquet table with unique `keys`, partitioned by `partition_by`.

    Partition columns must be non-null and determined by the key. A write becomes visible when its
    Spark job commits, so a failed or cancelled job leaves the table unchanged. Each scope (see
    `only`) allows one writer at a time. Keys are not validated here: see `loading.load`.
    """

    spark: SparkSession
    path: str
    schema: StructType
    keys: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    scope: tuple[str, ...] | None = None
    expected: Mapping[tuple, int] | None = None

    def only(self, *values: str) -> ParquetTable:
        """Return a copy scoped to the given values of the first partition column.

        Rows written through the copy must belong to that scope.
        """
        return replace(self, scope=values)

    def expecting(self, row_counts: Mapping[tuple, int]) -> ParquetTable:
        """Return a copy with a batch's precomputed row counts, keyed by `partition_by` values.

        This saves a scan when writing. The entire upsert fails if any row belongs to a partition
        missing from `row_counts`.
        """
        return replace(self, expected=row_counts)

    def read(self) -> DataFrame:
        """Read the current rows using the declared schema. A missing table reads as empty."""
        return self._read(self._own_folders())

    def as_stored(self) -> DataFrame:
        """Read a table scoped with `only`, using the schema of its files."""
        if not (folders := self._own_folders()):
            return self.read()
        file_schema = self.spark.read.parquet(*folders).schema
        partition_schema = schemas.subset(self.schema, self.partition_by[0])
        reader = self.spark.read.schema(
            schemas.struct(file_schema, partition_schema)
        ).option("basePath", self.path)
        return reader.parquet(*folders).fillna("", partition_schema.names)

    def read_near(self, df: DataFrame) -> DataFrame:
        """Read only the partitions that could share a key with `df`, without listing the others."""
        return self._read(
            self._present(partition.folder for partition in self._touched(df))
        )

    def append(self, df: DataFrame) -> None:
        """Append rows with new keys."""
        clustered_df = self._clustered(df)
        if self.scope is not None and len(self.scope) == 1:
            # Appends stage files under the output path, so each scope needs its own output path.
            scope_col, *subpartition_cols = self.partition_by
            clustered_df.drop(scope_col).write.parquet(
                self._folder(self.scope[0]), "append", subpartition_cols
            )
        else:
            clustered_df.write.parquet(self.path, "append", list(self.partition_by))

    def upsert(self, df: DataFrame, newer_by: Sequence[str] = ()) -> None:
        """Insert new keys and fully replace matching rows, rewriting only affected partitions.

        With `newer_by`, an existing row is only replaced by one that is greater in those columns.
        `df` is read more than once, so it should be materialised or checkpointed.
        """
        df = df.select(*self.schema.names)
        affected_partitions = self._touched(df)
        if self.expected is not None:
            df = self._confined(df, affected_partitions)
        existing_folders = self._present(
            partition.folder for partition in affected_partitions
        )
        existing_df = self._read(existing_folders)
        if newer_by:
            value_cols = [
                name
                for name in self.schema.names
                if name not in (*self.keys, *newer_by)
            ]
            latest_record = F.max(F.struct(*newer_by, *value_cols)).alias("newest")
            latest_df = aggregate_small_groups(
                existing_df.unionByName(df), self.keys, newer_by, latest_record
            )
            merged_df = latest_df.select(*self.keys, "newest.*")
        elif existing_folders:
            incoming_keys_df = df.select(
                *[F.col(key).alias(f"_new_{key}") for key in self.keys]
            )
            join_condition = [
                F.col(key).eqNullSafe(F.col(f"_new_{key}")) for key in self.keys
            ]
            merged_df = existing_df.join(
                incoming_keys_df, join_condition, "left_anti"
            ).unionByName(df)
        else:
            merged_df = df
        row_estimates = {
            folder: files.size(self.spark, folder) // _STORED_ROW_BYTES
            for folder in existing_folders
        }
        sizes = group_sizes_from_counts(
            self.spark,
            {
                p.hash: p.rows + row_estimates.get(p.folder, 0)
                for p in affected_partitions
            },
        )
        self.replace_partitions(self._clustered(merged_df, sizes), cluster=False)

    def overwrite(self, df: DataFrame, cluster: bool = True) -> None:
        """Replace the table's contents with `df`. Pass `cluster=False` to preserve row order.

        New rows are written first and stale partitions are truncated afterwards, so the table
        is never missing during the overwrite.
        """
        sentinel_files = self._one_file_per_partition()
        self.replace_partitions(df, cluster)
        stale_folders = map(posixpath.dirname, self._present(sentinel_files))
        prefix = f"{self.partition_by[-1]}="
        stale_partitions = [
            f for f in stale_folders if posixpath.basename(f).startswith(prefix)
        ]

        def truncate_partition(folder: str) -> None:
            if not self._read([folder]).isEmpty():
                self._empty(self.schema, folder)

        concurrently(self.spark, truncate_partition, stale_partitions)

    def reshape(self, df: DataFrame) -> None:
        """Overwrite a table scoped with `only`, using the schema of `df`, not the declared one.

        The table must have a single partition column, which `df` may omit if the scope is one
        partition. Empty partitions are also written with the new schema.
        """
        (partition_col,) = self.partition_by
        if partition_col not in df.columns:
            (value,) = self.scope
            df = df.withColumn(partition_col, F.lit(value))
        folders = map(self._folder, self.scope)
        old_files = {
            folder: files.find_parquet_file(self.spark, folder) for folder in folders
        }
        self._write_over(df)

        def is_stale_or_missing(folder: str) -> bool:
            old_file = old_files[folder]
            is_stale = old_file is not None and files.exists(self.spark, old_file)
            return is_stale or not files.exists(self.spark, folder)

        concurrently(
            self.spark,
            partial(self._empty, df.schema),
            filter(is_stale_or_missing, old_files),
        )

    def replace_partitions(self, df: DataFrame, cluster: bool = True) -> None:
        """Overwrite the partitions present in `df`, leaving the others unchanged.

        Pass `cluster=False` to skip the shuffle if the rows are already clustered by partition.
        """
        if not self.partition_by:
            # Spark deletes an unpartitioned target before computing the replacement data.
            raise ValueError(
                f"{self.path} has no partitions, so it can only be appended to"
            )
        self._write_over(
            self._clustered(df) if cluster else df.select(*self.schema.names)
        )

    def _write_over(self, df: DataFrame) -> None:
        writer = df.write.option("partitionOverwriteMode", "dynamic")
        writer.parquet(self.path, "overwrite", list(self.partition_by))

    def _one_file_per_partition(self) -> list[str]:
        """Return one sentinel file per partition.

        Partitions are overwritten in full, so a surviving file means its partition is unchanged.
        """
        paths = map(unquote, self.read().inputFiles())
        return list({posixpath.dirname(path): path for path in paths}.values())

    def _clustered(self, df: DataFrame, sizes: GroupSizes | None = None) -> DataFrame:
        """Repartition `df` to write one file per table partition, or several for a hot partition.

        Partition sizes are estimated from `df` unless provided by `sizes` or `expected`.
        """
        df = df.select(*self.schema.names)
        if not self.partition_by:
            return df.hint("rebalance")
        if sizes is None and self.expected is None:
            sizes = estimate_group_sizes(df, self.partition_by)
        elif sizes is None:
            sizes = group_sizes_from_counts(
                self.spark, {p.hash: p.rows for p in self._touched(df)}
            )
        row_key = self.keys or self.schema.names
        return repartition_with_salt(
            df, self.partition_by, row_key, sizes.hot, sizes.total
        )

    def _empty(self, schema: StructType, folder: str) -> None:
        empty_df = create_local_dataframe(self.spark, [], schema).drop(
            *self.partition_by
        )
        empty_df.write.parquet(folder, "overwrite")

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not folders:
            return create_local_dataframe(self.spark, [], self.schema)
        df = (
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*folders)
        )
        # Empty strings and nulls share a folder name, and partition values are never null.
        string_cols = [
            c
            for c in self.partition_by
            if isinstance(self.schema[c].dataType, StringType)
        ]
        return df.fillna("", string_cols).select(*self.schema.names)

    def _touched(self, df: DataFrame) -> list[_AffectedPartition]:
        partition_cols = [F.col(column).cast("string") for column in self.partition_by]
        if self.expected is None:
            counts_df = df.groupBy(*self.partition_by).count()
        else:
            schema = StructType([self.schema[column] for column in self.partition_by])
            expected_counts = [
                (*values, count) for values, count in self.expected.items()
            ]
            counts_df = create_local_dataframe(
                self.spark, expected_counts, schema.add("count", schemas.LONG)
            )
        partition_stats = counts_df.select(
            group_hash(self.partition_by), "count", *partition_cols
        ).collect()
        return [
            _AffectedPartition(self._folder(*values), hash_, count)
            for hash_, count, *values in partition_stats
        ]

    def _confined(
        self, df: DataFrame, partitions: Sequence[_AffectedPartition]
    ) -> DataFrame:
        """Fail on any row outside `partitions`, since it would overwrite an unread partition."""
        column = self.partition_by[-1]
        is_expected = group_hash(self.partition_by).isin([p.hash for p in partitions])
        error_expr = F.raise_error(
            F.lit(f"a row for {self.path} lies in an uncounted partition")
        )
        return df.withColumn(
            column, F.when(is_expected, F.col(column)).otherwise(error_expr)
        )

    def _own_folders(self) -> list[str]:
        return self._present(
            [self.path] if self.scope is None else map(self._folder, self.scope)
        )

    def _present(self, paths: Iterable[str]) -> list[str]:
        return [path for path in paths if files.exists(self.spark, path)]

    def _folder(self, *values: str) -> str:
        """Return the folder path for the given values of the leading partition columns."""
        partition_spec = zip(
            self.partition_by, map(_escape_partition_value, values), strict=False
        )
        return "/".join([self.path, *map("=".join, partition_spec)])


def _escape_partition_value(value: str) -> str:
    return (
        _ESCAPE_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", value)
        or _EMPTY_PARTITION
    )


def write_result(df: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write `df` as Parquet and read it back. Fail if `path` already exists."""
    df.write.parquet(path, "errorifexists", list(partition_by))
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
