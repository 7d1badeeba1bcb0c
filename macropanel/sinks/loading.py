"""Load batches into keyed tables by insert, upsert or overwrite.

Each batch is validated before writing and is either applied or rejected in full. Duplicate keys
are never silently deduplicated, since there is no way to tell which row is correct.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, fields
from typing import Protocol

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from macropanel import schemas
from macropanel.functions.numbers import is_finite
from macropanel.runtime import concurrently, create_local_dataframe

log = logging.getLogger(__name__)

INSERT = "insert"
UPSERT = "upsert"
OVERWRITE = "overwrite"
APPLIED, EMPTY = "applied", "empty"

LOAD_REPORT = schemas.struct(
    batch_id=schemas.LONG,
    indicator_id=schemas.STRING,
    outcome=schemas.STRING,
    batch_rows=schemas.LONG,
    rows_after=schemas.LONG,
    value_sum_after=schemas.DOUBLE,
)


class KeyedTable(Protocol):
    """Interface for load targets, implemented by `ParquetTable` and `JdbcTable`."""

    keys: tuple[str, ...]

    def read(self) -> DataFrame: ...

    def expecting(self, row_counts: Mapping[tuple, int]) -> KeyedTable: ...

    def read_near(self, df: DataFrame) -> DataFrame: ...

    def append(self, df: DataFrame) -> None: ...

    def upsert(self, df: DataFrame) -> None: ...

    def overwrite(self, df: DataFrame) -> None: ...


class BatchRejectedError(ValueError):
    """Raised when a batch fails validation, before anything is written.

    `reason` is bad_method, null_key, repeated_key or key_exists.
    """

    def __init__(self, reason: str):
        super().__init__(f"batch refused: {reason}")
        self.reason = reason


@dataclass(frozen=True)
class KeyCheck:
    """Counts of rows, null keys and duplicate keys in a batch."""

    rows: int = 0
    null_keys: int = 0
    repeated_keys: int = 0

    @classmethod
    def total(cls, check_rows: Sequence[Row]) -> KeyCheck:
        """Sum rows returned by `check_keys` into a single result."""
        return cls(
            *(sum(row[field.name] for row in check_rows) for field in fields(cls))
        )


def check_keys(df: DataFrame, keys: Sequence[str], *group_cols: str) -> DataFrame:
    """Compute the `KeyCheck` counts for each group defined by `group_cols`."""
    return (
        df.groupBy(*dict.fromkeys([*group_cols, *keys]))
        .count()
        .groupBy(*group_cols)
        .agg(
            F.coalesce(F.sum("count"), F.lit(0)).alias("rows"),
            F.count_if(_any_null(keys)).alias("null_keys"),
            F.count_if(F.col("count") > 1).alias("repeated_keys"),
        )
    )


def load(
    table: KeyedTable,
    batch_df: DataFrame,
    method: str | None,
    key_check: KeyCheck | None = None,
) -> int:
    """Apply a batch and return its row count, or raise `BatchRejectedError` without writing.

    An empty batch is a no-op for every method, so it cannot truncate a table. `batch_df` is read
    more than once. Pass a precomputed `key_check` to skip one of those scans.
    """
    key_check = key_check or KeyCheck(*check_keys(batch_df, table.keys).first())
    if not key_check.rows:
        return 0
    write = {
        INSERT: table.append,
        UPSERT: table.upsert,
        OVERWRITE: table.overwrite,
    }.get(method)
    if write is None:
        raise BatchRejectedError("bad_method")
    if key_check.null_keys:
        raise BatchRejectedError("null_key")
    if key_check.repeated_keys:
        raise BatchRejectedError("repeated_key")
    if (
        method == INSERT
        and table.read_near(batch_df).join(batch_df, list(table.keys), "semi").count()
    ):
        raise BatchRejectedError("key_exists")
    write(batch_df)
    return key_check.rows


def load_queue(
    batches_df: DataFrame,
    staged_df: DataFrame,
    get_table: Callable[[str], KeyedTable],
    control_totals: bool = False,
    serial: bool = False,
) -> DataFrame:
    """Apply pending batches and report each outcome. A rejected batch does not stop the queue.

    A single pass validates the keys of all batches and counts rows per year to size the writes.
    Each indicator's batches are then applied in `batch_id` order. Indicators load concurrently
    unless `serial` is set. With `control_totals`, the report includes the table's row count and
    value sum after every batch, at the cost of one scan per write.
    """
    spark = staged_df.sparkSession
    key_checks_df = check_keys(staged_df, schemas.TABLE_KEY, "batch_id", "year")
    checks_by_batch: dict[int, list[Row]] = defaultdict(list)
    for row in key_checks_df.join(batches_df, "batch_id", "semi").collect():
        checks_by_batch[row.batch_id].append(row)
    queues: dict[str, list[Row]] = defaultdict(list)
    for batch in sorted(batches_df.collect(), key=lambda batch: batch.batch_id):
        queues[batch.indicator_id].append(batch)

    def load_indicator_batches(indicator_id: str) -> list[tuple]:
        table = get_table(indicator_id)
        report = []
        totals = (None, None)
        for batch in queues[indicator_id]:
            yearly_checks = checks_by_batch.get(batch.batch_id, [])
            key_check = KeyCheck.total(yearly_checks)
            row_counts = {(indicator_id, row.year): row.rows for row in yearly_checks}
            outcome = _try_load(
                table.expecting(row_counts), batch, staged_df, key_check
            )
            if control_totals and (outcome == APPLIED or not report):
                totals = _compute_control_totals(table.read())
            report.append(
                (batch.batch_id, indicator_id, outcome, key_check.rows, *totals)
            )
        return report

    reports = concurrently(spark, load_indicator_batches, queues, serial)
    return create_local_dataframe(
        spark, [entry for report in reports for entry in report], LOAD_REPORT
    )


def find_key_violations(
    staged_df: DataFrame, keys: Sequence[str] = schemas.TABLE_KEY
) -> DataFrame:
    """Return the null and duplicate keys that would cause a batch to be rejected.

    `copies` is the key's total row count and `versions` is its distinct row count.
    """
    violation_type = (
        F.when(_any_null(keys), "null_key")
        .when(F.col("versions") == 1, "identical_rows")
        .otherwise("conflicting_rows")
    )
    return (
        staged_df.groupBy(*staged_df.columns)
        .count()
        .groupBy("batch_id", *keys)
        .agg(F.sum("count").alias("copies"), F.count("*").alias("versions"))
        .filter(_any_null(keys) | (F.col("copies") > 1))
        .select(
            "batch_id", *keys, violation_type.alias("problem"), "copies", "versions"
        )
    )


def _try_load(
    table: KeyedTable, batch: Row, staged_df: DataFrame, key_check: KeyCheck
) -> str:
    batch_df = staged_df.filter(F.col("batch_id") == batch.batch_id)
    batch_df = batch_df.withColumn("indicator_id", F.lit(batch.indicator_id))
    try:
        return APPLIED if load(table, batch_df, batch.load_method, key_check) else EMPTY
    except BatchRejectedError as error:
        log.warning("%s (batch %s for %s)", error, batch.batch_id, batch.indicator_id)
        return error.reason


def _compute_control_totals(df: DataFrame) -> Row:
    value_sum = F.sum(F.when(is_finite("value"), F.col("value")))
    return df.agg(F.count("*"), F.coalesce(value_sum, F.lit(0.0))).first()


def _any_null(keys: Sequence[str]) -> Column:
    return F.array_contains(F.array(*[F.col(key).isNull() for key in keys]), True)
