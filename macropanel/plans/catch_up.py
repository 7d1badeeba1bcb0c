"""Catch-up refresh with a look-back window.

The year-by-year refresh stalls at a year without data and never picks up revisions to stored
years. This job reads the landed observations instead: it loads every year after the high-water
mark and rechecks the last few stored years.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel import schemas
from macropanel.functions.regions import region_or_null
from macropanel.indicators import FIRST_LOAD_YEARS
from macropanel.operators.versions import (
    DETAIL_COLUMNS,
    get_latest_versions,
    select_valid_versions,
)
from macropanel.plans.marks import stored_marks
from macropanel.runtime import checkpoint_reliably
from macropanel.sinks.parquet import ParquetTable
from macropanel.sinks.warehouse import Warehouse

CHANGE_SCHEMA = schemas.struct(
    schemas.PANEL,
    action=schemas.STRING,
    old_value=schemas.DOUBLE,
    changed_at=schemas.TIMESTAMP,
)


def change_table(warehouse: Warehouse) -> ParquetTable:
    """Return the change log: every row a catch-up inserted or updated, with its previous value."""
    return warehouse.table("changes", CHANGE_SCHEMA)


class LookBack:
    """The window a catch-up covers: each table's last `years` stored years and all later ones.

    For an empty table, the window starts at `first_year`.
    """

    def __init__(
        self,
        stored: DataFrame,
        indicator_ids: Sequence[str],
        years: int,
        first_year: int,
    ):
        start_years = dict.fromkeys(indicator_ids, first_year)
        for watermark in stored_marks(stored).collect():
            start_years[watermark.indicator_id] = watermark.max_year + 1 - years
        self._ids_by_start = defaultdict(list)
        for indicator_id, start in start_years.items():
            self._ids_by_start[start].append(indicator_id)

    def compare(
        self, stored: DataFrame, observations: DataFrame, economies: DataFrame
    ) -> DataFrame:
        """Return the merged rows in the window, with the `action` to apply and the `old_value`.

        The bounds are literals, so they are pushed down to both table scans.
        """
        in_window = self._own_years(
            "indicator_id", lambda start: F.col("year") >= start
        )
        # Four-digit years have the same lexicographic and numeric order.
        is_recent = self._own_years(
            "indicator.id", lambda start: F.col("date") >= f"{start:04d}"
        )
        batch = get_latest_versions(
            select_valid_versions(observations.filter(is_recent), economies).filter(
                in_window
            ),
            *DETAIL_COLUMNS,
        )
        merge_inputs = stored.filter(in_window), batch
        return _merge(
            *(df.withColumn("region", region_or_null()) for df in merge_inputs)
        )

    def earlier(self, stored: DataFrame) -> DataFrame:
        """Return the stored rows before the window, with `action` set to "kept"."""
        df = stored.filter(
            self._own_years("indicator_id", lambda start: F.col("year") < start)
        )
        columns = {
            "action": F.lit("kept"),
            "old_value": F.col("value"),
            "region": region_or_null(),
        }
        return df.withColumns(columns)

    def _own_years(
        self, id_column: str, year_predicate: Callable[[int], Column]
    ) -> Column:
        """Build a filter for the covered indicators, using `year_predicate` on each start year."""
        condition = F.lit(False)
        for start, ids in self._ids_by_start.items():
            condition |= F.col(id_column).isin(ids) & year_predicate(start)
        return condition


def record_changes(warehouse: Warehouse, diff_df: DataFrame) -> DataFrame:
    """Append the inserted and updated rows to the change table, and return them for the upsert.

    Logging before the upsert ensures no change goes unrecorded: if the job fails in between, a
    rerun detects the change again.
    """
    changes = diff_df.filter(F.col("action").isin("inserted", "updated"))
    change_table(warehouse).append(
        changes.withColumn("changed_at", F.current_timestamp())
    )
    return changes


def catch_up(
    warehouse: Warehouse,
    observations: DataFrame,
    economies: DataFrame,
    indicator_ids: Sequence[str],
    look_back_years: int = 2,
    first_year: int = FIRST_LOAD_YEARS.first,
) -> DataFrame:
    """Upsert each figure's latest valid version from `observations` into the indicator tables.

    The last `look_back_years` stored years are rechecked, and an empty table starts at
    `first_year`. Returns all resulting rows with the `action` taken and the `old_value`.
    """
    table = warehouse.indicators.only(*indicator_ids)
    stored = table.read()
    look_back = LookBack(stored, indicator_ids, look_back_years, first_year)
    diff_df = checkpoint_reliably(look_back.compare(stored, observations, economies))
    table.upsert(record_changes(warehouse, diff_df))
    return diff_df.unionByName(look_back.earlier(table.read()).select(*diff_df.columns))


def _merge(stored: DataFrame, batch: DataFrame) -> DataFrame:
    join_keys = list(schemas.FIGURE_KEY)
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(old.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(old == new, "unchanged")
        .otherwise("updated")
    )
    return (
        stored.select(*join_keys, F.struct(*DETAIL_COLUMNS).alias("old"))
        .join(
            batch.select(*join_keys, F.struct(*DETAIL_COLUMNS).alias("new")),
            join_keys,
            "full",
        )
        .withColumns(
            {"final": F.coalesce(new, old), "action": action, "old_value": old["value"]}
        )
        .select(*join_keys, "final.*", "action", "old_value")
        .select(*schemas.PANEL.names, "action", "old_value")
    )
