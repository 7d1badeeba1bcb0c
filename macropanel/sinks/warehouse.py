"""Storage layout for the indicator tables, their ranked tables and the audit trail.

    indicators/indicator_id=ID/year=YYYY/    one indicator's table, partitioned by year
    ranked/indicator_id=ID/                  its ranked table, sorted by year and country code
    tables/_table=NAME/                      a table defined by an analyst's SQL file
    run_log/                                 the audit trail
    _streamed                                marks that a stream has written the indicator tables

Keeping all indicators under one root lets a single Spark job refresh any number of them.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from macropanel import files, schemas
from macropanel.indicators import Indicator
from macropanel.operators.ranking import to_published_table, rank_panel
from macropanel.runtime import new_folder
from macropanel.sinks.audit import AUDIT_KEY
from macropanel.sinks.parquet import ParquetTable

AUDIT_TABLE = "run_log"


@dataclass(frozen=True)
class Warehouse:
    """Provides access to the tables stored under `root`."""

    spark: SparkSession
    root: str

    @classmethod
    def scratch(cls, spark: SparkSession, label: str) -> Warehouse:
        """Return an empty warehouse in the session's shared folder."""
        return cls(spark, new_folder(spark, label))

    @property
    def is_streamed(self) -> bool:
        """Whether the indicator tables have version columns, which every rewrite must preserve."""
        return files.exists(self.spark, f"{self.root}/_streamed")

    def mark_streamed(self) -> None:
        if not self.is_streamed:
            files.create_text_file(self.spark, f"{self.root}/_streamed", "")

    @property
    def indicators(self) -> ParquetTable:
        schema = schemas.VERSIONED_PANEL if self.is_streamed else schemas.PANEL
        return self.table(
            "indicators", schema, schemas.BY_FIGURE, ("indicator_id", "year")
        )

    @property
    def ranked(self) -> ParquetTable:
        return self.table(
            "ranked", schemas.RANKED, schemas.FIGURE_KEY, ("indicator_id",)
        )

    @property
    def run_log(self) -> ParquetTable:
        return self.table(AUDIT_TABLE, schemas.AUDIT, AUDIT_KEY)

    @property
    def sql_tables(self) -> ParquetTable:
        """The tables defined by SQL files, each stored as a partition with its own schema."""
        return self.table(
            "tables", schemas.struct(_table=schemas.STRING), (), ("_table",)
        )

    def sql_table(self, name: str) -> DataFrame:
        return self.sql_tables.only(name).as_stored().drop("_table")

    def table(
        self,
        name: str,
        schema: StructType,
        keys: tuple[str, ...] = (),
        partition_by: tuple[str, ...] = (),
    ) -> ParquetTable:
        return ParquetTable(
            self.spark, f"{self.root}/{name}", schema, keys, partition_by
        )

    def import_panel(
        self, panel_df: DataFrame, indicator_ids: Sequence[str] | None = None
    ) -> None:
        """Seed the indicator tables from an external panel, optionally filtered by indicator."""
        if indicator_ids is not None:
            panel_df = panel_df.filter(F.col("indicator_id").isin(list(indicator_ids)))
        self.indicators.replace_partitions(panel_df)

    def rebuild_ranked(self, indicator_ids: Sequence[str] | None = None) -> None:
        """Rebuild the ranked tables for the given indicators (all by default) in one pass.

        A full rebuild is needed because a new year changes the regional means of all existing rows.
        """
        source, target = self.indicators, self.ranked
        if indicator_ids is not None:
            source = source.only(*indicator_ids)
            target = target.only(*indicator_ids)
        target.overwrite(rank_panel(source.read(), ordered=True), cluster=False)

    def published(self, indicator: Indicator) -> DataFrame:
        """Return the `<name>_ranked` table, with measure columns named after the indicator."""
        return to_published_table(self.ranked.only(indicator.id).as_stored(), indicator)
