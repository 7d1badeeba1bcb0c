"""Streaming jobs over landed observations. None depends on arrival order or drops late data."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel import schemas
from macropanel.functions.numbers import ZERO_TOLERANCE, is_reported
from macropanel.functions.periods import MICROS_PER_DAY, micros_between, utc_day
from macropanel.operators.cleaning import region_lookup
from macropanel.operators.skew import join_lookup
from macropanel.operators.versions import (
    VERSION_ORDER,
    get_first_and_last_versions,
    select_well_formed,
)
from macropanel.runtime import checkpoint_reliably
from macropanel.streaming.job import BatchLog, StreamJob

_ID_BLOCK_BITS = 12
_VERSION_SCHEMA = schemas.subset(schemas.OBSERVATION, "obs_id", "fetched_at")
_PANEL_FIELDS = ("indicator", "country", "countryiso3code", "date", "value")

VERSIONED_RECORD_SCHEMA = schemas.struct(
    _VERSION_SCHEMA, schemas.subset(schemas.RECORD, *_PANEL_FIELDS)
)

ALERT_SCHEMA = schemas.struct(
    indicator_id=schemas.STRING,
    year=schemas.INT,
    country_code=schemas.STRING,
    first_value=schemas.DOUBLE,
    last_value=schemas.DOUBLE,
    first_at=schemas.TIMESTAMP,
    last_at=schemas.TIMESTAMP,
)

ARRIVALS_SCHEMA = schemas.struct(
    fetch_day=schemas.DATE,
    indicator_id=schemas.STRING,
    deliveries=schemas.LONG,
    missing_values=schemas.LONG,
    late_rows=schemas.LONG,
    last_landed_at=schemas.TIMESTAMP,
    fetch_year=schemas.INT,
)


class LiveRefresh(StreamJob):
    """Upserts observations into the indicator tables and rebuilds the affected ranked tables.

    Each row is stored with its version, so a late or duplicate row never overwrites a newer one.
    """

    schema = VERSIONED_RECORD_SCHEMA

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        economies: DataFrame,
        indicator_ids: Sequence[str],
    ):
        super().__init__(spark, output_dir)
        self.regions = region_lookup(economies)
        self.indicator_ids = list(indicator_ids)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_well_formed(
            stream.filter(F.col("indicator.id").isin(self.indicator_ids))
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        versions = checkpoint_reliably(self.regions.join(batch_df))
        counts = versions.groupBy("indicator_id", "year").count().collect()
        partition_sizes = {
            (indicator_id, year): row_count for indicator_id, year, row_count in counts
        }
        if affected_ids := sorted(
            {indicator_id for indicator_id, _ in partition_sizes}
        ):
            self.store.mark_streamed()
            tables = self.store.indicators.only(*affected_ids).expecting(
                partition_sizes
            )
            tables.upsert(versions, newer_by=VERSION_ORDER)
            self.store.rebuild_ranked(affected_ids)

    def result(self) -> DataFrame:
        return self.store.ranked.read()


class CleanAppend(StreamJob):
    """Appends each valid observation exactly once, no matter how late a duplicate arrives.

    Rows are deduplicated against the ids in the output table, avoiding unbounded streaming state.
    """

    schema = VERSIONED_RECORD_SCHEMA

    def __init__(self, spark: SparkSession, output_dir: str, economies: DataFrame):
        super().__init__(spark, output_dir)
        self.regions = region_lookup(economies)
        schema = schemas.VERSIONED_PANEL
        self.rows = BatchLog(self.store, "clean_observations", schema, F.col("obs_id"))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return select_well_formed(stream)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        new_rows = self.regions.join(batch_df).dropDuplicates(["obs_id"])
        if batch_id > 0:
            new_rows = new_rows.join(
                self._ids_stored_near(batch_df, batch_id), "obs_id", "left_anti"
            )
        self.rows.put(new_rows, batch_id)

    def _ids_stored_near(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        """Return previously stored ids that fall in the same `obs_id` blocks as this batch.

        Observation ids increase over time, so most files are skipped and few ids are shuffled.
        """
        block = F.shiftright("obs_id", _ID_BLOCK_BITS).alias("block")
        blocks = checkpoint_reliably(
            batch_df.groupBy(block).agg(F.min("obs_id").alias("lowest"))
        )
        min_id = blocks.agg(F.min("lowest")).first()[0]
        recent_rows = self.rows.since(min_id, before=batch_id)
        return join_lookup(
            recent_rows.select("obs_id", block), blocks, ["block"], "left_semi"
        )

    def result(self) -> DataFrame:
        return self.rows.read()


class RevisionAlerts(StreamJob):
    """Tracks figures whose relative change since their first release exceeds `threshold`.

    State holds the first and last version of each figure whose country code is in the region
    lookup. A micro-batch updates only the keys it contains.
    """

    schema = VERSIONED_RECORD_SCHEMA
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        economies: DataFrame,
        threshold: float = 0.05,
    ):
        super().__init__(spark, output_dir)
        self.regions = region_lookup(economies)
        self.threshold = threshold
        self.alerts = self.store.table(
            "alerts", ALERT_SCHEMA, schemas.FIGURE_KEY, ("year",)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return get_first_and_last_versions(
            self.regions.join(select_well_formed(stream), "left_semi")
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        version_cols = [
            f"{version}.{field}"
            for field in ("value", "fetched_at")
            for version in ("first", "last")
        ]
        # A figure with only one version has no existing alert to clear.
        is_revised = F.col("first") != F.col("last")
        candidates = batch_df.filter(
            is_revised | self._has_moved("first.value", "last.value")
        )
        figures = checkpoint_reliably(
            candidates.select(*schemas.FIGURE_KEY, *version_cols).toDF(
                *ALERT_SCHEMA.names
            )
        )
        new_alerts = figures.filter(self._has_moved("first_value", "last_value"))
        years = figures.agg(F.collect_set("year")).first()[0]
        affected_partitions = self.alerts.only(*map(str, years))
        unchanged_alerts = affected_partitions.read().join(
            figures, list(schemas.FIGURE_KEY), "left_anti"
        )
        affected_partitions.overwrite(
            checkpoint_reliably(unchanged_alerts.unionByName(new_alerts))
        )

    def _has_moved(self, first_col: str, last_col: str) -> Column:
        return (
            F.abs(F.col(last_col) - F.col(first_col))
            > self.threshold * F.abs(first_col) + ZERO_TOLERANCE
        )

    def result(self) -> DataFrame:
        return self.alerts.read()


class ArrivalCounts(StreamJob):
    """Counts deliveries, missing values and rows over a day late, per fetch day and indicator."""

    schema = schemas.subset(
        schemas.OBSERVATION, "fetched_at", "landed_at", "indicator", "value"
    )
    output_mode = "update"

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        key_cols = ("fetch_day", "indicator_id")
        self.counts = self.store.table(
            "arrival_counts", ARRIVALS_SCHEMA, key_cols, ("fetch_year",)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        is_late = micros_between("fetched_at", "landed_at") > MICROS_PER_DAY
        return stream.groupBy(
            utc_day("fetched_at").alias("fetch_day"),
            F.col("indicator.id").alias("indicator_id"),
        ).agg(
            F.count("*").alias("deliveries"),
            F.count_if(~is_reported("value")).alias("missing_values"),
            F.count_if(is_late).alias("late_rows"),
            F.max("landed_at").alias("last_landed_at"),
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        # The rows are running totals, not increments, so the upsert is idempotent.
        self.counts.upsert(
            checkpoint_reliably(batch_df.withColumn("fetch_year", F.year("fetch_day")))
        )

    def result(self) -> DataFrame:
        return self.counts.read().drop("fetch_year")
