"""Maintenance jobs that correct stored data the year-by-year refresh never revisits.

Each job is audited, replicated to the database and ranked just like a refresh. All are
idempotent: a second run finds nothing to change.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel import schemas
from macropanel.operators.series import missing_years
from macropanel.operators.versions import (
    DETAIL_COLUMNS,
    get_latest_versions,
    select_valid_versions,
)
from macropanel.plans.catch_up import LookBack, record_changes
from macropanel.plans.job import indicator_ids, isolating_failures, stage
from macropanel.plans.publishing import PublishingJob
from macropanel.plans.reclassify import MOVED, with_new_regions
from macropanel.runtime import checkpoint_reliably
from macropanel.sinks.audit import Run
from macropanel.sources.classification import read_lookup


class Maintenance(PublishingJob):
    """Maintenance operations. Each executes and returns one run per configured indicator."""

    def catch_up(self, observations: DataFrame, look_back_years: int = 2) -> list[Run]:
        """Load all landed years past each high-water mark, and revisions to recent stored years."""
        self.refuse_streamed_tables()
        economies = self._economies()

        def build_batch(runs: Sequence[Run]) -> DataFrame:
            stored = self.stored(runs)
            ids = indicator_ids(runs)
            look_back = LookBack(stored, ids, look_back_years, self.config.years.first)
            diff_df = checkpoint_reliably(
                look_back.compare(stored, observations, economies)
            )
            return record_changes(self.warehouse, diff_df)

        return self._correct(build_batch)

    def backfill(self, observations: DataFrame) -> list[Run]:
        """Fill missing years within each series from landed observations. No row is replaced."""
        versions = select_valid_versions(observations, self._economies())

        def build_batch(runs: Sequence[Run]) -> DataFrame:
            candidates = versions.filter(
                F.col("indicator_id").isin(indicator_ids(runs))
            )
            gaps = missing_years(self.stored(runs))
            return checkpoint_reliably(
                get_latest_versions(candidates, *DETAIL_COLUMNS).join(
                    gaps, list(schemas.BY_FIGURE), "semi"
                )
            )

        return self._correct(build_batch)

    def reclassify(self) -> list[Run]:
        """Update the regions of stored rows from the configured classification file."""
        classification = self._economies()

        def build_batch(runs: Sequence[Run]) -> DataFrame:
            updated = with_new_regions(self.stored(runs), classification)
            return checkpoint_reliably(updated.filter(F.col("change") == MOVED))

        return self._correct(build_batch)

    def republish(self) -> list[Run]:
        """Rebuild the ranked tables without changing any figures, e.g. after editing their SQL."""
        return self._correct(lambda runs: self.stored(runs).filter(F.lit(False)))

    def _correct(self, build_batch: Callable[[Sequence[Run]], DataFrame]) -> list[Run]:
        """Upsert the rows from `build_batch`, which must be checkpointed and have unique keys."""

        def transform_and_load(runs: Sequence[Run]) -> None:
            with stage("transform", runs):
                batch = build_batch(runs)
                counts = dict(batch.groupBy("indicator_id").count().collect())
                for run in runs:
                    run.rows_loaded = counts.get(run.indicator.id, 0)
            self.load(runs, batch)

        runs = self.audit.start(self.config.indicators)
        isolating_failures(transform_and_load, runs)
        isolating_failures(self.rank, runs)
        self.audit.finish(runs)
        return runs

    def _economies(self) -> DataFrame:
        return read_lookup(self.spark, self.config.required_classification_path())
