"""The exports job, which stores figures for a few configured countries without regions or ranks.

Unlike the main refresh, it tolerates partial extracts: a request that hits an error status or a
missing page is reported, and its earlier pages are kept. The job always requests the configured
years, so the next run fills any gaps.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from macropanel import schemas
from macropanel.operators.cleaning import filter_by_country_name, normalize_records
from macropanel.plans.config import JobConfig
from macropanel.plans.job import (
    AuditedJob,
    IncompleteExtract,
    InvalidExtract,
    isolating_failures,
    stage,
)
from macropanel.runtime import checkpoint_reliably
from macropanel.sinks.audit import Run
from macropanel.sinks.loading import UPSERT, KeyCheck, check_keys, load
from macropanel.sources.pages import (
    BAD_BODY,
    decode,
    select_delivered_pages,
    find_stop_pages,
    is_complete,
    extract_page_metadata,
)


class ExportsRefresh(AuditedJob):
    """Upsert one indicator's figures for the configured countries into a six-column table."""

    def __init__(self, spark: SparkSession, config: JobConfig):
        if len(config.indicators) != 1:
            raise ValueError("the exports job takes exactly one entry in table_names")
        super().__init__(spark, config)
        name = config.indicators[0].table_name
        self.table = self.warehouse.table(
            f"selections/{name}", schemas.EXPORT, schemas.TABLE_KEY, ("year",)
        )
        self._targets = [self.table]
        if self.database:
            # The main refresh may use the unsuffixed name for the indicator's full table.
            db_table = self.database.table(
                f"{name}_selection", schemas.EXPORT, schemas.TABLE_KEY
            )
            self._targets.append(db_table)

    def run(self) -> list[Run]:
        runs = self.audit.start(self.config.indicators)
        isolating_failures(self._extract_and_load, runs)
        self.audit.finish(runs)
        return runs

    def _extract_and_load(self, runs: Sequence[Run]) -> None:
        (run,) = runs
        run.years = self.config.years
        with stage("extract", runs):
            pages = self.config.source.extract(
                self.spark, {run.indicator.id: run.years}
            )
            stop_pages = checkpoint_reliably(
                find_stop_pages(extract_page_metadata(pages))
            )
            self._report_cut_short(run, stop_pages.filter(~is_complete()))
        with stage("transform", runs):
            records = decode(select_delivered_pages(pages, stop_pages, partial=True))
            batch = checkpoint_reliably(
                filter_by_country_name(
                    normalize_records(records), self.config.countries
                )
            )
            key_check = KeyCheck(*check_keys(batch, schemas.TABLE_KEY).first())
            if key_check.null_keys:
                raise InvalidExtract(
                    "a record has no code, or a date that is not a year"
                )
            if key_check.repeated_keys:
                raise InvalidExtract(f"{key_check.repeated_keys} keys are repeated")
        with stage("load", runs):
            for target in self._targets:
                run.rows_loaded = load(target, batch, UPSERT, key_check)

    def _report_cut_short(self, run: Run, stop_pages: DataFrame) -> None:
        reason_counts = dict(stop_pages.groupBy("stop_reason").count().collect())
        if not reason_counts:
            return
        self.record_cut_short([run], stop_pages)
        run.note(f"requests cut short, by reason: {reason_counts}", logging.WARNING)
        if BAD_BODY in reason_counts:
            raise IncompleteExtract(
                f"{reason_counts[BAD_BODY]} replies with status 200 are not JSON"
            )
