"""Ingestion of fetched pages into the observation history read by streaming and catch-up jobs."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel import schemas
from macropanel.operators.skew import Lookup
from macropanel.operators.windows import running_sum, with_window
from macropanel.plans.extract import incomplete_indicators
from macropanel.plans.job import AuditedJob, stage
from macropanel.runtime import checkpoint_reliably
from macropanel.sinks.audit import Run
from macropanel.sinks.parquet import ParquetTable
from macropanel.sources.pages import (
    DATA,
    decode,
    select_delivered_pages,
    find_stop_pages,
    is_complete,
    extract_page_metadata,
)


class LandingResult(NamedTuple):
    """The new `observations`, their count per requested indicator, and the incomplete requests."""

    observations: DataFrame
    records: dict[str, int]
    cut_short: DataFrame


class Landing(AuditedJob):
    """Fetch the configured years of every indicator, and append them to the observations."""

    def run(self, path: str) -> list[Run]:
        """Execute one run per indicator.

        An incomplete request fails its run, but the complete requests are still landed.
        """
        runs = self.audit.start(self.config.indicators)
        try:
            self._fetch_and_land(runs, path)
        except Exception as error:
            # The append cannot be retried for a subset of the runs, so they all fail.
            for run in runs:
                run.abort(error)
        self.audit.finish(runs)
        return runs

    def _fetch_and_land(self, runs: Sequence[Run], path: str) -> None:
        with stage("extract", runs):
            years = dict.fromkeys(self.config.indicator_ids, self.config.years)
            pages = self.config.source.extract(self.spark, years)
        with stage("load", runs):
            result = land_observations(pages, path)
            if errors := incomplete_indicators(result.cut_short):
                self.record_cut_short(runs, result.cut_short)
            for run in runs:
                run.rows_loaded = result.records.get(run.indicator.id, 0)
                run.note(f"{run.rows_loaded} observations landed")
                if run.indicator.id in errors:
                    run.abort(errors[run.indicator.id])


def land_observations(pages: DataFrame, path: str) -> LandingResult:
    """Append the records of all complete requests to `path`.

    `obs_id` continues without gaps from the highest stored value, ordered by request, page and
    position. IDs come from running sums of the page record counts, so no records are sorted.
    """
    table = ParquetTable(pages.sparkSession, path, schemas.OBSERVATION, ("obs_id",))
    last_id = table.read().agg(F.max("obs_id")).first()[0] or 0
    page_metadata = checkpoint_reliably(extract_page_metadata(pages).drop("announced"))
    stop_pages = checkpoint_reliably(find_stop_pages(page_metadata))
    data_pages = select_delivered_pages(
        page_metadata.filter(F.col("kind") == DATA), stop_pages
    )
    pages_with_offsets = _compute_page_offsets(data_pages).join(pages)
    records = decode(pages_with_offsets, "fetched_at", "records_before").withColumns(
        {
            "obs_id": F.col("records_before") + F.col("position") + last_id,
            "landed_at": F.current_timestamp(),
        }
    )
    records.select(*table.schema.names).write.parquet(path, "append")
    totals = dict(data_pages.groupBy("indicator_id").agg(F.sum("records")).collect())
    new_observations = table.read().filter(F.col("obs_id") > last_id)
    return LandingResult(new_observations, totals, stop_pages.filter(~is_complete()))


def _compute_page_offsets(data_pages: DataFrame) -> Lookup:
    """Compute each data page's offset, the record count of all earlier pages, from its metadata."""
    totals = checkpoint_reliably(
        data_pages.groupBy("request_id").agg(F.sum("records").alias("total"))
    )
    request_offsets = with_window(
        totals, [], F.col("request_id"), ["request_id"], end=running_sum("total")
    )
    page_offsets = with_window(
        data_pages,
        ["request_id"],
        F.col("page"),
        ["page"],
        page_end=running_sum("records"),
    )
    offset = F.col("end") - F.col("total") + F.col("page_end") - F.col("records")
    joined_df = Lookup.stored(request_offsets, ["request_id"]).join(page_offsets)
    join_keys = ["request_id", "page"]
    return Lookup.stored(
        joined_df.select(*join_keys, offset.alias("records_before")), join_keys
    )
