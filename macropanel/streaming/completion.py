"""Emit a request for loading once all of its pages have arrived, in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel import schemas
from macropanel.operators.skew import join_lookup
from macropanel.runtime import checkpoint_reliably
from macropanel.sources.pages import (
    REQUEST_COLUMNS,
    is_complete,
    extract_page_metadata,
    summarize_requests,
)
from macropanel.streaming.job import BatchLog, StreamJob

PAGE_METADATA_SCHEMA = schemas.struct(
    schemas.REQUEST,
    page=schemas.INT,
    fetched_at=schemas.TIMESTAMP,
    kind=schemas.STRING,
    records=schemas.INT,
    announced=schemas.LONG,
)

COMPLETED_REQUEST_SCHEMA = schemas.struct(
    schemas.REQUEST,
    data_pages=schemas.INT,
    records=schemas.LONG,
    completed_at=schemas.TIMESTAMP,
)


class RequestCompletion(StreamJob):
    """Appends each complete request exactly once, in the micro-batch that completes it.

    Page metadata is stored in a table, without the bodies. Streaming state keyed by request would
    send every page of a very large request to a single task.
    """

    schema = schemas.PAGE

    def __init__(self, spark: SparkSession, output_dir: str):
        super().__init__(spark, output_dir)
        self.seen = BatchLog(
            self.store, "pages_seen", PAGE_METADATA_SCHEMA, F.col("request_id")
        )
        self.released = BatchLog(
            self.store,
            "released_requests",
            COMPLETED_REQUEST_SCHEMA,
            F.col("request_id"),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return extract_page_metadata(stream)

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        new_pages = self.seen.put(batch_df, batch_id)
        # Request ids increase over time, so this range filter lets the scans skip most older files.
        min_id, max_id = new_pages.agg(F.min("request_id"), F.max("request_id")).first()
        in_range = F.col("request_id") <= F.lit(max_id)
        already_emitted = self.released.since(min_id, before=batch_id).filter(in_range)
        pending_ids = (
            new_pages.select("request_id")
            .distinct()
            .join(already_emitted, "request_id", "left_anti")
        )
        seen_pages = self.seen.since(min_id, before=batch_id + 1).filter(in_range)
        pending_pages = join_lookup(
            seen_pages, checkpoint_reliably(pending_ids), ["request_id"]
        )
        completed = summarize_requests(
            checkpoint_reliably(pending_pages.distinct())
        ).filter(is_complete())
        self.released.put(
            completed.select(
                *REQUEST_COLUMNS,
                (F.col("stop_page") - 1).alias("data_pages"),
                "records",
                F.col("stopped_at").alias("completed_at"),
            ),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.released.read()
