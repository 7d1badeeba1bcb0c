"""Match each run's start and end events as audit events arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macropanel import schemas
from macropanel.functions.periods import (
    MICROS_PER_SECOND,
    floor_divide,
    micros_between,
    utc_month,
)
from macropanel.monitoring.runs import RUN_KEY
from macropanel.operators.skew import join_lookup
from macropanel.runtime import checkpoint_reliably
from macropanel.sinks.audit import FAIL, START
from macropanel.streaming.job import BatchLog, StreamJob

EVENT_SCHEMA = schemas.subset(schemas.RUN_EVENT, *RUN_KEY, "logged_at", "status")

RUN_STATE_SCHEMA = schemas.struct(
    job_name=schemas.STRING,
    run_id=schemas.LONG,
    started_at=schemas.TIMESTAMP,
    ended_at=schemas.TIMESTAMP,
    outcome=schemas.STRING,
    start_month=schemas.DATE,
)


def match_end_events(events: DataFrame, deadline_seconds: int) -> DataFrame:
    """Match each start to its run's first end event within the deadline, or mark it `overdue`.

    Events are grouped into time buckets as wide as the deadline, and end events are replicated to
    the preceding bucket. One descending window per bucket then finds the ends without a range join.
    """
    deadline_micros = deadline_seconds * MICROS_PER_SECOND
    is_start = F.col("status") == START
    bucket = floor_divide(F.unix_micros("logged_at"), deadline_micros)
    desc_window = Window.partitionBy(*RUN_KEY, "slot").orderBy(F.desc("logged_at"))
    end_event = F.struct(
        "logged_at", (F.col("status") != FAIL).alias("loses_tie"), "status"
    )
    matched_end = F.when(
        micros_between("logged_at", "end.logged_at") <= deadline_micros, F.col("end")
    )
    return (
        events.withColumn(
            "slot", F.explode(F.sequence(bucket - (~is_start).cast("long"), bucket))
        )
        .withColumn("end", F.min(F.when(~is_start, end_event)).over(desc_window))
        .filter(is_start)
        .select(
            *RUN_KEY,
            F.col("logged_at").alias("started_at"),
            matched_end["logged_at"].alias("ended_at"),
            F.coalesce(matched_end["status"], F.lit("overdue")).alias("outcome"),
        )
    )


class RunWatchdog(StreamJob):
    """Maintains a run state table. A run is overdue until an end event within its deadline arrives.

    A watermarked join would drop late events and delay output for the latest starts. Instead, the
    events are stored and each micro-batch recomputes the state of the starts it can affect.
    """

    schema = EVENT_SCHEMA

    def __init__(
        self, spark: SparkSession, output_dir: str, deadline_seconds: int = 60
    ):
        super().__init__(spark, output_dir)
        self.deadline_seconds = deadline_seconds
        self.events = BatchLog(
            self.store, "events_seen", EVENT_SCHEMA, F.unix_micros("logged_at")
        )
        key_cols = (*RUN_KEY, "started_at")
        self.states = self.store.table(
            "run_states", RUN_STATE_SCHEMA, key_cols, ("start_month",)
        )

    def handle(self, batch_df: DataFrame, batch_id: int) -> None:
        new_events = self.events.put(batch_df, batch_id)
        event_micros = F.unix_micros("logged_at")
        earliest, latest = new_events.agg(
            F.min(event_micros), F.max(event_micros)
        ).first()
        if earliest is None:
            return
        deadline_micros = self.deadline_seconds * MICROS_PER_SECOND
        min_start, max_start, max_end = (
            F.timestamp_micros(F.lit(bound))
            for bound in (earliest - deadline_micros, latest, latest + deadline_micros)
        )
        recent_events = self.events.since(
            earliest - deadline_micros, before=batch_id + 1
        )
        events_in_range = recent_events.filter(
            F.col("logged_at").between(min_start, max_end)
        )
        run_events = join_lookup(
            events_in_range, new_events.select(*RUN_KEY).distinct(), RUN_KEY
        ).distinct()
        states = (
            match_end_events(run_events, self.deadline_seconds)
            .filter(F.col("started_at") <= max_start)
            .withColumn("start_month", utc_month("started_at"))
        )
        self.states.upsert(checkpoint_reliably(states))

    def result(self) -> DataFrame:
        return self.states.read().drop("start_month")
