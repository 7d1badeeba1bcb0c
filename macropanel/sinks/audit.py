"""Audit trail that records a `start` event before each run and `success` or `fail` after it.

A killed run has only a start event, which is how `monitoring.runs` detects it.
"""

from __future__ import annotations

import json
import logging
import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel import schemas
from macropanel.functions import logtext
from macropanel.indicators import Indicator, YearRange
from macropanel.runtime import create_local_dataframe
from macropanel.sinks.loading import KeyedTable

log = logging.getLogger(__name__)

START, SUCCESS, FAIL = "start", "success", "fail"
AUDIT_KEY = ("job_name", "run_id", "logged_at", "status")


def get_next_run_ids(events_df: DataFrame) -> DataFrame:
    """Return the next run id for each job. Each job has its own id sequence."""
    return events_df.groupBy("job_name").agg((F.max("run_id") + 1).alias("next_run_id"))


@dataclass(eq=False)
class Run:
    """A single attempt to refresh an indicator, with its accumulated log lines."""

    job_name: str
    run_id: int
    indicator: Indicator
    cycle_id: str
    years: YearRange | None = None
    rows_loaded: int = 0
    rows_by_year: dict[int, int] = field(default_factory=dict)
    table_rows: int | None = None
    error: Exception | None = None
    lines: list[str] = field(default_factory=list)

    @property
    def failed(self) -> bool:
        return self.error is not None

    def note(self, message: str, level: int = logging.INFO) -> None:
        """Append a message to the run's log and forward it to the Python logger."""
        now = datetime.now(timezone.utc)
        timestamp = f"{now:%Y-%m-%d %H:%M:%S},{now.microsecond // 1000:03d}"
        self.lines.append(
            f"{timestamp} - {self.job_name} - {logging.getLevelName(level)} - {message}\n"
        )
        log.log(
            level,
            "%s run %d (%s): %s",
            self.job_name,
            self.run_id,
            self.indicator.id,
            message,
        )

    def abort(self, error: Exception) -> None:
        self.error = self.error or error
        self.note(f"{logtext.ABORTED}{type(error).__name__}: {error}", logging.ERROR)


@dataclass(frozen=True)
class AuditTrail:
    """Reads and writes one job's audit events. Each job name allows only one writer at a time."""

    spark: SparkSession
    table: KeyedTable
    job_name: str
    settings: Mapping[str, object]

    def next_run_id(self) -> int:
        """Return the job's highest run id plus one, or 1 if it has never run."""
        return dict(get_next_run_ids(self._events()).collect()).get(self.job_name, 1)

    def start(
        self, indicators: Sequence[Indicator], cycle_id: str | None = None
    ) -> list[Run]:
        """Start one run per indicator with consecutive ids, generating a `cycle_id` if omitted."""
        numbered_indicators, cycle_id = (
            enumerate(indicators, self.next_run_id()),
            cycle_id or uuid.uuid4().hex,
        )
        runs = [
            Run(self.job_name, run_id, indicator, cycle_id)
            for run_id, indicator in numbered_indicators
        ]
        for run in runs:
            run.note(f"{logtext.OPENED}{run.indicator.id}")
        self._append([self._event(run, START) for run in runs])
        return runs

    def finish(self, runs: Sequence[Run]) -> None:
        for run in runs:
            if not run.failed:
                run.note(logtext.CLOSED)
        self._append(
            [self._event(run, FAIL if run.failed else SUCCESS) for run in runs]
        )

    def rows_of(self, runs: Sequence[Run]) -> DataFrame:
        """Return the stored audit events for the given runs."""
        return self._events().filter(F.col("run_id").isin([run.run_id for run in runs]))

    def _events(self) -> DataFrame:
        return self.table.read().filter(F.col("job_name") == self.job_name)

    def _event(self, run: Run, status: str) -> tuple:
        return (
            self.job_name,
            run.run_id,
            datetime.now(timezone.utc),
            status,
            json.dumps(self.settings, sort_keys=True),
            None if status == START else "".join(run.lines),
            run.indicator.id,
            run.rows_loaded if status == SUCCESS else None,
            run.cycle_id,
        )

    def _append(self, events: list[tuple]) -> None:
        if events:
            self.table.append(create_local_dataframe(self.spark, events, schemas.AUDIT))
