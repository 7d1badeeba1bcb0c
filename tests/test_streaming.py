"""Test the streaming jobs. Each batch runs in a new job, so every step also tests a restart."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from macropanel import schemas
from macropanel.indicators import GDP
from macropanel.sinks.warehouse import Warehouse
from macropanel.streaming.completion import RequestCompletion
from macropanel.streaming.job import BatchLog
from macropanel.streaming.observations import (
    ArrivalCounts,
    CleanAppend,
    LiveRefresh,
    RevisionAlerts,
)
from macropanel.streaming.watchdog import RunWatchdog
from tests.helpers import (
    at,
    make_event,
    make_df,
    make_observation,
    make_record,
    make_request_pages,
    collect_sorted_rows,
    write_rows,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture
def economies(spark):
    economy_rows = [
        {"code": "AAA", "region": "North"},
        {"code": "BBB", "region": "North"},
        {"code": "WLD"},
    ]
    return make_df(spark, schemas.ECONOMY, economy_rows)


@pytest.fixture
def feed(spark, tmp_path):
    """Return a factory for functions that write input rows, run a job on them and return the job.

    The first run fails after writing the batch but before Spark commits it to the checkpoint, so
    every batch is processed twice.
    """

    def make_batch_runner(job_class, schema, *job_args):
        landing_dir = tmp_path / "landing"

        class FailAfterWriteJob(job_class):
            def handle(self, batch_df, batch_id):
                super().handle(batch_df, batch_id)
                raise RuntimeError("stopped on purpose")

        def run_batch(*rows):
            write_rows(
                landing_dir / f"{len(list(landing_dir.glob('*')))}.parquet",
                schema,
                list(rows),
            )
            failing_job = FailAfterWriteJob(spark, str(tmp_path / "store"), *job_args)
            with pytest.raises(StreamingQueryException, match="stopped on purpose"):
                failing_job.start(str(landing_dir)).awaitTermination()
            job = job_class(spark, str(tmp_path / "store"), *job_args)
            job.start(str(landing_dir)).awaitTermination()
            return job

        return run_batch

    return make_batch_runner


def test_older_version_does_not_overwrite_newer_version(feed, economies):
    run_batch = feed(LiveRefresh, schemas.OBSERVATION, economies, [GDP.id])
    job = run_batch(
        make_observation(5, "AAA", 2020, 2.0, 10),
        make_observation(6, "WLD", 2020, 99.0),
    )
    assert collect_sorted_rows(
        job.result(), "country_code", "value", "rank_by_year"
    ) == [("AAA", 2.0, 1)]
    job = run_batch(
        make_observation(9, "AAA", 2020, 7.0, 9),
        make_observation(4, "AAA", 2020, 8.0, 10),
        make_observation(10, "AAA", 2020, None, 11),
        make_observation(11, "BBB", 2020, 3.0),
    )
    ranks = collect_sorted_rows(job.result(), "country_code", "value", "rank_by_year")
    assert ranks == [("AAA", 2.0, 2), ("BBB", 3.0, 1)]
    assert job.store.indicators.read().count() == 3


def test_redelivered_observations_are_deduplicated(feed, economies):
    run_batch = feed(CleanAppend, schemas.OBSERVATION, economies)
    ids = (-1, 7, 10**12)
    first, second, third = (
        make_observation(obs_id, "AAA", 2020, 1.0) for obs_id in ids
    )
    run_batch(first, first, second)
    run_batch(make_observation(8, "AAA", 2020, None))
    assert collect_sorted_rows(run_batch(third, first).result(), "obs_id") == [
        (obs_id,) for obs_id in ids
    ]


def test_late_arriving_first_release_retracts_alert(feed, economies):
    run_batch = feed(RevisionAlerts, schemas.OBSERVATION, economies)
    job = run_batch(
        make_observation(1, "AAA", 2020, 100.0, 10),
        make_observation(2, "AAA", 2020, 110.0, 20),
    )
    assert collect_sorted_rows(job.result()) == [
        (GDP.id, 2020, "AAA", 100.0, 110.0, at(10), at(20))
    ]
    assert run_batch(make_observation(3, "AAA", 2020, 108.0, 5)).result().isEmpty()


def test_alerts_for_years_outside_batch_are_not_rewritten(feed, economies):
    run_batch = feed(RevisionAlerts, schemas.OBSERVATION, economies)
    job = run_batch(
        make_observation(1, "AAA", 2020, 1.0), make_observation(2, "AAA", 2020, 2.0)
    )
    original_files = set(job.result().inputFiles())
    job = run_batch(
        make_observation(3, "AAA", 2021, 1.0), make_observation(4, "AAA", 2021, 2.0)
    )
    assert original_files < set(job.result().inputFiles())
    assert collect_sorted_rows(job.result(), "year") == [(2020,), (2021,)]


def test_first_releases_are_not_joined_to_stored_alerts(feed, economies):
    run_batch = feed(RevisionAlerts, schemas.OBSERVATION, economies)
    job = run_batch(
        make_observation(1, "AAA", 2020, 1.0), make_observation(2, "AAA", 2020, 2.0)
    )
    original_files = job.result().inputFiles()
    first_release = make_observation(3, "BBB", 2020, 1.0)
    rows_with_nulls = [
        make_observation(4, None, 2020, 1.0),
        make_observation(5, "AAA", 2020, None),
    ]
    assert (
        run_batch(first_release, first_release, *rows_with_nulls).result().inputFiles()
        == original_files
    )
    job = run_batch(
        make_observation(6, "AAA", 2020, 1.0), make_observation(7, "BBB", 2020, 3.0)
    )
    assert collect_sorted_rows(
        job.result(), "country_code", "first_value", "last_value"
    ) == [("BBB", 1.0, 3.0)]


def test_unknown_country_codes_are_excluded_from_alert_state(
    spark, economies, tmp_path
):
    observations = [
        make_observation(1, "AAA", 2020, 1.0),
        make_observation(2, "???", 2020, 1.0),
    ]
    job = RevisionAlerts(spark, str(tmp_path), economies)
    assert collect_sorted_rows(
        job.prepare(make_df(spark, schemas.OBSERVATION, observations)), "country_code"
    ) == [("AAA",)]


def test_batch_log_prunes_out_of_range_batches(spark, tmp_path):
    schema = schemas.struct(id=schemas.LONG)
    log = BatchLog(Warehouse(spark, str(tmp_path)), "log", schema, F.col("id"))
    for batch_id, ids in enumerate([[], [1, 2], [5], [3], [8]]):
        log.put(make_df(spark, schema, [{"id": id_} for id_ in ids]), batch_id)
    recent_df = log.since(3, before=4)
    assert collect_sorted_rows(recent_df) == [(3,), (5,)]
    assert {file.split("/")[-2] for file in recent_df.inputFiles()} == {
        "batch_id=2",
        "batch_id=3",
    }
    assert (
        log.since(9, before=5).inputFiles() == []
        and log.since(None, before=5).isEmpty()
    )


def test_late_rows_are_counted_by_fetch_date(feed):
    run_batch = feed(ArrivalCounts, schemas.OBSERVATION)
    run_batch(
        make_observation(
            1, "AAA", 2020, 1.0, 0, indicator=None, landed_at=at(SECONDS_PER_DAY)
        )
    )
    job = run_batch(
        make_observation(
            2,
            "AAA",
            2020,
            None,
            SECONDS_PER_DAY - 1,
            indicator=None,
            landed_at=at(900 * SECONDS_PER_DAY),
        )
    )
    assert collect_sorted_rows(job.result()) == [
        (at(0).date(), None, 2, 1, 1, at(900 * SECONDS_PER_DAY))
    ]


def test_request_is_emitted_once_when_last_missing_page_arrives(feed):
    run_batch = feed(RequestCompletion, schemas.PAGE)
    records = [make_record("AAA", 2020, 1.0)]
    first_page, second_page, end_page, extra_page = make_request_pages(
        1, 2020, records, records * 2, [], records
    )
    assert run_batch(end_page, first_page).result().isEmpty()
    expected = [(1, GDP.id, 2020, 2, 3, at(3))]
    assert collect_sorted_rows(run_batch(second_page, first_page).result()) == expected
    assert collect_sorted_rows(run_batch(extra_page, end_page).result()) == expected


def test_watchdog_matches_start_and_end_events_in_any_order(feed):
    run_batch = feed(RunWatchdog, schemas.RUN_EVENT)
    job = run_batch(
        make_event(1, "start", 0),
        make_event(2, "success", 130),
        make_event(3, "start", 200),
    )
    assert collect_sorted_rows(job.result(), "run_id", "outcome") == [
        (1, "overdue"),
        (3, "overdue"),
    ]
    run_batch(make_event(1, "success", 60), make_event(2, "start", 100))
    job = run_batch(make_event(2, "fail", 130), make_event(3, "success", 260.001))
    states = collect_sorted_rows(job.result(), "run_id", "ended_at", "outcome")
    assert states == [
        (1, at(60), "success"),
        (2, at(130), "fail"),
        (3, None, "overdue"),
    ]


@pytest.mark.parametrize("file_count", [1, 7])
def test_replay_reads_each_row_once_across_batches(spark, tmp_path, file_count):
    events = [make_event(run_id, "start", 0) for run_id in range(70)]
    for index in range(file_count):
        write_rows(
            tmp_path / f"table/a, b {index}.parquet",
            schemas.RUN_EVENT,
            events[index::file_count],
        )
    batch_sizes = []

    class RowCountingJob(RunWatchdog):
        def handle(self, batch_df, batch_id):
            batch_sizes.append(batch_df.count())

    RowCountingJob(spark, str(tmp_path / "store")).replay(str(tmp_path / "table"))
    assert (len(batch_sizes), sum(batch_sizes)) == (3, 70)
