"""Job health metrics derived from audit trail `events`."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.functions.logtext import (
    STAGES,
    logged_cause,
    logged_indicator,
    logged_millis,
)
from macropanel.functions.periods import MICROS_PER_SECOND, micros_between
from macropanel.operators.intervals import find_overlapping_pairs
from macropanel.operators.percentiles import group_value_counts, percentile
from macropanel.operators.windows import SplitWindow, running_sum
from macropanel.runtime import repartition_small_scan
from macropanel.sinks.audit import FAIL, START, SUCCESS

RUN_KEY = ("job_name", "run_id")


def runs(events: DataFrame) -> DataFrame:
    """Summarize each run. Multiple starts or ends imply a second writer; no end implies a crash."""
    is_end = F.col("status") != START
    end_event = F.struct(
        "logged_at",
        (F.col("status") == FAIL).alias("wins_tie"),
        "status",
        logged_indicator("logs").alias("indicator_id"),
    )
    return (
        events.select(
            *RUN_KEY, "status", "logged_at", F.when(is_end, end_event).alias("ending")
        )
        .groupBy(*RUN_KEY)
        .agg(
            F.count_if(~is_end).alias("starts"),
            F.count_if(is_end).alias("ends"),
            _first_logged_at(START).alias("started_at"),
            F.max("ending").alias("final"),
        )
        .withColumns(
            {
                "ended_at": F.col("final.logged_at"),
                "outcome": F.coalesce("final.status", F.lit("unfinished")),
                "seconds": micros_between("started_at", "final.logged_at")
                / MICROS_PER_SECOND,
                "indicator_id": F.col("final.indicator_id"),
            }
        )
        .drop("final")
    )


def count_failures_by_cause(events: DataFrame) -> DataFrame:
    """Count failures by the indicator and cause parsed from their logs."""
    unknown = F.lit("unknown")
    return (
        events.filter(F.col("status") == FAIL)
        .groupBy(
            F.coalesce(logged_indicator("logs"), unknown).alias("indicator_id"),
            F.coalesce(logged_cause("logs"), unknown).alias("cause"),
        )
        .agg(
            F.count("*").alias("failures"),
            F.count_distinct("job_name").alias("jobs"),
            F.min("logged_at").alias("first_at"),
            F.max("logged_at").alias("last_at"),
        )
    )


def summarize_stage_durations(events: DataFrame) -> DataFrame:
    """Compute the mean, exact 95th percentile and maximum duration per job and stage."""
    timings = [
        F.struct(F.lit(stage).alias("stage"), _stage_duration(stage))
        for stage in STAGES
    ]
    duration_ms, count = F.col("ms"), F.col("count")
    log_events = repartition_small_scan(
        events.filter(F.col("logs").isNotNull()), *RUN_KEY
    )
    samples = log_events.select("job_name", F.inline(F.array(*timings))).filter(
        duration_ms >= 0
    )
    return group_value_counts(samples, ["job_name", "stage"], "ms").agg(
        F.sum(count).alias("samples"),
        (F.sum(duration_ms.cast("double") * count) / F.sum(count)).alias("mean_ms"),
        percentile("ms", 95).alias("p95_ms"),
        F.max(duration_ms).alias("max_ms"),
    )


def find_failure_streaks(events: DataFrame, min_failures: int = 2) -> DataFrame:
    """Find each job's consecutive failed runs and recovery times. Unfinished runs are skipped."""
    end_events = events.filter(F.col("status") != START)
    outcomes = end_events.groupBy(*RUN_KEY).agg(
        _first_logged_at(FAIL).alias("failed_at"),
        _first_logged_at(SUCCESS).alias("succeeded_at"),
    )
    is_failed = F.col("succeeded_at").isNull()
    window = SplitWindow.fitted_to(
        end_events, ["job_name"], F.col("run_id"), ["run_id"]
    )
    running_counts = window.apply(
        outcomes.withColumn("success", (~is_failed).cast("int")),
        successes=running_sum("success"),
    )
    # A streak and the success that ends it have the same number of preceding successes.
    return (
        running_counts.groupBy(
            "job_name", (F.col("successes") - F.col("success")).alias("streak")
        )
        .agg(
            F.min(F.when(is_failed, F.col("run_id"))).alias("first_run_id"),
            F.max(F.when(is_failed, F.col("run_id"))).alias("last_run_id"),
            F.count_if(is_failed).alias("failed_runs"),
            F.min(F.when(is_failed, F.col("failed_at"))).alias("began_at"),
            F.min("succeeded_at").alias("recovered_at"),
        )
        .filter(F.col("failed_runs") >= min_failures)
        .drop("streak")
    )


def find_concurrent_runs(events: DataFrame, across_cycles: bool = False) -> DataFrame:
    """Find pairs of overlapping runs of the same job, which violate the single-writer rule.

    Runs in the same cycle are expected to run in parallel. `across_cycles` excludes those pairs
    using the `cycle_id` column; a run with a null `cycle_id` is treated as its own cycle.
    """
    cycle = F.col("run_id").cast("string")
    if across_cycles:
        cycle = F.coalesce("cycle_id", cycle)
        # Filter out non-overlapping cycles first, so a healthy audit trail generates no pairs.
        overlapping = _find_overlaps(events, cycle).selectExpr(
            "job_name", "explode(array(key, later_key)) key"
        )
        events = events.withColumn("key", cycle).join(
            overlapping, ["job_name", "key"], "left_semi"
        )
    pairs = _find_overlaps(events, F.struct("run_id", cycle.alias("cycle")))
    return pairs.filter(F.col("key.cycle") != F.col("later_key.cycle")).select(
        "job_name",
        F.least("key.run_id", "later_key.run_id").alias("run_a"),
        F.greatest("key.run_id", "later_key.run_id").alias("run_b"),
        F.col("later_since").alias("overlap_from"),
        F.least("until", "later_until").alias("overlap_to"),
    )


def _find_overlaps(events: DataFrame, key: Column) -> DataFrame:
    intervals = events.groupBy("job_name", key.alias("key")).agg(
        F.min("logged_at").alias("since"), F.max("logged_at").alias("until")
    )
    return find_overlapping_pairs(intervals, "job_name", "key", "since", "until")


def _stage_duration(stage: str) -> Column:
    start_ms = logged_millis("logs", f"{stage} begun")
    end_ms = logged_millis("logs", f"{stage} done")
    return (end_ms - start_ms).alias("ms")


def _first_logged_at(status: str) -> Column:
    return F.min(F.when(F.col("status") == status, F.col("logged_at")))
