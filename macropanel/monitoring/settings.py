"""Job settings history, derived from the `config` column of audit trail start events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.monitoring.runs import RUN_KEY
from macropanel.operators.skew import join_lookup
from macropanel.operators.windows import position, rank, with_window
from macropanel.runtime import checkpoint_reliably
from macropanel.sinks.audit import FAIL, START

_JSON_STRING = r'"((?:[^"\\]++|\\.)*+)"'


def build_settings_history(events: DataFrame) -> DataFrame:
    """Return one row per period of consecutive job starts in which a setting is unchanged.

    A setting is a top-level key with a string value. A start that omits it ends the period. Starts
    whose `config` is not a JSON object are skipped. `failed` counts the `starts` of failed runs.
    """
    starts = _number_start_events(events)
    group_cols = ["job_name", "setting", "value"]
    numbered = with_window(
        _explode_settings(starts), group_cols, F.col("nth"), ["nth"], use=position()
    )
    # Gaps and islands: `nth - use` is constant across consecutive starts with the same value.
    periods = numbered.groupBy(*group_cols, F.col("nth") - F.col("use")).agg(
        F.min("logged_at").alias("valid_from"),
        F.min_by("run_id", "nth").alias("first_run_id"),
        (F.max("nth") + 1).alias("nth"),
        F.count("*").alias("starts"),
        F.count("failed").alias("failed"),
    )
    period_ends = starts.select("job_name", "nth", F.col("logged_at").alias("valid_to"))
    return periods.join(period_ends, ["job_name", "nth"], "left").select(
        "job_name",
        "setting",
        "valid_from",
        "first_run_id",
        "value",
        "valid_to",
        "starts",
        "failed",
    )


def _number_start_events(events: DataFrame) -> DataFrame:
    """Number each job's starts with settings by time and run ID (`nth`), flagging `failed` runs."""
    is_start_with_config = (F.col("status") == START) & F.col("config").rlike(r"^\s*\{")
    starts = events.filter(is_start_with_config).select(*RUN_KEY, "logged_at", "config")
    starts = with_window(
        starts, ["job_name"], F.unix_micros("logged_at"), ["run_id"], nth=rank()
    )
    starts = with_window(
        starts, ["job_name", "logged_at"], F.col("run_id"), ["run_id"], tie=rank()
    )
    failures = events.filter(F.col("status") == FAIL).select(
        *RUN_KEY, F.lit(True).alias("failed")
    )
    flagged = join_lookup(starts, failures.distinct(), RUN_KEY, "left")
    return checkpoint_reliably(
        flagged.withColumn("nth", F.col("nth") + F.col("tie") - 1)
    )


def _explode_settings(starts: DataFrame) -> DataFrame:
    """Explode `config` into `setting` and `value` rows. Duplicate keys keep their last value."""
    # Spark parses every JSON value as text, so prefix actual strings with "=" to identify them.
    prefixed_json = F.regexp_replace("config", _JSON_STRING, '"=$1"')
    entries = F.col("entries")

    def is_effective_setting(entry, index):
        return (
            F.array_position(entries.key, entry.key) == index + 1
        ) & entry.value.startswith("=")

    reversed_entries = F.reverse(
        F.map_entries(F.from_json(prefixed_json, "map<string, string>"))
    )
    return (
        starts.withColumn("entries", reversed_entries)
        .select(
            *RUN_KEY,
            "logged_at",
            "nth",
            "failed",
            F.inline(F.filter(entries, is_effective_setting)),
        )
        .withColumns(
            {"setting": F.substr("key", F.lit(2)), "value": F.substr("value", F.lit(2))}
        )
    )
