"""Track revisions to published figures and reconcile the stored tables with the source.

`versions` arguments are the output of `operators.versions.select_valid_versions`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.numbers import is_reported
from macropanel.functions.periods import utc_day
from macropanel.functions.regions import has_region
from macropanel.operators.percentiles import group_value_counts, percentile
from macropanel.operators.ranking import with_descending_window
from macropanel.operators.skew import join_lookup, aggregate_small_groups
from macropanel.operators.versions import (
    get_latest_versions,
    get_first_and_last_versions,
    version,
)
from macropanel.operators.windows import (
    SplitWindow,
    lead_value,
    group_size,
    median_of,
    position,
    previous,
    rank,
    with_window,
)
from macropanel.runtime import checkpoint_reliably, repartition_by_keys
from macropanel.schemas import BY_FIGURE, FIGURE_KEY, TABLE_KEY


def get_latest_records(observations: DataFrame) -> DataFrame:
    """Return the latest version of each raw record. `withdrawn` flags a retracted value."""
    key_cols = ["indicator_id", "countryiso3code", "date"]
    reported_value = F.when(is_reported("value"), F.col("value"))
    df = observations.withColumns(
        {"indicator_id": F.col("indicator.id"), "value": reported_value}
    )
    for column in key_cols:
        df = df.filter(F.col(column) != "")
    withdrawn = F.col("newest.value").isNull() & (F.col("numbers") > 0)
    return (
        aggregate_small_groups(
            df,
            ["countryiso3code", "date", "indicator_id"],
            ["obs_id"],
            F.max(version("value", "obs_status")).alias("newest"),
            F.count_distinct("obs_id").alias("versions"),
            F.count("value").alias("numbers"),
        )
        .select(*key_cols, "newest.*", "versions", withdrawn.alias("withdrawn"))
        .select(
            *key_cols,
            "obs_id",
            "fetched_at",
            "value",
            "obs_status",
            "versions",
            "withdrawn",
        )
    )


def build_value_history(versions: DataFrame) -> DataFrame:
    """Return each figure's successive values with their validity periods (SCD Type 2)."""
    window = SplitWindow.fitted_to(
        versions, BY_FIGURE, F.unix_micros("fetched_at"), ["fetched_at"]
    )
    # Non-skewed keys reuse one shuffle for all steps; only hot keys need additional shuffles.
    non_skewed = _deduplicate_fetches(
        repartition_by_keys(versions.filter(~window.is_hot()), window.tasks, *BY_FIGURE)
    )
    periods = _build_validity_periods(non_skewed, replace(window, hot={}, tasks=0))
    if window.hot:
        skewed = checkpoint_reliably(
            _deduplicate_fetches(versions.filter(window.is_hot()))
        )
        periods = periods.union(_build_validity_periods(skewed, window))
    return periods


def _deduplicate_fetches(versions: DataFrame) -> DataFrame:
    """Keep the last ingested value (highest `obs_id`) for each figure and fetch time."""
    latest_value = F.max_by("value", "obs_id").alias("value")
    return versions.groupBy(*BY_FIGURE, "fetched_at").agg(latest_value)


def _build_validity_periods(fetches: DataFrame, window: SplitWindow) -> DataFrame:
    changes = window.apply(
        fetches,
        before=previous("value"),
        sighting=position(),
        last_sighting=group_size(),
    ).filter(~F.col("value").eqNullSafe(F.col("before")))
    periods = window.apply(
        changes,
        version=position(),
        valid_to=lead_value("fetched_at"),
        until=lead_value("sighting"),
    )
    return periods.select(
        *FIGURE_KEY,
        F.col("version").cast("int"),
        "value",
        F.col("fetched_at").alias("valid_from"),
        "valid_to",
        (F.coalesce("until", F.col("last_sighting") + 1) - F.col("sighting")).alias(
            "sightings"
        ),
    )


def compute_revision_sizes(versions: DataFrame) -> DataFrame:
    """Summarize the count and size of revisions since first release, per indicator and year."""
    first = F.col("first.value")
    last = F.col("last.value")
    revision_pct = F.when(
        last != first, F.try_divide(100 * F.abs(last - first), F.abs(first))
    )
    group_cols = ["indicator_id", "year"]
    # Only revised figures need sorting by size; the unrevised majority is collapsed into counts.
    counts = checkpoint_reliably(
        get_first_and_last_versions(versions)
        .withColumn("size", revision_pct)
        .withColumn(
            "country_code", F.when(F.col("size").isNotNull(), F.col("country_code"))
        )
        .groupBy(*group_cols, "country_code", "size")
        .agg(
            F.count("*").alias("figures"),
            F.count_if(last > first).alias("revised_up"),
            F.count_if(last < first).alias("revised_down"),
        )
        .withColumn("sized", F.col("size").isNotNull())
    )
    measures = {"place": position(), "of": group_size()}
    ranked = with_window(
        counts, [*group_cols, "sized"], F.col("size"), ["country_code"], **measures
    )
    return ranked.groupBy(*group_cols).agg(
        *[
            F.sum(name).alias(name)
            for name in ("figures", "revised_up", "revised_down")
        ],
        median_of("size", "place", "of").alias("median_size_pct"),
        F.max("size").alias("max_size_pct"),
    )


def compute_release_delays(versions: DataFrame) -> DataFrame:
    """Compute the days from year end until the first, 50%, 90% and all figures were fetched.

    An incremental run loads a year as soon as it has any figure and never reloads it, so the
    spread between these delays shows how long the lookback window must be.
    """
    delay = F.date_diff(
        utc_day("fetched_at"), F.make_date("year", F.lit(12), F.lit(31))
    )
    figure_delays = versions.groupBy(*BY_FIGURE).agg(F.min(delay).alias("days"))
    return group_value_counts(figure_delays, ["indicator_id", "year"], "days").agg(
        F.sum("count").alias("figures"),
        F.min("days").alias("days_to_first"),
        percentile("days", 50).alias("days_to_half"),
        percentile("days", 90).alias("days_to_nine_tenths"),
        F.max("days").alias("days_to_last"),
    )


def diff_against_source(panel: DataFrame, versions: DataFrame) -> DataFrame:
    """Return the keys whose stored value differs from the source's current value."""
    watermarks = checkpoint_reliably(
        panel.groupBy("indicator_id").agg(F.max("year").alias("max_year"))
    )
    stored = panel.select(*FIGURE_KEY, F.col("value").alias("stored_value"))
    source = get_latest_versions(versions, "value").select(
        *FIGURE_KEY, F.col("value").alias("source_value")
    )
    mismatches = stored.join(source, list(FIGURE_KEY), "full").filter(
        ~F.col("stored_value").eqNullSafe(F.col("source_value"))
    )
    finding = (
        F.when(F.col("source_value").isNull(), "stored_only")
        .when(F.col("stored_value").isNotNull(), "revised")
        .when(F.col("year") <= F.col("max_year"), "missed")
        .otherwise("pending")
    )
    return join_lookup(mismatches, watermarks, ["indicator_id"]).select(
        *FIGURE_KEY, finding.alias("finding"), "stored_value", "source_value"
    )


def compute_rankings_as_of(
    versions: DataFrame, as_of_dates: Sequence[date]
) -> DataFrame:
    """Rank one indicator as of each date, using only versions ingested before that date."""
    as_of_values = [
        F.struct(
            F.lit(day.isoformat()).cast("date").alias("as_of"),
            F.max(F.when(F.col("landed_on") < day.isoformat(), version("value")))[
                "value"
            ].alias("value"),
        )
        for day in as_of_dates
    ]
    snapshots = checkpoint_reliably(
        versions.filter(has_region())
        .withColumn("landed_on", utc_day("landed_at"))
        .groupBy(*TABLE_KEY, "region")
        .agg(F.array(*as_of_values).alias("known"))
        .select(*TABLE_KEY, "region", F.inline("known"))
        .filter(F.col("value").isNotNull())
        .select("as_of", *TABLE_KEY, "region", "value")
    )
    return with_descending_window(
        snapshots, ["as_of", "year"], rank_by_year=rank(), rank_by_region=rank("region")
    )


def find_rank_changes(stored: DataFrame, versions: DataFrame) -> DataFrame:
    """Find the yearly ranks of one indicator that change once its current figures are upserted."""
    ranked_value = F.when(has_region(), F.col("value"))
    existing = stored.select(*TABLE_KEY, ranked_value.alias("old_value"))
    batch = get_latest_versions(versions, "value", "region")
    updates = batch.select(*TABLE_KEY, "obs_id", ranked_value.alias("new"))
    new_value = F.when(F.col("obs_id").isNull(), F.col("old_value")).otherwise(
        F.col("new")
    )
    joined = existing.join(updates, list(TABLE_KEY), "full")
    df = checkpoint_reliably(
        joined.select(*TABLE_KEY, "old_value", new_value.alias("new_value"))
    )
    for side in ("old", "new"):
        value = F.col(f"{side}_value")
        # Sort nulls last so that rows unranked on this side do not affect the other ranks.
        sort_key = F.coalesce(-value, F.lit(float("inf")))
        ranked = with_window(df, ["year"], sort_key, ["country_code"], place=rank())
        df = ranked.withColumn(
            f"{side}_rank", F.when(value.isNotNull(), F.col("place"))
        )
    return df.drop("place").filter(~F.col("old_rank").eqNullSafe(F.col("new_rank")))
