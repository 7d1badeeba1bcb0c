"""Data profiling of the raw source feed, before any cleaning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.numbers import is_finite, is_reported
from macropanel.functions.periods import utc_month
from macropanel.functions.regions import normalize_code
from macropanel.operators.cleaning import deduplicate_economies
from macropanel.operators.skew import join_lookup
from macropanel.operators.versions import version
from macropanel.runtime import checkpoint_reliably, coalesce_to_parallelism

# 2 ** 14 registers give a standard error below 1%, in at most 16 kB.
_SKETCH_BITS = 14


def summarize_delivered_periods(
    observations: DataFrame, registry: DataFrame
) -> DataFrame:
    """Count records per registered indicator and raw period, deduplicating redeliveries.

    An indicator whose extracts were all empty gets one row with zero counts.
    """
    period_counts = (
        observations.select(
            _indicator_id(), "date", "obs_id", is_reported("value").alias("filled")
        )
        .distinct()
        .groupBy("indicator_id", "date")
        .agg(F.count("*").alias("records"), F.count_if("filled").alias("with_value"))
    )
    registered_counts = registry.select("indicator_id").join(
        period_counts, "indicator_id", "left"
    )
    return registered_counts.fillna(0, ["records", "with_value"])


def find_unmatched_codes(observations: DataFrame, economies: DataFrame) -> DataFrame:
    """Find the country codes dropped by the region join and suggest a valid code where possible."""
    join_key = "countryiso3code"
    valid_codes = checkpoint_reliably(deduplicate_economies(economies))
    unmatched = join_lookup(
        observations, valid_codes.toDF(join_key), [join_key], "left_anti"
    )
    indicator_stats = unmatched.groupBy(join_key, _indicator_id()).agg(
        F.count_distinct("obs_id").alias("records"),
        F.min("fetched_at").alias("first_seen"),
        F.max(version("country.value")).alias("newest"),
    )
    is_normalized_match = normalize_code(join_key) == F.col("suggested_code")
    return (
        indicator_stats.groupBy(join_key)
        .agg(
            F.sum("records").alias("records"),
            F.count("indicator_id").alias("indicators"),
            F.min("first_seen").alias("first_seen"),
            F.max("newest")["fetched_at"].alias("last_seen"),
            F.max("newest")["value"].alias("last_name"),
        )
        .join(valid_codes.toDF("suggested_code"), is_normalized_match, "left")
    )


def monthly_code_sketches(observations: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of the country codes with a value, per indicator and fetch month.

    Sketches of new rows can be appended to stored ones; `estimate_distinct_codes` merges them.
    """
    has_series_key = F.col("indicator.id").isNotNull() & (
        F.col("countryiso3code") != ""
    )
    return (
        coalesce_to_parallelism(
            observations.filter(has_series_key & is_finite("value"))
        )
        .groupBy(_indicator_id(), utc_month("fetched_at").alias("fetch_month"))
        .agg(F.hll_sketch_agg("countryiso3code", _SKETCH_BITS).alias("codes"))
    )


def estimate_distinct_codes(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct code counts from the sketches alone."""
    cumulative_window = Window.partitionBy("indicator_id").orderBy("fetch_month")
    monthly_groups = sketches.groupBy("indicator_id", "fetch_month")
    return monthly_groups.agg(F.hll_union_agg("codes").alias("codes")).select(
        "indicator_id",
        "fetch_month",
        F.hll_sketch_estimate("codes").alias("codes_in_month"),
        F.hll_sketch_estimate(F.hll_union_agg("codes").over(cumulative_window)).alias(
            "codes_so_far"
        ),
    )


def find_heavy_hitters(
    observations: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Find the series with at least `1 / inverse_support` of the rows, without shuffling all series.

    A fixed-size Misra-Gries summary selects candidates, with no false negatives at that threshold.
    A second scan counts each candidate and aggregates all other series into a single group.
    """
    series = observations.select(_indicator_id(), "countryiso3code").dropna()
    hashed = series.withColumn("hash", F.xxhash64(*series.columns))
    candidates = (
        coalesce_to_parallelism(hashed)
        .freqItems(["hash"], max(1 / (2 * inverse_support), 1e-4))
        .first()[0]
    )
    candidate_key = F.when(F.col("hash").isin(candidates), F.struct(*series.columns))
    counts = checkpoint_reliably(
        hashed.groupBy(candidate_key.alias("series")).agg(
            F.count("*").alias("rows_estimate")
        )
    )
    total_rows = counts.agg(F.sum("rows_estimate")).scalar().alias("total_rows")
    return (
        counts.filter(F.col("series").isNotNull())
        .select("series.*", "rows_estimate", total_rows)
        .filter(F.col("rows_estimate") * inverse_support >= F.col("total_rows"))
    )


def _indicator_id() -> Column:
    return F.col("indicator.id").alias("indicator_id")
