"""Imputation of unreported values, so that means and ranks cover all economies.

A value is modelled as a global year effect (`swing`) plus a country effect (`standing`) on an asinh
scale, which is logarithmic for large values and defined for any sign. If the country reported
other years, its effect is interpolated from those. If it never reported the indicator, it gets the
effect of its peer group (same income group and region), adjusted by a ridge regression on its
deviations from that group in all other indicators.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.regions import UNRATED, has_region
from macropanel.models.least_squares import fit_ridge_per_element
from macropanel.operators.cleaning import deduplicate_economies
from macropanel.operators.skew import Lookup, join_lookup
from macropanel.runtime import (
    checkpoint_reliably,
    repartition_by_keys,
    estimate_num_partitions,
)
from macropanel.schemas import BY_SERIES, FIGURE_KEY, SERIES_KEY

REPORTED = "reported"
OWN_YEARS = "own_years"
PEERS = "peers"

_PEER_GROUP_KEY = ("indicator_id", "income_group", "region")
_LABEL_COLUMNS = ("indicator_id", "region", "basis")
_MAX_LOG_RANGE = 30


def completed_panel(panel: DataFrame, economies: DataFrame) -> DataFrame:
    """Return a reported or imputed `value` and its `basis` per economy, indicator and year."""
    valid_economies = deduplicate_economies(
        economies.filter(has_region()), "region", "income_group"
    )
    valid_economies = checkpoint_reliably(
        valid_economies.fillna(UNRATED, ["income_group"])
    )
    observations = panel.select(*FIGURE_KEY, "value")
    reported = join_lookup(observations, valid_economies, ["country_code"], "left_semi")
    scales = _compute_indicator_scales(reported)
    num_partitions = estimate_num_partitions(panel.sparkSession, observations.count())
    scaled = scales.join(repartition_by_keys(reported, num_partitions, "country_code"))
    scaled = scaled.withColumn("scaled", F.asinh(F.col("value") / F.col("unit")))
    year_effects = _estimate_year_effects(scaled)
    country_effects = year_effects.join(scaled).withColumn(
        "standing", F.col("scaled") - F.col("swing")
    )
    indicator_ids = sorted(row.indicator_id for row in scales.table.collect())
    indicator_array = F.lit(indicator_ids).cast("array<string>")
    countries = _with_series_array(
        repartition_by_keys(valid_economies, num_partitions, "country_code"),
        country_effects,
        indicator_array,
    )
    series_effects = _predict_series_effects(
        checkpoint_reliably(countries), indicator_array
    )
    return _impute_values(
        year_effects.join(_expand_to_year_grid(scales.join(series_effects)))
    )


def encode_labels(completed: DataFrame) -> tuple[DataFrame, dict[str, Column]]:
    """Return a `completed_panel` encoded for cheaper shuffles, and the expressions to decode it.

    Indicator, region and basis have low cardinality, so they are encoded as integers. Repetitive
    columns come first so that shuffle compression handles them as one run.
    """
    distinct_rows = completed.select(*_LABEL_COLUMNS).distinct().collect()
    dictionaries = {
        c: F.lit(sorted({row[c] for row in distinct_rows})).cast("array<string>")
        for c in _LABEL_COLUMNS
    }
    encoded_cols = (
        F.array_position(dictionaries[c], F.col(c)).cast("int").alias(c)
        for c in _LABEL_COLUMNS
    )
    decoded_cols = {c: F.element_at(dictionaries[c], F.col(c)) for c in _LABEL_COLUMNS}
    return (
        completed.select("year", *encoded_cols, "country_code", "value"),
        decoded_cols,
    )


def _compute_indicator_scales(reported: DataFrame) -> Lookup:
    """Compute each indicator's `years` and the `unit` above which its scale is logarithmic.

    The unit lies below most values of a level indicator, whose values share one sign, and moves
    smoothly to above most values as the signs become mixed, as in a growth rate.
    """
    log_magnitude = F.ln(F.abs("value"))
    sign_consistency = F.avg(F.signum("value")) ** 8
    unit = F.exp(
        F.avg(log_magnitude) + (2 - 4 * sign_consistency) * F.stddev_pop(log_magnitude)
    )
    # Apply a lower bound so the largest value stays finite after scaling.
    unit = F.greatest(unit, F.exp(F.max(log_magnitude) - _MAX_LOG_RANGE))
    per_indicator = reported.groupBy("indicator_id").agg(
        F.coalesce(F.nullifzero(unit), F.lit(1.0)).alias("unit"),
        F.sort_array(F.collect_set("year")).alias("years"),
    )
    return Lookup.stored(per_indicator, ["indicator_id"])


def _estimate_year_effects(scaled: DataFrame) -> Lookup:
    """Average each year's deviations from the series means, to control for who reported."""
    key = ["indicator_id", "year"]
    deviation = F.col("scaled") - F.avg("scaled").over(Window.partitionBy(*BY_SERIES))
    grouped = scaled.select(*key, deviation.alias("deviation")).groupBy(*key)
    return Lookup.stored(
        grouped.agg(F.zeroifnull(F.avg("deviation")).alias("swing")), key
    )


def _with_series_array(
    economies: DataFrame, country_effects: DataFrame, indicator_array: Column
) -> DataFrame:
    """Add each economy's `series` in `indicator_array` order, with null for unreported ones.

    Keeping one row per country avoids reshuffling its observations in later steps.
    """
    series = country_effects.groupBy(*BY_SERIES).agg(
        F.avg("standing").alias("standing"),
        F.sort_array(F.collect_list(F.struct("year", "value", "standing"))).alias(
            "reported"
        ),
    )
    entries = F.collect_list(F.struct("indicator_id", F.struct("standing", "reported")))
    series_by_country = series.groupBy("country_code").agg(
        F.map_from_entries(entries).alias("series")
    )
    ordered_series = F.transform(
        indicator_array, lambda indicator_id: F.try_element_at("series", indicator_id)
    )
    return economies.join(series_by_country, "country_code", "left").withColumn(
        "series", ordered_series
    )


def _predict_series_effects(countries: DataFrame, indicator_array: Column) -> DataFrame:
    """Predict each series' `expected` effect, reported or not, from peers and other indicators."""
    indicator_id = F.get(indicator_array, "place")
    group_key = _PEER_GROUP_KEY[1:]
    country_effects = countries.select(
        *group_key, F.posexplode("series.standing").alias("place", "standing")
    )
    peers = _estimate_peer_effects(
        country_effects.withColumn("indicator_id", indicator_id)
    ).groupBy(*group_key)
    ordered_effects = F.sort_array(
        F.collect_list(F.struct("indicator_id", "peer_standing"))
    )
    deviations = F.zip_with(
        "series.standing", "peers", lambda effect, peer_effect: effect - peer_effect
    )
    countries = join_lookup(
        countries, peers.agg(ordered_effects["peer_standing"].alias("peers")), group_key
    )
    countries = countries.withColumn("gaps", deviations)

    models = Lookup.stored(fit_ridge_per_element(countries, "gaps"), ["place"])
    adjustments = F.zip_with(
        "gaps", "slopes", lambda deviation, slope: F.zeroifnull(deviation) * slope
    )
    baseline = F.get("peers", "place") + F.col("intercept")
    expected = F.aggregate(adjustments, baseline, lambda acc, x: acc + x)
    series = countries.select("*", F.posexplode("series").alias("place", "own"))
    return models.join(series.withColumn("indicator_id", indicator_id)).select(
        *SERIES_KEY, "region", "own.*", expected.alias("expected")
    )


def _estimate_peer_effects(country_effects: DataFrame) -> DataFrame:
    """Adjust the global mean effect towards that of the income group, then of its region.

    The shrinkage is estimated from the data (empirical Bayes): no adjustment is made when
    within-group variance fully explains the differences between groups.
    """
    groups = country_effects.groupBy(*_PEER_GROUP_KEY).agg(
        F.count("standing").alias("n"),
        F.avg("standing").alias("mean"),
        F.var_samp("standing").alias("variance"),
    )
    n = F.col("n")
    estimate = F.col("peer_standing")
    indicator_window = Window.partitionBy("indicator_id")
    dof = F.greatest(n - 1, F.lit(0))
    groups = groups.withColumns(
        {
            "peer_standing": F.sum(n * F.col("mean")).over(indicator_window)
            / F.sum(n).over(indicator_window),
            "scatter": F.try_divide(
                F.sum(dof * F.col("variance")).over(indicator_window),
                F.sum(dof).over(indicator_window),
            ),
        }
    )
    for group_window in (
        Window.partitionBy(*_PEER_GROUP_KEY[:2]),
        Window.partitionBy(*_PEER_GROUP_KEY),
    ):
        group_size = F.sum(n).over(group_window)
        offset = F.col("offset")
        noise_variance = F.col("noise")
        excess_variance = F.sum(n * (offset * offset - noise_variance)).over(
            indicator_window
        ) / F.sum(n).over(indicator_window)
        signal_variance = F.greatest(excess_variance, F.lit(0.0))
        mean_offset = F.try_divide(
            F.sum(n * (F.col("mean") - estimate)).over(group_window), group_size
        )
        adjustment = F.zeroifnull(
            F.try_divide(offset * signal_variance, signal_variance + noise_variance)
        )
        groups = groups.withColumns(
            {"offset": mean_offset, "noise": F.try_divide("scatter", group_size)}
        )
        groups = groups.withColumn("peer_standing", estimate + adjustment)
    return checkpoint_reliably(groups.select(*_PEER_GROUP_KEY, "peer_standing"))


def _expand_to_year_grid(series: DataFrame) -> DataFrame:
    """Return a row per series and year, with the nearest points at or `before` and `after` it."""
    reported = F.col("reported")
    segment_index = F.col("at")
    segments = F.sequence(F.lit(0), F.zeroifnull(F.array_size(reported)))
    start_pos = F.coalesce(F.array_position("years", F.col("before.year")), F.lit(1))
    end_pos = F.coalesce(
        F.array_position("years", F.col("after.year")), F.size("years") + 1
    )
    return (
        series.withColumn("at", F.explode(segments))
        .withColumns(
            {
                "before": F.get(reported, segment_index - 1),
                "after": F.get(reported, segment_index),
            }
        )
        .withColumn("year", F.explode(F.slice("years", start_pos, end_pos - start_pos)))
    )


def _impute_values(year_grid: DataFrame) -> DataFrame:
    year = F.col("year")
    before = F.col("before")
    after = F.col("after")
    fraction = (year - before.year) / (after.year - before.year)
    interpolated = before.standing + (after.standing - before.standing) * fraction
    country_effect = F.coalesce(
        interpolated, before.standing, after.standing, F.col("standing")
    )
    estimate = F.col("swing") + F.coalesce(country_effect, F.col("expected"))
    is_reported = year == before.year
    value = F.when(is_reported, before.value).otherwise(
        F.sinh(estimate) * F.col("unit")
    )
    basis = (
        F.when(is_reported, REPORTED)
        .when(country_effect.isNotNull(), OWN_YEARS)
        .otherwise(PEERS)
    )
    return year_grid.select(
        *FIGURE_KEY, "region", value.alias("value"), basis.alias("basis")
    )
