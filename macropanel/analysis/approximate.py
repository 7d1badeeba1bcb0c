"""Approximate quantiles and ranks from mergeable, fixed-accuracy sketches, without shuffling rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.functions.numbers import literal_array
from macropanel.operators.ranking import YEAR_GROUP
from macropanel.operators.search import with_bisect_right
from macropanel.operators.skew import join_lookup
from macropanel.runtime import checkpoint_reliably, coalesce_to_parallelism

# The sketch's relative rank error is at most 1 / ACCURACY.
ACCURACY = 1000

# This many evenly spaced quantiles resolve a rank between two of them to within 0.2%.
_NUM_RANK_QUANTILES = 255


def compute_approx_quantiles(
    df: DataFrame, percentiles: Sequence[int] = (5, 25, 50, 75, 95)
) -> DataFrame:
    """Estimate each indicator's percentiles per year and across all years (null `year`)."""
    estimates = F.percentile_approx(
        "value", [pct / 100 for pct in percentiles], ACCURACY
    )
    labelled_estimates = F.arrays_zip(literal_array(percentiles, "int"), "estimates")
    return (
        coalesce_to_parallelism(df)
        .groupingSets([YEAR_GROUP, ["indicator_id"]], *YEAR_GROUP)
        .agg(F.count("*").alias("n"), estimates.alias("estimates"))
        .select(*YEAR_GROUP, "n", F.inline(labelled_estimates).alias("pct", "estimate"))
        .select(*YEAR_GROUP, "pct", "n", "estimate")
    )


def compute_approx_year_ranks(df: DataFrame) -> DataFrame:
    """Estimate each value's descending rank in its year, to within 1% of that year's country count."""
    probabilities = literal_array(
        (i + 0.5) / _NUM_RANK_QUANTILES for i in range(_NUM_RANK_QUANTILES)
    )
    quantiles = F.percentile_approx("value", probabilities, ACCURACY).alias("ladder")
    by_year = coalesce_to_parallelism(df).groupBy(*YEAR_GROUP)
    quantiles_df = checkpoint_reliably(
        by_year.agg(F.count("*").alias("countries"), quantiles)
    )
    joined_df = join_lookup(df, quantiles_df, YEAR_GROUP)
    bucketed_df = with_bisect_right(
        joined_df, "rungs", F.col("ladder"), F.col("value"), _NUM_RANK_QUANTILES
    )
    num_countries = F.col("countries")
    share_above = 1 - F.col("rungs") / _NUM_RANK_QUANTILES
    estimate = F.least(F.floor(num_countries * share_above + 1.5), num_countries).alias(
        "rank_estimate"
    )
    return bucketed_df.select(
        *YEAR_GROUP, "country_code", "value", num_countries, estimate
    )
