"""Ranking analyses: top economies, rank changes, concentration and quintile transitions.

`df` holds panel rows with aggregate economies excluded (see `operators.ranking.drop_aggregates`).
Functions whose output has no `indicator_id` expect rows for a single indicator.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.numbers import snap_to_zero
from macropanel.operators.ranking import YEAR_GROUP, with_descending_window
from macropanel.operators.series import series_window, previous_year_value
from macropanel.operators.skew import Lookup, join_lookup
from macropanel.operators.windows import (
    SplitWindow,
    group_size,
    group_total,
    position,
    rank,
    running_sum,
    with_window,
)
from macropanel.runtime import checkpoint_reliably
from macropanel.schemas import BY_SERIES, SERIES_KEY, TABLE_KEY


def leaders(df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each year's `top_n` ranks, including ties, with share of total and previous-year rank.

    Only the top rows, and rows ranked at or above one of them in the previous year, are shuffled.
    """
    join_keys, value = list(TABLE_KEY), F.col("value")
    top_df = checkpoint_reliably(get_top_ranked(df, top_n))
    next_year_top_df = top_df.select(
        (F.col("year") - 1).alias("year"), "country_code", F.lit(1).alias("leads")
    )
    by_year = join_lookup(df, next_year_top_df, join_keys, "left").groupBy("year")
    agg_exprs = F.sum(value).alias("total"), F.min(value * F.col("leads")).alias(
        "lowest"
    )
    year_lookup = Lookup.stored(by_year.agg(*agg_exprs), ["year"])

    candidates_df = (
        year_lookup.join(df)
        .filter(value >= F.col("lowest"))
        .select(*join_keys, "value")
    )
    prev_ranks_df = with_descending_window(
        candidates_df, ["year"], previous_rank=rank()
    )
    prev_ranks_df = prev_ranks_df.select(
        (F.col("year") + 1).alias("year"), "country_code", "previous_rank"
    )
    share = F.try_divide("value", "total").alias("share")
    joined_df = year_lookup.join(top_df).join(prev_ranks_df, join_keys, "left")
    return joined_df.select(*top_df.columns, share, "previous_rank")


def get_top_ranked(df: DataFrame, top_n: int) -> DataFrame:
    """Return rows in each year's `top_n` ranks. Spark applies the limit per task before the shuffle."""
    year_rank = F.rank().over(Window.partitionBy("year").orderBy(F.desc("value")))
    ranked_df = df.select(
        *TABLE_KEY, "country_name", "region", "value", year_rank.alias("rank")
    )
    return ranked_df.filter(F.col("rank") <= top_n).withColumn(
        "rank", F.col("rank").cast("long")
    )


def find_top_movers(df: DataFrame, years: int = 5, top_n: int = 10) -> DataFrame:
    """Return the largest rank gains and drops over `years`, among countries ranked at both endpoints."""
    window = SplitWindow.fitted_to(df, ["year"], -F.col("value"), ["country_code"])
    lagged_value = F.max("value").over(
        series_window(["country_code"]).rangeBetween(-years, -years)
    )
    lagged_df = df.select(
        "year", "country_code", "value", lagged_value.alias("earlier")
    ).dropna()
    ranked_df = window.apply(lagged_df, new_rank=rank()).withColumn(
        "value", F.col("earlier")
    )
    ranked_df = window.apply(ranked_df, old_rank=rank())

    rank_gain = F.col("old_rank") - F.col("new_rank")
    # Spark applies the top-N limit per task before this window's shuffle.
    movers_window = Window.partitionBy("year", "direction").orderBy(
        F.desc("places"), "country_code"
    )
    return (
        ranked_df.filter(rank_gain != 0)
        .withColumn("direction", F.when(rank_gain > 0, "up").otherwise("down"))
        .withColumn("places", F.abs(rank_gain))
        .withColumn("position", F.row_number().over(movers_window))
        .filter(F.col("position") <= top_n)
        .select(
            "year",
            "direction",
            "position",
            "country_code",
            "old_rank",
            "new_rank",
            "places",
        )
    )


def compute_compound_growth(df: DataFrame) -> DataFrame:
    """Compute and rank each country's compound annual growth from its first to last positive value."""
    num_years = F.col("last_year") - F.col("first_year")
    cagr_pct = 100 * (
        F.pow(F.col("last_value") / F.col("first_value"), 1 / num_years) - 1
    )
    growth_df = checkpoint_reliably(
        df.filter(F.col("value") > 0)
        .groupBy(*BY_SERIES)
        .agg(
            F.min("year").alias("first_year"),
            F.max("year").alias("last_year"),
            F.min_by("value", "year").alias("first_value"),
            F.max_by("value", "year").alias("last_value"),
        )
        .filter(num_years > 0)
        .withColumn("yearly_pct", cagr_pct)
    )
    # Round to six decimals so numerical noise from different base years does not break ties.
    sort_key = -F.round("yearly_pct", 6)
    return with_window(
        growth_df, ["indicator_id"], sort_key, ["country_code"], growth_rank=rank()
    )


def rank_latest_values(df: DataFrame, max_age: int = 2) -> DataFrame:
    """Return each series' latest value and its age, ranking only those at most `max_age` years old."""
    latest_df = checkpoint_reliably(
        df.groupBy(*BY_SERIES)
        .agg(F.max(F.struct("year", "value", "region")).alias("newest"))
        .select(*SERIES_KEY, "newest.*")
    )
    max_years_df = latest_df.groupBy("indicator_id").agg(F.max("year").alias("horizon"))
    freshness_df = (
        join_lookup(latest_df, checkpoint_reliably(max_years_df), ["indicator_id"])
        .withColumn("years_old", F.col("horizon") - F.col("year"))
        .withColumn("fresh", F.col("years_old") <= max_age)
    )
    rank_exprs = {"world_rank": rank(), "region_rank": rank("region")}
    return with_descending_window(
        freshness_df, ["indicator_id", "fresh"], **rank_exprs
    ).select(
        *latest_df.columns,
        "years_old",
        *[F.when(F.col("fresh"), F.col(name)).alias(name) for name in rank_exprs],
    )


def compute_concentration(df: DataFrame) -> DataFrame:
    """Compute concentration metrics over each year's positive values.

    The Gini coefficient is computed from sorted positions rather than pairwise differences.
    """
    ranked_df = with_descending_window(
        df.filter(F.col("value") > 0),
        ["year"],
        place=position(),
        so_far=running_sum("value"),
        countries=group_size(),
        total=group_total("value"),
    )
    row_num = F.col("place")
    num_countries = F.col("countries")
    share = F.col("value") / F.col("total")
    # Allow for summation error so a share of exactly half (e.g. from equal values) still qualifies.
    reaches_half = F.col("so_far") / F.col("total") >= 0.5 - 1e-13
    return ranked_df.groupBy("year").agg(
        F.max(num_countries).alias("countries"),
        F.max("total").alias("total"),
        snap_to_zero(F.sum(share * share)).alias("hhi"),
        snap_to_zero(
            F.sum(share * (num_countries + 1 - 2 * row_num) / num_countries)
        ).alias("gini"),
        F.min(F.when(reaches_half, row_num)).alias("countries_for_half"),
        F.sum(F.when(10 * (row_num - 1) < num_countries, share)).alias(
            "top_tenth_share"
        ),
    )


def compute_quintile_transitions(df: DataFrame) -> DataFrame:
    """Compute year-over-year transition frequencies between quintiles, where 1 is the lowest."""
    ranked_df = with_window(
        df,
        YEAR_GROUP,
        F.col("value"),
        ["country_code"],
        rank=rank(),
        countries=group_size(),
    )
    from_quintile_window = Window.partitionBy("indicator_id", "from_quintile")
    return (
        ranked_df.withColumn(
            "to_quintile", F.expr("int(1 + 5 * (rank - 1) div countries)")
        )
        .withColumn("from_quintile", previous_year_value("to_quintile"))
        .filter(F.col("from_quintile").isNotNull())
        .groupBy("indicator_id", "from_quintile", "to_quintile")
        .agg(F.count("*").alias("moves"))
        .withColumn("share", F.col("moves") / F.sum("moves").over(from_quintile_window))
    )
