"""Gaussian naive Bayes classifier that predicts income groups from the indicators.

A country's features are its mean level for each indicator it reports. Naive Bayes suits this
sparse data because a missing indicator contributes nothing to the score. The model needs only
counts, means and variances, so one aggregation fits the final model and every fold's model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.regions import has_region
from macropanel.operators.cleaning import deduplicate_economies
from macropanel.operators.skew import join_lookup
from macropanel.runtime import checkpoint_reliably
from macropanel.schemas import BY_SERIES

NUM_FOLDS = 5

# Sentinel `held_out` value for the final model, which is trained on all labelled countries.
NO_FOLD = -1

# Pseudocount, in countries, that shrinks the group means and variance towards the overall values.
_PRIOR_PSEUDOCOUNT = 2


def build_labelled_features(panel: DataFrame, economies: DataFrame) -> DataFrame:
    """Return one row per economy in the panel, with its `income_group`, `fold` and `levels`.

    The asinh transform compresses large values like a logarithm but also handles zero and negatives.
    """
    levels = (
        panel.groupBy(*BY_SERIES)
        .agg(F.avg(F.asinh("value")).alias("level"))
        .groupBy("country_code")
        .agg(F.collect_list(F.struct("indicator_id", "level")).alias("levels"))
    )
    labels = deduplicate_economies(economies.filter(has_region()), "income_group")
    fold = F.when(
        F.col("income_group").isNotNull(), F.pmod(F.xxhash64("country_code"), NUM_FOLDS)
    )
    countries = join_lookup(levels, labels, ["country_code"])
    return checkpoint_reliably(countries.withColumn("fold", fold.cast("int")))


def fit(countries: DataFrame) -> DataFrame:
    """Fit one model per `held_out` fold, plus the final `NO_FOLD` model.

    Returns one row per model and indicator. `groups` holds the coefficients of each income group's
    linear score, `base + slope * level`. The row with a null indicator holds the class priors.
    """
    training_df = (
        _explode_features(countries.filter(F.col("fold").isNotNull()))
        .withColumn(
            "held_out", F.explode(F.sequence(F.lit(NO_FOLD), F.lit(NUM_FOLDS - 1)))
        )
        .filter(F.col("held_out") != F.col("fold"))
    )
    class_stats = training_df.groupBy("held_out", "indicator_id", "income_group").agg(
        F.count("*").alias("n"),
        F.avg("level").alias("mean"),
        F.var_pop("level").alias("variance"),
    )
    feature_window = Window.partitionBy("held_out", "indicator_id")
    n = F.col("n")
    total = F.col("total")
    overall_mean = F.col("overall")
    mean_diff = F.col("mean") - overall_mean
    within_var = F.sum(n * F.col("variance")).over(feature_window) / total
    between_var = F.sum(n * mean_diff * mean_diff).over(feature_window) / total
    variance = (
        within_var
        + between_var * _PRIOR_PSEUDOCOUNT * F.count("*").over(feature_window) / total
    )
    # Scores are relative to a group at the overall mean, so a group unseen for a feature scores zero.
    shrunk_diff = mean_diff * n / (n + _PRIOR_PSEUDOCOUNT)
    slope = F.when(variance > 1e-18, F.try_divide(shrunk_diff, variance)).otherwise(0.0)
    intercept = F.when(F.col("indicator_id").isNull(), F.ln(n / total)).otherwise(
        -F.col("slope") * (overall_mean + shrunk_diff / 2)
    )
    return checkpoint_reliably(
        class_stats.withColumn("total", F.sum(n).over(feature_window))
        .withColumn("overall", F.sum(n * F.col("mean")).over(feature_window) / total)
        .withColumn("slope", slope)
        .groupBy("held_out", "indicator_id")
        .agg(
            F.collect_list(
                F.struct("income_group", intercept.alias("base"), "slope")
            ).alias("groups")
        )
    )


def predict(countries: DataFrame, models: DataFrame) -> DataFrame:
    """Predict each country's income group out of fold, or with the final model if it is unlabelled."""
    join_key = F.struct("held_out", "indicator_id").alias("feature")
    features = _explode_features(countries).withColumn(
        "held_out", F.coalesce("fold", F.lit(NO_FOLD))
    )
    country_cols = ["country_code", "income_group", "fold"]
    score = F.sum(F.col("option.base") + F.col("option.slope") * F.col("level"))
    coefficients = models.select(join_key, "groups")
    return (
        join_lookup(
            features.select(*country_cols, "level", join_key),
            coefficients,
            ["feature"],
            "left",
        )
        .select(*country_cols, "level", F.explode_outer("groups").alias("option"))
        .groupBy(*country_cols, F.col("option.income_group").alias("candidate"))
        .agg(F.round(score, 8).alias("score"))
        .groupBy(*country_cols)
        .agg(
            F.max(F.struct("score", "candidate"))["candidate"].alias("predicted_group")
        )
    )


def accuracy_by_fold(predictions: DataFrame) -> DataFrame:
    is_correct = F.col("predicted_group").eqNullSafe(F.col("income_group"))
    return (
        predictions.filter(F.col("fold").isNotNull())
        .groupBy("fold")
        .agg(
            F.count("*").alias("countries"),
            F.avg(is_correct.cast("int")).alias("accuracy"),
        )
    )


def _explode_features(countries: DataFrame) -> DataFrame:
    """Explode each country's `levels` into rows, adding a null-indicator row for the prior."""
    prior = F.struct(
        F.lit(None).cast("string").alias("indicator_id"), F.lit(0.0).alias("level")
    )
    levels_with_prior = F.array_append("levels", prior)
    return countries.select(
        "country_code", "income_group", "fold", F.inline(levels_with_prior)
    )
