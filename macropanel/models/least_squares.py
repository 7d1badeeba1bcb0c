"""Linear models fitted from Gram matrices, computed for any number of groups in one aggregation."""

from __future__ import annotations

import sys
from collections.abc import Hashable, Iterator, Mapping, Sequence
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from macropanel import schemas
from macropanel.operators.skew import join_lookup
from macropanel.runtime import create_local_dataframe

# Pickle this module by value so executors can run `fit_ridge` without this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_RIDGE_PENALTIES = np.logspace(4, -4, 17)


def compute_gram_matrices(
    df: DataFrame, group_col: str, feature_cols: Sequence[str], target_col: str
) -> dict[Hashable, np.ndarray]:
    """Compute the Gram matrix of (1, features, target) per group. The matrices are additive."""
    terms = ["1d", *feature_cols, target_col]
    upper_idx = np.triu_indices(len(terms))
    sums_sql = ", ".join(
        f"sum({terms[i]} * {terms[j]})" for i, j in zip(*upper_idx, strict=True)
    )
    training_df = df.filter(F.col(target_col).isNotNull())
    matrices = {}
    for key, products in (
        training_df.groupBy(group_col).agg(F.expr(f"array({sums_sql})")).collect()
    ):
        matrices[key] = matrix = np.zeros((len(terms), len(terms)))
        matrix[upper_idx] = matrix.T[upper_idx] = products
    return matrices


def fit_ridge(gram: np.ndarray, min_variances: np.ndarray | float = 0.0) -> list[float]:
    """Return the ridge intercept and slopes, choosing the penalty by generalised cross-validation.

    Pass the features' prediction-time variances as `min_variances` if they may exceed those of the
    training data.
    """
    count = gram[0, 0]
    means = gram[0, 1:] / gram[0, 0]
    covariance = gram[1:, 1:] / count - np.outer(means, means)
    variances = np.maximum(np.diag(covariance)[:-1], min_variances)
    # The second term keeps a constant feature, whose variance is rounding error, from getting a slope.
    scales = np.sqrt(variances + 1e-9 * (means[:-1] ** 2 + 1e-9))
    eigvals, eigvecs = np.linalg.eigh(covariance[:-1, :-1] / np.outer(scales, scales))
    projected_cov = eigvecs.T @ (covariance[:-1, -1] / scales)

    def compute_gcv_score(penalty: float) -> float:
        slopes = projected_cov / (eigvals + penalty)
        residual_var = covariance[-1, -1] - slopes @ (
            2 * projected_cov - eigvals * slopes
        )
        residual_dof = count - 1 - np.sum(eigvals / (eigvals + penalty))
        return residual_var / residual_dof**2 if residual_dof >= 1 else np.inf

    slopes = (
        eigvecs
        @ (projected_cov / (eigvals + min(_RIDGE_PENALTIES, key=compute_gcv_score)))
        / scales
    )
    return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()]


def fit_ridge_per_element(df: DataFrame, array_col: str) -> DataFrame:
    """Fit a ridge model (`intercept`, `slopes`) for each index (`place`) of an array column.

    Each model is trained on the rows where its element is present. The other elements are the
    features, with missing values filled with 0.
    """
    mean_squares = (
        df.select(F.posexplode(array_col)).groupBy("pos").agg(F.avg(F.col("col") ** 2))
    )
    min_variances = np.array(
        [mean_square or 0.0 for _, mean_square in sorted(mean_squares.collect())]
    )

    def compute_partial_grams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.asarray(batch[array_col].flatten()).reshape(batch.num_rows, -1)
            for idx, target in enumerate(values.T):
                terms = np.c_[np.ones(len(target)), np.nan_to_num(values), target]
                terms[:, 1 + idx] = 0
                if len(observed := terms[~np.isnan(target)]):
                    yield pa.record_batch(
                        {"place": [idx], "sums": [(observed.T @ observed).ravel()]}
                    )

    def fit_element(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = 0.0
        for batch in batches:
            idx = batch["place"][:1]
            gram = sum(
                (partial_gram.values.to_numpy() for partial_gram in batch["sums"]), gram
            )
        intercept, *slopes = fit_ridge(
            gram.reshape(len(min_variances) + 2, -1), min_variances
        )
        yield pa.record_batch(
            {"place": idx, "intercept": [intercept], "slopes": [slopes]}
        )

    partial_grams = df.select(array_col).mapInArrow(
        compute_partial_grams, "place long, sums array<double>"
    )
    model_schema = "place long, intercept double, slopes array<double>"
    return partial_grams.groupBy("place").applyInArrow(fit_element, model_schema)


def with_prediction(
    df: DataFrame,
    group_col: str,
    feature_cols: Sequence[str],
    models: Mapping[Hashable, Sequence[float]],
    output_col: str,
) -> DataFrame:
    """Add a prediction column using each group's coefficients, dropping groups not in `models`."""
    schema = schemas.struct(
        **{group_col: df.schema[group_col].dataType}, model=ArrayType(schemas.DOUBLE)
    )
    coefficients = F.col("model")
    terms = (
        coefficients[i] * F.col(feature) for i, feature in enumerate(feature_cols, 1)
    )
    joined = join_lookup(
        df, create_local_dataframe(df.sparkSession, models.items(), schema), [group_col]
    )
    return joined.withColumn(output_col, reduce(add, terms, coefficients[0])).drop(
        "model"
    )
