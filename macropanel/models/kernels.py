"""Numerical kernels with no built-in Spark equivalent, run by executors on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa


def compute_hp_trends(series: pd.Series, smoothing: float) -> pd.Series:
    """Compute the Hodrick-Prescott trend of each array, solving equal-length arrays together."""
    trends = np.empty(len(series), dtype=object)
    arrays = series.to_numpy()
    for indices in series.groupby(series.map(len)).indices.values():
        group_trends = _solve_trend(np.stack(arrays[indices], axis=1), smoothing)
        for idx, trend in zip(indices, group_trends.T.copy(), strict=True):
            trends[idx] = trend
    return pd.Series(trends)


def _solve_trend(columns: np.ndarray, smoothing: float) -> np.ndarray:
    """Solve (I + smoothing * D'D) T = columns in linear time; D is the second-difference matrix."""
    length = len(columns)
    weights = np.full(length - 2, smoothing)
    # The symmetric matrix's three upper bands, padded so that the last rows need no special case.
    diagonal = np.r_[1 + np.convolve(weights, [1, 4, 1]), 0, 0]
    superdiag1 = np.r_[np.convolve(weights, [-2, -2]), 0, 0]
    superdiag2 = np.r_[weights, 0, 0]
    solution = np.vstack([columns, np.zeros((2, columns.shape[1]))])
    for row in range(length):
        factor1 = superdiag1[row] / diagonal[row]
        factor2 = superdiag2[row] / diagonal[row]
        diagonal[row + 1] -= factor1 * superdiag1[row]
        superdiag1[row + 1] -= factor1 * superdiag2[row]
        diagonal[row + 2] -= factor2 * superdiag2[row]
        solution[row + 1] -= factor1 * solution[row]
        solution[row + 2] -= factor2 * solution[row]
    for row in reversed(range(length)):
        solution[row] -= (
            superdiag1[row] * solution[row + 1] + superdiag2[row] * solution[row + 2]
        )
        solution[row] /= diagonal[row]
    return solution[:length]


def nearest_along_curve(
    batches: Iterator[pa.RecordBatch], axes: list[str], peers: int, reach: int
) -> Iterator[pa.RecordBatch]:
    """Yield each sorted point's `peers` nearest neighbours within `reach` rows on either side.

    The tail of each batch is prepended to the next, so results for those rows are emitted twice.
    """
    overlap: list[pa.RecordBatch] = []
    offsets = np.r_[1 : reach + 1, -1 : -reach - 1 : -1]
    for input_batch in batches:
        batch = pa.concat_batches([*overlap, input_batch])
        overlap = [batch.slice(max(0, len(batch) - reach))]
        curve_ids = batch["curve"].to_numpy()
        coordinates = [batch[axis].to_numpy() for axis in axes]
        distances = np.full((len(batch), 2 * reach), np.inf)
        for step in range(1, min(reach + 1, len(batch))):
            pair_distances = np.sqrt(
                sum((x[step:] - x[:-step]) ** 2 for x in coordinates)
            )
            pair_distances[curve_ids[step:] != curve_ids[:-step]] = np.inf
            distances[:-step, step - 1] = distances[step:, reach + step - 1] = (
                pair_distances
            )
        row_idx = np.repeat(np.arange(len(batch)), peers)
        offset_idx = np.argsort(distances, axis=1, kind="stable")[:, :peers].ravel()
        is_valid = np.isfinite(distances[row_idx, offset_idx])
        row_idx = row_idx[is_valid]
        offset_idx = offset_idx[is_valid]
        codes = batch["country_code"]
        yield pa.record_batch(
            {
                "country_code": codes.take(row_idx),
                "peer_code": codes.take(row_idx + offsets[offset_idx]),
                "distance": distances[row_idx, offset_idx],
            }
        )
