"""Vectorised kernels for the correlation jobs. Tasks run them on groups of bounded size.

A *point* is a (country, year) key. An observation's *balance*, or centred rank, is the count of
smaller values minus the count of larger ones in a set of points: twice its zero-centred mean rank.

Observations are grouped by *block* of points, then by indicator slice, then by block again. Those
in the same block and slice are shuffled together as a single row of arrays, called a *bundle*.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa

BUNDLE_KEY = ["block", "number", "level", "slice"]


def with_partners(block: pa.Table) -> pa.Table:
    """Bundle a block's observations, adding the indices of the indicators `present` at each point."""
    country_idx = (
        block["country_code"].combine_chunks().dictionary_encode().indices.to_numpy()
    )
    points, _ = pd.factorize(
        (country_idx.astype("int64") << 32) + block["year"].to_numpy()
    )
    indicator_idx = block["number"].to_numpy()
    offsets = np.r_[0, np.bincount(points).cumsum()]
    present = pa.ListArray.from_arrays(
        offsets, indicator_idx[np.lexsort((indicator_idx, points))]
    )
    observations = pa.table(
        {"point": points, "value": block["value"], "present": present.take(points)}
    )

    slice_ids = block["slice"].to_numpy()
    order = np.lexsort((slice_ids, indicator_idx))
    boundaries = _find_run_boundaries(indicator_idx[order], slice_ids[order])
    return _build_bundles(
        block.take(order[boundaries[:-1]]), boundaries, observations.take(order)
    )


def with_balances(bundles: pa.Table, rank_offsets: pa.Table) -> pa.Table:
    """Add each observation's centred rank over the points shared with each indicator at its point.

    `bundles` holds one slice of one indicator. `rank_offsets` holds its other slices' contributions.
    """
    lists = bundles["figures"].combine_chunks()
    points, values, present = lists.flatten().flatten()
    partner_idx = present.flatten().to_numpy()
    unique_values, dense_ranks = np.unique(values.to_numpy(), return_inverse=True)
    sort_key = (
        partner_idx * np.int64(len(unique_values))
        + dense_ranks[present.value_parent_indices()]
    )
    order = np.argsort(sort_key)

    offset_by_partner = pd.Series(
        rank_offsets["balance"].to_numpy(),
        rank_offsets["partner"].to_numpy(),
        "float64",
    )
    ranks = offset_by_partner.reindex(
        range(partner_idx.max() + 1), fill_value=0
    ).to_numpy()[partner_idx]
    ranks[order] += _compute_doubled_run_midpoints(
        sort_key[order]
    ) - _compute_doubled_run_midpoints(partner_idx[order])
    rank_lists = pa.ListArray.from_arrays(present.offsets, ranks)
    observations = pa.table({"point": points, "value": values, "balances": rank_lists})
    return _build_bundles(bundles, lists.offsets, observations)


def pair_moments(bundles: pa.Table) -> pa.Table:
    """Compute the count, means and centred sums of products for each indicator pair in a block.

    `rest_a` and `rest_b` sum the deviations from the means and are nonzero only due to rounding.
    """
    lists = bundles["figures"].combine_chunks()
    points, values, rank_lists = lists.flatten().flatten()
    points = points.to_numpy()
    values = values.to_numpy()
    indicator_idx = (
        bundles["number"].to_numpy()[lists.value_parent_indices()].astype("int64")
    )
    offsets = rank_lists.offsets.to_numpy()
    ranks = rank_lists.values.to_numpy()
    a, b, pos_a, pos_b = _find_shared_point_pairs(points, indicator_idx)
    stride = indicator_idx.max() + 1
    pair_idx, pair_keys = pd.factorize(indicator_idx[a] * stride + indicator_idx[b])

    def sum_by_pair(terms: np.ndarray) -> np.ndarray:
        return np.bincount(pair_idx, terms).astype("float64")

    def sum_products(
        prefix: str, x: np.ndarray, y: np.ndarray
    ) -> dict[str, np.ndarray]:
        return {
            f"{prefix}_aa": sum_by_pair(x * x),
            f"{prefix}_ab": sum_by_pair(x * y),
            f"{prefix}_bb": sum_by_pair(y * y),
        }

    counts = np.bincount(pair_idx)
    mean_a = sum_by_pair(values[a]) / counts
    mean_b = sum_by_pair(values[b]) / counts
    dev_a = values[a] - mean_a[pair_idx]
    dev_b = values[b] - mean_b[pair_idx]
    return pa.table(
        {"a": pair_keys // stride, "b": pair_keys % stride, "points": counts}
        | {
            "mean_a": mean_a,
            "mean_b": mean_b,
            "rest_a": sum_by_pair(dev_a),
            "rest_b": sum_by_pair(dev_b),
        }
        | sum_products("value", dev_a, dev_b)
        | sum_products("rank", ranks[offsets[a] + pos_b], ranks[offsets[b] + pos_a])
    )


def _find_shared_point_pairs(
    points: np.ndarray, indicator_idx: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return indices and within-point positions of pairs sharing a point, lower indicator first."""
    order = np.lexsort((indicator_idx, points))
    boundaries = _find_run_boundaries(points[order])
    run_start = np.repeat(boundaries[:-1], np.diff(boundaries))
    pos = np.arange(len(order)) - run_start
    right_idx = np.repeat(np.arange(len(order)), pos)
    left_pos = np.arange(len(right_idx)) - np.repeat(pos.cumsum() - pos, pos)
    return (
        order[run_start[right_idx] + left_pos],
        order[right_idx],
        left_pos,
        pos[right_idx],
    )


def _build_bundles(
    keys: pa.Table, offsets: np.ndarray | pa.Array, observations: pa.Table
) -> pa.Table:
    lists = pa.ListArray.from_arrays(
        offsets, observations.to_struct_array().combine_chunks()
    )
    return keys.select(BUNDLE_KEY).append_column("figures", lists)


def _find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of rows equal in all `columns`, then the final end offset."""
    changes = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    return np.flatnonzero(np.r_[True, changes, True])


def _compute_doubled_run_midpoints(column: np.ndarray) -> np.ndarray:
    """For each element, return the sum of the start and end offsets of its run of equal values."""
    boundaries = _find_run_boundaries(column)
    return np.repeat(boundaries[:-1] + boundaries[1:], np.diff(boundaries))
