"""Locality-sensitive hashing of unit vectors with the E8 lattice (based on Jegou et al., 2008).

Each hash table randomly projects a vector into two 8-dimensional spaces and quantizes both
projections to their nearest E8 points. The first, on a coarse lattice, identifies a *bucket*. The
second, on a fine lattice, identifies a *cell*. Two vectors *collide* in a table if they share a
bucket and their cells are equal or among each other's 240 neighbours. Each vector is therefore
shuffled once per table, and neighbouring cells are probed locally.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import product

import numpy as np

from macropanel.llm.arrays import splitmix64

# Per-dimension variance of a point uniformly distributed over an E8 cell.
_CELL_VARIANCE = 929 / 12960
_CANDIDATES_PER_TABLE = 64
_TRIALS = 20_000

# A point's key is linear in its coordinates, so each neighbour's key is at a fixed offset.
_KEY_FACTORS = splitmix64(np.arange(1, 17)).view(np.int64)


def find_nearest_points(points: np.ndarray) -> np.ndarray:
    """Return each row's nearest E8 point: all integers or all half-integers, with an even sum."""
    ints = _round_to_even_sum(points)
    half_ints = _round_to_even_sum(points - 0.5) + 0.5
    use_ints = ((points - ints) ** 2).sum(axis=1) <= ((points - half_ints) ** 2).sum(
        axis=1
    )
    return np.where(use_ints[:, None], ints, half_ints)


def neighbours() -> np.ndarray:
    """Return the 240 nearest neighbours of the origin in E8."""
    points = np.array([*product((-1, 0, 1), repeat=8), *product((-0.5, 0.5), repeat=8)])
    return points[((points**2).sum(axis=1) == 2) & (points.sum(axis=1) % 2 == 0)]


def compute_probe_offsets() -> np.ndarray:
    """Return the key offsets from a cell to itself and its neighbours, in ascending order."""
    return np.sort(np.append(_hash_points(neighbours(), _KEY_FACTORS[8:]), 0))


@dataclass(frozen=True)
class LatticeHash:
    """E8 LSH with `tables` hash tables and lattices scaled by `bucket_width` and `cell_width`."""

    tables: int
    bucket_width: float
    cell_width: float
    seed: int = 0

    @classmethod
    def tuned(
        cls, n_rows: int, bucket_rows: int, min_cosine: float, recall: float
    ) -> LatticeHash:
        """Choose lattice widths for `n_rows` unrelated vectors and enough tables to reach `recall`.

        `recall` is the collision probability for a pair exactly at `min_cosine`; it is higher for
        closer pairs. It depends only on the angle, so a Monte Carlo estimate needs no input data.
        """
        bucket_width = _estimate_width(bucket_rows / max(n_rows, 1), cells=1, spread=0)
        cell_width = _estimate_width(
            _CANDIDATES_PER_TABLE / min(max(n_rows, 1), bucket_rows), 241, 2 / 8
        )

        rng = np.random.default_rng(0)
        start = rng.uniform(0, 2, (_TRIALS, 8))
        offset = math.sqrt(2 - 2 * min_cosine) * rng.standard_normal((_TRIALS, 8))

        def estimate_probability(width: float, max_squared_distance: int) -> float:
            delta = find_nearest_points(start + offset / width) - find_nearest_points(
                start
            )
            return max(((delta**2).sum(axis=1) <= max_squared_distance).sum(), 1) / (
                _TRIALS + 1
            )

        p_collision = estimate_probability(bucket_width, 0) * estimate_probability(
            cell_width, 2
        )
        return cls(
            math.ceil(math.log1p(-recall) / math.log1p(-p_collision)),
            bucket_width,
            cell_width,
        )

    def keys(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket keys and within-bucket cell keys, each of shape (vectors, tables)."""
        rng = np.random.default_rng(self.seed)
        buckets, cells = np.empty((2, len(unit_vectors), self.tables), np.int64)
        for table in range(self.tables):
            projection = unit_vectors @ rng.standard_normal((unit_vectors.shape[1], 16))
            shift = rng.uniform(0, 2, 16)
            coarse = find_nearest_points(
                projection[:, :8] / self.bucket_width + shift[:8]
            )
            fine = find_nearest_points(projection[:, 8:] / self.cell_width + shift[8:])
            buckets[:, table] = _hash_points(coarse, _KEY_FACTORS[:8])
            cells[:, table] = buckets[:, table] + _hash_points(fine, _KEY_FACTORS[8:])
        return buckets, cells


def _estimate_width(collision_rate: float, cells: int, spread: float) -> float:
    """Estimate the width at which orthogonal pairs collide at `collision_rate` with `cells` probes.

    Their projections differ by a Gaussian with variance 2 / width^2 per dimension. Quantizing both
    and the `spread` of the probed cells add variance. The density at zero is the rate for one cell.
    """
    variance = (cells / min(collision_rate, 1)) ** 0.25 / (2 * math.pi)
    return math.sqrt(2 / (variance - 2 * _CELL_VARIANCE - spread))


def _hash_points(points: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return (2 * points).astype(np.int64) @ factors


def _round_to_even_sum(points: np.ndarray) -> np.ndarray:
    """Round each coordinate. If the sum is odd, round the one with the most error the other way."""
    rounded = np.rint(points)
    odd_rows = np.flatnonzero(rounded.sum(axis=1) % 2)
    error = points[odd_rows] - rounded[odd_rows]
    worst_dim = np.abs(error).argmax(axis=1)
    rounded[odd_rows, worst_dim] += np.where(
        error[np.arange(len(odd_rows)), worst_dim] < 0, -1, 1
    )
    return rounded
