"""Exact k-nearest-neighbour search over countries, using sorting to avoid a cross join.

Points that are close in space are usually close along a Z-order curve. Comparing each point with
its neighbours on a few randomly rotated and shifted curves gives good candidates (Liao, Lopez and
Leutenegger, "High Dimensional Similarity Search with Space Filling Curves", 2001). The candidates
bound the distance to the true neighbours, so a search within that radius makes the result exact.
"""

from __future__ import annotations

import math
from functools import partial, reduce
from operator import add

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from macropanel.functions.numbers import ZERO_TOLERANCE
from macropanel.models.kernels import nearest_along_curve
from macropanel.models.profiles import AXES, Profiles
from macropanel.operators.skew import Lookup
from macropanel.runtime import checkpoint_reliably, get_shuffle_partitions

_BITS_PER_AXIS = 21
_NUM_CURVES = 3
_POINTS_PER_TASK = 20_000

# Shifts and masks that spread 21 bits over every third bit of a 64-bit integer (Morton encoding).
_BIT_SPREAD_STEPS = (
    (32, 0x001F00000000FFFF),
    (16, 0x001F0000FF0000FF),
    (8, 0x100F00F00F00F00F),
    (4, 0x10C30C30C30C30C3),
    (2, 0x1249249249249249),
)


def find_nearest_peers(profiles: Profiles, peers: int = 5) -> DataFrame:
    """Return each country's `peers` nearest neighbours, ranked by distance and then by code.

    Profiles within `ZERO_TOLERANCE` of each other are treated as identical, so ties among them may
    be broken arbitrarily.
    """
    candidates = checkpoint_reliably(
        _find_z_order_candidates(profiles, peers).join(profiles.points, "country_code")
    )
    radius = F.array_max("best")["distance"]
    is_zero_radius = radius <= ZERO_TOLERANCE
    balls = candidates.filter(~is_zero_radius).select(
        "country_code", *AXES, (radius + ZERO_TOLERANCE).alias("radius")
    )
    identical_peers = candidates.filter(is_zero_radius).select(
        "country_code", F.inline("best")
    )
    distance_window = Window.partitionBy("country_code").orderBy(
        "distance", "peer_code"
    )
    return (
        _radius_join(balls, profiles.points)
        .unionByName(identical_peers)
        .withColumn("position", F.row_number().over(distance_window))
        .filter(F.col("position") <= peers)
        .select("country_code", "position", "peer_code", "distance")
    )


def _find_z_order_candidates(profiles: Profiles, peers: int) -> DataFrame:
    """Return each country's `best` candidates across all curves as (`distance`, `peer_code`) structs."""
    sort_cols = ["curve", "coarse", "fine", "country_code"]
    num_tasks = 1 + _NUM_CURVES * profiles.countries // _POINTS_PER_TASK
    search = partial(nearest_along_curve, axes=list(AXES), peers=peers, reach=3 * peers)
    candidates = (
        _with_z_order_keys(profiles)
        .repartitionByRange(
            min(num_tasks, get_shuffle_partitions(profiles.points.sparkSession)),
            *sort_cols,
        )
        .sortWithinPartitions(*sort_cols)
        .select("curve", "country_code", *AXES)
        .mapInArrow(search, "country_code string, peer_code string, distance double")
    )
    top_k = F.slice(
        F.sort_array(F.collect_set(F.struct("distance", "peer_code"))), 1, peers
    )
    return candidates.groupBy("country_code").agg(top_k.alias("best"))


def _radius_join(balls: DataFrame, points: DataFrame) -> DataFrame:
    """Join each search ball (a centre point and a radius) to the other points inside it.

    Each ball is indexed by the cells it overlaps, at most eight, in a grid whose cell size is close
    to its diameter. Every point then probes its cell at each grid level in use. A ball contains few
    other centres, so few balls of one size can share a cell, no matter how many points do.
    """
    radius = F.col("radius")
    cell_size = F.pow(2.0, "level")
    join_keys = ["level", *[f"{axis}_cell" for axis in AXES]]
    ball_cells = balls.withColumn("level", F.ceil(F.log2(2 * radius)))
    for axis in AXES:
        low = F.floor((F.col(axis) - radius) / cell_size)
        high = F.floor((F.col(axis) + radius) / cell_size)
        ball_cells = ball_cells.withColumn(
            f"{axis}_cell", F.explode(F.sequence(low, high))
        )
    balls_in_cell = F.collect_list(F.struct(*balls.columns)).alias("balls")
    grid_index = Lookup.stored(
        ball_cells.groupBy(*join_keys).agg(balls_in_cell), join_keys
    )

    levels = grid_index.table.agg(F.collect_set("level")).first()[0]
    probes = points.withColumn(
        "level", F.explode(F.lit(levels).cast("array<long>"))
    ).withColumns({f"{axis}_cell": F.floor(F.col(axis) / cell_size) for axis in AXES})
    deltas = [F.col(axis) - F.col(f"ball.{axis}") for axis in AXES]
    return (
        grid_index.join(probes)
        .select(
            F.col("country_code").alias("peer_code"),
            *AXES,
            F.explode("balls").alias("ball"),
        )
        .withColumn(
            "distance", F.sqrt(reduce(add, (delta * delta for delta in deltas)))
        )
        .filter(F.col("distance") <= F.col("ball.radius"))
        .select("ball.country_code", "peer_code", "distance")
        .filter(F.col("country_code") != F.col("peer_code"))
    )


def _compute_grid_extent(profiles: Profiles) -> float:
    """Return four times the maximum possible distance of a standardised point from the origin."""
    return 4 * math.sqrt(len(AXES) * max(profiles.countries, 1))


def _with_z_order_keys(profiles: Profiles) -> DataFrame:
    """Return one row per point and curve, with its Z-order key split into `coarse` and `fine`."""
    rng = np.random.default_rng(0)

    def quantise_projection(direction: np.ndarray) -> Column:
        projection = reduce(
            add, (F.col(a) * float(w) for a, w in zip(AXES, direction, strict=True))
        )
        unit_coordinate = projection / _compute_grid_extent(profiles) + rng.uniform(
            0.25, 0.75
        )
        return F.floor(unit_coordinate * 2.0 ** (2 * _BITS_PER_AXIS))

    rotations = [
        np.linalg.qr(rng.normal(size=(len(AXES), len(AXES)))).Q
        for _ in range(_NUM_CURVES)
    ]
    cells = F.array(
        *[F.array(*map(quantise_projection, rotation)) for rotation in rotations]
    )
    df = profiles.points.select("*", F.posexplode(cells).alias("curve", "cell"))
    for key_col, shift in (("coarse", _BITS_PER_AXIS), ("fine", 0)):
        axis_bits = [
            F.shiftright(F.col("cell")[i], shift) % (1 << _BITS_PER_AXIS)
            for i in range(len(AXES))
        ]
        df = _with_interleaved_bits(df, key_col, axis_bits)
    return df.drop("cell")


def _with_interleaved_bits(
    df: DataFrame, output_col: str, axis_bits: list[Column]
) -> DataFrame:
    temp_cols = [f"{output_col}_{i}" for i in range(len(axis_bits))]
    df = df.withColumns(dict(zip(temp_cols, axis_bits, strict=True)))
    for shift, mask in _BIT_SPREAD_STEPS:
        spread_exprs = {
            name: F.expr(f"({name} | shiftleft({name}, {shift})) & {mask}")
            for name in temp_cols
        }
        df = df.withColumns(spread_exprs)
    interleaved = reduce(
        add, (F.shiftleft(name, i) for i, name in enumerate(temp_cols))
    )
    return df.withColumn(output_col, interleaved).drop(*temp_cols)
