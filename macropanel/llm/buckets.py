"""Pairwise comparison within hash buckets of any size, performed inside tasks.

A bucket with more than `block_rows` members is hash-partitioned into blocks, and each pair of
blocks forms a *tile* that any task can process. A smaller bucket is a single tile. Pairs are only
materialized inside a task, in bounded batches; a task emits at most one row per tile member.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.llm.arrays import split_by_weight, row_sums, runs, concat_ranges
from macropanel.llm.corpus import stored
from macropanel.operators.skew import Lookup
from macropanel.runtime import get_shuffle_partitions


def shuffle_into_tiles(entries_df: DataFrame, block_rows: int) -> DataFrame:
    """Shuffle `entries_df` (`bucket`, `node`, ...) into sorted tiles for `iter_complete_tiles`."""
    block_counts_df = entries_df.groupBy("bucket").agg(
        F.ceil(F.count("*") / block_rows).alias("blocks")
    )
    large_buckets = Lookup(
        stored(block_counts_df.filter("blocks > 1"), "large-buckets"), ["bucket"]
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    block = F.pmod(F.xxhash64("node"), num_blocks)
    other_block = F.col("other_block")
    replicated_df = large_buckets.join(entries_df, "left").withColumn(
        "other_block", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    )
    tile = F.least(block, other_block) * num_blocks + F.greatest(block, other_block)
    return (
        replicated_df.select(
            *entries_df.columns,
            tile.alias("tile"),
            (block > other_block).alias("second"),
        )
        # Tiles are small in bytes but compute-heavy, so their partitions must not be coalesced.
        .repartition(
            get_shuffle_partitions(entries_df.sparkSession), "bucket", "tile"
        ).sortWithinPartitions("bucket", "tile", "second")
    )


def iter_complete_tiles(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Yield batches of complete tiles, with tile offsets and the start of each second block.

    Rows in a tile's first block should be compared with rows in its second. If the second block
    starts at the tile's end, there is only one block, whose rows are compared with each other.
    """
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        offsets = _find_tile_offsets(rows)[:-1]
        if len(offsets) > 1:
            yield _add_block_boundaries(rows[: offsets[-1]], offsets)
        pending = [rows[offsets[-1] :]] if len(offsets) else []
    for rows in pending:
        yield _add_block_boundaries(rows, _find_tile_offsets(rows))


def iter_pair_batches(
    rows: np.ndarray,
    candidate_starts: np.ndarray,
    candidate_counts: np.ndarray,
    batch_size: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each row with its range of candidates, yielding about `batch_size` pairs at a time."""
    for start, end in split_by_weight(candidate_counts, batch_size):
        counts = candidate_counts[start:end]
        yield np.repeat(rows[start:end], counts), concat_ranges(
            candidate_starts[start:end], counts
        )


def union_components(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> None:
    """Union edges into `roots` in place, mapping each node to the smallest in its component."""
    while len(left):
        left, right = roots[left], roots[right]
        is_disjoint = left != right
        left, right = (
            np.maximum(left, right)[is_disjoint],
            np.minimum(left, right)[is_disjoint],
        )
        np.minimum.at(roots, left, right)
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _find_tile_offsets(rows: pa.RecordBatch) -> np.ndarray:
    return np.union1d(runs(rows["bucket"].to_numpy()), runs(rows["tile"].to_numpy()))


def _add_block_boundaries(rows: pa.RecordBatch, offsets: np.ndarray) -> tuple:
    return rows, offsets, offsets[1:] - row_sums(np.asarray(rows["second"]), offsets)
