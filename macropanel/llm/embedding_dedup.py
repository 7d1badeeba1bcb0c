"""Find near-duplicate embeddings with E8 lattice hashing and cosine similarity verification.

Identical vectors are deduplicated before the search. A pair counts only in the first hash table in
which it collides, so each link is counted exactly once without materializing the edge list.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.llm.buckets import (
    iter_pair_batches,
    shuffle_into_tiles,
    union_components,
    iter_complete_tiles,
)
from macropanel.llm.components import leaders
from macropanel.llm.corpus import stored
from macropanel.llm.lattice import LatticeHash, compute_probe_offsets
from macropanel.operators.skew import Lookup
from macropanel.runtime import repartition_small_scan

_PROBE_ROW_THRESHOLD = 512
_VALUES_PER_BATCH = 1 << 18


def group_similar_embeddings(
    embeddings: DataFrame,
    min_cosine: float,
    within: str | None = "label",
    recall: float = 0.999,
    max_block_rows: int = 32_768,
) -> DataFrame:
    """Cluster near-duplicates, returning `vec_id`, `n_links`, `component_id` and `kept` per row.

    Rows are compared if they have the same non-null `within` value and `embedding` length. A
    candidate pair is linked if its double-precision cosine similarity is at least `min_cosine`.
    A pair exactly at that threshold is found with probability `recall`, regardless of table size.
    `component_id` is the smallest id in the connected component; `kept` marks the row with that id.

    Vectors that are null, empty or zero, or have a null or non-finite element, are never linked.
    Duplicate rows count as separate vectors linked to each other. Rows with a null id can be linked
    but are never kept. No task holds more than about twice `max_block_rows` vectors at a time.
    """
    if not (0 < min_cosine < 1 and 0 < recall < 1):
        raise ValueError("min_cosine and recall must lie between 0 and 1")
    vectors = _add_content_key(embeddings, within)
    nodes = (
        vectors.filter("content IS NOT NULL")
        .groupBy("content", "space", "embedding")
        .agg(F.min("vec_id").alias("first"), F.count("*").alias("copies"))
    )
    nodes = stored(nodes.withColumn("node", F.monotonically_increasing_id()), "classes")

    # Scale buckets with the square root of the row count to balance table count and per-table cost.
    max_group_rows = nodes.groupBy("space").count().agg(F.max("count")).first()[0] or 1
    block_rows = min(16 * math.isqrt(max_group_rows), max_block_rows)
    lsh = LatticeHash.tuned(max_group_rows, -(-block_rows // 2), min_cosine, recall)
    links = stored(
        _search_tiles(
            shuffle_into_tiles(_build_bucket_entries(nodes, lsh), block_rows),
            min_cosine,
        ),
        "links",
    )

    degrees = links.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    node_results = (
        leaders(nodes, links)
        .join(nodes.select("node", "content", "copies"), "node")
        .join(degrees, "node", "left")
        .select(
            "content", "leader", F.expr("coalesce(n_links, 0) + copies - 1 AS n_links")
        )
    )
    joined = Lookup(stored(node_results, "outcomes"), ["content"]).join(vectors, "left")
    component_id = F.coalesce("leader", "vec_id")
    return joined.select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(component_id == F.col("vec_id"), F.lit(False)).alias("kept"),
    )


def _add_content_key(embeddings: DataFrame, within: str | None) -> DataFrame:
    """Add the blocking key `space` and, for valid vectors, a 128-bit `content` hash."""
    label = F.col(within) if within else F.lit(0)
    vector = F.col("embedding")
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    is_valid = label.isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    hash_fields = [
        F.xxhash64(F.lit(name), label, vector).alias(name) for name in ("high", "low")
    ]
    return embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        vector,
        F.xxhash64(label, F.size(vector)).alias("space"),
        F.when(is_valid, F.struct(*hash_fields)).alias("content"),
    )


def _build_bucket_entries(nodes: DataFrame, lsh: LatticeHash) -> DataFrame:
    """Emit one row per node and hash table, with its `bucket` and `cells` through that table."""
    vectors = repartition_small_scan(
        nodes.select("node", "copies", "space", "embedding"), "node"
    )

    def add_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = pc.list_value_length(batch["embedding"])
            for length in lengths.unique():
                rows = batch.filter(pc.equal(lengths, length))
                matrix, norms = _to_scaled_matrix(rows["embedding"])
                offsets = np.arange(rows.num_rows + 1) * lsh.tables
                keys = lsh.keys(matrix / norms[:, None])
                for name, key_matrix in zip(("buckets", "cells"), keys, strict=True):
                    key_lists = pa.ListArray.from_arrays(offsets, key_matrix.ravel())
                    rows = rows.append_column(name, key_lists)
                yield rows

    schema = f"{vectors.schema.toDDL()}, buckets array<long>, cells array<long>"
    hashed = stored(vectors.mapInArrow(add_keys, schema), "lattice-keys")
    return hashed.select("*", F.posexplode("buckets").alias("table", "key")).select(
        F.xxhash64("space", "table", "key").alias("bucket"),
        "node",
        "copies",
        "embedding",
        F.slice("cells", 1, F.col("table") + 1).alias("cells"),
    )


def _search_tiles(tiles: DataFrame, min_cosine: float) -> DataFrame:
    """Return each linked `node` with its per-tile `n_links` and component root (`other`)."""
    probe_offsets = compute_probe_offsets()

    def find_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, offsets, splits in iter_complete_tiles(batches):
            nodes = rows["node"].to_numpy()
            copies = rows["copies"].to_numpy()
            n_links = np.zeros(len(nodes), np.int64)
            roots = np.arange(len(nodes))
            for tile in np.flatnonzero(np.diff(offsets) > 1):
                start, end = offsets[tile : tile + 2]
                split = splits[tile] - start
                for left, right in _find_similar_pairs(
                    rows[start:end], split, probe_offsets, min_cosine
                ):
                    left, right = start + left, start + right
                    np.add.at(n_links, left, copies[right])
                    np.add.at(n_links, right, copies[left])
                    union_components(roots, left, right)
            columns = {"node": nodes, "other": nodes[roots], "n_links": n_links}
            yield pa.record_batch(columns).filter(pa.array(n_links > 0))

    return tiles.mapInArrow(find_links, "node long, other long, n_links long")


def _find_similar_pairs(
    tile: pa.RecordBatch, split: int, probe_offsets: np.ndarray, min_cosine: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the pairs in a tile that first collide in this hash table and reach `min_cosine`."""
    matrix, norms = _to_scaled_matrix(tile["embedding"])
    *previous_cells, cells = (
        tile["cells"].flatten().to_numpy().reshape(tile.num_rows, -1).T
    )
    batch_size = max(_VALUES_PER_BATCH // matrix.shape[1], 1)
    for left, right in _probe_cells(cells, split, probe_offsets, batch_size):
        dot_products = np.einsum("ij,ij->i", matrix[left], matrix[right])
        is_similar = dot_products / (norms[left] * norms[right]) >= min_cosine
        left, right = left[is_similar], right[is_similar]
        for table_cells in previous_cells:
            if not len(left):
                break
            delta = table_cells[right] - table_cells[left]
            is_new = (
                probe_offsets[probe_offsets.searchsorted(delta) % len(probe_offsets)]
                != delta
            )
            left, right = left[is_new], right[is_new]
        if len(left):
            yield left, right


def _probe_cells(
    cells: np.ndarray, split: int, probe_offsets: np.ndarray, batch_size: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pair each first-block row with the second-block rows in the same or a neighbouring cell."""
    index_start = split % len(cells)
    by_cell = index_start + np.argsort(cells[index_start:])
    cell_keys, starts, sizes = np.unique(
        cells[by_cell], return_index=True, return_counts=True
    )
    for start in range(0, split, _PROBE_ROW_THRESHOLD):
        probes = (
            cells[start : min(start + _PROBE_ROW_THRESHOLD, split), None]
            + probe_offsets
        )
        indices = cell_keys.searchsorted(probes) % len(cell_keys)
        is_match = cell_keys[indices] == probes
        rows = start + np.nonzero(is_match)[0]
        indices = indices[is_match]
        for left, positions in iter_pair_batches(
            rows, starts[indices], sizes[indices], batch_size
        ):
            right = by_cell[positions]
            yield left[left < right], right[left < right]


def _to_scaled_matrix(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Convert equal-length vectors to a double-precision matrix and return it with its row norms.

    Each row is scaled by a power of two, which preserves cosine similarity and prevents overflow
    when squaring.
    """
    matrix = vectors.flatten().to_numpy().astype(float).reshape(len(vectors), -1)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix, np.linalg.norm(matrix, axis=1)
