"""SimHash near-duplicate detection using the pigeonring principle (Qin and Xiao, 2018).

The 64 bits are split into a ring of `m` segments. If two fingerprints differ in at most `r` bits,
some segment starts a *chain* whose first `l` segments differ in at most `l * r / m` bits, for
every `l`. This constrains the positions of the chain's first few identical segments, which are
used as bucket keys. Within a bucket, the rest of the chain prunes candidate pairs before the full
Hamming distance check. The search is exact: no pair within the radius is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from macropanel.llm.arrays import lengths_to_offsets, owners, concat_ranges, slice_texts
from macropanel.llm.buckets import (
    iter_pair_batches,
    shuffle_into_tiles,
    union_components,
    iter_complete_tiles,
)
from macropanel.llm.components import leaders
from macropanel.llm.corpus import (
    document_key,
    key_by_document,
    repartition_texts,
    stored,
)
from macropanel.llm.words import Words
from macropanel.operators.skew import Lookup

_BITS = 64
_HASH_SEED = 42
_BATCH_BYTES = 1 << 20
_PAIRS_PER_BATCH = 1 << 17
# Approximate maximum number of unrelated fingerprints per bucket, used to choose the key length.
_COLLISIONS_PER_BUCKET = 16
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(float)


def group_by_simhash(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = 1024,
) -> DataFrame:
    """Return `doc_id`, `fingerprint` (64 bits, as a signed long) and `component_id` for each row.

    Documents are connected if their fingerprints differ in at most `max_distance` bits, and
    `component_id` is the smallest id in the connected component. Null texts and texts without words
    have fingerprint 0 and are matched normally. Duplicate rows are preserved. Rows with a null id
    are also matched; their `component_id` is null only if every id in the component is null.
    """
    groups = _find_duplicate_groups(documents, shingle_words, max_distance, block_rows)
    component_id = F.coalesce("leader", "document")["doc_id"]
    return groups.select(
        "document.doc_id", "fingerprint", component_id.alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    block_rows: int = 1024,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each `group_by_simhash` component.

    The row with the smallest id is kept, with ties broken by text hash. Among rows with the same
    id and text, an arbitrary one is kept.
    """
    groups = _find_duplicate_groups(documents, shingle_words, max_distance, block_rows)
    is_representative = (F.col("document") == F.col("leader")).alias("leads")
    key_counts = (
        groups.filter("leader IS NOT NULL")
        .groupBy("document", is_representative)
        .count()
    )
    duplicate_keys = stored(key_counts.filter("NOT leads OR count > 1"), "surplus")

    keyed_documents = key_by_document(documents)
    deduplicated = Lookup(duplicate_keys.select("document"), ["document"]).join(
        keyed_documents, "left_anti"
    )
    tied_keys = duplicate_keys.filter("leads").select("document")
    if not tied_keys.isEmpty():
        tied_rows = Lookup(tied_keys, ["document"]).join(keyed_documents, "left_semi")
        deduplicated = deduplicated.union(tied_rows.dropDuplicates(["document"]))
    return deduplicated.select("row.*")


def fingerprint(text: Column, shingle_words: int) -> Column:
    """Compute a text's SimHash: the bitwise majority of the XXH64 hashes of its word shingles.

    Every occurrence of a shingle is counted. ASCII letters are lowercased first. A text with fewer
    than `shingle_words` words is treated as a single shingle.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [
            _compute_fingerprints(chunk, shingle_words)
            for chunk in slice_texts(texts, _BATCH_BYTES)
        ]
        return pa.chunked_array(fingerprints, pa.int64()).combine_chunks()

    return simhash(text)


@dataclass(frozen=True)
class HammingSearchPlan:
    """Segment layout and distance thresholds for a Hamming search within `radius` bits."""

    radius: int

    def __post_init__(self):
        if not 0 <= self.radius < _BITS // 2:
            raise ValueError(f"the distance must be from 0 to {_BITS // 2 - 1} bits")

    @property
    def segments(self) -> int:
        """The number of segments, chosen so that a chain's first two must match exactly."""
        return 2 * self.radius + 1

    def budget(self, length: int) -> int:
        """Return the maximum Hamming distance allowed in the first `length` segments of a chain."""
        return length * self.radius // self.segments

    def mask(self, start: int, offsets: range | tuple[int, ...]) -> int:
        """Return the bitmask of the segments at the given `offsets` from segment `start`."""
        segment_ids = {(start + offset) % self.segments for offset in offsets}
        return sum(
            1 << bit
            for bit in range(_BITS)
            if bit * self.segments // _BITS in segment_ids
        )

    def key_length(self, n_fingerprints: int) -> int:
        """Return the number of segments per bucket key. Longer keys give more, smaller buckets."""
        key_bits = (n_fingerprints // _COLLISIONS_PER_BUCKET).bit_length()
        return min(
            max(-(-key_bits * self.segments // _BITS), 2), self.segments - self.radius
        )

    def keys(self, length: int) -> list[tuple[int, int]]:
        """Return (start, mask) for each layout of a chain's first `length` identical segments."""
        layouts = [
            offsets
            for offsets in combinations(range(min(2 * length, self.segments)), length)
            if all(
                offset - n_identical <= self.budget(offset)
                for n_identical, offset in enumerate(offsets)
            )
        ]
        return [
            (start, self.mask(start, offsets))
            for start in range(self.segments)
            for offsets in layouts
        ]

    def chain_tests(self) -> list[tuple[np.ndarray, int]]:
        """Return (masks by start segment, budget) for the longest chain with each nonzero budget."""
        max_length_by_budget = {
            self.budget(length): length for length in range(1, self.segments)
        }
        return [
            (
                np.uint64(
                    [self.mask(start, range(length)) for start in range(self.segments)]
                ),
                budget,
            )
            for budget, length in max_length_by_budget.items()
            if budget > 0
        ]


def find_near_duplicate_edges(
    fingerprints: DataFrame, plan: HammingSearchPlan, key_length: int, block_rows: int
) -> DataFrame:
    """Return a sparse set of edges (`node`, `other`) between the distinct `node` fingerprints.

    The edges produce the same connected components as the full set of near-duplicate pairs.
    """
    keys_sql = ", ".join(
        f"struct({start}Y AS start, {np.uint64(mask).view(np.int64)}L AS mask)"
        for start, mask in plan.keys(key_length)
    )
    bucket = F.xxhash64("start", "mask", F.col("node").bitwiseAND(F.col("mask")))
    entries = fingerprints.selectExpr("node", f"inline(array({keys_sql}))")
    chain_tests = plan.chain_tests()

    def find_spanning_edges(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for rows, offsets, split_points in iter_complete_tiles(batches):
            bits = rows["node"].to_numpy().view(np.uint64)
            starts = rows["start"].to_numpy()
            nodes, node_idx = np.unique(bits.view(np.int64), return_inverse=True)
            roots = np.arange(len(nodes))
            for left, right in _iter_tile_pairs(offsets, split_points):
                diff_bits = bits[left] ^ bits[right]
                for masks, budget in chain_tests:
                    is_candidate = (
                        np.bitwise_count(diff_bits & masks[starts[left]]) <= budget
                    )
                    left = left[is_candidate]
                    right = right[is_candidate]
                    diff_bits = diff_bits[is_candidate]
                is_match = np.bitwise_count(diff_bits) <= plan.radius
                union_components(
                    roots, node_idx[left[is_match]], node_idx[right[is_match]]
                )
            non_root_idx = np.flatnonzero(roots != np.arange(len(nodes)))
            yield pa.record_batch(
                {"node": nodes[non_root_idx], "other": nodes[roots[non_root_idx]]}
            )

    tiles = shuffle_into_tiles(
        entries.select(bucket.alias("bucket"), "node", "start"), block_rows
    )
    return tiles.mapInArrow(find_spanning_edges, "node long, other long")


def _find_duplicate_groups(
    documents: DataFrame, shingle_words: int, max_distance: int, block_rows: int
) -> DataFrame:
    """Return each row's `document` key, `fingerprint` and group representative (`leader`).

    `leader` is null for rows that have no duplicates.
    """
    if shingle_words < 1:
        raise ValueError("a shingle has at least one word")
    plan = HammingSearchPlan(max_distance)
    node = fingerprint(F.col("text"), shingle_words).alias("node")
    fingerprints = stored(
        repartition_texts(documents).select(document_key(), node), "fingerprints"
    )
    # Deduplicate fingerprints so that the search processes each one only once.
    aggregations = F.min("document").alias("first"), F.count("*").alias("copies")
    distinct_nodes = stored(fingerprints.groupBy("node").agg(*aggregations), "classes")
    edges = find_near_duplicate_edges(
        distinct_nodes, plan, plan.key_length(distinct_nodes.count()), block_rows
    )
    groups = Lookup(leaders(distinct_nodes, edges), ["node"]).join(fingerprints, "left")
    return groups.withColumnRenamed("node", "fingerprint")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words.of(pc.ascii_lower(texts))
    n_words = np.diff(words.offsets)
    n_shingles = np.where(n_words > 0, np.maximum(n_words - shingle_words + 1, 1), 0)
    text_idx = owners(lengths_to_offsets(n_shingles))
    starts = concat_ranges(words.offsets[:-1], n_shingles)
    ends = np.minimum(starts + shingle_words, words.offsets[1:][text_idx])
    byte_slices = map(
        slice, words.bounds[starts].tolist(), (words.bounds[ends] - 1).tolist()
    )
    shingles = map(words.data.tobytes().__getitem__, byte_slices)
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8"
    )

    # Deriving bit counts from per-text byte histograms takes 8 passes instead of 64.
    bit_counts = [
        np.bincount(text_idx * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()


def _iter_tile_pairs(
    offsets: np.ndarray, split_points: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Iterate over batches of candidate row pairs, vectorised across many small tiles."""
    tile_idx = owners(offsets)
    row_idx = np.arange(offsets[-1])
    split = split_points[tile_idx]
    end = offsets[1:][tile_idx]
    first_candidate = np.where(
        split == end, row_idx + 1, np.where(row_idx < split, split, end)
    )
    return iter_pair_batches(
        row_idx, first_candidate, end - first_candidate, _PAIRS_PER_BATCH
    )
