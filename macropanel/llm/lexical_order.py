"""Shard and sort a corpus to co-locate texts that have many words in common.

This is shingle ordering (Chierichetti et al., 2009). A text's sort key (`place`) concatenates
several MinHash values of its words. Two texts match on each value with probability equal to the
Jaccard similarity of their words, so the larger the corpus, the more similar the texts in each
shard (`stretch`).
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.llm.arrays import (
    ROW_OVERHEAD_BYTES,
    lengths_to_offsets,
    splitmix64,
    slice_texts,
    to_utf8_buffers,
)
from macropanel.llm.corpus import share
from macropanel.operators.skew import group_hash, find_hot_groups
from macropanel.runtime import get_shuffle_partitions

# The low bits of a sort key are a salt, so large groups of duplicates can be split across shards.
_MIN_HASHES, _HASH_BITS, _RANDOM_BITS = 3, 14, 20
_MARKS_PER_STRETCH, _MAX_STRETCHES = 32, 1 << 17
_SHARDS_PER_TASK = 64
_BATCH_BYTES = 256 << 10
# An odd multiplier (2^64 divided by the golden ratio) permutes the word hashes.
_REHASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Maps texts and their salts (`draw`) to sort keys (`place`) and shard ids (`stretch`).
ShardLocator = Callable[[pa.Array, pa.Array], pa.StructArray]


def shuffle_into_shards(
    texts: DataFrame,
    shard_bytes: int,
    build_headers: Callable[[DataFrame, ShardLocator, int], DataFrame] | None = None,
) -> DataFrame:
    """Shuffle `texts` (`doc_id`, `text`) once into shards keyed by `stretch` and sorted by `place`.

    Each shard holds about `shard_bytes`. Shard boundaries are broadcast, so the shard count is
    capped at 131,072 and larger corpora get larger shards. The layout depends only on the row
    contents, except that rows with a hot id are split by input partition.

    `build_headers` turns rows of `text` and `draw` into extra rows with a null `place`, which sort
    first in their shard. It calls the `ShardLocator` inside its own Python UDF, because two Python
    steps in one task would double an executor's workers, and each would later hold its own copy of
    the model. Its last argument is the total size of all rows in bytes.
    """
    row_bytes = F.octet_length("text") + F.lit(ROW_OVERHEAD_BYTES).cast("long")
    total = texts.agg(F.sum(row_bytes)).first()[0] or 1
    target_shards = math.ceil(total / shard_bytes)
    is_hot_key = group_hash(["doc_id"]).isin(list(find_hot_groups(texts, ["doc_id"])))
    salt = F.xxhash64("doc_id", "text", F.when(is_hot_key, F.spark_partition_id()))
    salted = texts.select("doc_id", "text", row_bytes.alias("size"), salt.alias("draw"))

    boundaries = _estimate_shard_boundaries(
        salted, total, min(target_shards, _MAX_STRETCHES)
    )
    max_partitions = max(
        get_shuffle_partitions(texts.sparkSession), target_shards // _SHARDS_PER_TASK
    )
    locator = _make_shard_locator(texts.sparkSession, boundaries)
    sharded = _assign_shards(salted, locator).select(
        "doc_id", "text", "stretch", "place"
    )
    if build_headers:
        headers = build_headers(salted.select("text", "draw"), locator, total)
        sharded = sharded.unionByName(headers, allowMissingColumns=True)
    partitioned = sharded.repartitionById(
        min(len(boundaries) + 1, max_partitions), "stretch"
    )
    return partitioned.sortWithinPartitions("stretch", "place", "doc_id", "text")


def min_hashes(texts: pa.Array) -> np.ndarray:
    """Pack the MinHashes of each text's ASCII-lowercased words into one integer; 0 if no words."""
    hashes, offsets = _hash_words(texts)
    keys = np.zeros(len(texts), np.uint64)
    non_empty = np.flatnonzero(np.diff(offsets))
    for _ in range(_MIN_HASHES):
        hashes *= _REHASH_MULTIPLIER
        min_hash = np.minimum.reduceat(hashes, offsets[non_empty])
        keys[non_empty] = keys[non_empty] << _HASH_BITS | min_hash % (1 << _HASH_BITS)
    return keys.astype(np.int64)


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word from its byte bigrams and return the hashes with per-text offsets.

    Words are hashed directly from the buffer with their trailing space, so no dictionary is needed.
    """
    data, offsets = to_utf8_buffers(texts)
    in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
    # Track what precedes and follows each byte boundary. Text boundaries count as spaces.
    prev_in_word = np.append(False, in_word)
    next_bytes = np.append(data, np.uint8(0))
    prev_in_word[offsets], next_bytes[offsets] = False, ord(" ")
    starts = np.flatnonzero(in_word & ~prev_in_word[:-1])
    pairs = _PAIR_HASHES.take(data.astype(np.uint16) << 8 | next_bytes[1:])
    return splitmix64(
        np.add.reduceat(pairs, starts, dtype=np.uint32)
    ), starts.searchsorted(offsets)


def _build_pair_hashes() -> np.ndarray:
    """Precompute a hash for every byte pair, lowercasing ASCII and mapping whitespace to spaces."""
    normalized = np.frombuffer(bytes(range(256)).lower(), np.uint8).astype(np.uint32)
    normalized[ord("\t") : ord("\r") + 1] = ord(" ")
    pairs = (normalized[:, None] << 8 | normalized) * np.uint32(
        _REHASH_MULTIPLIER >> 32
    )
    pairs ^= pairs >> 15
    # A pair that starts with a space is not part of any word.
    pairs[normalized == ord(" ")] = 0
    return pairs.ravel()


_PAIR_HASHES = _build_pair_hashes()


def _estimate_shard_boundaries(df: DataFrame, total: int, n_shards: int) -> np.ndarray:
    """Estimate from a sample the sort keys that split `total` bytes into equal-sized shards.

    Rows are sampled in proportion to their size, so the sample size is independent of row count.
    """
    interval = math.ceil(total / (n_shards * _MARKS_PER_STRETCH))
    offset = F.pmod(F.shiftright("draw", _RANDOM_BITS), F.lit(interval))
    sample = df.withColumn(
        "marks", F.floor((offset + F.col("size")) / interval)
    ).filter("marks > 0")
    grouped = _assign_shards(
        sample, _make_shard_locator(df.sparkSession, np.zeros(0, np.int64))
    ).groupBy("place")
    histogram = grouped.agg(F.sum("marks").alias("marks")).toArrow().sort_by("place")
    cumulative_counts = lengths_to_offsets(histogram["marks"].to_numpy())
    shard_ids = cumulative_counts[:-1] * n_shards // max(cumulative_counts[-1], 1)
    return histogram["place"].to_numpy()[np.flatnonzero(np.diff(shard_ids))] + 1


def _make_shard_locator(spark: SparkSession, boundaries: np.ndarray) -> ShardLocator:
    """Build a locator. A text's shard id is the number of `boundaries` at or below its sort key."""
    broadcast_boundaries = share(spark, boundaries)

    def locate(texts: pa.Array, salts: pa.Array) -> pa.Array:
        signatures = pa.chunked_array(
            map(min_hashes, slice_texts(texts, _BATCH_BYTES)), pa.int64()
        )
        sort_keys = signatures.to_numpy() << _RANDOM_BITS | salts.to_numpy() % (
            1 << _RANDOM_BITS
        )
        shard_ids = broadcast_boundaries.value.searchsorted(sort_keys, "right").astype(
            np.int32
        )
        return pa.StructArray.from_arrays([sort_keys, shard_ids], ["place", "stretch"])

    return locate


def _assign_shards(df: DataFrame, locator: ShardLocator) -> DataFrame:
    """Add each row's sort key (`place`) and shard id (`stretch`)."""
    location = F.arrow_udf(locator, "place long, stretch int")("text", "draw")
    return df.withColumn("location", location).select(*df.columns, "location.*")
