"""Packing documents into training sequences, keeping lexically similar ones adjacent.

The corpus is partitioned by `lexical_order` into size-bounded shards, so related documents tend to
be co-located. The `stretch` column holds the shard ID. Each shard builds its own BM25 inverted
index. A window starts with a *seed* document and is filled with the seed's unused neighbors in
descending score order. The document that overflows is split, and its remainder seeds the next
window, so only a shard's last sequence needs padding.

BM25 document frequencies and mean length are computed exactly over the whole corpus in one pass.
Frequencies of frequent terms are broadcast. Those of other terms are sent only to shards where at
least two documents contain the term, since it cannot produce a match in any other shard.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from macropanel.llm.arrays import (
    to_binary_array,
    coded,
    lengths_to_offsets,
    pack_pairs,
    find_indices,
    quick_hashes,
    runs,
    concat_ranges,
    rebatch_by_text_size,
    unpack_pairs,
    to_utf8_buffers,
)
from macropanel.llm.corpus import select_most_frequent, share, stored, select_texts
from macropanel.llm.lexical_order import ShardLocator, shuffle_into_shards
from macropanel.llm.tokenizer import Chunks, Tokenizer
from macropanel.runtime import checkpoint_reliably

_PIECE_SCHEMA = """doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long,
    ids binary"""
_SEQUENCE_BITS = 32
_BATCH_BYTES = 4 << 20
_ID_SORT_KEYS = [("doc_id", "ascending"), ("text", "ascending")]

# Terms are shuffled in bundles, since one row per term would cost more to shuffle than to count.
# A bundle holds the concatenated `words` and one `_COUNT_DTYPE` record per word.
_BUNDLE_SCHEMA = "words binary, counts binary"
_COUNT_DTYPE = np.dtype([("bytes", "<i4"), ("stretch", "<i4"), ("holders", "<i8")])
_TEXT_BYTES_PER_BUCKET = 16 << 20
# Sentinel shard ID for frequent terms, which are broadcast to all shards.
_ALL_SHARDS = -1

# Standard BM25 parameters for term frequency saturation and length normalization.
_K1, _B = 1.2, 0.75
# Terms in more than this fraction of a shard's documents score faster as dense rows than postings.
_DENSE_FRACTION = 1 / 8
# A posting is a float32 weight widened to float64, with the document index in the unused low bits.
_DOCUMENT_BITS = (1 << 29) - 1


def pack_by_retrieval(
    documents: DataFrame,
    tokenizer: Tokenizer,
    end_id: int,
    window: int = 4096,
    shard_bytes: int = 6 << 20,
    frequent_term_bytes: int = 16 << 20,
) -> DataFrame:
    """Split documents into pieces and pack them into sequences of at most `window` tokens.

    Returns one row per piece: `doc_id`, `start` and `length` within the document's `doc_tokens`
    tokens (which end in `end_id`), its `sequence_id` and `offset` in that sequence, and the token
    `ids` as little-endian uint32. Sequence IDs are unique but not consecutive.

    A seed's query consists of all its distinct words. Ties and seeds without neighbors fall back
    to document ID order. Null text is treated as empty and produces only `end_id`. Duplicate rows
    and rows with a null ID are each packed. Empty input returns no rows.
    `frequent_term_bytes` limits the size of the document frequency broadcast and of the text
    sample used to select its terms. It does not affect results.
    """
    if window < 1:
        raise ValueError("window must hold at least one token")
    tokenizer_bc = share(documents.sparkSession, tokenizer)
    texts = select_texts(documents)

    def extract_terms(batch_texts: pa.Array) -> Chunks:
        return _terms(tokenizer_bc.value, tokenizer_bc.value.split(batch_texts), end_id)

    n_docs, total_length, frequent_counts_bc = texts.count(), 0, None

    def compute_term_stats(
        df: DataFrame, locator: ShardLocator, text_bytes: int
    ) -> DataFrame:
        nonlocal total_length, frequent_counts_bc
        frequent_terms_bc = _broadcast_frequent_terms(
            texts, text_bytes, extract_terms, frequent_term_bytes
        )
        n_buckets = math.ceil(text_bytes / _TEXT_BYTES_PER_BUCKET)
        partial_counts, observation = (
            _count_document_frequencies(
                df, locator, extract_terms, frequent_terms_bc, n_buckets
            ),
            Observation(),
        )
        partial_counts = stored(
            partial_counts.observe(observation, F.sum("length").alias("length")),
            "terms",
        )
        total_length = observation.get["length"] or 0
        shared_terms = stored(_find_shared_terms(partial_counts), "rare-terms")
        is_frequent = F.col("stretch") == _ALL_SHARDS
        frequent_counts_bc = share(
            df.sparkSession, shared_terms.filter(is_frequent).drop("stretch").toArrow()
        )
        return shared_terms.filter(~is_frequent)

    shards = shuffle_into_shards(texts, shard_bytes, compute_term_stats)
    mean_length = total_length / max(n_docs, 1)

    def pack_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sequence_id = key[0].as_py() << _SEQUENCE_BITS
        term_bundles, batches = _read_shard_header(batches, frequent_counts_bc.value)
        words, counts = _decode_bundles(term_bundles)
        # An unlisted term occurs in only one document of the shard, so its weight is never used.
        doc_freqs = np.append(counts["holders"], 1)
        # Groups far larger than `shard_bytes` are split and packed as separate shards.
        for batch in rebatch_by_text_size(batches, 3 * shard_bytes // 2):
            shard = batch.sort_by(_ID_SORT_KEYS, null_placement="at_start")
            chunks = tokenizer_bc.value.split(shard["text"])
            ids, offsets = tokenizer_bc.value.encode(chunks, end_id)
            terms = _terms(tokenizer_bc.value, chunks, end_id)
            corpus_stats = CorpusStatistics(
                n_docs, mean_length, doc_freqs[find_indices(words, terms.distinct)]
            )
            order = compute_packing_order(
                Bm25Index(terms.codes, terms.offsets, corpus_stats),
                np.diff(offsets),
                window,
            )
            yield _split_into_pieces(
                shard["doc_id"], ids, offsets, order, window, sequence_id
            )
            sequence_id += math.ceil(len(ids) / window)

    return shards.groupBy("stretch").applyInArrow(pack_shard, _PIECE_SCHEMA)


@dataclass(frozen=True)
class CorpusStatistics:
    """Corpus document count, mean length and document frequencies (`holders`) of a shard's terms."""

    size: int
    mean_length: float
    holders: np.ndarray


class Bm25Index:
    """An inverted index over one shard, whose documents are given as a ragged array of term IDs.

    If `corpus_stats` is omitted, statistics are computed from the shard alone.
    """

    def __init__(
        self,
        terms: np.ndarray,
        offsets: np.ndarray,
        corpus_stats: CorpusStatistics | None = None,
    ):
        self.size = len(offsets) - 1
        vocab_size = int(terms.max(initial=0)) + 1
        doc_indices, term_ids, term_freqs = _count_terms(terms, offsets, vocab_size)
        doc_freqs = np.bincount(term_ids, minlength=vocab_size)

        # Drop terms that occur in only one document, since they cannot match any other.
        shared_indices = np.flatnonzero((doc_freqs > 1).take(term_ids))
        doc_indices = doc_indices[shared_indices]
        term_ids = term_ids[shared_indices]
        term_freqs = term_freqs[shared_indices]
        lengths = np.diff(offsets)
        corpus_stats = corpus_stats or CorpusStatistics(
            self.size, lengths.mean(), doc_freqs
        )
        length_norm = _K1 * (1 - _B + _B * lengths / max(corpus_stats.mean_length, 1))
        idf = np.log1p(
            (corpus_stats.size - corpus_stats.holders + 0.5)
            / (corpus_stats.holders + 0.5)
        )
        weights = (
            idf[term_ids]
            * term_freqs
            * (_K1 + 1)
            / (term_freqs + length_norm[doc_indices])
        ).astype(np.float32)

        self._terms = term_ids
        self._rows = doc_indices.searchsorted(
            np.arange(self.size + 1, dtype=doc_indices.dtype)
        )
        self._is_dense = doc_freqs > max(self.size * _DENSE_FRACTION, 1)
        self._dense_row, dense_mask = np.cumsum(
            self._is_dense
        ) - 1, self._is_dense.take(term_ids)
        dense = np.flatnonzero(dense_mask)
        sparse = np.flatnonzero(~dense_mask)
        self._dense = np.zeros((self._is_dense.sum(), self.size), np.float32)
        self._dense[self._dense_row[term_ids[dense]], doc_indices[dense]] = weights[
            dense
        ]

        term_ids, sparse = unpack_pairs(np.sort(pack_pairs(term_ids[sparse], sparse)))
        self._postings = (
            weights[sparse].astype(float).view(np.int64) | doc_indices[sparse]
        )
        self._lists = lengths_to_offsets(np.bincount(term_ids, minlength=vocab_size))

    def scores(self, seed: int) -> np.ndarray:
        """Return every document's BM25 score, using the terms of document `seed` as the query."""
        query = self._terms[self._rows[seed] : self._rows[seed + 1]].astype(np.intp)
        scores = self._dense.take(self._dense_row[query[self._is_dense[query]]], 0).sum(
            0, float
        )
        starts = self._lists.take(query)
        postings = self._postings.take(
            concat_ranges(starts, self._lists[1:].take(query) - starts)
        )
        doc_indices = postings & _DOCUMENT_BITS
        postings ^= doc_indices
        np.add.at(scores, doc_indices, postings.view(float))
        return scores


def compute_packing_order(
    index: Bm25Index, lengths: np.ndarray, window: int
) -> np.ndarray:
    """Return the order in which a shard's documents are packed into windows."""
    used = np.zeros(index.size, bool)
    order, window_tokens = [], 0
    while len(order) < index.size:
        if window_tokens == 0:
            order.append(int(used.argmin()))
            used[order[-1]], window_tokens = True, int(lengths[order[-1]])
        else:
            scores = np.where(used, -1.0, index.scores(order[-1]))
            while window_tokens < window and len(order) < index.size:
                order.append(best := int(scores.argmax()))
                used[best], scores[best] = True, -1.0
                window_tokens += int(lengths[best])
        window_tokens %= window
    return np.array(order)


def _count_terms(
    terms: np.ndarray, offsets: np.ndarray, vocab_size: int
) -> list[np.ndarray]:
    """Return sorted distinct (document, term) pairs and counts. A shard's values fit in int32."""
    n_docs = len(offsets) - 1
    term_bits = vocab_size.bit_length()
    # Use 32-bit keys when possible because they sort faster.
    doc_indices = np.arange(
        n_docs, dtype=np.uint32 if n_docs << term_bits < 1 << 32 else np.int64
    )
    pairs = np.repeat(doc_indices << term_bits, np.diff(offsets))
    pairs |= terms.astype(pairs.dtype)
    pairs.sort()
    bounds = runs(pairs)
    pairs = pairs[bounds[:-1]]
    columns = pairs >> term_bits, pairs & (1 << term_bits) - 1, np.diff(bounds)
    return [column.astype(np.int32) for column in columns]


def _terms(tokenizer: Tokenizer, chunks: Chunks, end_id: int) -> Chunks:
    """Return trimmed, lowercased words as terms, or tokens if the tokenizer doesn't split words."""
    if not tokenizer.cuts_words:
        ids, offsets = tokenizer.encode(chunks, end_id)
        tokens = pa.array(ids).dictionary_encode()
        token_terms = tokens.dictionary.cast(pa.string()).view(pa.binary())
        return Chunks(token_terms, tokens.indices.to_numpy(), offsets)
    normalized = pc.ascii_lower(
        pc.ascii_trim_whitespace(chunks.distinct.view(pa.string()))
    )
    words, codes = coded(*to_utf8_buffers(normalized))
    return Chunks(words, codes[chunks.codes], chunks.offsets)


def _broadcast_frequent_terms(
    texts: DataFrame,
    text_bytes: int,
    extract_terms: Callable[[pa.Array], Chunks],
    max_bytes: int,
) -> Broadcast:
    """Broadcast the top terms found in multiple documents of a sample of about `max_bytes`.

    The sample only decides whether a term's count is broadcast or shuffled, never the count itself.
    """

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            terms = extract_terms(batch["text"])
            _, term_ids, _ = _count_terms(
                terms.codes, terms.offsets, len(terms.distinct)
            )
            yield pa.record_batch(
                {"word": terms.distinct, "holders": np.bincount(term_ids)}
            )

    sampled_texts = texts.select("text").sample(
        min(max(max_bytes, 0) / text_bytes, 1.0), seed=0
    )
    partial_counts = sampled_texts.mapInArrow(
        count_partition, "word binary, holders long"
    )
    candidates = (
        partial_counts.groupBy("word")
        .agg(F.sum("holders").alias("holders"))
        .filter("holders > 1")
    )
    frequent_terms = select_most_frequent(
        checkpoint_reliably(candidates), "holders", max_bytes
    ).toArrow()
    return share(texts.sparkSession, frequent_terms["word"].combine_chunks())


def _count_document_frequencies(
    df: DataFrame,
    locator: ShardLocator,
    extract_terms: Callable[[pa.Array], Chunks],
    frequent_terms_bc: Broadcast,
    n_buckets: int,
) -> DataFrame:
    """Count document frequencies, per task for frequent terms and per shard for all others.

    All counts for a term hash to the same `bucket`. `length` sums to the corpus's total term count.
    """

    def bundle_by_bucket(
        words: pa.Array, shard_ids: np.ndarray, holders: np.ndarray
    ) -> pa.RecordBatch:
        bundles = _encode_bundles(
            "bucket", quick_hashes(words) % n_buckets, words, shard_ids, holders
        )
        return bundles.append_column("length", pa.nulls(len(bundles), pa.int64()))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_counts = np.zeros(len(frequent_terms_bc.value), np.int64)
        total_length = 0
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            doc_shard_ids = (
                locator(batch["text"], batch["draw"]).field("stretch").to_numpy()
            )
            terms = extract_terms(batch["text"])
            total_length += len(terms.codes)
            doc_indices, term_ids, _ = _count_terms(
                terms.codes, terms.offsets, len(terms.distinct)
            )
            indices = find_indices(frequent_terms_bc.value, terms.distinct)
            frequent_counts[indices[indices >= 0]] += np.bincount(term_ids)[
                indices >= 0
            ]
            rare_indices = np.flatnonzero((indices < 0).take(term_ids))
            pairs = pack_pairs(
                doc_shard_ids[doc_indices[rare_indices]], term_ids[rare_indices]
            )
            pairs, doc_freqs = np.unique(pairs, return_counts=True)
            shard_ids, term_ids = unpack_pairs(pairs)
            yield bundle_by_bucket(terms.distinct.take(term_ids), shard_ids, doc_freqs)
        seen_indices = np.flatnonzero(frequent_counts)
        frequent_bundles = bundle_by_bucket(
            frequent_terms_bc.value.take(seen_indices),
            np.full(len(seen_indices), _ALL_SHARDS),
            frequent_counts[seen_indices],
        )
        yield frequent_bundles
        yield pa.RecordBatch.from_pylist(
            [{"length": total_length}], frequent_bundles.schema
        )

    return df.mapInArrow(count_partition, f"bucket int, {_BUNDLE_SCHEMA}, length long")


def _find_shared_terms(partial_counts: DataFrame) -> DataFrame:
    """Return the terms found in multiple documents of each shard, with corpus document frequencies."""

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        words, counts = _decode_bundles(bucket)
        words, codes = coded(*to_utf8_buffers(words))
        doc_freqs = np.bincount(codes, counts["holders"])
        pairs, pair_indices = np.unique(
            pack_pairs(counts["stretch"], codes), return_inverse=True
        )
        shard_ids, term_ids = unpack_pairs(
            pairs[np.bincount(pair_indices, counts["holders"]) > 1]
        )
        return pa.table(
            _encode_bundles(
                "stretch",
                shard_ids,
                words.take(term_ids),
                shard_ids,
                doc_freqs[term_ids],
            )
        )

    buckets = (
        partial_counts.filter("bucket IS NOT NULL").drop("length").groupBy("bucket")
    )
    return buckets.applyInArrow(aggregate_bucket, f"stretch int, {_BUNDLE_SCHEMA}")


def _encode_bundles(
    name: str,
    keys: np.ndarray,
    words: pa.Array,
    shard_ids: np.ndarray,
    holders: np.ndarray,
) -> pa.RecordBatch:
    """Encode one bundle per distinct key, storing the key in column `name`."""
    keys, order = unpack_pairs(np.sort(pack_pairs(keys, np.arange(len(keys)))))
    (data, offsets), bounds = to_utf8_buffers(words.take(order)), runs(keys)
    counts = np.rec.fromarrays(
        [np.diff(offsets), shard_ids[order], holders[order]], _COUNT_DTYPE
    )
    columns = [
        keys[bounds[:-1]],
        to_binary_array(data, offsets[bounds]),
        to_binary_array(counts, bounds),
    ]
    return pa.record_batch(columns, [name, "words", "counts"])


def _decode_bundles(bundles: pa.Table) -> tuple[pa.Array, np.ndarray]:
    """Decode bundles into their words and count records."""
    data, counts = (
        to_utf8_buffers(bundles[name].combine_chunks())[0]
        for name in ("words", "counts")
    )
    counts = counts.view(_COUNT_DTYPE)
    return to_binary_array(data, lengths_to_offsets(counts["bytes"])), counts


def _read_shard_header(
    batches: Iterator[pa.RecordBatch], frequent_bundles: pa.Table
) -> tuple[pa.Table, Iterator[pa.RecordBatch]]:
    """Return `frequent_bundles` plus the shard's leading rare-term rows, and its text batches."""
    tables, pending = [frequent_bundles], []
    for batch in batches:
        if n_header_rows := batch["place"].null_count:
            rare_bundles = pa.table(
                batch[:n_header_rows].select(frequent_bundles.column_names)
            )
            tables.append(rare_bundles.cast(frequent_bundles.schema))
        if n_header_rows < batch.num_rows:
            pending.append(batch[n_header_rows:])
            break
    # Pop the first batch so that its memory can be freed once it is consumed.
    head = (pending.pop() for _ in range(len(pending)))
    return pa.concat_tables(tables), chain(head, batches)


def _split_into_pieces(
    doc_ids: pa.Array,
    ids: np.ndarray,
    offsets: np.ndarray,
    order: np.ndarray,
    window: int,
    first_sequence_id: int,
) -> pa.RecordBatch:
    """Concatenate the documents in `order` and split at document and window boundaries."""
    lengths = np.diff(offsets)
    packed_offsets = lengths_to_offsets(lengths[order])
    split_points = np.union1d(
        packed_offsets[:-1], np.arange(0, packed_offsets[-1], window)
    )
    doc_ranks = packed_offsets.searchsorted(split_points, "right") - 1
    # In document order, the pieces are contiguous slices of `ids`, which avoids a copy.
    sort_order = np.argsort(order[doc_ranks], kind="stable")
    split_points = split_points[sort_order]
    doc_ranks = doc_ranks[sort_order]
    doc_indices = order[doc_ranks]
    starts = split_points - packed_offsets[doc_ranks]
    bounds = np.append(offsets[doc_indices] + starts, len(ids))
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "start": starts,
            "length": np.diff(bounds),
            "doc_tokens": lengths[doc_indices],
            "sequence_id": first_sequence_id + split_points // window,
            "offset": split_points % window,
            "ids": to_binary_array(ids, bounds),
        }
    )
