"""A k-nearest-neighbours (k-NN) document quality classifier using latent semantic analysis.

A text's features are its words, word shapes ("Word," has the shape "Aa,"), repetition counts and
log-scale length bucket. They are hashed into a fixed-size vector and weighted by inverse document
frequency (IDF) over the whole corpus. A truncated SVD of the labelled documents' features defines
the latent space. Their latent vectors are broadcast, and every document is compared with them all.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    owners,
    hash_rows,
    row_sums,
    runs,
    splitmix64,
    slice_texts,
    to_utf8_buffers,
)
from macropanel.llm.corpus import (
    STRIPE_SCHEMA,
    share,
    repartition_texts,
    split_into_stripes,
    select_texts,
    sum_vectors,
)
from macropanel.llm.words import Words

# Feature matrix columns, in order: hashed words, hashed shapes, length buckets, repeated n-gram
# counts and the count of consecutive duplicate words.
_WORD_COLUMNS = 768
_SHAPE_COLUMNS = 224
_LENGTH_COLUMNS = 30
_REPEAT_NGRAM_SIZES = (1, 3)
_LENGTH_FEATURE_OFFSET = _WORD_COLUMNS + _SHAPE_COLUMNS
_REPEAT_FEATURE_OFFSET = _LENGTH_FEATURE_OFFSET + _LENGTH_COLUMNS
_NUM_FEATURES = _REPEAT_FEATURE_OFFSET + len(_REPEAT_NGRAM_SIZES) + 1

_BLOCK_BYTES, _BLOCK_TEXTS = 2 << 20, 512

# Lookup tables that map a byte to its lowercase form and to its word-shape character class.
_LOWERCASE_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_SHAPE_TABLE = np.arange(256, dtype=np.uint8)
_SHAPE_TABLE[ord("0") : ord("9") + 1] = ord("0")
_SHAPE_TABLE[ord("A") : ord("Z") + 1] = ord("A")
_SHAPE_TABLE[ord("a") : ord("z") + 1] = _SHAPE_TABLE[0x80:] = ord("a")


@dataclass(frozen=True)
class KnnClassifier:
    """A fitted k-NN classifier.

    `projection` maps term weights to the latent space. `references` holds the latent vectors of
    the training documents, and `labels` holds their labels.
    """

    projection: np.ndarray
    references: np.ndarray
    labels: np.ndarray
    neighbours: int
    temperature: float

    def score(self, spark: SparkSession, text: Column) -> Column:
        """Return the probability that each text is high quality, based on the text alone.

        All references tied for the k-th nearest are included. Null texts and texts without words
        score 0. If there is no training data, all other texts score 0.5.
        """
        broadcast_model = share(spark, self)

        @F.arrow_udf("double")
        def score_quality(texts: pa.Array) -> pa.Array:
            scores = [
                broadcast_model.value.vote(term_counts(block))
                for block in _iter_text_blocks(texts)
            ]
            return pa.chunked_array(scores, pa.float64()).combine_chunks()

        return score_quality(text.cast("string"))

    def vote(self, counts: np.ndarray) -> np.ndarray:
        """Return the mean label of the nearest references, weighted by exp(cosine / temperature)."""
        has_words = counts.any(axis=1)
        if not len(self.labels):
            return has_words / 2
        cosines = _project_to_latent_space(counts, self.projection) @ self.references.T
        kth = max(len(self.labels) - self.neighbours, 0)
        # Allow for floating-point error, as identical references may get slightly different cosines.
        threshold = np.partition(cosines, kth, axis=1)[:, [kth]] - 1e-12
        text_idx, neighbour_idx = np.nonzero(cosines >= threshold)
        weights = np.exp(
            (cosines[text_idx, neighbour_idx] - cosines.max(axis=1)[text_idx])
            / self.temperature
        )
        weighted_label_sums = np.bincount(
            text_idx, weights * self.labels[neighbour_idx]
        )
        return has_words * weighted_label_sums / np.bincount(text_idx, weights)


def fit_classifier(
    documents: DataFrame,
    labels: DataFrame,
    max_references: int = 4096,
    dimensions: int = 48,
    neighbours: int = 15,
    temperature: float = 0.05,
) -> KnnClassifier:
    """Fit a classifier on `labels` (`doc_id`, `label`), where 1 is high quality and 0 is low.

    IDF is computed over all documents. At most `max_references` labelled documents, sampled by id
    hash, are used as references, which bounds the data collected and broadcast. Null labels and
    labels other than 0 or 1 are ignored. Multiple labels for one document are averaged.
    """
    idf = _compute_idf(repartition_texts(documents))
    counts, train_labels = _collect_training_data(
        select_texts(documents), labels, max_references
    )
    gram = np.zeros((_NUM_FEATURES, _NUM_FEATURES))
    blocks = np.array_split(counts, len(counts) // _BLOCK_TEXTS + 1)
    for block in blocks:
        weights = _normalize_rows(np.sqrt(block, dtype=float) * idf)
        gram += weights.T @ weights
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    projection = (
        idf[:, None] * eigenvectors[:, np.flatnonzero(eigenvalues > 1e-9)[-dimensions:]]
    )
    references = np.vstack(
        [_project_to_latent_space(block, projection) for block in blocks]
    )
    return KnnClassifier(projection, references, train_labels, neighbours, temperature)


def term_counts(texts: pa.Array) -> np.ndarray:
    """Return the term count matrix for a block of texts, with one row per text."""
    words = Words.of(texts)
    vocabulary, codes = words.coded()
    text_idx = owners(words.offsets)
    n_words = np.diff(words.offsets)

    vocab_bytes, vocab_offsets = to_utf8_buffers(vocabulary)
    vocab_hashes = hash_rows(_LOWERCASE_TABLE[vocab_bytes], vocab_offsets)
    char_classes = _SHAPE_TABLE[vocab_bytes]
    is_run_start = np.diff(char_classes, prepend=np.uint8(ord(" "))) != 0
    shape_hashes = hash_rows(
        char_classes[is_run_start],
        lengths_to_offsets(row_sums(is_run_start, vocab_offsets)),
    )

    counts = np.zeros((len(texts), _NUM_FEATURES))
    for columns in (
        vocab_hashes % _WORD_COLUMNS,
        _WORD_COLUMNS + shape_hashes % _SHAPE_COLUMNS,
    ):
        flat_idx = text_idx * _NUM_FEATURES + columns.astype(np.int64)[codes]
        counts += np.bincount(flat_idx, minlength=counts.size).reshape(counts.shape)
    length_bucket = np.minimum(np.frexp(n_words)[1], _LENGTH_COLUMNS - 1)
    counts[np.arange(len(texts)), _LENGTH_FEATURE_OFFSET + length_bucket] = np.sqrt(
        n_words
    )
    word_hashes = vocab_hashes[codes]
    for column, ngram_size in enumerate(_REPEAT_NGRAM_SIZES, _REPEAT_FEATURE_OFFSET):
        counts[:, column] = _count_repeated_ngrams(
            word_hashes, text_idx, ngram_size, len(texts)
        )
    repeats_previous = (word_hashes[1:] == word_hashes[:-1]) & (
        text_idx[1:] == text_idx[:-1]
    )
    counts[:, -1] = np.bincount(text_idx[1:][repeats_previous], minlength=len(texts))
    return counts


def _count_repeated_ngrams(
    word_hashes: np.ndarray, text_idx: np.ndarray, ngram_size: int, n_texts: int
) -> np.ndarray:
    """Count the repeated word n-grams in each text, excluding first occurrences."""
    starts = np.flatnonzero(
        text_idx[ngram_size - 1 :] == text_idx[: max(len(text_idx) - ngram_size + 1, 0)]
    )
    ngram_hashes = word_hashes[starts]
    for step in range(1, ngram_size):
        ngram_hashes = splitmix64(ngram_hashes) + word_hashes[starts + step]
    sorted_keys = np.sort(
        (ngram_hashes >> 16).astype(np.int64) * n_texts + text_idx[starts]
    )
    n_distinct = np.bincount(
        sorted_keys[runs(sorted_keys)[:-1]] % n_texts, minlength=n_texts
    )
    return np.bincount(text_idx[starts], minlength=n_texts) - n_distinct


def _compute_idf(texts: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each term."""

    def count_document_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        doc_counts = np.zeros(_NUM_FEATURES + 1)
        for batch in batches:
            for block in _iter_text_blocks(batch["text"]):
                doc_counts += np.append(
                    np.count_nonzero(term_counts(block), axis=0), len(block)
                )
        yield from split_into_stripes(doc_counts)

    doc_counts = sum_vectors(
        texts.select("text").mapInArrow(count_document_frequencies, STRIPE_SCHEMA),
        _NUM_FEATURES + 1,
    )
    return 1 + np.log((1 + doc_counts[-1]) / (1 + doc_counts[:-1]))


def _collect_training_data(
    texts: DataFrame, labels: DataFrame, limit: int
) -> tuple[np.ndarray, ...]:
    """Collect the term counts and labels of at most `limit` labelled documents to the driver."""
    sampled_labels = (
        labels.filter(F.col("label").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
        .join(texts.select("doc_id").distinct(), "doc_id")
        .orderBy(F.xxhash64("doc_id"))
        .limit(limit)
    )
    examples = texts.join(F.broadcast(sampled_labels), "doc_id").distinct()
    examples = examples.select(
        F.xxhash64("doc_id", "text").alias("draw"), "label", "text"
    )

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.vstack(
                [*map(term_counts, _iter_text_blocks(batch["text"]))], dtype=np.float32
            )
            terms = to_binary_array(
                counts.ravel(), np.arange(len(counts) + 1) * _NUM_FEATURES
            )
            yield batch.drop_columns("text").append_column("terms", terms)

    # Multiple texts can share a doc_id, so apply the limit to the rows as well.
    features = examples.mapInArrow(
        extract_features, "draw long, label double, terms binary"
    )
    sample = features.orderBy("draw").limit(limit).toArrow()
    counts = (
        to_utf8_buffers(sample["terms"].combine_chunks())[0]
        .view(np.float32)
        .reshape(-1, _NUM_FEATURES)
    )
    return counts, sample["label"].to_numpy()


def _iter_text_blocks(texts: pa.Array) -> Iterator[pa.Array]:
    for chunk in slice_texts(texts, _BLOCK_BYTES):
        for start in range(0, len(chunk), _BLOCK_TEXTS):
            yield chunk[start : start + _BLOCK_TEXTS]


def _project_to_latent_space(counts: np.ndarray, projection: np.ndarray) -> np.ndarray:
    return _normalize_rows(np.sqrt(counts, dtype=float) @ projection)


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(matrix, axis=1, keepdims=True)
    return matrix / np.where(norms > 0, norms, 1)
