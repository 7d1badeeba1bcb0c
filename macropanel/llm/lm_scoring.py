"""Document scoring with language models trained in Spark on the corpus itself.

Both models treat a text as its ASCII-lowercased words followed by an end-of-text (EOT) token. The
main one is a byte-level `context_mixing` model, with one space after each word. Spark counts the
byte n-grams of all documents in a table of unbounded size. The table is sharded by the last three
context bytes, so each shard has exact counts for all of its higher-order contexts. Lower-order
counts are bounded by the alphabet size and are broadcast. The mixer is trained on the shards in
parallel, and each shard then computes its n-gram costs. The model is frozen during scoring, so a
score depends only on the text.

The baseline is an exact word unigram model, whose vocabulary table is also unbounded. The most
frequent n-grams and words are broadcast, which removes the hot keys from the remaining joins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from macropanel.llm.arrays import (
    lengths_to_offsets,
    find_indices,
    row_sums,
    rebatch_by_text_size,
)
from macropanel.llm.context_mixing import (
    MixingModel,
    Predictor,
    extract_byte_ngrams,
    ngram_mask,
)
from macropanel.llm.corpus import (
    STRIPE_SCHEMA,
    select_most_frequent,
    share,
    stored,
    split_into_stripes,
    sum_vectors,
)
from macropanel.llm.words import Words
from macropanel.runtime import repartition_small_scan

_SMOOTHING = 0.1
_BATCH_BYTES = 2 << 20
_BATCHES_PER_MERGE = 6
_GRAMS_PER_SHARD = 200_000
# Number of trailing context bytes used as the shard key.
_SHARD_ORDER = 3

_PARTIAL_SCORE_SCHEMA = """doc_id long, held_out boolean, n_words long, n_bytes long, bits double,
    known long, evidence double, rare_words array<binary>, rare_grams array<long>"""


def score_documents(
    documents: DataFrame,
    held_out: Column,
    orders: tuple[int, ...] = (1, 2, 3, 4, 5),
    frequent_gram_bytes: int = 32 << 20,
    frequent_word_bytes: int = 16 << 20,
) -> DataFrame:
    """Train on the rows that are not `held_out`, then score all rows.

    Returns `doc_id` and `held_out`; `n_tokens` (words plus EOT), `n_known` (tokens seen in
    training), `train_tokens` and the baseline's log10 probability `base_score`; and the mixing
    model's log10 probability `score` with its `bits_per_byte`.

    `orders` are the predictors' context lengths in bytes. Counts are exact for every context.
    `frequent_gram_bytes` and `frequent_word_bytes` limit broadcast sizes without affecting results.

    Null text is treated as empty and contains only EOT. Duplicate rows are each trained on and
    scored. With no training rows, every byte costs 8 bits. Empty input returns no rows.
    """
    if not orders or not 0 <= min(orders) <= max(orders) <= 6:
        raise ValueError("orders must be context lengths from 0 to 6")
    texts = documents.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    texts = repartition_small_scan(texts, "doc_id")
    gram_counts = _count_ngrams(texts, max(orders))
    costs = _compute_ngram_costs(
        gram_counts, fit_mixing_model(gram_counts, tuple(sorted(orders)))
    )
    vocabulary = Vocabulary.of(texts)

    # For the broadcast budget, an n-gram and its cost are sized as a count with an empty word.
    frequent_grams = select_most_frequent(
        costs.withColumn("word", F.lit("")), "everywhere", frequent_gram_bytes
    )
    frequent_words = select_most_frequent(
        vocabulary.counts, "everywhere", frequent_word_bytes
    )
    partial_scores = _compute_partial_scores(
        texts,
        NgramCosts.of(frequent_grams, max(orders)),
        frequent_words.select("word", "in_training").toArrow(),
    )
    partial_scores = stored(
        partial_scores.withColumn("row", F.monotonically_increasing_id()), "scores"
    )
    rare_word_scores = (
        partial_scores.select("row", F.explode("rare_words").alias("word"))
        .join(vocabulary.counts.filter("in_training > 0"), "word")
        .groupBy("row")
        .agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(1 + F.col("in_training") / _SMOOTHING)).alias(
                "rare_evidence"
            ),
        )
    )
    rare_gram_costs = (
        partial_scores.select("row", F.explode("rare_grams").alias("gram"))
        .join(costs, "gram")
        .groupBy("row")
        .agg(F.sum("cost").alias("rare_bits"))
    )
    bits = F.col("bits") + F.zeroifnull("rare_bits")

    # A token's log probability is that of an unseen token plus a count-based evidence term.
    n_tokens = F.col("n_words") + 1
    log_evidence = (
        F.col("evidence")
        + F.zeroifnull("rare_evidence")
        + float(_compute_log_evidence(vocabulary.ends))
    )
    return (
        partial_scores.join(rare_word_scores, "row", "left")
        .join(rare_gram_costs, "row", "left")
        .select(
            "doc_id",
            "held_out",
            n_tokens.alias("n_tokens"),
            (
                F.col("known") + F.zeroifnull("rare_known") + int(vocabulary.ends > 0)
            ).alias("n_known"),
            F.lit(vocabulary.tokens).cast("long").alias("train_tokens"),
            (n_tokens * vocabulary.unseen_log_probability + log_evidence).alias(
                "base_score"
            ),
            (-math.log10(2) * bits).alias("score"),
            (bits / F.col("n_bytes")).alias("bits_per_byte"),
        )
    )


def fit_mixing_model(grams: DataFrame, orders: tuple[int, ...]) -> MixingModel:
    """Fit the model on each `gram`'s `in_training` count, independent of input partitioning.

    The model stores only the lower-order counts. Each shard adds its own higher-order counts.
    """
    train_grams = grams.filter("in_training > 0").select("gram", "in_training")
    truncated_gram = (
        F.col("gram").bitwiseAND(ngram_mask(_SHARD_ORDER - 1)).alias("gram")
    )
    low_order_counts = (
        train_grams.groupBy(truncated_gram)
        .agg(F.sum("in_training").alias("in_training"))
        .toArrow()
    )
    predictors = (
        Predictor.of(
            order,
            *_get_training_counts(
                low_order_counts if order < _SHARD_ORDER else low_order_counts[:0]
            ),
        )
        for order in orders
    )
    model = MixingModel.untrained(tuple(predictors))
    model_bc = share(grams.sparkSession, model)

    def fit_shard(shard: pa.Table) -> pa.Table:
        gram_counts = _get_training_counts(shard)
        shard_stats = model_bc.value.counting(*gram_counts, _SHARD_ORDER).learn(
            *gram_counts
        )
        return pa.Table.from_batches(split_into_stripes(shard_stats))

    training_stats = sum_vectors(
        _group_into_shards(train_grams).applyInArrow(fit_shard, STRIPE_SCHEMA),
        model.lesson_length,
    )
    model_bc.unpersist()
    return model.taught(training_stats)


@dataclass(frozen=True)
class NgramCosts:
    """Lookup table of sorted `grams` with `order` context bytes and their `costs` in bits."""

    order: int
    grams: np.ndarray
    costs: np.ndarray

    @classmethod
    def of(cls, costs: DataFrame, order: int) -> NgramCosts:
        table = costs.select("gram", "cost").toArrow().sort_by("gram")
        # Append a sentinel larger than any n-gram to keep binary search results in bounds.
        grams = np.append(table["gram"].to_numpy(), ngram_mask(order) + 1)
        return cls(order, grams, np.append(table["cost"].to_numpy(), 0))

    def coded_size(self, words: Words) -> tuple[np.ndarray, np.ndarray, pa.Array]:
        """Return each text's byte count with EOT, matched n-gram bits, and unmatched n-grams."""
        grams, offsets = extract_byte_ngrams(words, self.order)
        encoded = pa.array(grams).dictionary_encode()
        distinct = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy()
        sort_order = np.argsort(distinct)
        indices = np.empty_like(distinct)
        indices[sort_order] = self.grams.searchsorted(distinct[sort_order])
        is_matched = self.grams[indices] == distinct
        bits = row_sums(
            np.where(is_matched, self.costs[indices], 0)[codes], offsets, float
        )
        unmatched_indices = np.flatnonzero(~is_matched[codes])
        unmatched_grams = pa.ListArray.from_arrays(
            unmatched_indices.searchsorted(offsets), grams[unmatched_indices]
        )
        return np.diff(offsets), bits, unmatched_grams


@dataclass(frozen=True)
class Vocabulary:
    """Word `counts`, overall (`everywhere`) and in training (`in_training`), with training totals.

    `ends` is the number of training texts. `tokens` and `distinct` include the EOT token.
    """

    counts: DataFrame
    ends: int
    tokens: int
    distinct: int

    @classmethod
    def of(cls, texts: DataFrame) -> Vocabulary:
        def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            return _merge_partial_counts(
                map(_count_batch_words, rebatch_by_text_size(batches, _BATCH_BYTES)),
                "word",
            )

        partial_counts = texts.mapInArrow(
            count_words, "word binary, everywhere long, in_training long"
        )
        sums = (F.sum(name).alias(name) for name in ("everywhere", "in_training"))
        counts = stored(partial_counts.groupBy("word").agg(*sums), "vocabulary")
        train_count = F.col("in_training")
        n_words, n_distinct = counts.agg(
            F.sum(train_count), F.count_if(train_count > 0)
        ).first()
        n_train_texts = texts.filter("NOT held_out").count()
        return cls(
            counts,
            n_train_texts,
            (n_words or 0) + n_train_texts,
            n_distinct + (n_train_texts > 0),
        )

    @property
    def unseen_log_probability(self) -> float:
        return math.log10(_SMOOTHING / (self.tokens + _SMOOTHING * (self.distinct + 1)))


def _count_ngrams(texts: DataFrame, order: int) -> DataFrame:
    """Count each `gram` with `order` context bytes, both overall and in the training set."""

    def count_batch(batch: pa.RecordBatch) -> pa.Table:
        grams, offsets = extract_byte_ngrams(_extract_words(batch["text"]), order)
        distinct, total_counts = np.unique(grams, return_counts=True)
        held_out_grams = grams[
            np.repeat(np.asarray(batch["held_out"]), np.diff(offsets))
        ]
        held_out_grams, held_out_counts = np.unique(held_out_grams, return_counts=True)
        train_counts = total_counts.copy()
        train_counts[distinct.searchsorted(held_out_grams)] -= held_out_counts
        return pa.table(
            [distinct, total_counts, train_counts],
            ["gram", "everywhere", "in_training"],
        )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _merge_partial_counts(
            map(count_batch, rebatch_by_text_size(batches, _BATCH_BYTES)), "gram"
        )

    partial_counts = texts.mapInArrow(
        count_partition, "gram long, everywhere long, in_training long"
    )
    sums = (F.sum(name).alias(name) for name in ("everywhere", "in_training"))
    return stored(partial_counts.groupBy("gram").agg(*sums), "grams")


def _group_into_shards(grams: DataFrame) -> GroupedData:
    """Group `grams` so that those sharing a context of `_SHARD_ORDER` or more bytes share a shard."""
    n_shards = grams.count() // _GRAMS_PER_SHARD + 1
    context = F.shiftright(F.col("gram").bitwiseAND(ngram_mask(_SHARD_ORDER)), 8)
    shard_id = F.pmod(F.xxhash64(context), F.lit(n_shards)).cast("int")
    return (
        grams.withColumn("shard", shard_id)
        .repartitionById(n_shards, "shard")
        .groupBy("shard")
    )


def _compute_ngram_costs(grams: DataFrame, model: MixingModel) -> DataFrame:
    """Return each `gram`, its total count (`everywhere`) and its last byte's `cost` in bits."""
    model_bc = share(grams.sparkSession, model)

    def compute_shard_costs(shard: pa.Table) -> pa.Table:
        distinct, train_counts = _get_training_counts(shard)
        costs = model_bc.value.counting(distinct, train_counts, _SHARD_ORDER).costs(
            distinct
        )
        return shard.select(["gram", "everywhere"]).append_column(
            "cost", pa.array(costs)
        )

    gram_costs = _group_into_shards(grams).applyInArrow(
        compute_shard_costs, "gram long, everywhere long, cost double"
    )
    return stored(gram_costs, "gram-costs")


def _get_training_counts(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    return table["gram"].to_numpy(), table["in_training"].to_numpy()


def _compute_partial_scores(
    texts: DataFrame, costs: NgramCosts, word_counts: pa.Table
) -> DataFrame:
    """Score each text's frequent n-grams and words, and list the rare ones for a later join."""
    word_lookup = word_counts["word"].combine_chunks(), np.append(
        word_counts["in_training"].to_numpy(), 0
    )
    lookups_bc = share(texts.sparkSession, (costs, *word_lookup))

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent_grams, frequent_words, frequent_counts = lookups_bc.value
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            words = _extract_words(batch["text"])
            n_bytes, bits, rare_grams = frequent_grams.coded_size(words)

            distinct, codes = words.coded()
            indices = find_indices(frequent_words, distinct)
            counts = frequent_counts[indices]
            is_rare = (indices < 0)[codes]
            rare_offsets = lengths_to_offsets(row_sums(is_rare, words.offsets))
            rare_words = pa.ListArray.from_arrays(
                rare_offsets, distinct.take(codes[is_rare])
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "n_words": np.diff(words.offsets),
                    "n_bytes": n_bytes,
                    "bits": bits,
                    "known": row_sums((counts > 0)[codes], words.offsets),
                    "evidence": row_sums(
                        _compute_log_evidence(counts)[codes], words.offsets, float
                    ),
                    "rare_words": rare_words,
                    "rare_grams": rare_grams,
                }
            )

    return texts.mapInArrow(score_partition, _PARTIAL_SCORE_SCHEMA)


def _extract_words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts))


def _count_batch_words(batch: pa.RecordBatch) -> pa.Table:
    words = _extract_words(batch["text"])
    distinct, codes = words.coded()
    is_train = np.repeat(~np.asarray(batch["held_out"]), np.diff(words.offsets))
    counts = (
        np.bincount(subset, minlength=len(distinct))
        for subset in (codes, codes[is_train])
    )
    return pa.table([distinct, *counts], ["word", "everywhere", "in_training"])


def _merge_partial_counts(
    partial_counts: Iterator[pa.Table], key: str
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's counts by `key`, a few batches at a time, before the shuffle."""
    while tables := list(islice(partial_counts, _BATCHES_PER_MERGE)):
        names = tables[0].column_names
        groups = pa.concat_tables(tables).group_by(key, use_threads=False)
        merged = groups.aggregate([(name, "sum") for name in names if name != key])
        yield from merged.rename_columns(names).to_batches()


def _compute_log_evidence(counts: np.ndarray | int) -> np.ndarray:
    return np.log10(1 + counts / _SMOOTHING)
