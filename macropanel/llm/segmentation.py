"""Word segmentation for concatenated names such as "freebets".

The unigram model is a DataFrame, so it can be arbitrarily large. The substrings of each distinct
name are joined against it, and a Viterbi search over the matches picks the most probable split.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from macropanel.llm.corpus import stored
from macropanel.operators.skew import salted_join

_MAX_WORD_LENGTH = 24
# Lower bound on the total word count, so that unknown strings stay unlikely with a small corpus.
_MIN_TOTAL_COUNT = 100
_EXTRA_WORD_FREQUENCY = 1e-4


@dataclass(frozen=True)
class Segmenter:
    """A unigram word segmenter with `counts` (`word`, `count`) and the `total` word count."""

    counts: DataFrame
    total: int

    @classmethod
    def fit(cls, texts: DataFrame, extra_words: Sequence[str] = ()) -> Segmenter:
        """Fit the model by counting the lowercased words in the `text` column.

        `extra_words` are always in the vocabulary, with a frequency of at least 1 in 10,000.
        """
        words = texts.select(
            F.explode(F.split(F.lower("text"), r"\P{L}+")).alias("word")
        )
        valid_words = words.filter(F.length("word").between(1, _MAX_WORD_LENGTH))
        word_counts = stored(valid_words.groupBy("word").count(), "unigrams")
        total = max(word_counts.agg(F.sum("count")).first()[0] or 0, _MIN_TOTAL_COUNT)

        is_extra = F.col("word").isin(list(extra_words))
        extra_vocab = texts.sparkSession.tvf.explode(
            F.lit(list(extra_words)).cast("array<string>")
        )
        min_counts = extra_vocab.withColumn(
            "count", F.lit(math.ceil(total * _EXTRA_WORD_FREQUENCY))
        )
        extra_counts = (
            word_counts.filter(is_extra)
            .union(min_counts)
            .groupBy("word")
            .agg(F.max("count"))
        )
        return cls(word_counts.filter(~is_extra).union(extra_counts), total)

    def split(self, names: DataFrame) -> DataFrame:
        """Segment each distinct, non-empty `name` into an array of `words`."""
        total = self.total
        name = F.col("name")
        start = F.col("start")

        @F.arrow_udf("array<string>")
        def segment_names(name_batch: pa.Array, counts_batch: pa.Array) -> pa.Array:
            rows = zip(name_batch.tolist(), counts_batch.tolist(), strict=True)
            splits = [
                viterbi(raw_name, dict(counts), total) for raw_name, counts in rows
            ]
            return pa.array(splits, pa.list_(pa.string()))

        # Names can be long, so substring rows carry a numeric surrogate key instead.
        distinct_names = names.select("name").filter(name != "").distinct()
        keyed_names = stored(
            distinct_names.withColumn("number", F.monotonically_increasing_id()),
            "names",
        )
        max_length = F.least(F.size("letters") - start + 1, F.lit(_MAX_WORD_LENGTH))
        substrings = (
            keyed_names.select("number", F.split(name, "").alias("letters"))
            .withColumn("start", F.explode(F.sequence(F.lit(1), F.size("letters"))))
            .withColumn("length", F.explode(F.sequence(F.lit(1), max_length)))
            .select(
                "number",
                F.array_join(F.slice("letters", start, "length"), "").alias("word"),
            )
        )
        count_map = F.map_from_entries(F.collect_set(F.struct("word", "count"))).alias(
            "known"
        )
        matches = (
            salted_join(substrings, self.counts, ["word"])
            .groupBy("number")
            .agg(count_map)
        )
        words = segment_names(name, F.coalesce("known", F.create_map())).alias("words")
        return stored(
            keyed_names.join(matches, "number", "left").select(name, words), "splits"
        )


def viterbi(name: str, counts: Mapping[str, int], total: int) -> list[str]:
    """Return the split with the lowest total `word_cost`, preferring a longer last word on ties."""
    best = [(0.0, 0)]
    for end in range(1, len(name) + 1):
        starts = range(max(end - _MAX_WORD_LENGTH, 0), end)
        costs = (
            best[start][0] + word_cost(name[start:end], counts, total)
            for start in starts
        )
        best.append(min(zip(costs, starts, strict=True)))
    words, end = [], len(name)
    while end:
        words.append(name[best[end][1] : end])
        end = best[end][1]
    return words[::-1]


def word_cost(word: str, counts: Mapping[str, int], total: int) -> float:
    """Return the negative log10 probability of a word.

    A one-letter out-of-vocabulary word is as likely as a word seen once, and each additional letter
    divides its probability by ten (Norvig, "Natural Language Corpus Data", 2009).
    """
    if word in counts:
        return math.log10(total / counts[word])
    return math.log10(total) + len(word) - 1
