"""Token counting with a cache keyed by content digest, so that each text is encoded only once.

The cache is a Parquet directory, `tokenizer=VERSION/`, of `(digest, n_tokens)` rows. It is
append-only and committed by Spark's writer, so a failed run leaves no partial entries. Concurrent
runs may write duplicate entries, which is harmless.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructType

from macropanel import files
from macropanel.llm.arrays import rebatch_by_text_size
from macropanel.llm.corpus import share, repartition_texts, stored, select_texts
from macropanel.llm.tokenizer import Tokenizer
from macropanel.operators.skew import join_lookup, salted_join
from macropanel.runtime import create_local_dataframe

_CACHE_SCHEMA = StructType().add("digest", BinaryType()).add("n_tokens", LongType())
_BATCH_BYTES = 8 << 20
# Include the document id in the join key to avoid skew from duplicate texts landing in one task.
_COPY_KEY = ["digest", "copy"]


def count_tokens(
    documents: DataFrame, tokenizer: Tokenizer, cache_path: str
) -> DataFrame:
    """Return `doc_id`, `n_bytes` and `n_tokens` for each row, and cache the counts of new texts.

    Null texts are treated as empty, with zero bytes and tokens. Duplicate rows and rows with a null
    id are preserved. Each uncached text is encoded exactly once. Texts are shuffled only if both
    the cache misses and the remaining keys are too large to broadcast.
    """
    spark = documents.sparkSession
    cache_dir = f"{cache_path.rstrip('/')}/tokenizer={tokenizer.version}"
    digest = compute_content_digest(F.col("text"), tokenizer).alias("digest")
    n_bytes = F.octet_length("text").cast("long").alias("n_bytes")
    doc_digests = stored(
        select_texts(documents).select("doc_id", n_bytes, digest), "digests"
    )

    copy_id = F.coalesce("doc_id", F.lit(0)).alias("copy")
    copy_keys = doc_digests.groupBy("digest", copy_id).agg(
        (F.count("*") > 1).alias("repeated")
    )
    representative_keys = copy_keys.groupBy("digest").agg(
        F.min("copy").alias("copy"), F.min_by("repeated", "copy").alias("repeated")
    )
    cache_misses = stored(
        representative_keys.join(
            _read_cache_entries(spark, cache_dir), "digest", "left_anti"
        ),
        "misses",
    )
    if n_misses := cache_misses.count():
        texts = repartition_texts(documents).select("text", digest, copy_id)
        uncached = _get_uncached_texts(
            texts,
            cache_misses,
            copy_keys if 2 * n_misses > doc_digests.count() else None,
        )
        _encode(uncached, tokenizer).write.mode("append").parquet(cache_dir)

    # Materialise the counts first, as Spark cannot split a skewed join fed by an aggregation.
    cache_entries = _read_cache_entries(spark, cache_dir).join(
        doc_digests.select("digest").distinct(), "digest", "left_semi"
    )
    counts = stored(
        cache_entries.groupBy("digest").agg(F.min("n_tokens").alias("n_tokens")),
        "counts",
    )
    return salted_join(doc_digests, counts, ["digest"]).select(
        "doc_id", "n_bytes", "n_tokens"
    )


def compute_content_digest(text: Column, tokenizer: Tokenizer) -> Column:
    """Return the first 128 bits of a text's SHA-256, after token-preserving normalisation."""
    if tokenizer.ignores_spacing:
        text = F.trim(F.regexp_replace(text, r"[ \t\r\n]+", " "))
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def _get_uncached_texts(
    texts: DataFrame, cache_misses: DataFrame, copy_keys: DataFrame | None
) -> DataFrame:
    """Return one (`digest`, `text`) row per cache miss.

    If the full set of `copy_keys` is given, anti-join on the other keys instead of semi-joining on
    the misses. Only keys flagged as `repeated` match multiple rows, so only those are deduplicated.
    """
    unique_keys, duplicate_keys = (
        cache_misses.filter(cond).select(_COPY_KEY)
        for cond in ("NOT repeated", "repeated")
    )
    if copy_keys is None:
        uncached = join_lookup(texts, unique_keys, _COPY_KEY, "left_semi")
    else:
        excluded_keys = stored(
            copy_keys.select(_COPY_KEY).join(unique_keys, _COPY_KEY, "left_anti"),
            "known",
        )
        uncached = join_lookup(texts, excluded_keys, _COPY_KEY, "left_anti")
    if not duplicate_keys.isEmpty():
        duplicate_rows = join_lookup(texts, duplicate_keys, _COPY_KEY, "left_semi")
        uncached = uncached.unionByName(duplicate_rows.dropDuplicates(_COPY_KEY))
    return uncached.select("digest", "text")


def _read_cache_entries(spark: SparkSession, cache_dir: str) -> DataFrame:
    if not files.exists(spark, cache_dir):
        return create_local_dataframe(spark, [], _CACHE_SCHEMA)
    return spark.read.schema(_CACHE_SCHEMA).parquet(cache_dir)


def _encode(texts: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    broadcast_tokenizer = share(texts.sparkSession, tokenizer)

    def build_cache_entries(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, _BATCH_BYTES):
            counts = broadcast_tokenizer.value.count(
                broadcast_tokenizer.value.split(batch["text"])
            )
            yield pa.record_batch({"digest": batch["digest"], "n_tokens": counts})

    return texts.mapInArrow(build_cache_entries, _CACHE_SCHEMA)
