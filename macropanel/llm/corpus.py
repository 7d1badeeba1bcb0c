"""Shared Spark helpers for document columns, holdout splits, broadcasts and materialization."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.operators.skew import Lookup
from macropanel.runtime import new_folder, repartition_small_scan

STRIPE_SCHEMA = "first long, values binary"

_STRIPE_LENGTH = 1 << 13
_LEVELS_PER_DOUBLING = 8
_BYTES_PER_COUNT = 16


def select_texts(documents: DataFrame) -> DataFrame:
    """Select `doc_id` and `text`, replacing null text with an empty string."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    return documents.select(
        F.col("doc_id").cast("long").alias("doc_id"), text.alias("text")
    )


def repartition_texts(documents: DataFrame) -> DataFrame:
    """Apply `select_texts` and repartition small inputs to parallelize expensive per-text work."""
    return repartition_small_scan(select_texts(documents), "doc_id")


def document_key() -> Column:
    """Build a composite `document` key that distinguishes rows with null or duplicate ids.

    Rows share a key only if both id and text match. The key sorts by id, with nulls last.
    """
    doc_id = F.col("doc_id").cast("long")
    text_hash = F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))
    fields = (
        doc_id.isNull().alias("unnamed"),
        doc_id.alias("doc_id"),
        text_hash.alias("text_hash"),
    )
    return F.struct(*fields).alias("document")


def key_by_document(documents: DataFrame) -> DataFrame:
    """Key rows by `document_key`, nesting their columns under `row` to avoid name collisions."""
    return documents.select(document_key(), F.struct("*").alias("row"))


def join_document_results(documents: DataFrame, results: DataFrame) -> DataFrame:
    """Left join `documents` to `results` and return `doc_id` with the result columns.

    `results` must have at most one row per `document_key`.
    """
    lookup = Lookup(stored(results, "findings"), ["document"])
    joined = lookup.join(documents.select(document_key()), "left")
    return joined.select("document.doc_id", *results.drop("document").columns)


def is_held_out(folds: int) -> Column:
    """Check whether the CRC-32 of `doc_id` as a string is divisible by `folds`; false if null."""
    remainder = F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds
    return remainder.eqNullSafe(0)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Materialize `df` as Parquet in the shared folder and read it back.

    Like a checkpoint, the result survives executor loss, but it is compressed and columnar.
    """
    spark = df.sparkSession
    path = new_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def select_most_frequent(counts: DataFrame, column: str, max_bytes: int) -> DataFrame:
    """Return the rows with the highest positive counts in `column` whose words fit in `max_bytes`.

    The cutoff comes from a histogram of a few hundred bins, which avoids sorting the table. Rows
    with equal counts are kept or dropped together.
    """
    count_bin = F.floor(F.log2(column) * _LEVELS_PER_DOUBLING)
    histogram = counts.groupBy(count_bin).agg(
        F.sum(F.octet_length("word") + _BYTES_PER_COUNT)
    )
    for bin_index, bin_bytes in sorted(histogram.collect(), reverse=True):
        max_bytes -= bin_bytes
        if max_bytes < 0:
            return counts.filter(count_bin > bin_index)
    return counts


def split_into_stripes(vector: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Split a task's partial vector into `STRIPE_SCHEMA` rows for `sum_vectors`."""
    for offset in range(0, vector.size, _STRIPE_LENGTH):
        values = vector.ravel()[offset : offset + _STRIPE_LENGTH].astype(float)
        yield pa.record_batch({"first": [offset], "values": [values.tobytes()]})


def sum_vectors(stripes: DataFrame, length: int, dtype: type = float) -> np.ndarray:
    """Sum the per-task vectors by stripe and collect only the total, cast to `dtype`."""

    def sum_stripe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            total = sum(
                (np.frombuffer(row.as_buffer()) for row in batch["values"]), total
            )
            offset = batch["first"][:1]
        yield pa.record_batch(
            {"first": offset, "values": [total.astype(dtype).tobytes()]}
        )

    vector = np.zeros(length, dtype)
    totals = stripes.groupBy("first").applyInArrow(sum_stripe, STRIPE_SCHEMA).toArrow()
    for offset, values in zip(
        totals["first"].to_numpy(), totals["values"], strict=True
    ):
        vector[offset : offset + _STRIPE_LENGTH] = np.frombuffer(
            values.as_buffer(), dtype
        )
    return vector


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size object and its code. Workers cache it across tasks."""
    return spark.sparkContext.broadcast(_PickledPayload(cloudpickle.dumps(model)))


@dataclass(frozen=True)
class _PickledPayload:
    """Wrapper that unpickles to the object serialized in `payload`."""

    payload: bytes

    def __reduce__(self):
        return pickle.loads, (self.payload,)
