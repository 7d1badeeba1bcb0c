"""Read and write a corpus as compressed token ids, sorted by ascending `doc_id`.

Each file stores one `doc_id` range as a series of `patched_blocks` segments of a few megabytes.
The container format is Parquet, with one row per segment, so Spark commits the files on any file
system and retried tasks leave no partial output. In addition to `blocks`, each row contains:

    part, start                   the file number and the segment's token offset within that file
    first_doc_id, last_doc_id     the `doc_id` range, used to skip segments without reading them
    doc_ids, doc_lengths, n_ids   the ordered document ids, their token counts, and the total
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from macropanel.llm import patched_blocks
from macropanel.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    rebatch_by_text_size,
)
from macropanel.llm.corpus import share, select_texts
from macropanel.llm.tokenizer import Tokenizer
from macropanel.operators.skew import Lookup

_SEGMENT_SCHEMA = """part int, start long, first_doc_id long, last_doc_id long, doc_ids array<long>,
    doc_lengths array<long>, n_ids long, blocks binary"""
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# Rows are large and already compressed, so check the row group size after every row.
_PARQUET_OPTIONS = {
    "compression": "uncompressed",
    "parquet.enable.dictionary": "false",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "1",
}


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer: Tokenizer,
    end_id: int,
    percentile: float = 90,
    segment_bytes: int = 6 << 20,
) -> None:
    """Tokenize each row, append `end_id`, and write the result to a new directory at `path`.

    Null texts are treated as empty and produce only `end_id`. Duplicate rows are preserved. Null
    ids sort first, and rows with the same id are ordered by text hash. Each segment holds whole
    documents totalling about `segment_bytes` of text. Empty input writes a directory with no tokens.
    """
    if not 0 < percentile <= 100:
        raise ValueError("percentile must be above 0 and at most 100")
    broadcast_tokenizer = share(documents.sparkSession, tokenizer)

    def encode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start = 0
        for batch in rebatch_by_text_size(batches, segment_bytes):
            token_ids, offsets = broadcast_tokenizer.value.encode(
                broadcast_tokenizer.value.split(batch["text"]), end_id
            )
            doc_id_bounds = pc.min_max(batch["doc_id"])
            yield pa.record_batch(
                {
                    "part": pa.array([TaskContext.get().partitionId()], pa.int32()),
                    "start": [start],
                    "first_doc_id": pa.array([doc_id_bounds["min"]], pa.int64()),
                    "last_doc_id": pa.array([doc_id_bounds["max"]], pa.int64()),
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, batch.num_rows], batch["doc_id"]
                    ),
                    "doc_lengths": [np.diff(offsets)],
                    "n_ids": [len(token_ids)],
                    "blocks": [patched_blocks.encode(token_ids, percentile)],
                }
            )
            start += len(token_ids)

    # Include the input partition id so range partitioning can split large runs of identical rows.
    sort_keys = ["doc_id", F.xxhash64("text"), "origin"]
    texts = select_texts(documents).withColumn("origin", F.spark_partition_id())
    sorted_texts = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("origin")
    )
    sorted_texts.mapInArrow(encode_segments, _SEGMENT_SCHEMA).write.options(
        **_PARQUET_OPTIONS
    ).parquet(path)


def read_token_files(
    spark: SparkSession, path: str, between: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's `doc_id`, `start`, `n_tokens` and `ids` (little-endian uint32).

    `start` is the document's token offset in the whole corpus. If `between` gives an inclusive
    `doc_id` range, only the segments and blocks containing those documents are decoded.
    """
    segments = spark.read.schema(_SEGMENT_SCHEMA).parquet(path)
    part_offsets = _compute_part_offsets(segments)
    if between:
        segments = segments.filter(
            (F.col("last_doc_id") >= between[0]) & (F.col("first_doc_id") <= between[1])
        )
    global_start = (F.col("part_start") + F.col("start")).alias("start")
    segments_with_offsets = part_offsets.join(segments).select(
        global_start, "doc_ids", "doc_lengths", "blocks"
    )

    def decode_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for segment_start, doc_ids, lengths, blocks in zip(
                *batch.columns, strict=True
            ):
                low, high = _find_index_range(doc_ids.values, between)
                offsets = lengths_to_offsets(lengths.values.to_numpy())[low : high + 1]
                token_ids = patched_blocks.decode(
                    blocks.as_buffer(), int(offsets[0]), int(offsets[-1])
                )
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids.values[low:high],
                        "start": segment_start.as_py() + offsets[:-1],
                        "n_tokens": np.diff(offsets),
                        "ids": to_binary_array(token_ids, offsets - offsets[0]),
                    }
                )

    return segments_with_offsets.mapInArrow(decode_segments, _DOCUMENT_SCHEMA)


def _compute_part_offsets(segments: DataFrame) -> Lookup:
    """Compute the global token offset of each file.

    The unpartitioned window processes only one row per file, that is, one per write task.
    """
    part_sizes = segments.groupBy("part").agg(F.sum("n_ids").alias("n_ids"))
    part_start = F.sum("n_ids").over(Window.orderBy("part")) - F.col("n_ids")
    return Lookup(part_sizes.select("part", part_start.alias("part_start")), ["part"])


def _find_index_range(
    doc_ids: pa.Array, between: tuple[int, int] | None
) -> tuple[int, int]:
    if not between:
        return 0, len(doc_ids)
    non_null_ids = doc_ids.drop_null().to_numpy()
    low = non_null_ids.searchsorted(between[0])
    high = non_null_ids.searchsorted(between[1], "right")
    return doc_ids.null_count + low, doc_ids.null_count + max(low, high)
