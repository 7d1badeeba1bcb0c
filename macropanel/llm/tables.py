"""Readers for the corpus tables, each a Parquet file or directory at `<data_dir>/<table>.parquet`.

documents    doc_id, text, and any other columns, which filters pass through
labels       doc_id, quality (0 or 1), for a subset of the documents
benchmark    item_id, text
pages        page_id, url, html
embeddings   vec_id, embedding (array of floats), label
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from macropanel.llm.corpus import is_held_out
from macropanel.llm.settings import QUALITY_FOLDS
from macropanel.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the quality labels as (`doc_id`, `label`), excluding held-out documents."""
    labels = read_table(spark, data_dir, "labels")
    return labels.filter(~is_held_out(QUALITY_FOLDS)).selectExpr(
        "doc_id", "quality AS label"
    )
