"""From raw documents to packed training sequences, in four stages.

Each stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage.
`sf_dir` is the directory containing the `documents`, `labels` and `benchmark` tables. The filter
stages preserve their input schema, and an empty input produces an empty result.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.llm import settings
from macropanel.llm.corpus import stored
from macropanel.llm.decontamination import drop_contaminated
from macropanel.llm.packing import pack_by_retrieval
from macropanel.llm.quality import fit_classifier
from macropanel.llm.simhash import drop_near_duplicates
from macropanel.llm.tables import read_table, read_training_labels
from macropanel.llm.tokenizer import Tokenizer
from macropanel.session import build_session


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those with null text or no words.

    The classifier is trained on the labelled documents in `sf_dir` and scores each text independently.
    """
    model = fit_classifier(
        read_table(spark, sf_dir, "documents"), read_training_labels(spark, sf_dir)
    )
    return docs.filter(model.score(spark, F.col("text")) >= settings.MIN_QUALITY)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(
        docs, settings.SIMHASH_SHINGLE_WORDS, settings.SIMHASH_DISTANCE
    )


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and pack them into training sequences. Null text yields only the end token."""
    tokenizer = Tokenizer.from_file(settings.TRAINING_TOKENIZER)
    return pack_by_retrieval(docs, tokenizer, settings.END_ID, settings.SEQUENCE_TOKENS)


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("simhash_near_dedup", keep_one_of_each_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, writing and reading back each stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder of input tables")
    parser.add_argument("output", help="a new folder for the packed pieces")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
