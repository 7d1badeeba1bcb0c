"""Named queries that run the corpus operators on a data directory with production settings.

Tokenizer files are read from `$TOKENIZER_DIR`. Queries that write files use a new directory under
`spark.checkpoint.dir`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from macropanel.llm import settings
from macropanel.llm.corpus import is_held_out, repartition_texts
from macropanel.llm.decontamination import flag_contaminated
from macropanel.llm.embedding_dedup import group_similar_embeddings
from macropanel.llm.licenses import scan_licenses
from macropanel.llm.lm_scoring import score_documents
from macropanel.llm.packing import pack_by_retrieval
from macropanel.llm.quality import fit_classifier
from macropanel.llm.segmentation import Segmenter
from macropanel.llm.simhash import group_by_simhash
from macropanel.llm.tables import read_table, read_training_labels
from macropanel.llm.token_counts import count_tokens
from macropanel.llm.token_files import read_token_files, write_token_files
from macropanel.llm.tokenizer import Tokenizer
from macropanel.llm.url_filter import (
    BLOCK_WORDS,
    WORD_COLUMNS,
    classify_urls,
    extract_visible_text,
)
from macropanel.runtime import new_folder

# DuckDB reference queries for the columns expressible in plain SQL. Tests compare against these.
URL_RULE_MATCHES_SQL = """
    WITH rules(verdict, rule_host, rule_path) AS (
        VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
               ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
    ),
    urls AS (
        SELECT row_number() OVER () AS line, page_id,
               translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                         'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
               regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
        FROM pages
    )
    SELECT page_id, host, path,
           arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
           arg_max(verdict, length(rule_host || rule_path)) AS verdict
    FROM urls
    LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
    GROUP BY line, page_id, host, path
"""
UNIGRAM_SCORES_SQL = r"""
    WITH tokens AS (
        SELECT line, doc_id, held_out, unnest(list_append(words, '')) AS token
        FROM (
            SELECT row_number() OVER () AS line, doc_id, held_out, regexp_extract_all(
                translate(coalesce(text, ''),
                          'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                '[^\x20\x09-\x0D]+') AS words
            FROM documents_with_folds
        )
    ),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
           sum(log10((coalesce(c, 0) + 0.1) / (n + 0.1 * (v + 1)))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals
    GROUP BY line, doc_id, held_out, n
"""


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, fitting the word segmenter on page text."""
    pages = read_table(spark, data_dir, "pages")
    segmenter = Segmenter.fit(
        pages.select(extract_visible_text(F.col("html")).alias("text")), BLOCK_WORDS
    )
    verdicts = classify_urls(pages, settings.URL_RULES, segmenter)
    return verdicts.withColumns(
        {name: F.array_join(name, " ") for name in WORD_COLUMNS}
    )


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect which known licence, if any, applies to each document."""
    scan_results = scan_licenses(read_table(spark, data_dir, "documents"))
    return scan_results.withColumn("licenses", F.array_join("licenses", " "))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the held-out labels."""
    documents = read_table(spark, data_dir, "documents")
    model = fit_classifier(documents, read_training_labels(spark, data_dir))
    scored = repartition_texts(documents).select(
        "doc_id",
        is_held_out(settings.QUALITY_FOLDS).alias("held_out"),
        model.score(spark, F.col("text")).alias("score"),
    )
    return scored.withColumn(
        "predicted", (F.col("score") >= settings.MIN_QUALITY).cast("int")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a context-mixing model and a word unigram baseline."""
    documents = read_table(spark, data_dir, "documents")
    return score_documents(documents, is_held_out(settings.LANGUAGE_MODEL_FOLDS))


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the smallest id in its near-duplicate group."""
    documents = read_table(spark, data_dir, "documents")
    groups = group_by_simhash(
        documents, settings.SIMHASH_SHINGLE_WORDS, settings.SIMHASH_DISTANCE
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each embedding's near duplicates with the same label and identify which to keep."""
    return group_similar_embeddings(
        read_table(spark, data_dir, "embeddings"), settings.MIN_COSINE
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, and report the item and its position."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return flag_contaminated(read_table(spark, data_dir, "documents"), benchmark)


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, starting with an empty cache."""
    tokenizer = Tokenizer.from_file(settings.COUNTING_TOKENIZER)
    documents = read_table(spark, data_dir, "documents")
    counts = count_tokens(documents, tokenizer, new_folder(spark, "token-counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > settings.TOKEN_LIMIT)


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into training sequences and return each chunk with a token id checksum."""
    tokenizer = Tokenizer.from_file(settings.TRAINING_TOKENIZER)
    documents = read_table(spark, data_dir, "documents")
    chunks = pack_by_retrieval(
        documents, tokenizer, settings.END_ID, settings.SEQUENCE_TOKENS
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return chunks.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write token files, read them back and return each document's position and checksum."""
    tokenizer = Tokenizer.from_file(settings.TRAINING_TOKENIZER)
    path = new_folder(spark, "token-files")
    write_token_files(
        read_table(spark, data_dir, "documents"), path, tokenizer, settings.END_ID
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return read_token_files(spark, path).select("doc_id", "start", "n_tokens", checksum)
