"""Test the named queries and the corpus pipeline against the provided tables."""

import os
import subprocess
import sys
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from macropanel.llm import queries
from macropanel.llm.corpus import stored
from tests.helpers import assert_same_rows
from tests.llm.helpers import (
    BYTE_BPE,
    WORD_BPE,
    make_documents_df,
    reference_token_ids,
    make_edge_case_rows,
)
from tests.llm.test_near_duplicates import reference_simhash


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.01")


def read_column_by_id(folder, table_name, column):
    table = pq.read_table(f"{folder}/{table_name}.parquet")
    return dict(zip(table[0].to_pylist(), table[column].to_pylist(), strict=True))


@pytest.fixture(scope="module")
def texts(folder):
    return read_column_by_id(folder, "documents", "text")


@pytest.fixture(scope="module")
def quoting(folder, texts):
    """Return the IDs of documents that contain a benchmark item verbatim."""
    items = read_column_by_id(folder, "benchmark", "text").values()
    return {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }


def test_url_rule_verdicts_match_reference_sql(spark, folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/pages.parquet").create_view("pages")
        expected = connection.sql(queries.URL_RULE_MATCHES_SQL).to_arrow_table()
    verdicts_df = queries.url_verdicts(spark, folder)
    rule_verdict = F.when(F.col("rule").isNotNull(), F.col("verdict")).alias("verdict")
    assert_same_rows(
        verdicts_df.select("page_id", "host", "path", "rule", rule_verdict), expected
    )
    model_counts = Counter(
        row.verdict for row in verdicts_df.filter("rule IS NULL").collect()
    )
    assert 0 < model_counts["block"] < 0.1 * model_counts["allow"]


def test_token_counts_and_checksums_match_reference_tokenizers(spark, folder, texts):
    for row in queries.token_counts(spark, folder).collect():
        n_tokens = len(reference_token_ids(BYTE_BPE, texts[row.doc_id]))
        assert (row.n_tokens, row.over_limit) == (n_tokens, n_tokens > 512)
    token_ids = {
        i: np.array([*reference_token_ids(WORD_BPE, text), 2], "<u4")
        for i, text in texts.items()
    }
    checksums = {
        row.doc_id: row.ids_crc32
        for row in queries.token_files(spark, folder).collect()
    }
    assert checksums == {
        doc_id: zlib.crc32(tokens) for doc_id, tokens in token_ids.items()
    }
    for chunk in queries.packed_sequences(spark, folder).collect():
        assert chunk.ids_crc32 == zlib.crc32(
            token_ids[chunk.doc_id][chunk.start :][: chunk.length]
        )


def test_fingerprints_are_sixteen_hex_digits(spark, folder, texts):
    for row in (
        queries.simhash_duplicates(spark, folder).filter("doc_id < 100").collect()
    ):
        assert row.fingerprint == f"{reference_simhash(texts[row.doc_id]):016x}"


def test_predicts_quality_of_held_out_documents(spark, folder):
    labels = read_column_by_id(folder, "labels", "quality")
    rows = queries.quality_scores(spark, folder).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 5 == 0) for row in rows
    )
    for label in (0, 1):
        class_rows = [
            row for row in rows if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in class_rows]) >= 0.9


def test_flags_all_verbatim_leaks_and_few_other_documents(spark, folder, quoting):
    rows = queries.benchmark_leaks(spark, folder).collect()
    flagged_ids = {row.doc_id for row in rows if row.contaminated}
    assert quoting and quoting <= flagged_ids and len(flagged_ids) <= 1.2 * len(quoting)


def test_pipeline_packs_deduplicated_decontaminated_high_quality_docs(
    spark, folder, texts, quoting
):
    packed_ids = {
        row.doc_id
        for row in corpus_pipeline.run(spark, folder).select("doc_id").collect()
    }
    labels = read_column_by_id(folder, "labels", "quality")
    assert not packed_ids & quoting
    assert len({texts[doc_id] for doc_id in packed_ids}) == len(packed_ids)
    assert (
        np.mean(
            [doc_id in packed_ids for doc_id, quality in labels.items() if not quality]
        )
        < 0.05
    )
    text_counts = Counter(texts.values())
    expected_ids = [
        i
        for i, quality in labels.items()
        if quality and text_counts[texts[i]] == 1 and i not in quoting
    ]
    assert np.mean([doc_id in packed_ids for doc_id in expected_ids]) > 0.95


@pytest.mark.parametrize("rows", [make_edge_case_rows(), []], ids=["odd", "empty"])
def test_every_stage_handles_edge_case_and_empty_inputs(spark, data_root, rows):
    documents_df = make_documents_df(spark, rows)
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        filtered_df = stored(
            stage(spark, documents_df, str(data_root / "sf0.001")), name
        )
        assert (
            filtered_df.dtypes == documents_df.dtypes
            and filtered_df.exceptAll(documents_df).isEmpty()
        )
    assert pack(spark, documents_df, "").filter("start = 0").count() == len(rows)


def test_queries_run_without_package_installed_on_executors(data_root, tmp_path):
    script = f"""
import inspect, sys
sys.path.insert(0, {str(Path(corpus_pipeline.__file__).parent)!r})
from macropanel.llm import queries
from macropanel.runtime import concurrently
from macropanel.session import build_session
spark = build_session("alone", {{"spark.master": "local[4]", "spark.sql.shuffle.partitions": "2"}})
own = [f for _, f in inspect.getmembers(queries, inspect.isfunction) if "queries" in f.__module__]
print(all(concurrently(spark, lambda f: f(spark, {str(data_root / "sf0.001")!r}).collect(), own)))
"""
    env = {name: value for name, value in os.environ.items() if name != "PYTHONPATH"}
    command = [sys.executable, "-c", script]
    result = subprocess.run(
        command, cwd=tmp_path, env=env, capture_output=True, text=True
    )
    assert result.stdout.split()[-1:] == ["True"], result.stderr[-2000:]
