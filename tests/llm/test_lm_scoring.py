import math
import zlib
from dataclasses import replace

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from macropanel.llm import lm_scoring
from macropanel.llm.context_mixing import MixingModel, Predictor, extract_byte_ngrams
from macropanel.llm.corpus import is_held_out
from macropanel.llm.lm_scoring import score_documents
from macropanel.llm.queries import UNIGRAM_SCORES_SQL
from macropanel.llm.words import Words
from tests.helpers import assert_same_rows
from tests.llm.helpers import make_documents_df, make_edge_case_rows, generate_text

ROWS = make_edge_case_rows() + [(i, generate_text(i, 150)) for i in range(20, 80)]


def extract_ngrams(texts, order=3):
    return extract_byte_ngrams(Words.of(pa.array(texts, pa.string())), order)[0]


@pytest.fixture(scope="module")
def models():
    ngrams, counts = np.unique(
        extract_ngrams([generate_text(0, 20_000)]), return_counts=True
    )
    predictors = tuple(Predictor.of(order, ngrams, counts) for order in (0, 1, 2, 3))
    untrained = MixingModel.untrained(predictors)
    return untrained, untrained.taught(untrained.learn(ngrams, counts))


def test_contexts_do_not_cross_document_boundaries():
    actual = [
        int(ngram).to_bytes(3, "big")
        for ngram in extract_ngrams(["a\n\tb", None, "c"], order=2)
    ]
    expected = ["..a", ".a ", "a b", " b ", "b .", "...", "..c", ".c ", "c ."]
    assert actual == [ngram.encode().replace(b".", b"\xff") for ngram in expected]


@pytest.mark.parametrize("context", [b"the", b" ba", b"\xff\xff\xff", b"q#7"])
def test_next_byte_probabilities_sum_to_one(models, context):
    ngrams = int.from_bytes(context, "big") << 8 | np.arange(256)
    assert (2 ** -models[1].costs(ngrams)).sum() == pytest.approx(1)


def test_mixing_outperforms_each_predictor_on_unseen_text(models):
    untrained, trained = models
    baselines = [
        replace(untrained, weights=0 * untrained.weights + one_hot)
        for one_hot in np.eye(4)
    ]
    unseen = extract_ngrams([generate_text(1, 3000)])
    assert trained.costs(unseen).mean() < min(
        m.costs(unseen).mean() for m in [*baselines, untrained]
    )


@pytest.mark.parametrize("frequent_word_bytes", [0, 2000, 1 << 24])
def test_unigram_baseline_matches_sql_for_any_broadcast_size(
    spark, frequent_word_bytes
):
    ids, texts = zip(*ROWS, strict=True)
    held_out = [i is not None and zlib.crc32(str(i).encode()) % 10 == 0 for i in ids]
    with duckdb.connect() as connection:
        table = pa.table({"doc_id": ids, "text": texts, "held_out": held_out})
        connection.register("documents_with_folds", table)
        expected = connection.sql(UNIGRAM_SCORES_SQL).to_arrow_table()
    documents_df = make_documents_df(spark, ROWS)
    scores_df = score_documents(
        documents_df, is_held_out(10), frequent_word_bytes=frequent_word_bytes
    )
    assert_same_rows(scores_df.select(expected.column_names), expected)


def test_held_out_texts_are_ranked_by_fluency_and_excluded_from_training(spark):
    def score_by_doc_id(rows):
        scores = score_documents(
            make_documents_df(spark, rows), F.col("doc_id") >= 100
        ).collect()
        return {row.doc_id: row for row in scores}

    fluent = generate_text(999, 200)
    first = score_by_doc_id(
        [*ROWS, (100, fluent), (101, fluent[::-1]), (102, fluent.upper())]
    )
    assert first[100].bits_per_byte < 2.5 and first[101].bits_per_byte > 3.5
    assert first[102].score == first[100].score
    bits = first[100].bits_per_byte * (len(fluent) + 2)
    assert first[100].score == pytest.approx(-bits * math.log10(2))
    second = score_by_doc_id([*((i, fluent) for i in range(100, 130)), *ROWS[::-1]])
    assert second[100].score == pytest.approx(first[100].score, rel=1e-9)


def test_scores_eight_bits_per_byte_without_training_rows(spark):
    (row,) = score_documents(
        make_documents_df(spark, [(1, "ab c")]), F.lit(True)
    ).collect()
    assert tuple(row) == (1, True, 3, 0, 0, 0, pytest.approx(-48 * math.log10(2)), 8)
    assert score_documents(make_documents_df(spark, []), is_held_out(10)).isEmpty()


def test_predictor_counts_every_bit_context_exactly():
    ngrams = extract_ngrams([generate_text(0, 300)])
    query_ngrams = extract_ngrams([generate_text(1, 10), "日本語"])
    predictor = Predictor.of(2, *np.unique(ngrams, return_counts=True))
    assert predictor.counts(query_ngrams).tolist() == [
        [np.sum(((ngrams ^ ngram) & 0xFFFFFF) >> 8 - bits == 0) for bits in range(9)]
        for ngram in query_ngrams
    ]


def test_unseen_contexts_do_not_collide_at_high_cardinality(spark):
    # Random training text with 400,000 distinct n-grams. Held-out text uses a different alphabet.
    rng = np.random.default_rng(0)
    letters = list("abcdefghijklmnopqrstuvwxyz")
    digits = list("0123456789")
    rows = [(i, "".join(rng.choice(letters, 20_000))) for i in range(20)]
    rows += [
        (i, f"00000{''.join(rng.permutation(digits * 30))}") for i in range(100, 105)
    ]
    scores_df = score_documents(
        make_documents_df(spark, rows), F.col("doc_id") >= 100, orders=(5,)
    )
    held_out_scores = [row.score for row in scores_df.filter("held_out").collect()]
    assert held_out_scores == pytest.approx([held_out_scores[0]] * 5, rel=1e-9)


@pytest.mark.parametrize("frequent_gram_bytes", [0, 50_000])
def test_sharded_scoring_matches_unsharded_model(
    spark, monkeypatch, frequent_gram_bytes
):
    fitted_models = []
    original_fit = lm_scoring.fit_mixing_model

    def spy_fit(*args):
        fitted_models.append(original_fit(*args))
        return fitted_models[0]

    monkeypatch.setattr(lm_scoring, "fit_mixing_model", spy_fit)
    monkeypatch.setattr(lm_scoring, "_GRAMS_PER_SHARD", 5000)
    texts = [text and text.lower() for _, text in ROWS]
    documents_df = make_documents_df(spark, list(enumerate(texts)))
    held_out = F.col("doc_id") % 2 == 0
    scores_df = score_documents(
        documents_df, held_out, frequent_gram_bytes=frequent_gram_bytes
    )

    full_model = fitted_models[0].counting(
        *np.unique(extract_ngrams(texts[1::2], 5), return_counts=True), 0
    )
    expected = [full_model.costs(extract_ngrams([text], 5)).mean() for text in texts]
    actual = [row.bits_per_byte for row in sorted(scores_df.collect())]
    assert actual == pytest.approx(expected, rel=1e-9)
