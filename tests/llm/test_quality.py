import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from macropanel.llm.quality import fit_classifier, term_counts
from tests.llm.helpers import make_documents_df, make_edge_case_rows, generate_text


def junk(seed: int) -> str:
    """Generate low-quality text using one of three corruptions, selected by the seed."""
    words = generate_text(seed, 40 + seed % 90).split()
    variants = " ".join(words[:3] * 30), " | ".join(words), "!! ".join(words).upper()
    return variants[seed % 3]


def make_labels_df(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, label int")


def scores(spark, model, rows):
    scores_df = make_documents_df(spark, rows).select(model.score(spark, F.col("text")))
    return [score for (score,) in scores_df.collect()]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (i, generate_text(i, 40 + i) if i % 4 else junk(i)) for i in range(100, 220)
    ]
    labels = [(i, int(i % 4 > 0)) for i, _ in rows] + [
        (101, 1),
        (102, None),
        (None, 0),
        (999, 0),
    ]
    documents_df = make_documents_df(spark, rows + make_edge_case_rows())
    return fit_classifier(
        documents_df, make_labels_df(spark, labels), max_references=100
    )


def test_classifies_unseen_texts_with_capped_reference_set(spark, model):
    assert len(model.references) == 100
    assert (
        min(
            scores(
                spark, model, [(i, generate_text(i, i - 470)) for i in range(500, 560)]
            )
        )
        > 0.8
    )
    assert max(scores(spark, model, [(i, junk(i)) for i in range(500, 560)])) < 0.2


def test_scores_match_reference_knn_including_edge_case_rows(spark, model):
    def reference_knn_score(text):
        if not (text or "").split():
            return 0
        vector = np.sqrt(term_counts(pa.array([text]))[0]) @ model.projection
        similarities = [
            vector @ ref / np.linalg.norm(vector) for ref in model.references
        ]
        top_k, labels = zip(
            *sorted(zip(similarities, model.labels))[-model.neighbours :]
        )
        return np.average(labels, weights=np.exp(np.array(top_k) / model.temperature))

    rows = [*make_edge_case_rows(), (20, f"{generate_text(1, 60)} {junk(2)}")]
    assert scores(spark, model, rows) == pytest.approx(
        [reference_knn_score(text) for _, text in rows]
    )


def test_knn_vote_includes_all_tied_references(spark):
    rows = [(i, "the same words") for i in range(4)]
    labels_df = make_labels_df(spark, [(0, 1), (1, 0), (2, 0), (3, 0)])
    model = fit_classifier(make_documents_df(spark, rows), labels_df, neighbours=1)
    assert scores(spark, model, rows[:1]) == pytest.approx([0.25])


def test_score_is_neutral_without_training_data(spark):
    model = fit_classifier(make_documents_df(spark, []), make_labels_df(spark, []))
    assert scores(spark, model, [(1, "some words"), (2, None)]) == [0.5, 0]
    assert scores(spark, model, []) == []
