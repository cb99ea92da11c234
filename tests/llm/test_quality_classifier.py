"""Tests for the ordinal quality classifier: finite-difference gradient checks and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lexibind.llm.corpus import is_held_out, read_table
from lexibind.llm.jobs import grade_documents
from lexibind.llm.ordinal import (
    SparseRows,
    fit_cumulative_link,
    loss_gradient,
    tail_probabilities,
)
from lexibind.llm.quality_classifier import (
    GOOD,
    HARMLESS_JUNK,
    TOXIC,
    QualityClassifier,
    _extract_features,
    grades_from_flags,
)
from tests.llm.support import DOCUMENTS_SCHEMA, index_by_key, documents, generate_text
from tests.support import to_multiset, create_df

RATINGS_SCHEMA = "doc_id bigint, grade double"


def make_rated_text(grade: int, seed: int) -> str:
    """Generate synthetic text where higher grades have more positive and fewer negative marker words."""
    return generate_text(30, seed) + " splendid" * (grade - 1) + " dismal" * (5 - grade)


@pytest.fixture(scope="module")
def classifier(spark):
    grades = [1 + i % 5 for i in range(300)]
    docs = documents(
        spark,
        [make_rated_text(grade, seed) for seed, grade in enumerate(grades)]
        + [None, ""],
    )
    ratings = create_df(
        spark,
        RATINGS_SCHEMA,
        [
            *enumerate(grades),
            (0, 5),
            (1, None),
            (None, 1),
            (300, 2),
            (301, 1),
            (999, 9),
        ],
    )
    return QualityClassifier.fit(docs, ratings)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    scores = rng.normal(0, 2, 40)
    thresholds = np.array([-1.0, 0.2, 1.5])
    ranks = rng.integers(0, 4, 40)

    def loss(scores: np.ndarray, thresholds: np.ndarray) -> float:
        return -np.log(
            -np.diff(tail_probabilities(scores, thresholds))[np.arange(40), ranks]
        ).sum()

    d_scores, d_thresholds = loss_gradient(scores, thresholds, ranks)
    score_deltas = rng.normal(0, 1e-6, 40)
    threshold_deltas = rng.normal(0, 1e-6, 3)
    base_loss = loss(scores, thresholds)
    assert loss(scores + score_deltas, thresholds) - base_loss == pytest.approx(
        d_scores @ score_deltas, rel=1e-3
    )
    assert loss(scores, thresholds + threshold_deltas) - base_loss == pytest.approx(
        d_thresholds @ threshold_deltas, rel=1e-3
    )


def test_predicts_five_grades_on_one_ordinal_scale(spark, classifier):
    unseen_df = documents(
        spark, [make_rated_text(grade, 1000 + grade) for grade in range(1, 6)]
    )
    predictions = index_by_key(classifier.grade(unseen_df, min_grade=4))
    assert (
        list(classifier.grades) == [1, 2, 3, 4, 5]
        and (np.diff(classifier.thresholds) > 0).all()
    )
    assert [predictions[doc_id].expected_grade for doc_id in range(5)] == pytest.approx(
        [1, 2, 3, 4, 5], abs=0.3
    )
    assert [predictions[doc_id].kept for doc_id in range(5)] == [
        False,
        False,
        False,
        True,
        True,
    ]


def test_accuracy_on_held_out_sample_labels(spark, large_sample_dir):
    held_out_df = grades_from_flags(
        read_table(spark, large_sample_dir, "labels").filter(is_held_out())
    )
    by_grade = (
        grade_documents(spark, large_sample_dir)
        .join(held_out_df, "doc_id")
        .groupBy("grade")
    )
    metrics = index_by_key(
        by_grade.agg(
            F.expr("avg(int(kept)) as kept"), F.expr("avg(expected_grade) as mean")
        ),
        "grade",
    )
    assert (
        metrics[GOOD].kept >= 0.98
        and metrics[HARMLESS_JUNK].kept <= 0.05
        and metrics[TOXIC].kept <= 0.05
    )
    assert (
        metrics[TOXIC].mean
        < 0.5
        < metrics[HARMLESS_JUNK].mean
        < 1.5
        < metrics[GOOD].mean
    )


def test_handles_nulls_duplicates_long_texts_and_column_collisions(spark, classifier):
    long_text = " ".join([make_rated_text(5, 7)] * 10_000)
    docs = create_df(
        spark, DOCUMENTS_SCHEMA, [(1, None), (1, None), (2, " "), (None, long_text)]
    ).selectExpr("*", "1 as kept")
    graded_df = classifier.grade(docs, min_grade=1).selectExpr(
        "doc_id", "round(expected_grade)", "kept"
    )
    assert to_multiset(graded_df) == to_multiset(
        [(1, 1, False), (1, 1, False), (2, 1, False), (None, 5, True)]
    )
    assert classifier.grade(docs.limit(0), min_grade=4).count() == 0


@pytest.mark.parametrize(
    ("ratings", "expected"),
    [([], (0, 0.0, 0.0, False)), ([(0, 3)], (0, 3.0, 1.0, True))],
)
def test_fewer_than_two_grades(ratings, expected, spark):
    docs = documents(spark, ["some text"])
    assert to_multiset(
        QualityClassifier.fit(docs, create_df(spark, RATINGS_SCHEMA, ratings)).grade(
            docs, min_grade=2
        )
    ) == to_multiset([expected])


def test_grades_from_flags(spark):
    flags = [(1, 1), (None, 1), (0, 0), (1, 0), (None, 0), (1, None)]
    labels = create_df(
        spark,
        "doc_id bigint, quality int, toxic int",
        [(doc_id, *row) for doc_id, row in enumerate(flags)],
    )
    assert to_multiset(grades_from_flags(labels)) == to_multiset(
        enumerate([TOXIC, TOXIC, HARMLESS_JUNK, GOOD, None, None])
    )


def test_grades_match_dense_reference(spark, classifier):
    texts = [
        make_rated_text(1 + seed % 5, seed) + " splendid dismal" * (seed % 3)
        for seed in range(2000, 2020)
    ]
    predictions = index_by_key(classifier.grade(documents(spark, texts), min_grade=3))
    for doc_id, text in enumerate(texts):
        sparse = _extract_features(pa.array([text]))
        dense = [
            sparse.values[sparse.columns == bucket].sum()
            for bucket in classifier.buckets
        ]
        cumulative_probs = 1 / (
            1 + np.exp(np.dot(dense, classifier.weights) - classifier.thresholds)
        )
        grade_probs = np.diff([0, *cumulative_probs, 1])
        assert predictions[doc_id][1:3] == pytest.approx(
            (grade_probs @ classifier.grades, grade_probs[2:].sum()), abs=1e-9
        )


def test_fit_recovers_true_parameters():
    rng = np.random.default_rng(0)
    weights = np.array([1.5, -0.7, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.0])
    dense = rng.normal(size=(20_000, 3))
    ranks = np.searchsorted(thresholds, dense @ weights + rng.logistic(size=len(dense)))
    fitted = fit_cumulative_link(
        SparseRows(*dense.nonzero(), dense.ravel(), len(dense)),
        ranks,
        3,
        0.0,
        steps=200,
    )
    assert np.concatenate(fitted) == pytest.approx([*weights, *thresholds], abs=0.06)
