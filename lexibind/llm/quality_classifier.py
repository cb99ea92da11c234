"""Grade document quality using ordinal regression on hashed word features."""

import string
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexibind.llm.batches import (
    Pieces,
    apply_arrow_batches,
    list_array,
    hash_strings,
    struct_array,
)
from lexibind.llm.corpus import sample_labelled_texts
from lexibind.llm.ordinal import SparseRows, fit_cumulative_link, tail_probabilities

NUM_BUCKETS = 2**22

# Ordinal grades derived from binary labels.
TOXIC, HARMLESS_JUNK, GOOD = 0, 1, 2

# A feature gets a weight only if it occurs in at least this many training documents.
MIN_DOCUMENT_FREQUENCY = 3


@dataclass(frozen=True)
class QualityClassifier:
    """Ordinal model with ``thresholds`` between ``grades`` and shared ``weights`` for the selected hash ``buckets``."""

    grades: np.ndarray
    thresholds: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        ratings: DataFrame,
        max_rows: int = 12_000,
        penalty: float = 0.1,
        steps: int = 200,
    ) -> "QualityClassifier":
        """Fit on at most ``max_rows`` full documents, joined on ``doc_id`` to a numeric ``grade`` in ``ratings``.

        Rows with a null ID, text or grade are skipped, and a document with multiple ratings uses the lowest. If the
        training data has a single grade, it is predicted for every text. With no training data, every text gets 0.
        """
        features = apply_arrow_batches(
            _extract_feature_lists, "buckets array<int>, values array<float>", "text"
        ).alias("features")
        labelled_docs = sample_labelled_texts(docs, ratings, "grade", max_rows).select(
            "doc_id", "grade", features
        )
        sample = (
            labelled_docs.select("doc_id", "grade", "features.*")
            .toArrow()
            .sort_by("doc_id")
        )
        if not len(sample):
            return cls(np.zeros(1), np.zeros(0), np.zeros(0, np.int64), np.zeros(0))
        grades, ranks = np.unique(
            sample["grade"].to_numpy().astype(float), return_inverse=True
        )
        buckets, feature_matrix = _select_frequent_features(sample)
        weights, thresholds = fit_cumulative_link(
            feature_matrix, ranks, len(buckets), penalty, steps
        )
        return cls(grades, thresholds, buckets[weights != 0], weights[weights != 0])

    def grade(
        self, docs: DataFrame, min_grade: float, min_probability: float = 0.5
    ) -> DataFrame:
        """Score every row of ``docs``, including duplicates, reading only ``doc_id`` and the full ``text``.

        ``expected_grade`` is the probability-weighted mean grade. ``tail_probability`` is the probability of
        ``min_grade`` or higher, and ``kept`` is true if that is at least ``min_probability``. A null or blank
        text gets the lowest grade with probability 1 and is never kept.
        """
        result_schema = "expected_grade double, tail_probability double"
        graded_docs = docs.select(
            "doc_id",
            apply_arrow_batches(
                partial(self._grade, min_grade), result_schema, "text"
            ).alias("result"),
        )
        return graded_docs.select("doc_id", "result.*").withColumn(
            "kept", F.col("tail_probability") >= min_probability
        )

    def _grade(self, min_grade: float, texts: pa.Array) -> pa.Array:
        features = _extract_features(texts)
        weights = np.zeros(NUM_BUCKETS)
        weights[self.buckets] = self.weights
        tail_probs = tail_probabilities(features.times(weights), self.thresholds)
        tail_probs[np.bincount(features.rows, minlength=len(texts)) == 0] = 0
        return struct_array(
            expected_grade=self.grades[0] + tail_probs[:, 1:-1] @ np.diff(self.grades),
            tail_probability=tail_probs[:, np.searchsorted(self.grades, min_grade)],
        )


def grades_from_flags(labels: DataFrame) -> DataFrame:
    """Convert the 0/1 columns ``quality`` and ``toxic`` to a grade, which is null if a required flag is null."""
    non_toxic_grade = F.when(F.col("quality") > 0, GOOD).when(
        F.col("quality") == 0, HARMLESS_JUNK
    )
    grade = F.when(F.col("toxic") > 0, TOXIC).when(F.col("toxic") == 0, non_toxic_grade)
    return labels.select("doc_id", grade.alias("grade"))


def _extract_features(texts: pa.Array) -> SparseRows:
    """Extract two hashed features per word: its normalised token and its shape (case, punctuation and repetition).

    Each value is the square root of the feature's relative frequency, so a few informative words still contribute
    in a text of any length.
    """
    words = Pieces.words(texts)
    token_hashes = hash_strings(
        pc.utf8_lower(pc.ascii_trim(words.vocabulary, string.punctuation))
    )
    shapes = pc.replace_substring_regex(
        words.vocabulary, r"[\pL\pM]+", "A"
    ).dictionary_encode()
    shape_hashes = hash_strings(shapes.dictionary)[shapes.indices.to_numpy()]
    token_hashes, shape_hashes = (
        (hashes % NUM_BUCKETS).astype(np.int64)[words.codes]
        for hashes in (token_hashes, shape_hashes)
    )
    is_repeat = (np.diff(words.codes, prepend=-1) == 0) & (
        np.diff(words.owners, prepend=-1) == 0
    )
    shape_hashes = (
        shape_hashes + words.measured(pc.utf8_is_upper) + 2 * is_repeat
    ) % NUM_BUCKETS
    flat_indices, counts = np.unique(
        np.tile(words.owners, 2) * NUM_BUCKETS + np.append(token_hashes, shape_hashes),
        return_counts=True,
    )
    rows, buckets = np.divmod(flat_indices, NUM_BUCKETS)
    return SparseRows(rows, buckets, np.sqrt(counts / words.counts[rows]), len(texts))


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    features = _extract_features(texts)
    lengths = np.bincount(features.rows, minlength=len(texts))
    return struct_array(
        buckets=list_array(features.columns.astype(np.int32), lengths),
        values=list_array(features.values.astype(np.float32), lengths),
    )


def _select_frequent_features(sample: pa.Table) -> tuple[np.ndarray, SparseRows]:
    """Return the buckets that meet ``MIN_DOCUMENT_FREQUENCY`` and a feature matrix with one column for each."""
    buckets, values = (
        pc.list_flatten(sample[name]).to_numpy() for name in ("buckets", "values")
    )
    rows = np.repeat(
        np.arange(len(sample)), pc.list_value_length(sample["buckets"]).to_numpy()
    )
    is_frequent = np.bincount(buckets, minlength=NUM_BUCKETS) >= MIN_DOCUMENT_FREQUENCY
    frequent_buckets = np.flatnonzero(is_frequent)
    is_selected = is_frequent[buckets]
    columns = np.searchsorted(frequent_buckets, buckets[is_selected])
    return frequent_buckets, SparseRows(
        rows[is_selected], columns, values[is_selected], len(sample)
    )
