"""Weak supervision: learn from noisy labeling functions without ground-truth labels.

The label model follows Dawid and Skene, "Maximum Likelihood Estimation of Observer Error-Rates Using the EM
Algorithm" (1979). As in Ratner et al., "Data Programming" (2016), its probabilistic labels then train a classifier,
which uses more span features than the labelers do and so can classify spans on which they all abstain.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import xxhash

# Prior probabilities of a negative vote, an abstention and a positive vote, given a non-PII span (first row)
# or a PII span (second row). Under the prior, abstaining is uninformative and most candidates are not PII.
PRIOR_VOTES = np.array([[0.32, 0.64, 0.04], [0.06, 0.64, 0.30]])
PRIOR_SHARE = 0.25

# Prior strength is a fixed pseudo-count plus a fraction of all candidates. Labelers are never fully independent,
# so unless the prior scales with the data, a large corpus could cluster spans by unrelated shared features.
PRIOR_CANDIDATES = 20
PRIOR_WEIGHT = 0.25

MAX_ITERATIONS = 200
TOLERANCE = 1e-9

N_FEATURES = 2**16
TRAINING_STEPS = 300
LEARNING_RATE = 0.7

# L2 penalties. Vote features are few and reliable; trait features are numerous and must recur to gain weight.
VOTE_PENALTY = 0.01
TRAIT_PENALTY = 2.0


class LabelModel(NamedTuple):
    """Dawid-Skene model: ``share`` is the PII rate, ``chances`` the vote probabilities by labeler, class and vote."""

    share: float
    chances: np.ndarray

    @classmethod
    def fit(cls, votes: np.ndarray, counts: np.ndarray) -> "LabelModel":
        """Fit by expectation-maximisation on the distinct rows of ``votes`` (-1, 0 or 1), weighted by ``counts``."""
        model = cls(PRIOR_SHARE, np.tile(PRIOR_VOTES, (votes.shape[1], 1, 1)))
        prior_counts = (PRIOR_CANDIDATES + PRIOR_WEIGHT * counts.sum()) * np.array(
            [1 - PRIOR_SHARE, PRIOR_SHARE]
        )
        one_hot_votes = np.eye(3)[votes + 1]
        has_votes = votes.any(axis=0)
        for _ in range(MAX_ITERATIONS):
            pii_probs = model.probabilities(votes)
            expected_counts = counts[:, None] * np.stack(
                [1 - pii_probs, pii_probs], axis=1
            )
            tallies = (
                np.einsum("nt,nlv->ltv", expected_counts, one_hot_votes)
                + prior_counts[:, None] * PRIOR_VOTES
            )
            vote_probs = np.where(
                has_votes[:, None, None],
                tallies / tallies.sum(axis=2, keepdims=True),
                PRIOR_VOTES,
            )
            class_sizes = expected_counts.sum(axis=0) + prior_counts
            delta = np.abs(vote_probs - model.chances).max()
            model = cls(class_sizes[1] / class_sizes.sum(), vote_probs)
            if delta < TOLERANCE:
                break
        return model

    @property
    def reliabilities(self) -> np.ndarray:
        """The estimated accuracy of each labeler, excluding abstentions."""
        joint_probs = self.chances * np.array([1 - self.share, self.share])[:, None]
        return (joint_probs[:, 0, 0] + joint_probs[:, 1, 2]) / joint_probs[
            :, :, ::2
        ].sum(axis=(1, 2))

    def probabilities(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior PII probability for each row of ``votes``."""
        log_ratios = np.log(self.chances[:, 1] / self.chances[:, 0])[
            np.arange(votes.shape[1]), votes + 1
        ]
        return _sigmoid(np.log(self.share / (1 - self.share)) + log_ratios.sum(axis=1))


class Example(NamedTuple):
    """The classifier's input features for one span."""

    kind: str
    votes: Sequence[int]
    traits: Sequence[str]


class SpanClassifier(NamedTuple):
    """Logistic regression with feature hashing: votes use the lower half of ``weights``, traits the upper half."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls, examples: Sequence[Example], soft_labels: np.ndarray
    ) -> "SpanClassifier":
        """Minimise the expected loss under ``soft_labels`` using Adagrad.

        Each example is augmented with a copy without votes, so the model learns to predict from traits alone.
        Examples on which all labelers abstained only reflect the prior and are excluded.
        """
        labelled_indices = [
            i for i, example in enumerate(examples) if any(example.votes)
        ]
        augmented = [examples[i] for i in labelled_indices] + [
            examples[i]._replace(votes=()) for i in labelled_indices
        ]
        targets, (row_indices, col_indices) = np.tile(
            soft_labels[labelled_indices], 2
        ), _extract_features(augmented)
        weights, squared_grad_sum = np.zeros((2, N_FEATURES))
        penalties = np.repeat([VOTE_PENALTY, TRAIT_PENALTY], N_FEATURES // 2)
        for _ in range(TRAINING_STEPS):
            errors = (
                cls(weights)._scores(row_indices, col_indices, len(augmented)) - targets
            )
            gradient = (
                np.bincount(col_indices, errors[row_indices], N_FEATURES)
                + penalties * weights
            )
            squared_grad_sum += gradient**2
            weights -= LEARNING_RATE * gradient / (np.sqrt(squared_grad_sum) + 1e-9)
        return cls(weights.astype(np.float32))

    def probabilities(self, examples: Sequence[Example]) -> np.ndarray:
        """Return the predicted PII probability for each span."""
        return self._scores(*_extract_features(examples), len(examples))

    def _scores(
        self, row_indices: np.ndarray, col_indices: np.ndarray, n_rows: int
    ) -> np.ndarray:
        return _sigmoid(
            np.log(PRIOR_SHARE / (1 - PRIOR_SHARE))
            + np.bincount(row_indices, self.weights[col_indices], n_rows)
        )


def _extract_features(examples: Sequence[Example]) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each 1 in the sparse feature matrix. Features are namespaced by kind."""
    n_buckets, entries = N_FEATURES // 2, []
    for row, (kind, votes, traits) in enumerate(examples):
        vote_features = [
            f"{labeler} {vote}" for labeler, vote in enumerate(votes) if vote
        ]
        for offset, names in (
            (0, [*vote_features, "judged"] if vote_features else []),
            (n_buckets, traits),
        ):
            entries += [
                (
                    row,
                    offset
                    + xxhash.xxh3_64_intdigest(f"{kind} {name}".encode()) % n_buckets,
                )
                for name in names
            ]
    row_indices, col_indices = np.array(entries, np.int64).reshape(-1, 2).T
    return row_indices, col_indices


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
