"""Out-of-distribution detection for language identification.

A classifier assigns a label to every text, including source code and base64. To reject such input, each language
has a table of byte-bigram surprisal and a threshold that its own training windows rarely exceed.
"""

from typing import NamedTuple

import numpy as np

from lexibind.llm.gru import PADDING

N_SYMBOLS = PADDING + 1
SMOOTHING = 0.01

# A window is rejected if its excess surprisal is above MARGIN times this quantile of the absolute held-out scores.
CALIBRATION_FRACTION = 0.9
MARGIN = 2.5


class Spelling(NamedTuple):
    """A per-language byte-bigram model: each bigram's surprisal minus the mean, and the threshold for a window."""

    excess: np.ndarray
    limits: np.ndarray

    @classmethod
    def fit(
        cls, windows: np.ndarray, labels: np.ndarray, n_languages: int
    ) -> "Spelling":
        """Count bigrams in every other window of each language, and calibrate its threshold on the rest.

        Languages with too few windows get no threshold.
        """
        model = cls(
            np.zeros((n_languages, N_SYMBOLS**2), np.float32),
            np.full(n_languages, np.inf),
        )
        for language in np.flatnonzero(
            np.bincount(labels) * (1 - CALIBRATION_FRACTION) >= 2
        ):
            train, held_out = (
                windows[labels == language][offset::2] for offset in (0, 1)
            )
            counts, held_out_counts = (
                _count_bigrams(split) for split in (train, held_out)
            )
            surprisal = -np.log(
                (counts + SMOOTHING) / (counts + SMOOTHING).sum(axis=1, keepdims=True)
            )
            mean = (surprisal * held_out_counts).sum() / max(held_out_counts.sum(), 1)
            model.excess[language] = np.pad(surprisal - mean, (0, 1)).ravel()
            held_out_scores = np.abs(
                model.strangeness(held_out, np.full(len(held_out), language))
            )
            model.limits[language] = MARGIN * np.quantile(
                held_out_scores, CALIBRATION_FRACTION
            )
        return model

    def strangeness(self, windows: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return each window's excess surprisal in its language, scaled so variance is independent of length."""
        bigram_indices = _encode_bigrams(windows) + (labels * N_SYMBOLS**2)[:, None]
        return self.excess.take(bigram_indices).sum(axis=1) / np.sqrt(
            (windows != PADDING).sum(axis=1)
        )

    def is_familiar(self, windows: np.ndarray, labels: np.ndarray) -> np.ndarray:
        """Return whether each window scores within the threshold of its labelled language."""
        return self.strangeness(windows, labels) <= self.limits[labels]


def _encode_bigrams(windows: np.ndarray) -> np.ndarray:
    return windows[:, :-1].astype(np.intp) * N_SYMBOLS + windows[:, 1:]


def _count_bigrams(windows: np.ndarray) -> np.ndarray:
    """Return the matrix of byte-bigram counts, excluding padding."""
    return np.bincount(
        _encode_bigrams(windows).ravel(), minlength=N_SYMBOLS**2
    ).reshape(N_SYMBOLS, -1)[:-1, :-1]
