"""Language identification with a byte-level bidirectional recurrent network.

Each text is split into consecutive windows. The network predicts language probabilities for every byte, which are
then mean-pooled over the text. Spark samples the training windows and runs inference without shuffling the texts.
"""

from collections.abc import Collection, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexibind.llm.batches import (
    apply_arrow_batches,
    list_array,
    positions_within_runs,
    struct_array,
)
from lexibind.llm.corpus import deterministic_uniform
from lexibind.llm.familiarity import Spelling
from lexibind.llm.gru import PADDING, Network, train
from lexibind.operators.lookup import Lookup
from lexibind.sources.scratch import scratch_space, stage

UNDETERMINED = "und"
WINDOW_BYTES = 64

MIN_UNITS = 8
UNITS_PER_LANGUAGE = 2
STEPS_PER_UNIT = 25

# Number of windows per forward pass. This bounds the network's memory use regardless of text length.
INFERENCE_BATCH_SIZE = 2048

# Every non-ASCII UTF-8 character starts with one of these bytes, which roughly identifies its script.
UTF8_LEAD_BYTES = range(0xC2, 0xF5)


@dataclass(frozen=True)
class LanguageIdentifier:
    """A trained network with its language labels, spelling model, and the UTF-8 lead bytes unseen in training."""

    languages: tuple[str, ...]
    network: Network
    spelling: Spelling
    foreign_bytes: tuple[int, ...] = ()

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        max_windows: int = 32_768,
        units: int | None = None,
        steps: int | None = None,
        seed: int = 0,
    ) -> "LanguageIdentifier":
        """Train on the ``text`` and ``lang`` columns; no other columns are read.

        Samples at most ``max_windows`` windows from across all texts, roughly balanced by language. Rows with
        a null ``lang`` or no letters are skipped, and windows from duplicate rows are deduplicated. With no
        training data, every text is predicted as undetermined. By default, ``units`` (hidden units per
        direction) and the number of training ``steps`` scale with the number of languages.
        """
        valid_df = labelled.select("text", "lang").filter(
            _has_letter("text") & F.isnotnull("lang")
        )
        with scratch_space():
            sample = _sample_windows_by_language(valid_df, max_windows, seed).toArrow()
        languages, labels = np.unique(sample["lang"].to_numpy(), return_inverse=True)
        windows, _ = _split_into_windows(sample["window"].to_pylist())
        spelling = Spelling.fit(windows, labels, max(len(languages), 1))
        if not len(sample):
            return cls(
                (UNDETERMINED,),
                Network.untrained(1, 1, np.random.default_rng(seed)),
                spelling,
            )
        units = units or max(MIN_UNITS, UNITS_PER_LANGUAGE * len(languages))
        network = train(windows, labels, units, steps or STEPS_PER_UNIT * units, seed)
        return cls(
            tuple(languages),
            network,
            spelling,
            tuple(np.setdiff1d(UTF8_LEAD_BYTES, windows).tolist()),
        )

    def predict(self, text: str) -> Column:
        """Return a struct of the text's most likely language (``lang_pred``), its ``score`` and ``familiarity``.

        The score is a probability over the trained languages. Familiarity is the fraction of the text whose spelling
        matches any of them, using thresholds calibrated on the training windows; it is near 0 for code and base64.

        Texts that are null or have no letters return ``und`` with 0 for both. Ties are broken by language name.
        Predictions on unseen scripts are unreliable, so the score is reduced by the fraction of such characters.
        """
        schema = "lang_pred string, score double, familiarity double"
        return apply_arrow_batches(
            self._pool, schema, F.when(_has_letter(text), F.col(text))
        )

    def spans(self, text: str) -> Column:
        """Return byte spans with the same predicted language: zero-based ``start``, exclusive ``end``, and ``lang``.

        The spans cover the entire UTF-8 encoded text. A null or empty text has no spans.
        """
        return apply_arrow_batches(
            self._runs, "array<struct<start: bigint, end: bigint, lang: string>>", text
        )

    def _label(self, windows: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        """Yield each batch's slice of ``windows`` and its per-byte probabilities, with padding masked to 0."""
        for start in range(0, len(windows), INFERENCE_BATCH_SIZE):
            batch = slice(start, start + INFERENCE_BATCH_SIZE)
            yield batch, self.network.probabilities(windows[batch]) * (
                windows[batch].T != PADDING
            )[:, None]

    def _pool(self, texts: pa.Array) -> pa.Array:
        encoded = _encode_utf8(texts)
        windows, text_indices = _split_into_windows(encoded)
        sums = np.zeros((len(texts), len(self.languages)))
        n_familiar = np.zeros(len(texts))
        for batch, probabilities in self._label(windows):
            window_sums = probabilities.sum(axis=0).T
            np.add.at(sums, text_indices[batch], window_sums)
            is_familiar = self.spelling.is_familiar(
                windows[batch], window_sums.argmax(axis=1)
            )
            np.add.at(
                n_familiar, text_indices[batch], is_familiar * window_sums.sum(axis=1)
            )
        totals = sums.sum(axis=1)
        languages = np.where(
            totals > 0,
            np.array(self.languages, object)[sums.argmax(axis=1)],
            UNDETERMINED,
        )
        scores = np.divide(
            sums.max(axis=1),
            totals,
            out=np.zeros(len(texts)),
            where=languages != UNDETERMINED,
        )
        unseen_bytes = bytes(self.foreign_bytes)
        n_unseen = np.array(
            [len(text) - len(text.translate(None, unseen_bytes)) for text in encoded]
        )
        scores *= 1 - n_unseen / np.maximum(
            pc.utf8_length(texts).fill_null(0).to_numpy(), 1
        )
        familiarity = (n_familiar / np.maximum(totals, 1)).round(4)
        return struct_array(
            lang_pred=pa.array(languages, pa.string()),
            score=scores.round(4),
            familiarity=familiarity,
        )

    def _runs(self, texts: pa.Array) -> pa.Array:
        windows, _ = _split_into_windows(_encode_utf8(texts))
        labels = np.zeros(windows.shape, np.int32)
        for batch, probabilities in self._label(windows):
            labels[batch] = probabilities.argmax(axis=1).T
        labels = labels[windows != PADDING]
        lengths = pc.binary_length(texts).fill_null(0).to_numpy()
        offsets = positions_within_runs(lengths)
        run_starts = np.flatnonzero((offsets == 0) | (labels != np.roll(labels, 1)))
        runs = struct_array(
            start=offsets[run_starts],
            end=offsets[run_starts] + np.diff(run_starts, append=len(labels)),
            lang=pa.array(self.languages).take(labels[run_starts]),
        )
        return list_array(
            runs, np.diff(np.searchsorted(run_starts, np.cumsum(lengths)), prepend=0)
        )


def filter_by_language(
    docs: DataFrame,
    identifier: LanguageIdentifier,
    languages: Collection[str] | None = None,
    min_score: float = 0.4,
    min_familiarity: float = 0.5,
) -> DataFrame:
    """Keep rows of ``docs`` whose full ``text`` is classified as one of ``languages`` (default: all trained ones).

    Drops texts that are null, empty, have no letters, or match no trained language's spelling. Duplicate rows are
    kept or dropped together, all columns pass through unchanged, and empty input returns no rows.
    Raises ``ValueError`` if the model was not trained on a requested language.
    """
    target_languages = identifier.languages if languages is None else languages
    if unsupported := set(target_languages) - set(identifier.languages):
        raise ValueError(
            f"These languages were not learned: {', '.join(sorted(unsupported))}"
        )
    predictions = docs.select(
        F.struct("*").alias("row"), identifier.predict("text").alias("guess")
    )
    is_confident = (F.col("guess.score") >= min_score) & (
        F.col("guess.familiarity") >= min_familiarity
    )
    return predictions.filter(
        is_confident & F.col("guess.lang_pred").isin(list(target_languages))
    ).select("row.*")


def _has_letter(text: str) -> Column:
    return F.rlike(text, F.lit(r"\p{L}"))


def _sample_windows_by_language(
    labelled: DataFrame, max_windows: int, seed: int
) -> DataFrame:
    """Sample windows stratified by language: assign random ranks within each language and keep the lowest."""
    texts = labelled.select(
        "lang",
        F.col("text").cast("binary").alias("bytes"),
        F.xxhash64("text").alias("digest"),
        F.ceil(F.octet_length("text") / WINDOW_BYTES).alias("n_windows"),
    )
    window_counts = stage(
        texts.groupBy("lang").agg(F.sum("n_windows").alias("n_windows"))
    )
    quota = max_windows / max(window_counts.count(), 1)

    def compute_rank(start: Column) -> Column:
        return deterministic_uniform("digest", start, F.lit(seed)) * F.col(
            "supply.n_windows"
        )

    def extract_window(start: Column) -> Column:
        window = F.substr("bytes", start, F.lit(WINDOW_BYTES))
        return F.struct(
            compute_rank(start).alias("place"), "lang", window.alias("window")
        )

    starts = F.sequence(F.lit(1), F.length("bytes"), F.lit(WINDOW_BYTES))
    sampled = F.transform(
        F.filter(starts, lambda start: compute_rank(start) < quota), extract_window
    )
    windows = (
        Lookup(window_counts, "lang")
        .attach(texts, "lang", name="supply")
        .select(F.inline(sampled))
    )
    return windows.distinct().orderBy(*windows.columns).limit(max_windows)


def _encode_utf8(texts: pa.Array) -> list[bytes]:
    return texts.fill_null("").cast(pa.binary()).to_pylist()


def _split_into_windows(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Return the padded, ASCII-lowercased windows of all ``texts`` and the text index of each window."""
    lengths = np.array([len(text) for text in texts], np.int64)
    counts = -(-lengths // WINDOW_BYTES)
    remaining = (
        np.repeat(lengths, counts) - positions_within_runs(counts) * WINDOW_BYTES
    )
    windows = np.full((len(remaining), WINDOW_BYTES), PADDING, np.uint16)
    windows[np.arange(WINDOW_BYTES) < remaining[:, None]] = np.frombuffer(
        b"".join(texts).lower(), np.uint8
    )
    return windows, np.repeat(np.arange(len(texts)), counts)
