"""Detect personally identifiable information (PII) using weak supervision.

Labeling functions vote on every candidate span in the corpus. Spark counts the occurrences of each vote pattern,
which is sufficient for expectation-maximisation to estimate each labeler's reliability. There are at most 243
patterns per PII kind, regardless of corpus size. The resulting probabilistic labels train a span classifier, which
runs within each partition. No text is shuffled.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexibind.llm.batches import apply_arrow_batches
from lexibind.llm.corpus import deterministic_uniform
from lexibind.llm.identifiers import Span, find_base_spans
from lexibind.llm.labelers import PII_KINDS, LABELERS, Candidate, find_candidates
from lexibind.llm.weak_supervision import Example, LabelModel, SpanClassifier
from lexibind.operators.lookup import Lookup
from lexibind.sources.scratch import scratch_space, stage

_KIND_RANKS = {kind.name: rank for rank, kind in enumerate(PII_KINDS)}
_EXAMPLES_SCHEMA = (
    "array<struct<kind: string, votes: array<int>, traits: array<string>>>"
)
_EXAMPLE_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "votes": pa.list_(pa.int32()),
        "traits": pa.list_(pa.string()),
    }
)
_SPANS_SCHEMA = (
    "array<struct<kind: string, start: int, end: int, is_base: boolean, score: double>>"
)
_SPAN_TYPE = pa.struct(
    {
        "kind": "string",
        "start": "int32",
        "end": "int32",
        "is_base": "bool",
        "score": "double",
    }
)


@dataclass(frozen=True)
class PersonalDataFinder:
    """PII detector with a label model per candidate kind in the corpus and a classifier trained on their labels."""

    label_models: Mapping[str, LabelModel]
    classifier: SpanClassifier

    @classmethod
    def fit(cls, docs: DataFrame, max_examples: int = 20_000) -> "PersonalDataFinder":
        """Fit the detector on the ``text`` column. No labels are required, and no other column is read.

        The label models use the votes on all candidates, including duplicates. The classifier is trained on at
        most ``max_examples`` distinct candidates, sampled roughly equally from each vote pattern. If there are
        no training examples, the detector returns only base spans.
        """
        with scratch_space():
            raw_examples = docs.select(
                apply_arrow_batches(_extract_examples, _EXAMPLES_SCHEMA, "text").alias(
                    "examples"
                )
            ).select(F.inline("examples"))
            examples = stage(raw_examples.groupBy(*Example._fields).count())
            count_aggs = [
                F.sum("count").alias("count"),
                F.count("*").alias("n_different"),
            ]
            vote_patterns = stage(examples.groupBy("kind", "votes").agg(*count_aggs))
            pattern_rows = sorted(vote_patterns.collect())
            joined = Lookup(vote_patterns, "kind", "votes").attach(
                examples, "kind", "votes", name="alike"
            )
            sample_key = deterministic_uniform(*Example._fields) * F.col(
                "alike.n_different"
            )
            eligible = joined.filter(
                sample_key
                < _compute_sample_quota(
                    [row.n_different for row in pattern_rows], max_examples
                )
            )
            sample_df = (
                eligible.orderBy(sample_key, *Example._fields)
                .limit(max_examples)
                .select(*Example._fields)
            )
            sample = [Example(*row) for row in sample_df.collect()]
        models = {}
        for kind in {row.kind for row in pattern_rows}:
            votes, counts = zip(
                *(
                    (row.votes, row["count"])
                    for row in pattern_rows
                    if row.kind == kind
                ),
                strict=True,
            )
            models[kind] = LabelModel.fit(np.array(votes), np.array(counts))
        labels = np.array(
            [
                models[example.kind].probabilities(np.array([example.votes]))[0]
                for example in sample
            ]
        )
        return cls(models, SpanClassifier.fit(sample, labels))

    def reliabilities(self, kind: str) -> dict[str, float]:
        """Return the estimated accuracy of each labeler's votes on ``kind``."""
        return dict(
            zip(LABELERS, self.label_models[kind].reliabilities.tolist(), strict=True)
        )

    def spans(self, text: Column | str, min_score: float = 0.5) -> Column:
        """Return the PII spans in the full ``text``, with ``kind``, ``start``, ``end``, ``is_base`` and ``score``.

        Offsets are zero-based code points with exclusive ends. Spans are sorted by start, then by kind rank. Base
        spans, detected by format alone, are always included with score 1, even if they overlap. The classifier
        adds spans that score at least ``min_score`` and do not overlap a higher-scoring classifier span; ties go
        to the earlier span. A classifier span may contain a base span (e.g. an account number whose digits match
        a card number) but must extend beyond it. Null or empty texts have no spans, and identical texts produce
        identical spans.
        """
        return apply_arrow_batches(partial(self._find, min_score), _SPANS_SCHEMA, text)

    def _find(self, min_score: float, texts: pa.Array) -> pa.Array:
        spans_by_row = [[] for _ in range(len(texts))]
        for row_idx, text, candidates in _scan_for_candidates(texts):
            scores = (
                self.classifier.probabilities(list(map(_to_example, candidates)))
                .round(4)
                .tolist()
            )
            scored_spans = [
                (score, candidate.span)
                for score, candidate in zip(scores, candidates, strict=True)
            ]
            spans_by_row[row_idx] = _resolve_spans(
                text,
                [(score, span) for score, span in scored_spans if score >= min_score],
            )
        return pa.array(spans_by_row, pa.list_(_SPAN_TYPE))


def redact(text: Column | str, spans: Column | str) -> Column:
    """Replace each of the ``spans`` in ``text`` with its kind in angle brackets.

    Overlapping spans are merged and take the kind of the earliest span, with ties going to the longest.
    """

    def redact_text(text: str | None, spans: list[dict]) -> str | None:
        parts, cursor = [], 0
        for span in sorted(spans, key=lambda span: (span["start"], -span["end"])):
            if span["start"] >= cursor:
                parts += [text[cursor : span["start"]], f"<{span['kind']}>"]
            cursor = max(cursor, span["end"])
        return text and "".join([*parts, text[cursor:]])

    def redact_batch(texts: pa.Array, spans_by_row: pa.Array) -> pa.Array:
        return pa.array(
            list(map(redact_text, texts.to_pylist(), spans_by_row.to_pylist())),
            pa.string(),
        )

    return apply_arrow_batches(redact_batch, "string", text, spans)


def _compute_sample_quota(stratum_sizes: list[int], sample_size: int) -> float:
    """Return the per-stratum quota that yields about ``sample_size`` rows, taking smaller strata in full."""
    cumulative_sizes = np.cumsum([0, *sorted(stratum_sizes)])
    return max(
        (
            float(sample_size - cumulative_sizes[n]) / (len(stratum_sizes) - n)
            for n in range(len(stratum_sizes))
        ),
        default=0.0,
    )


def _scan_for_candidates(texts: pa.Array) -> Iterator[tuple[int, str, list[Candidate]]]:
    """Yield the index, text and candidates of each row that may contain PII, prefiltering by kind in Arrow."""
    triggers = [*(kind.trigger for kind in PII_KINDS), "[0-9@]"]
    matches = (
        pc.match_substring_regex(texts, trigger).fill_null(False)
        for trigger in triggers
    )
    trigger_mask = np.stack(
        [mask.to_numpy(zero_copy_only=False) for mask in matches], axis=1
    )
    for row_idx in np.flatnonzero(trigger_mask.any(axis=1)):
        text = texts[row_idx].as_py()
        yield row_idx, text, list(
            find_candidates(text, list(compress(PII_KINDS, trigger_mask[row_idx])))
        )


def _to_example(candidate: Candidate) -> Example:
    return Example(candidate.span.kind, candidate.votes, candidate.traits)


def _extract_examples(texts: pa.Array) -> pa.Array:
    examples_by_row = {
        row_idx: list(map(_to_example, candidates))
        for row_idx, _, candidates in _scan_for_candidates(texts)
    }
    return pa.array(
        [examples_by_row.get(row_idx, []) for row_idx in range(len(texts))],
        pa.list_(_EXAMPLE_TYPE),
    )


def _resolve_spans(text: str, scored_spans: list[tuple[float, Span]]) -> list[tuple]:
    resolved_spans = [(*span, True, 1.0) for span in find_base_spans(text)]
    base_mask, classifier_mask = np.zeros((2, len(text)), bool)
    for _, start, end, *_ in resolved_spans:
        base_mask[start:end] = True
    for score, (kind, start, end) in sorted(
        scored_spans, key=lambda scored: (-scored[0], scored[1].start)
    ):
        if not base_mask[start:end].all() and not classifier_mask[start:end].any():
            classifier_mask[start:end] = True
            resolved_spans.append((kind, start, end, False, score))
    return sorted(resolved_spans, key=lambda span: (span[1], _KIND_RANKS[span[0]]))
