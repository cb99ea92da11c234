"""Tests for token counts against a reference that encodes each text individually."""

import os
from collections import Counter

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lexibind.llm.jobs import profile_token_lengths
from lexibind.llm.token_counts import (
    TokenCounter,
    compute_length_histogram,
    compute_length_quantiles,
    compute_truncation_totals,
)
from tests.llm.support import documents, generate_text
from tests.support import to_multiset, read_table

LONG_TEXT = generate_text(30_000) + " " * 5000 + "z"
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "a <|endoftext|> b",
    "naïve 日本語 🙂\n\n x  ",
    "same",
    "same",
    LONG_TEXT,
]


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_level_token_counts(texts: list[str | None]) -> list[int]:
    tokenizer = Tokenizer.from_file(vocabulary("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


def test_histogram_quantiles_and_truncation_totals_match_reference(spark, sample_dir):
    lengths = sorted(
        byte_level_token_counts(
            [doc["text"] for doc in read_table(sample_dir, "documents")]
        )
    )
    histogram = profile_token_lengths(spark, sample_dir)

    def build_histogram_row(length: int, n_docs: int) -> tuple:
        tail_lengths = [doc_length for doc_length in lengths if doc_length >= length]
        cumulative_share = sum(doc_length <= length for doc_length in lengths) / len(
            lengths
        )
        return (
            length,
            n_docs,
            len(tail_lengths),
            sum(tail_lengths),
            cumulative_share,
            sum(min(doc_length, length) for doc_length in lengths),
        )

    def build_truncation_row(limit: int) -> tuple:
        retained_tokens = sum(min(length, limit) for length in lengths)
        return (
            limit,
            sum(length > limit for length in lengths),
            retained_tokens,
            sum(lengths) - retained_tokens,
        )

    assert to_multiset(histogram) == to_multiset(
        build_histogram_row(*entry) for entry in Counter(lengths).items()
    )
    limits = [0, lengths[10], 2048, 10**9]
    assert to_multiset(compute_truncation_totals(histogram, limits)) == to_multiset(
        map(build_truncation_row, limits)
    )
    quantiles = [
        (0.0, lengths[0]),
        (0.5, lengths[(len(lengths) - 1) // 2]),
        (1.0, lengths[-1]),
    ]
    assert to_multiset(
        compute_length_quantiles(histogram, [0.0, 0.5, 1.0])
    ) == to_multiset(quantiles)


@pytest.mark.parametrize(
    "name", ["byte_bpe_50k.tiktoken", "byte_bpe_50k.json", "piece_bpe_32k.model"]
)
def test_each_vocabulary_format_handles_edge_case_texts_and_column_collisions(
    name, spark
):
    expected = byte_level_token_counts(EDGE_CASE_TEXTS)
    if name.endswith(".model"):
        tokenizer = SentencePieceProcessor(model_file=vocabulary(name))
        expected = [len(tokenizer.encode(text or "")) for text in EDGE_CASE_TEXTS]
    docs = documents(spark, EDGE_CASE_TEXTS).selectExpr(
        "*", "1 as length", "2 as n_docs"
    )
    histogram = compute_length_histogram(docs, TokenCounter(vocabulary(name)))
    assert to_multiset(histogram, "length n_docs") == to_multiset(
        Counter(expected).items()
    )


def test_very_long_whitespace_run(spark):
    # This vocabulary has no double-space token, and the final space merges with the following letter.
    docs = documents(spark, ["a" + " " * 1_500_000 + "b"])
    assert docs.select(TokenCounter().count("text")).first()[0] == 1_500_001


def test_empty_table(spark):
    histogram = compute_length_histogram(documents(spark, []), TokenCounter())
    assert histogram.count() == compute_truncation_totals(histogram, [8]).count() == 0


def test_rejects_unknown_vocabulary_format():
    with pytest.raises(ValueError, match="vocabulary file"):
        TokenCounter("words.txt")


def test_missing_vocabulary_error_mentions_env_var(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR", raising=False)
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        TokenCounter()
