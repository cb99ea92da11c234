"""Exact token counts for a corpus, stored as a histogram of document lengths.

The histogram has one row per distinct length, so it is tiny compared with the corpus. Its suffix sums give
totals, quantiles and the effect of any context limit without re-tokenising the text.
"""

import base64
import os
import re
from collections.abc import Callable, Sequence
from functools import cached_property
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexibind.llm.batches import apply_arrow_batches
from lexibind.operators.numbering import with_running_totals
from lexibind.sources.scratch import stage

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenisation pattern for byte-level BPE vocabularies. Trailing whitespace is consumed in a single match.
TIKTOKEN_SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""

# The regex engine overflows its stack on very long whitespace runs inside a text. The pattern already splits such
# a run before its last character, so pre-splitting the text there does not change the tokens.
_SPACE = r"[^\S\x1c-\x1f]"
_LONG_WHITESPACE_END_PATTERN = re.compile(
    rf"(?={_SPACE}(?!{_SPACE}|\Z))(?<={_SPACE}{{1000}})"
)
_LONG_TEXT_CHARS = 100_000


class TokenCounter:
    """Count tokens using a ``.tiktoken``, ``.json`` (tokenizers) or ``.model`` (sentencepiece) vocabulary.

    The file defaults to ``DEFAULT_VOCABULARY`` in ``TOKENIZER_DIR``. It is read on the driver and serialised with
    the tasks. No special tokens are added, and special token strings in the input are treated as plain text.
    """

    def __init__(self, path: str | None = None):
        if not (path or os.environ.get("TOKENIZER_DIR")):
            raise ValueError(
                f"Name a vocabulary file, or set TOKENIZER_DIR to a folder with {DEFAULT_VOCABULARY}."
            )
        vocab_file = Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY))
        if vocab_file.suffix not in _LOADERS:
            raise ValueError(
                f"{vocab_file.name}: a vocabulary file ends in one of {', '.join(_LOADERS)}."
            )
        self._load = _LOADERS[vocab_file.suffix]
        self._content = vocab_file.read_bytes()

    def count(self, text: Column | str) -> Column:
        """Return the token count of the full text, or 0 for null."""
        return apply_arrow_batches(self._count_batch, "bigint", text)

    @cached_property
    def _count_one(self) -> Callable[[str], int]:
        return self._load(self._content)

    def _count_batch(self, texts: pa.Array) -> pa.Array:
        return pa.array(
            [self._count_one(text) if text else 0 for text in texts.to_pylist()],
            pa.int64(),
        )


def compute_length_histogram(docs: DataFrame, counter: TokenCounter) -> DataFrame:
    """Count documents (``n_docs``) by the token ``length`` of their ``text`` column.

    ``docs_from`` and ``tokens_from`` count the documents of at least that length and their tokens, so the row for the
    shortest length holds the corpus totals. ``share_within`` is the fraction of documents at or below that length, and
    ``truncated_tokens`` is the token total if every text is truncated to it. Null and empty texts have length 0,
    duplicate rows are counted separately, no other column is read, and empty input returns no rows.
    """
    lengths = docs.select(counter.count("text").alias("length"))
    histogram = stage(lengths.groupBy("length").agg(F.count("*").alias("n_docs")))
    sum_exprs = {
        "docs_from": F.col("n_docs"),
        "tokens_from": F.col("n_docs") * F.col("length"),
    }
    total_docs, total_tokens = (
        F.lit(total).cast("bigint")
        for total in histogram.agg(*map(F.sum, sum_exprs.values())).first()
    )
    return with_running_totals(
        histogram, [], [F.desc("length")], sum_exprs
    ).withColumns(
        {
            "share_within": (total_docs - F.col("docs_from") + F.col("n_docs"))
            / total_docs,
            "truncated_tokens": total_tokens
            - F.col("tokens_from")
            + F.col("docs_from") * F.col("length"),
        }
    )


def compute_length_quantiles(
    histogram: DataFrame, probabilities: Sequence[float]
) -> DataFrame:
    """Return the smallest ``length`` covering each requested ``share`` of documents. Empty input returns no rows."""
    exploded = histogram.withColumn(
        "share", F.explode(F.lit(list(probabilities)).cast("array<double>"))
    )
    return (
        exploded.filter("share_within >= share")
        .groupBy("share")
        .agg(F.min("length").alias("length"))
    )


def compute_truncation_totals(histogram: DataFrame, limits: Sequence[int]) -> DataFrame:
    """Return ``docs_cut``, ``tokens_kept`` and ``tokens_lost`` per ``context_limit``. Empty input returns no rows."""
    exploded = histogram.withColumn(
        "context_limit", F.explode(F.lit(list(limits)).cast("array<bigint>"))
    )
    totals = exploded.groupBy("context_limit").agg(
        F.max("tokens_from").alias("all_tokens"),
        F.expr("max(if(length > context_limit, docs_from, 0))").alias("docs_cut"),
        F.expr(
            "max(if(length > context_limit, tokens_from - docs_from * context_limit, 0))"
        ).alias("tokens_lost"),
    )
    return totals.selectExpr(
        "context_limit",
        "docs_cut",
        "all_tokens - tokens_lost as tokens_kept",
        "tokens_lost",
    )


def _load_tiktoken(content: bytes) -> Callable[[str], int]:
    import tiktoken

    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        "ranks",
        pat_str=TIKTOKEN_SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens={},
    )

    def count_tokens(text: str) -> int:
        chunks = (
            _LONG_WHITESPACE_END_PATTERN.split(text)
            if len(text) > _LONG_TEXT_CHARS
            else [text]
        )
        return sum(len(encoding.encode_ordinary(chunk)) for chunk in chunks)

    return count_tokens


def _load_hf_tokenizer(content: bytes) -> Callable[[str], int]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece(content: bytes) -> Callable[[str], int]:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))


# Each loader imports its library lazily, so the other two need not be installed.
_LOADERS = {
    ".tiktoken": _load_tiktoken,
    ".json": _load_hf_tokenizer,
    ".model": _load_sentencepiece,
}
