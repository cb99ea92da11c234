"""Quality filtering with interpretable rules over text statistics: two fixed rules, then a learned decision list."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexibind.llm.batches import Pieces, apply_arrow_batches, struct_array
from lexibind.llm.corpus import sample_labelled_texts
from lexibind.llm.decision_list import DecisionList, learn_decision_list

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3
SYMBOL = r"[#*$%&|<>]"

COUNT_COLUMNS = (
    "n_words",
    "word_chars",  # Code points in words.
    "n_symbols",
    "n_dup_lines",  # Non-blank lines that duplicate an earlier line.
    "n_repeat_words",  # Words in an n-gram that is repeated within the text, including its first occurrence.
    "n_lines",  # Non-blank lines.
    "n_upper_words",  # Words with uppercase letters and no lowercase letters.
    "n_letterless_words",
)

# Ratio features available to the rules, as (numerator, denominator) count columns.
STATISTICS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "upper_word_share": ("n_upper_words", "n_words"),
    "letterless_word_share": ("n_letterless_words", "n_words"),
    "words_per_line": ("n_words", "n_lines"),
}


def learn_rules(
    docs: DataFrame, labels: DataFrame, max_rows: int = 20_000
) -> DecisionList:
    """Learn a decision list for quality filtering from at most ``max_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``quality``, which is positive for a good document. Null labels and documents
    that fail the fixed rules are skipped. Without labels, the decision list keeps every document.
    """
    labelled_docs = _with_text_statistics(
        sample_labelled_texts(docs, labels, "quality", max_rows), "doc_id", "quality"
    )
    sample = (
        labelled_docs.where("not base_failed").toArrow().sort_by("doc_id").to_pandas()
    )
    return learn_decision_list(sample[list(STATISTICS)], sample["quality"] > 0)


def apply_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return ``doc_id``, the ``COUNT_COLUMNS`` and the filter result for every row of ``docs``, including duplicates.

    ``base_failed`` flags texts that are too short or too repetitive. A null or empty text is too short and all
    its counts are 0. For other texts, ``rules`` determines ``kept``, and ``rule`` names the deciding rule, if
    any. Only ``doc_id`` and ``text`` are read.
    """
    rule = F.when(~F.col("base_failed"), rules.deciding_rule())
    doc_stats = _with_text_statistics(docs, "doc_id")
    return doc_stats.select(
        "doc_id",
        *COUNT_COLUMNS,
        "base_failed",
        _passes_rules(rules).alias("kept"),
        rule.alias("rule"),
    )


def filter_by_rules(docs: DataFrame, rules: DecisionList) -> DataFrame:
    """Return the unmodified rows of ``docs`` that ``apply_rules`` marks as ``kept``."""
    return (
        _with_text_statistics(docs, F.struct("*").alias("row"))
        .where(_passes_rules(rules))
        .select("row.*")
    )


def _passes_rules(rules: DecisionList) -> Column:
    return ~F.col("base_failed") & rules.verdict()


def _with_text_statistics(
    docs: DataFrame, *passthrough_columns: Column | str
) -> DataFrame:
    counts = apply_arrow_batches(
        _compute_text_counts,
        ", ".join(f"{name} bigint" for name in COUNT_COLUMNS),
        "text",
    )
    is_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col(
        "n_words"
    )
    return (
        docs.select(*passthrough_columns, counts.alias("counts"))
        .select("*", "counts.*")
        .drop("counts")
        .withColumns(
            {name: F.try_divide(*operands) for name, operands in STATISTICS.items()}
        )
        .withColumn("base_failed", (F.col("n_words") < MIN_WORDS) | is_repetitive)
    )


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    words = Pieces.words(texts)
    lines = Pieces.lines(texts)
    return struct_array(
        n_words=words.counts,
        word_chars=words.total(words.measured(pc.utf8_length)),
        n_symbols=words.total(
            words.measured(lambda word: pc.count_substring_regex(word, SYMBOL))
        ),
        n_dup_lines=lines.total(
            pd.Index(lines.owners * len(lines.vocabulary) + lines.codes).duplicated()
        ),
        n_repeat_words=words.total(_is_in_repeated_window(words)),
        n_lines=lines.counts,
        n_upper_words=words.total(words.measured(pc.utf8_is_upper)),
        n_letterless_words=words.total(
            ~words.measured(lambda word: pc.match_substring_regex(word, r"\pL"))
        ),
    )


def _is_in_repeated_window(words: Pieces) -> np.ndarray:
    """Return a mask of the words that belong to a repeated n-gram.

    N-gram IDs are factorized one word at a time, so two n-grams share an ID only if they come from the same text
    and have the same words.
    """
    starts = np.flatnonzero(
        words.owners[: 1 - REPEAT_WINDOW] == words.owners[REPEAT_WINDOW - 1 :]
    )
    ngram_ids = words.owners[starts]
    for offset in range(REPEAT_WINDOW):
        ngram_ids, _ = pd.factorize(
            ngram_ids * len(words.vocabulary) + words.codes[starts + offset]
        )
    repeated_starts = starts[np.bincount(ngram_ids)[ngram_ids] > 1]
    is_covered = np.zeros(len(words.codes), bool)
    is_covered[repeated_starts[:, None] + np.arange(REPEAT_WINDOW)] = True
    return is_covered
