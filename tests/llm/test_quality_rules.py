"""Tests for quality rules: text statistics against reference SQL, and decision list accuracy on held-out rows."""

import math
import re
from itertools import pairwise
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lexibind.llm.corpus import is_held_out, sample_labelled_texts, read_table
from lexibind.llm.decision_list import (
    Condition,
    DecisionList,
    _find_best_threshold,
    learn_decision_list,
)
from lexibind.llm.jobs import check_quality_rules
from lexibind.llm.jobs_sql import BASE_TEXT_STATISTICS
from lexibind.llm.quality_rules import (
    COUNT_COLUMNS,
    apply_rules,
    filter_by_rules,
    learn_rules,
)
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    run_duckdb_query,
)
from tests.support import to_multiset, create_df

LABELS_SCHEMA = "doc_id bigint, quality int"
UPPERCASE_FILTER = DecisionList(
    ((Condition("upper_word_share", ">", 0.5),),), default=True
)


def test_sample_statistics_and_held_out_accuracy(spark, sample_dir):
    checked_df = check_quality_rules(spark, sample_dir)
    columns, expected = run_duckdb_query(BASE_TEXT_STATISTICS, sample_dir)
    assert to_multiset(checked_df, columns) == to_multiset(expected)
    assert checked_df.where("base_failed and kept").isEmpty()
    held_out_df = read_table(spark, sample_dir, "labels").where(is_held_out())
    eval_df = checked_df.where("not base_failed").join(held_out_df, "doc_id")
    assert eval_df.agg(F.expr("avg(int(kept = (quality = 1)))")).first()[0] >= 0.97


def test_edge_case_text_statistics_match_sql(spark, tmp_path):
    texts = [
        None,
        "",
        " \t\n",
        "a",
        "a a a",
        "a a a a",
        "x y z",
        "x y z",
        "x y z q x y z",
        "A b c a b c",
    ]
    texts += ["l\n\n \nl\nl\r\n \n", "é🙂 a b\x0bc\x1fd", "#*$%&|<> a&b @!"]
    texts += [generate_text(49), generate_text(50), generate_text(90_000) * 2]
    docs = documents(spark, texts).coalesce(1)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    columns, expected = run_duckdb_query(BASE_TEXT_STATISTICS, str(tmp_path))
    assert to_multiset(apply_rules(docs, UPPERCASE_FILTER), columns) == to_multiset(
        expected
    )


def test_decision_list_learns_conjunction_and_disjunction_from_noisy_labels(spark):
    rng = np.random.default_rng(3)
    features = pd.DataFrame(rng.random((4000, 4)), columns=list("abcd"))
    is_good = ~(((features.a > 0.6) & (features.b <= 0.4)) | (features.c > 0.9))
    noisy_labels = is_good ^ (rng.random(len(features)) < 0.03)
    model = learn_decision_list(features[:3000], noisy_labels[:3000])
    predictions = [
        row[0]
        for row in spark.createDataFrame(features[3000:])
        .select(model.verdict())
        .collect()
    ]
    assert (predictions == is_good[3000:]).mean() >= 0.98
    assert sum(map(len, model.rules)) <= 12


def test_decision_list_targets_minority_class_and_handles_ties():
    features = pd.DataFrame({"a": [0.0] * 9 + [1.0] * 3, "same": 1.0})
    assert learn_decision_list(features, features.a > 0) == DecisionList(
        ((Condition("a", ">", 0.5),),), default=False
    )
    assert learn_decision_list(
        features[["same"]], pd.Series([True, False] * 6)
    ) == DecisionList((), default=True)


def test_filter_preserves_valid_rows_and_report_includes_matched_rule(spark):
    valid_rows = [
        (1, generate_text(60)),
        (1, generate_text(60)),
        (None, generate_text(70)),
    ]
    rows = [*valid_rows, (2, generate_text(60).upper()), (3, "SHORT"), (4, None)]
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows).selectExpr(
        "*", "false as kept", "0 as n_words", "1 as row"
    )
    assert to_multiset(filter_by_rules(docs, UPPERCASE_FILTER)) == to_multiset(
        (*row, False, 0, 1) for row in valid_rows
    )
    rejected_df = apply_rules(docs, UPPERCASE_FILTER).where("not kept")
    assert to_multiset(rejected_df, "doc_id rule") == to_multiset(
        [(2, "upper_word_share > 0.5"), (3, None), (4, None)]
    )


def test_training_rows_are_bounded_and_distinct(spark):
    docs = create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [(doc_id, text) for doc_id in range(20) for text in ("b", "a")] + [(None, "c")],
    )
    labels = create_df(
        spark,
        LABELS_SCHEMA,
        [(doc_id, quality) for doc_id in range(500) for quality in (1, 0, None)]
        + [(None, 1)],
    )
    assert to_multiset(
        sample_labelled_texts(docs, labels, "quality", max_rows=8), "quality text"
    ) == to_multiset([(0, "a")] * 8)


def test_empty_tables(spark):
    rules = learn_rules(
        documents(spark, [generate_text(60)]), create_df(spark, LABELS_SCHEMA, [])
    )
    assert rules == DecisionList((), default=True)
    assert apply_rules(documents(spark, []), rules).count() == 0


def test_all_counts_match_python_reference(spark):
    def compute_counts(text: str) -> tuple:
        words = text.split()
        lines = [line for line in text.split("\n") if line.split()]
        trigrams = list(zip(words, words[1:], words[2:]))
        repeated_positions = {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigrams.count(trigram) > 1
            for offset in range(3)
        }
        return (
            *(len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text))),
            *(len(lines) - len(set(lines)), len(repeated_positions), len(lines)),
            *(
                sum(map(str.isupper, words)),
                sum(not any(map(str.isalpha, word)) for word in words),
            ),
        )

    rng = Random(0)
    texts = [
        "".join(
            rng.choices(["a ", "a ", "a\n", "É", "1", "#", " ", "\n", "\t"], k=i % 60)
        )
        for i in range(300)
    ]
    actual_df = apply_rules(documents(spark, texts), UPPERCASE_FILTER).select(
        "doc_id", *COUNT_COLUMNS
    )
    assert to_multiset(actual_df) == to_multiset(
        (doc_id, *compute_counts(text)) for doc_id, text in enumerate(texts)
    )


@pytest.mark.parametrize("comparison", ["<=", ">"])
def test_best_threshold_matches_exhaustive_search(comparison):
    rng = Random(1)
    rows = [
        (value, rng.random() < abs(value - 12) / 20)
        for value in rng.choices(range(30), k=400)
    ]

    def compute_gain(threshold: float) -> float:
        covered = [
            is_target
            for value, is_target in rows
            if (value <= threshold) == (comparison == "<=")
        ]
        return sum(covered) * math.log2(
            np.mean(covered) / np.mean([is_target for _, is_target in rows])
        )

    best_threshold = max(
        (sum(pair) / 2 for pair in pairwise(sorted({value for value, _ in rows}))),
        key=compute_gain,
    )
    values, is_target = map(pd.Series, zip(*rows, strict=True))
    actual_gain, _, condition = _find_best_threshold(values, comparison, is_target)
    assert (actual_gain, condition.threshold) == pytest.approx(
        (compute_gain(best_threshold), best_threshold)
    )
