"""Tests for source mixing. Targets are checked against SQL, and samples against pure-Python Pareto sampling."""

import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from lexibind.llm import mixing
from lexibind.llm.corpus import deterministic_uniform, word_count
from lexibind.llm.jobs import mix_documents
from lexibind.llm.jobs_sql import SOURCE_TARGETS
from lexibind.llm.mixing import assign_cyclic_weights, mix_sources, explode_copies
from tests.llm.support import index_by_key, run_duckdb_query
from tests.support import to_multiset, create_df, get_physical_plan

DOC_SIZES_SCHEMA = "doc_id bigint, source string, words bigint"
WEIGHTS_SCHEMA = "source string, weight double"


def test_sample_corpus_meets_source_targets(spark, sample_dir):
    mixed = index_by_key(mix_documents(spark, sample_dir))
    _, expected = run_duckdb_query(SOURCE_TARGETS, sample_dir)
    assert len(mixed) == len(expected)
    sampled_sizes, targets = defaultdict(int), {}
    for doc_id, *expected_values in expected:
        row = mixed[doc_id]
        assert [row.size, row.source_size, row.target] == pytest.approx(expected_values)
        assert (
            math.floor(row.target / row.source_size)
            <= row.copies
            <= math.ceil(row.target / row.source_size)
            <= 3
        )
        sampled_sizes[row.source] += row.taken
        targets[row.source] = row.target
    assert sampled_sizes == pytest.approx(targets, rel=0.03)


def test_weights_are_assigned_in_code_point_order_with_nulls_last(spark):
    docs = create_df(
        spark, "source string", [("b",), (None,), ("B",), ("é",), ("b",), ("",)]
    )
    assert to_multiset(assign_cyclic_weights(docs, (5, 2, 1))) == to_multiset(
        [("", 5), ("B", 2), ("b", 1), ("é", 5), (None, 2)]
    )


def test_excess_is_redistributed_until_no_source_exceeds_its_cap(spark):
    # "tiny" is allocated 500 of 1,000 words but capped at 30. "small" exceeds its cap of 270 only after redistribution.
    sizes = {"tiny": 10, "small": 90, "large": 400, None: 450, "unweighed": 50}
    rows = [(source, 1) for source, size in sizes.items() for _ in range(size)] + [
        ("empty", 0),
        ("tiny", None),
    ]
    docs = create_df(
        spark, DOC_SIZES_SCHEMA, [(doc_id, *row) for doc_id, row in enumerate(rows)]
    )
    weights = [
        ("tiny", 5),
        ("small", 2),
        ("large", 1),
        ("large", 0.5),
        (None, 0.5),
        ("empty", 1),
    ]
    mixed = mix_sources(docs, create_df(spark, WEIGHTS_SCHEMA, weights), F.col("words"))
    totals = mixed.groupBy("source", "target").agg(
        F.sum(F.col("copies") * F.col("size"))
    )
    expected = {
        "tiny": 30,
        "small": 270,
        "large": 525,
        None: 175,
        "unweighed": 0,
        "empty": 0,
    }
    assert to_multiset(totals) == to_multiset(
        (source, target, target) for source, target in expected.items()
    )
    assert to_multiset(mixed.filter("size = 0"), "copies") == to_multiset([(0,), (0,)])
    assert "Python" not in get_physical_plan(mixed)


def test_samples_lowest_odds_ratios_regardless_of_partitioning(spark, no_broadcasts):
    rng = random.Random(1)
    docs = create_df(
        spark,
        f"{DOC_SIZES_SCHEMA}, liking double",
        [(n, "a", 10, rng.choice((0.0, 1.0))) for n in range(2000)],
    )
    draws = docs.select(
        "doc_id", "liking", deterministic_uniform("doc_id", "words", F.lit(0))
    ).collect()
    mean_preference = sum(preference for _, preference, _ in draws) / len(draws)
    inclusion_probs = {
        preference: 0.3 + 0.3 * (preference - mean_preference) for preference in (0, 1)
    }
    ranked = sorted(
        draws,
        key=lambda row: row[2]
        / (1 - row[2])
        / (inclusion_probs[row[1]] / (1 - inclusion_probs[row[1]])),
    )

    weights = create_df(spark, WEIGHTS_SCHEMA, [("a", 1)])
    mixed = mix_sources(
        docs.repartition(7),
        weights,
        F.col("words"),
        total_share=1.3,
        preference=F.col("liking"),
    )
    copies = {doc_id: row.copies for doc_id, row in index_by_key(mixed).items()}
    assert copies == {
        row.doc_id: 2 if rank < 600 else 1 for rank, row in enumerate(ranked)
    }
    preferred_extra_copies = [
        copies[doc_id] - 1 for doc_id, preference, _ in draws if preference
    ]
    assert sum(preferred_extra_copies) / len(preferred_extra_copies) == pytest.approx(
        inclusion_probs[1], abs=0.03
    )


def test_handles_nulls_duplicates_long_texts_and_column_collisions(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "w " * 300_000, None),
        (2, None, "x"),
        (3, " \n", "y"),
    ]
    docs = create_df(
        spark, "doc_id bigint, text string, source string", rows
    ).selectExpr("*", "'old' as copies", "'old' as size", "7 as origin", "8 as row")
    exploded = explode_copies(
        mix_sources(
            docs, assign_cyclic_weights(docs, (1,)), word_count("text"), total_share=3
        )
    )
    expected = [
        (doc_id, size, copy, 7, 8)
        for doc_id, size in ((1, 2), (1, 2), (None, 300_000))
        for copy in (1, 2, 3)
    ]
    assert to_multiset(exploded, "doc_id size copy origin row") == to_multiset(expected)


def test_empty_table(spark):
    docs = create_df(spark, DOC_SIZES_SCHEMA, [])
    assert (
        mix_sources(docs, assign_cyclic_weights(docs, (1,)), F.col("words")).count()
        == 0
    )


def test_inclusion_rates_follow_preference_percentile(spark):
    # The 400 sources each sample independently from 50 equivalent documents, which simulates 400 different seeds.
    docs = spark.range(20_000).selectExpr(
        "id as doc_id", "string(id div 50) as source", "id % 5 as grade"
    )
    preference = F.pow(0.5, 5 - F.col("grade"))
    mixed = mix_sources(
        docs,
        assign_cyclic_weights(docs, (1,)),
        F.lit(10),
        total_share=0.4,
        preference=preference,
        by_rank=True,
    )
    rates = dict(mixed.groupBy("grade").avg("copies").collect())
    assert rates == pytest.approx(
        {grade: 0.4 + 0.4 * ((grade + 0.5) / 5 - 0.5) for grade in range(5)}, abs=0.02
    )
    assert to_multiset(
        mixed.groupBy("source").agg(F.sum("copies").alias("n_taken")), "n_taken"
    ) == to_multiset([(20,)] * 400)


def test_ranking_by_uniform_draw_alone_selects_different_documents(
    spark, sample_dir, monkeypatch
):
    pareto_sample = to_multiset(mix_documents(spark, sample_dir), "doc_id copies")
    original_with_rank_key = mixing._with_rank_key

    def with_uniform_rank_key(rows, designs):
        return original_with_rank_key(rows, designs).withColumn(
            "rank_key", F.col("lot")
        )

    monkeypatch.setattr(mixing, "_with_rank_key", with_uniform_rank_key)
    assert (
        pareto_sample - to_multiset(mix_documents(spark, sample_dir), "doc_id copies")
    ).total() > 0.03 * pareto_sample.total()


def test_duplicate_rows_get_independent_random_draws(spark):
    docs = create_df(
        spark, DOC_SIZES_SCHEMA, [(1, "a", 10)] * 1000 + [(None, "b", 10)] * 1000
    )
    mixed = mix_sources(docs, assign_cyclic_weights(docs, (5, 2)), F.col("words"))
    assert to_multiset(
        mixed.groupBy("source").agg(F.sum(F.expr("copies * size")))
    ) == to_multiset([("a", 14_290), ("b", 5710)])
