"""Tests for the n-gram Jaccard join, checked against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lexibind.llm import id_numbers, jaccard
from lexibind.llm.batches import BATCH_BYTES
from lexibind.llm.bit_set import bloom_prefilter
from lexibind.llm.jaccard import drop_near_duplicates, jaccard_join
from lexibind.llm.jobs import link_similar_documents
from lexibind.llm.jobs_sql import SIMILAR_DOCUMENT_GROUPS
from lexibind.llm.overlaps import Incidence, count_pairwise_overlaps, shingle_sets
from lexibind.operators.lookup import Lookup
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    generate_text,
    run_duckdb_query,
)
from tests.support import to_multiset, create_df, settings


def brute_force_clusters(
    texts: list[str | None], width: int, percent: int
) -> list[tuple]:
    def extract_shingles(text: str | None) -> set[tuple]:
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        return {
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        }

    shingles = [extract_shingles(text) for text in texts]
    components, link_counts = list(range(len(texts))), [0] * len(texts)
    for i, j in combinations(range(len(texts)), 2):
        if shingles[i] and 100 * len(shingles[i] & shingles[j]) >= percent * len(
            shingles[i] | shingles[j]
        ):
            link_counts[i] += 1
            link_counts[j] += 1
            low, high = sorted((components[i], components[j]))
            components = [
                low if component == high else component for component in components
            ]
    return list(
        zip(range(len(texts)), map(len, shingles), components, link_counts, strict=True)
    )


def make_near_duplicate_corpus() -> list[str | None]:
    """Generate near-duplicates of varying similarity, exact duplicates, a transitive chain, boilerplate, threshold ties and short texts."""
    rng = random.Random(7)
    boilerplate = generate_text(30, 100)
    texts = []
    for group_id, (n_words, group_size) in enumerate(
        [(12, 10), (60, 90), (200, 25), (700, 6)]
    ):
        for _ in range(group_size):
            words = generate_text(n_words, group_id).split()
            for _ in range(rng.randrange(2 + n_words // 40)):
                position = rng.randrange(len(words))
                words[position : position + rng.randrange(3)] = rng.choices(
                    ["x", "y", "z"], k=rng.randrange(3)
                )
            texts.append(" ".join(words))
    for n_words, include_original in ((5, False), (12, False), (11, True), (90, False)):
        template = generate_text(n_words, 300 + n_words)
        texts += [f"{template} stamp{n_words}-{i % 4}" for i in range(5)] + [
            template
        ] * include_original
    chain_words = generate_text(200, 50).split()
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 100, 4)]
    texts += [
        f"{boilerplate} {generate_text(n_words, n_words + 200)}"
        for n_words in range(20)
    ]
    texts += [
        " ".join(generate_text(20, 60).split()[:n_words]) for n_words in (8, 9, 11, 12)
    ]
    texts += [
        None,
        None,
        "",
        " \n",
        "a",
        "A",
        "a b",
        "a\tB\n",
        "b a",
        "É",
        "é",
        "a a a a a a",
        "a a a a a",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "percent"), [(3, 90), (1, 50)])
def test_matches_brute_force(width, percent, spark):
    texts = make_near_duplicate_corpus()
    assert to_multiset(
        jaccard_join(documents(spark, texts), width, percent)
    ) == to_multiset(brute_force_clusters(texts, width, percent))


def test_matches_brute_force_with_small_blocks_and_no_broadcasts(
    spark, no_broadcasts, monkeypatch
):
    monkeypatch.setattr(jaccard, "MAX_BLOCK_ROWS", 9)
    monkeypatch.setattr(jaccard, "MAX_BLOCK_SHINGLES", 800)
    texts = make_near_duplicate_corpus()
    assert to_multiset(jaccard_join(documents(spark, texts))) == to_multiset(
        brute_force_clusters(texts, 5, 80)
    )


def test_bloom_prefilter_keeps_all_candidates_with_few_false_positives(
    spark, no_broadcasts
):
    docs = spark.range(100_000).selectExpr("nullif(id, 1) as doc_id", "-id as hash")
    candidates = Lookup(
        spark.range(0, 100_000, 20).selectExpr("int(id) as doc_id"), "doc_id"
    )
    prefiltered = bloom_prefilter(docs, candidates, "doc_id")
    assert to_multiset(prefiltered.filter("doc_id % 20 = 0")) == to_multiset(
        docs.filter("doc_id % 20 = 0")
    )
    assert prefiltered.count() < 5_100


def test_large_template_group_avoids_pairwise_comparison(spark):
    docs = spark.range(60_000).selectExpr(
        "id as doc_id", f"'{generate_text(20)} ' || id as text"
    )
    counts = jaccard_join(docs).groupBy("component_id", "n_links").count()
    assert to_multiset(counts) == to_multiset([(0, 59_999, 60_000)])


def make_edited_copies(n_copies: int, max_edits: int, seed: int) -> list[str]:
    """Generate copies of a 200-word text, each with words replaced at random positions."""
    rng = random.Random(seed)
    original = generate_text(200, seed).split()
    texts = []
    for _ in range(n_copies):
        words = list(original)
        for _ in range(rng.randint(1, max_edits)):
            words[rng.randrange(len(words))] = f"edit{rng.randrange(20)}"
        texts.append(" ".join(words))
    return texts


def test_cliques_and_their_neighbours_match_brute_force(spark):
    texts = make_edited_copies(250, max_edits=6, seed=1) + make_edited_copies(
        80, max_edits=3, seed=2
    )
    texts += texts[::7]
    assert to_multiset(jaccard_join(documents(spark, texts))) == to_multiset(
        brute_force_clusters(texts, 5, 80)
    )


def test_lightly_edited_copies_are_counted_without_tile_multiplication(
    spark, monkeypatch
):
    tile_row_counts = []
    original_multiply = jaccard._multiply

    def multiply_spy(tiles, min_percent):
        tile_row_counts.append(tiles.count())
        return original_multiply(tiles, min_percent)

    monkeypatch.setattr(jaccard, "_multiply", multiply_spy)
    joined = jaccard_join(
        documents(spark, make_edited_copies(5000, max_edits=2, seed=3))
    )
    assert to_multiset(
        joined.groupBy("component_id", "n_links").count()
    ) == to_multiset([(0, 4999, 5000)])
    assert tile_row_counts == [0]


def test_arrow_batches_are_bounded_by_default_and_session_config_is_unchanged(
    spark, monkeypatch
):
    def shingle_with_size_check(texts: pa.Array, shingle_words: int) -> pa.Array:
        # A slice shares its parent's buffers, so this measures the whole batch sent to the worker.
        if (buffer_bytes := texts.get_total_buffer_size()) > 2 * BATCH_BYTES:
            raise MemoryError(f"A worker holds {buffer_bytes} bytes of text.")
        return shingle_sets(texts, shingle_words)

    monkeypatch.setattr(jaccard, "shingle_sets", shingle_with_size_check)
    docs = spark.range(0, 100, numPartitions=1).selectExpr(
        "id as doc_id", "repeat('x', 100000) || id % 2 as text"
    )
    batch_size_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    with settings(spark, {batch_size_key: "64m"}):
        spark.conf.unset(batch_size_key)
        original_conf = spark.conf.getAll
        assert to_multiset(jaccard_join(docs)) == to_multiset(
            (doc_id, 1, doc_id % 2, 49) for doc_id in range(100)
        )
        assert spark.conf.getAll == original_conf


def test_sample_corpus_matches_sql(spark, sample_dir):
    columns, expected = run_duckdb_query(SIMILAR_DOCUMENT_GROUPS, sample_dir)
    assert to_multiset(
        link_similar_documents(spark, sample_dir), columns
    ) == to_multiset(expected)


def test_overlap_counts_match_matrix_product_for_dense_and_sparse_columns():
    rng = np.random.default_rng(0)
    density = np.repeat([0.9, 0.02], [1500, 6000])
    left, right = (rng.random((n_rows, len(density))) < density for n_rows in (60, 45))
    sparse_matrices = (
        Incidence.of(pa.chunked_array([[np.flatnonzero(row) for row in matrix]]))
        for matrix in (left, right)
    )
    assert (
        count_pairwise_overlaps(*sparse_matrices) == left.astype(int) @ right.T
    ).all()


def test_deduplication_keeps_one_unchanged_row_per_cluster(spark):
    long_text = generate_text(120_000)
    expected = [
        (1, long_text),
        (3, "twice"),
        (5, None),
        (6, None),
        (7, ""),
        (None, "twice"),
    ]
    rows = [
        *expected,
        (2, f"{long_text} more"),
        (3, "twice"),
        (4, "TWICE"),
        (8, "one text"),
        (8, "or another"),
    ]
    docs = create_df(spark, DOCUMENTS_SCHEMA, rows).selectExpr(
        "*", "-1 as component_id", "-2 as digest"
    )
    deduplicated = drop_near_duplicates(docs).collect()
    assert to_multiset(row for row in deduplicated if row.doc_id != 8) == to_multiset(
        (*row, -1, -2) for row in expected
    )
    assert sum(row.doc_id == 8 for row in deduplicated) == 1


def test_empty_table_and_invalid_threshold(spark):
    assert jaccard_join(documents(spark, [])).count() == 0
    with pytest.raises(ValueError, match="min_percent"):
        jaccard_join(documents(spark, []), min_percent=0)


def test_string_ids_match_brute_force_despite_hash_collisions(spark, monkeypatch):
    # Force collisions by leaving only four hash bits for more than 200 IDs.
    monkeypatch.setattr(id_numbers, "TURN_BITS", 60)
    texts = make_near_duplicate_corpus()
    format_id = "page-{:04d}".format
    rows = [(format_id(i), text) for i, text in enumerate(texts)]
    joined = jaccard_join(
        create_df(
            spark, "doc_id string, text string", [*rows, *rows[:5], (None, texts[0])]
        )
    )
    expected = [
        (format_id(i), size, format_id(component_id), n_links)
        for i, size, component_id, n_links in brute_force_clusters(texts, 5, 80)
    ]
    assert to_multiset(joined) == to_multiset(expected)


def test_deduplication_keeps_smallest_string_id_by_code_point(spark):
    expected = [("", "twice"), ("10", generate_text(40)), ("é", None), (None, "twice")]
    docs = create_df(
        spark,
        "doc_id string, text string",
        [
            *expected,
            ("a", "TWICE"),
            ("9", generate_text(40)),
            ("10", generate_text(40)),
        ],
    )
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(expected)
