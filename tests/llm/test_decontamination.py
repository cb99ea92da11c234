"""Tests for benchmark decontamination. All benchmark questions are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from lexibind.llm import benchmark_index, decontamination
from lexibind.llm.bit_set import BloomFilter
from lexibind.llm.decontamination import drop_contaminated, find_contamination
from lexibind.llm.jobs import flag_benchmark_leaks
from lexibind.llm.templates import template, tokens
from tests.llm.plain_leaks import search
from tests.llm.support import DOCUMENTS_SCHEMA, index_by_key, documents, generate_text
from tests.support import to_multiset, create_df, get_physical_plan, read_table

BENCHMARK_SCHEMA = "item_id bigint, text string"
QUESTION_TEMPLATE = (
    "{0} walks {4} to meet {1}, and then {2} lends {3} a bicycle. "
    "If {2} rides {5} while {3} rests, how far has {2} gone by then?"
)
ITEMS = [
    (
        1,
        QUESTION_TEMPLATE.format("Alice", "Bob", "Alice", "Bob", "3 miles", "12 miles"),
    ),
    (2, "What colour is a ripe quince?"),
    (3, "Name a bird."),
    (4, "11 12 13 14 15 16 17 18 19 20 21 22 23 24"),
    (5, generate_text(60, seed=5)),
    (6, None),
    (7, ""),
]

CASES = {
    "verbatim": (ITEMS[0][1], 1, False),
    "other values": (
        QUESTION_TEMPLATE.format(
            "Mary Ann", "Tom", "Mary Ann", "Tom", "seven km", "1,250.5 km"
        ),
        1,
        True,
    ),
    "under a heading": (f"Practice Problems\n\n{ITEMS[0][1]}", 1, False),
    "after a capitalised word": (f"Exercise {ITEMS[0][1]}", 1, False),
    "lower case": (ITEMS[0][1].lower(), 1, False),
    "upper case, other spacing": (
        ITEMS[0][1].upper().replace(" ", " \n ").replace(",", ""),
        1,
        False,
    ),
    "short item": ("what colour is a ripe quince", 2, False),
    "same figures": (ITEMS[3][1], 4, False),
    "thirteen words of a passage": (" ".join(ITEMS[4][1].split()[20:33]), 5, False),
    "twelve words of a passage": (" ".join(ITEMS[4][1].split()[20:32]), None, False),
    "names change midway": (
        QUESTION_TEMPLATE.format("Eve", "Tom", "Ida", "Max", "3 miles", "12 miles"),
        None,
        False,
    ),
    "two names become one": (
        QUESTION_TEMPLATE.format("Eve", "Eve", "Eve", "Eve", "3 miles", "12 miles"),
        None,
        False,
    ),
    "other figures": ("31 32 33 34 35 36 37 38 39 40 41 42 43 44", None, False),
    "common phrase": (ITEMS[2][1], None, False),
    "same topic": (
        "Alice and Bob like to walk 3 miles, and Bob has a bicycle.",
        None,
        False,
    ),
}


@pytest.fixture(scope="module")
def verdicts(spark):
    docs = documents(
        spark,
        [
            f"{generate_text(30, 1)}. {text} {generate_text(30, 2)}"
            for text, *_ in CASES.values()
        ],
    )
    result = find_contamination(docs, create_df(spark, BENCHMARK_SCHEMA, ITEMS))
    assert "Python" not in get_physical_plan(result)
    rows = index_by_key(result)
    return {name: rows[doc_id] for doc_id, name in enumerate(CASES)}


@pytest.fixture
def n_matches(monkeypatch) -> list[int]:
    """Record the number of joined window pairs for each contamination search."""
    counts = []
    original_covered_tokens = decontamination._covered_tokens

    def covered_tokens_spy(matches):
        counts.append(matches.count())
        return original_covered_tokens(matches)

    monkeypatch.setattr(decontamination, "_covered_tokens", covered_tokens_spy)
    return counts


@pytest.mark.parametrize("name", CASES)
def test_classifies_injected_cases(name, verdicts):
    _, item_id, reparameterised = CASES[name]
    row = verdicts[name]
    assert (row.contaminated, row.item_id, row.reparameterised) == (
        item_id is not None,
        item_id,
        reparameterised,
    )


def test_template_has_typed_placeholders(spark):
    docs = documents(spark, ["If Anna Lee pays $1,200.50 for two kg, what is LEFT?"])
    assert " ".join(docs.select(template(tokens("text"))).first()[0]) == (
        "if <name> pays <unit> <number> for <number> <unit> what is left"
    )


def test_item_has_full_coverage_at_any_offset(spark):
    docs = documents(
        spark, [f"{generate_text(offset)} {ITEMS[0][1]}" for offset in range(300)]
    )
    result = find_contamination(docs, create_df(spark, BENCHMARK_SCHEMA, ITEMS))
    assert to_multiset(result, "item_id coverage") == to_multiset([(1, 1.0)] * 300)


def test_sample_corpus_matches_brute_force_ngram_search(spark, sample_dir):
    def extract_ngrams(text: str) -> set[tuple]:
        words = text.lower().replace(",", " ").replace(".", " ").split()
        return set(zip(*(words[offset:] for offset in range(13))))

    benchmark_ngrams = set().union(
        *(extract_ngrams(item["text"]) for item in read_table(sample_dir, "benchmark"))
    )
    expected = {
        doc["doc_id"]: bool(extract_ngrams(doc["text"]) & benchmark_ngrams)
        for doc in read_table(sample_dir, "documents")
    }
    assert any(expected.values())
    assert to_multiset(
        flag_benchmark_leaks(spark, sample_dir), "doc_id contaminated"
    ) == to_multiset(expected.items())


def test_handles_nulls_duplicates_long_texts_and_column_collisions(
    spark, no_broadcasts
):
    leaked_text = ITEMS[0][1]
    long_text = f"{generate_text(50_000, 9)} {'x' * 200_000} {'1,' * 50_000}"
    contaminated_rows = [
        (1, leaked_text),
        (1, leaked_text),
        (None, leaked_text),
        (2, f"{long_text} {leaked_text}"),
    ]
    clean_rows = [(1, "fine"), (None, None), (3, ""), (4, long_text), (4, long_text)]
    docs = create_df(
        spark, DOCUMENTS_SCHEMA, contaminated_rows + clean_rows
    ).selectExpr("*", "5 as digest", "6 as contaminated", "7 as _salt")
    result = drop_contaminated(
        docs,
        create_df(spark, BENCHMARK_SCHEMA, [*ITEMS, ITEMS[0], (None, leaked_text)]),
    )
    assert to_multiset(result) == to_multiset((*row, 5, 6, 7) for row in clean_rows)


def test_shared_boilerplate_gives_correct_results_without_join_explosion(
    spark, n_matches
):
    short_prefix = generate_text(10, 1000)
    long_prefix = generate_text(15, 1001)
    items = [
        f"{prefix} {generate_text(12, n)}"
        for n, prefix in enumerate([short_prefix, long_prefix] * 100)
    ]
    boundary_ngram = " ".join(items[4].split()[:13])
    texts = [
        items[2],
        items[7],
        boundary_ngram,
        long_prefix,
        *(f"{short_prefix} {generate_text(20, n)}" for n in range(300, 400)),
    ]
    result = index_by_key(
        find_contamination(
            documents(spark, texts),
            create_df(spark, BENCHMARK_SCHEMA, enumerate(items)),
        )
    )
    leaks = {
        doc_id: (row.item_id, row.coverage)
        for doc_id, row in result.items()
        if row.contaminated
    }
    assert leaks == {0: (2, 1.0), 1: (7, 1.0), 2: (4, 13 / 22), 3: (1, 15 / 27)}
    assert n_matches[0] < 10 * len(texts)


def test_prefers_verbatim_match_among_items_sharing_a_template(spark):
    items = [
        QUESTION_TEMPLATE.format("Ann", "Bob", "Ann", "Bob", f"{n} km", "9 km")
        for n in range(3)
    ]
    result = find_contamination(
        documents(spark, items), create_df(spark, BENCHMARK_SCHEMA, enumerate(items))
    )
    assert to_multiset(result, "doc_id item_id reparameterised") == to_multiset(
        (n, n, False) for n in range(3)
    )


def test_large_template_group_matches_direct_join(spark, n_matches, monkeypatch):
    def make_question(names: str, distance: int) -> str:
        return QUESTION_TEMPLATE.format(
            *names.split(), f"{distance} km", f"{distance + 5000} km"
        )

    item_names = ["Ann Bob Ann Bob", "Ann Bob Bob Ann"]
    benchmark = create_df(
        spark,
        BENCHMARK_SCHEMA,
        [(n, make_question(item_names[n % 2], n)) for n in range(200)],
    )
    substituted_names = [
        "Eve Tom Eve Tom",
        "Eve Tom Tom Eve",
        "Eve Tom Ida Max",
        "Eve Eve Eve Eve",
    ]
    docs = documents(
        spark,
        [
            make_question(item_names[1], 57),
            *(make_question(substituted_names[n % 4], 900 + n) for n in range(20)),
        ],
    )
    result = index_by_key(find_contamination(docs, benchmark))
    assert (result[0].item_id, result[0].reparameterised) == (57, False)
    assert [result[doc_id].item_id for doc_id in range(1, 5)] == [0, 1, None, None]

    monkeypatch.setattr(benchmark_index, "MAX_ITEMS_PER_WINDOW", 1000)
    assert index_by_key(find_contamination(docs, benchmark)) == result
    assert 20 * n_matches[0] < n_matches[1]


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), create_df(spark, BENCHMARK_SCHEMA, ITEMS)
        ).count()
        == 0
    )
    result = find_contamination(
        documents(spark, [ITEMS[0][1]]), create_df(spark, BENCHMARK_SCHEMA, [])
    )
    assert to_multiset(result) == to_multiset([(0, False, 0, None, 0.0, False, 0)])


def test_counts_all_items_regardless_of_template_group_size(spark):
    sizes = [16, 17, 200]
    items = [
        f"{generate_text(7, size)} {number} {generate_text(7, -size - 1)}"
        for size in sizes
        for number in range(size)
    ]
    texts = [
        f"{generate_text(7, size)} {number} {generate_text(7, -size - 1)}"
        for size in sizes
        for number in (3, 999)
    ]
    result = find_contamination(
        documents(spark, texts), create_df(spark, BENCHMARK_SCHEMA, enumerate(items))
    )
    expected = [
        (16, 3, False),
        (16, 0, True),
        (17, 19, False),
        (17, 16, True),
        (200, 36, False),
        (200, 33, True),
    ]
    assert to_multiset(result, "n_items item_id reparameterised") == to_multiset(
        expected
    )


def test_short_items_are_matched_verbatim_and_counted_separately(spark):
    benchmark = create_df(
        spark,
        BENCHMARK_SCHEMA,
        enumerate(["Quince jelly weighs 7", "Ada Quill", "ada QUILL?", "?!"]),
    )
    docs = documents(
        spark,
        [
            "quince jelly weighs 7",
            "quince jelly weighs 8",
            "Dear Ada Quill Junior",
            "Eve Quill",
        ],
    )
    expected = [(0, False, 1), (1, False, 0), (2, False, 2), (3, False, 0)]
    assert to_multiset(
        find_contamination(docs, benchmark), "doc_id contaminated n_short_items"
    ) == to_multiset(expected)
    assert to_multiset(
        drop_contaminated(docs, benchmark, also_for_short_items=True), "doc_id"
    ) == to_multiset([(1,), (3,)])


@pytest.mark.parametrize("max_items_per_window", [2, 16, 1000])
def test_all_columns_match_reference_for_any_join_strategy(
    spark, monkeypatch, max_items_per_window
):
    monkeypatch.setattr(benchmark_index, "MAX_ITEMS_PER_WINDOW", max_items_per_window)
    rng = random.Random(max_items_per_window)
    templates = [
        QUESTION_TEMPLATE,
        "{0} paid {4} and {1} paid {5} more than was asked of {2}",
        "{0} owes {1} {4}",
        "{0} sleeps",
    ]

    def make_question() -> str:
        names = rng.choices(["Ann", "Bob", "Mary Ann", "Tom"], k=2)
        amounts = (
            f"{rng.randrange(3)} {rng.choice(['km', 'miles'])}" for _ in range(2)
        )
        body = rng.choice(templates).format(
            *names, *rng.choice([names, names, names[::-1], ["Ida"] * 2]), *amounts
        )
        prefix = rng.choice(["", "", generate_text(14, 1)])
        suffix = rng.choice(["", "", generate_text(5, rng.randrange(30))])
        return f"{prefix} {body} {suffix}".strip()

    def make_passage() -> str:
        words = rng.choice([make_question(), rng.choice(items)]).split()
        text = " ".join(words[rng.choice([0, 0, 3]) : rng.choice([None, None, -4])])
        return rng.choice(["", "Exercise ", "Part Nine\n"]) + rng.choice(
            [str, str, str.lower, str.upper]
        )(text)

    items = [make_question() for _ in range(150)]
    texts = [
        ". ".join(make_passage() for _ in range(rng.randint(1, 2))) for _ in range(100)
    ]
    result = find_contamination(
        documents(spark, texts), create_df(spark, BENCHMARK_SCHEMA, enumerate(items))
    )
    assert to_multiset(result) == to_multiset(
        (doc_id, *search(text, items)) for doc_id, text in enumerate(texts)
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    hashes = spark.range(200_000).select("id", F.xxhash64("id").alias("hash"))
    positives = hashes.filter(
        BloomFilter(hashes.filter("id < 20000"), "hash").may_hold("hash")
    )
    assert (
        positives.filter("id < 20000").count() == 20_000
        and positives.count() < 20_000 + 180
    )


def test_corpus_is_tokenised_once_and_prefiltered_without_a_join(
    spark, sample_dir, no_broadcasts
):
    docs = spark.read.parquet(f"{sample_dir}/documents.parquet")
    candidates = decontamination._find_candidate_windows(
        docs,
        benchmark_index.build_item_windows(
            create_df(spark, BENCHMARK_SCHEMA, ITEMS), 8, 5
        ),
        8,
    )
    assert get_physical_plan(candidates).count(
        "regexp_extract_all"
    ) == 1 and "Join" not in get_physical_plan(candidates)
    assert candidates.count() < docs.agg(F.sum("n_chars")).first()[0] / 1000
