"""Check hints that cannot be expressed in SQL against brute-force reference implementations.

The test data is synthetic: random strings over a tiny alphabet, deliberately corrupted so that many
pairs fall just inside and just outside each threshold.
"""

import random
import string
from collections import Counter
from itertools import combinations

import pytest

from lexibind.curation.organisation_hints import (
    explain_unmatched_organisations,
    suggest_organisations_by_spelling,
)
from lexibind.curation.place_hints import group_unmatched_city_spellings
from lexibind.curation.term_hints import (
    find_terms_in_conditions,
    suggest_topic_headings,
)
from tests import brute_force
from tests.support import to_multiset, read_table, make_records

ALPHABET = "aab cé\n😀ж"


@pytest.fixture(params=["broadcast", "salted"])
def draw(request):
    """Return a seeded random generator, parametrised by join strategy."""
    if request.param == "salted":
        request.getfixturevalue("no_broadcasts")
    return random.Random(request.param)


def make_random_texts(rng, count, lengths):
    return ["".join(rng.choices(ALPHABET, k=rng.choice(lengths))) for _ in range(count)]


def make_misspelt_texts(rng, texts, count, max_edits):
    def apply_random_edits(text):
        for _ in range(rng.randint(0, max_edits)):
            pos = rng.randint(0, len(text))
            text = (
                text[:pos]
                + rng.choice(["", "", "", *ALPHABET])
                + text[pos + rng.randint(0, 1) :]
            )
        return text

    return [apply_random_edits(rng.choice(texts)) for _ in range(count)]


def make_mentions(names):
    return [{"source_table": "study_people", "org_name": name} for name in names]


def test_suggests_closest_alias_within_two_edits(spark, tables, draw):
    spellings = make_misspelt_texts(
        draw, make_random_texts(draw, 25, [5, 6, 7, 8, 9, 13, 22, 40]), 70, max_edits=2
    )
    aliases = [(draw.randint(1, 5), spelling) for spelling in spellings]
    names = make_misspelt_texts(draw, spellings, 500, max_edits=4)
    data_dir = tables(
        org_names=make_records("org_id name", *aliases, qualifier_id=1),
        org_mentions=make_mentions([None, "", *(name.upper() for name in names)]),
    )
    expected = []
    for name, n_rows in Counter(names).items():
        distance, org_id, alias = min(
            (brute_force.edit_distance(name, a), org_id, a) for org_id, a in aliases
        )
        if len(name) >= 8 and 1 <= distance <= 2:
            expected.append((name, alias, org_id, distance, n_rows))
    assert len(expected) > 100
    assert to_multiset(
        suggest_organisations_by_spelling(spark, data_dir)
    ) == to_multiset(expected)


def test_suggests_all_headings_meeting_similarity_threshold(spark, tables, draw):
    entries = make_misspelt_texts(
        draw, make_random_texts(draw, 30, [2, 3, 4, 12, 19, 32, 300]), 90, max_edits=2
    )
    keywords = make_misspelt_texts(draw, entries, 500, max_edits=3)
    coded_entries = [
        (entry.upper(), f"M{index:02}") for index, entry in enumerate(entries)
    ]
    data_dir = tables(
        term_lookup=make_records(
            "entry code",
            *coded_entries,
            (None, "M"),
            ("uncoded", None),
            vocabulary="mesh",
        ),
        topics=[
            {"source_table": "study_topics", "original_value": k}
            for k in [*keywords, None, "uncoded!"]
        ],
    )
    expected = [
        (keyword, entry, f"M{entries.index(entry):02}", similarity)
        for keyword in set(keywords) - set(entries)
        for entry in set(entries)
        if (similarity := brute_force.trigram_similarity(keyword, entry)) >= 0.7
    ]
    assert len(expected) > 100
    assert to_multiset(suggest_topic_headings(spark, data_dir)) == to_multiset(expected)


def test_groups_city_spellings_into_connected_components_per_country(
    spark, tables, draw
):
    spellings = make_misspelt_texts(
        draw, make_random_texts(draw, 6, [6, 7, 12]), 400, max_edits=3
    )
    sites = [(draw.choice([100, 200, None]), spelling) for spelling in spellings]
    known_names = spellings[:2]
    data_dir = tables(
        study_places=make_records(
            "country_id city_name", *sites, (100, None), source_table="study_locations"
        ),
        place_lookup=[
            {"vocabulary": "city_names", "alt_name": name.upper()}
            for name in known_names
        ],
    )
    row_counts = Counter(
        (country, name)
        for country, name in sites
        if country and len(name) >= 6 and name not in known_names
    )
    edges = [
        (a, b)
        for a, b in combinations(row_counts, 2)
        if a[0] == b[0] and brute_force.edit_distance(a[1], b[1]) == 1
    ]
    expected = []
    for place, component in brute_force.connected_components(row_counts, edges).items():
        _, canonical_name = min(
            component, key=lambda member: (-row_counts[member], member)
        )
        expected.append(
            (
                *place,
                row_counts[place],
                canonical_name,
                len(component),
                sum(row_counts[member] for member in component),
            )
        )
    assert max(size for *_, size, _ in expected) > 8
    assert to_multiset(group_unmatched_city_spellings(spark, data_dir)) == to_multiset(
        expected
    )


def test_compares_long_spellings_without_truncation(spark, tables):
    (text,) = make_random_texts(random.Random(0), 1, [30_000])
    connected_spellings = [
        text,
        text + "$",
        text[1:],
        text[:20_000] + "x" + text[20_001:],
    ]
    sites = [(100, spelling) for spelling in [*connected_spellings, text[:-2] + "xx"]]
    data_dir = tables(
        study_places=make_records(
            "country_id city_name", *sites, source_table="study_locations"
        )
    )
    assert to_multiset(
        group_unmatched_city_spellings(spark, data_dir), "group_size"
    ) == to_multiset([(4,)] * 4 + [(1,)])


def test_finds_leftmost_longest_term_matches(spark, tables, draw):
    def make_phrases(count, lengths):
        def make_word():
            return draw.choice(["dry", "Fever", "2", "жар", "sévère"]) + draw.choice(
                [" ", ", ", "_", " "]
            )

        return [
            "".join(make_word() for _ in range(draw.choice(lengths)))
            for _ in range(count)
        ]

    entries = [
        (entry, draw.choice("ABC")) for entry in make_phrases(25, [0, 1, 2, 2, 3, 3, 4])
    ]
    values = make_phrases(200, [0, 1, 2, 5, 9]) + make_phrases(2, [900])
    data_dir = tables(
        term_lookup=make_records(
            "entry code", *entries, ("dry", None), vocabulary="icd_terms"
        ),
        study_conditions=[{"original_value": value} for value in [*values, None]],
    )
    expected = []
    for phrase, n_rows in Counter(value.lower() for value in values).items():
        words, pos = brute_force.words(phrase), 0
        while pos < len(words) and phrase not in (
            entry.lower() for entry, _ in entries
        ):
            terms = [(brute_force.words(entry), code) for entry, code in entries]
            matches = [
                (-len(term), code)
                for term, code in terms
                if term and words[pos : pos + len(term)] == term
            ]
            negative_length, code = min(matches, default=(-1, None))
            if code:
                expected.append((phrase, pos + 1, -negative_length, code, n_rows))
            pos -= negative_length
    assert max(word_no for _, word_no, *_ in expected) > 850
    assert to_multiset(find_terms_in_conditions(spark, data_dir)) == to_multiset(
        expected
    )


def test_handles_phrase_with_many_matches_and_very_long_keyword(spark, tables):
    keyword = "".join(
        random.Random(0).choices(string.ascii_lowercase + string.digits, k=200_000)
    )
    data_dir = tables(
        term_lookup=make_records(
            "entry code", ("dry", "A"), ("dry dry", "B"), vocabulary="icd_terms"
        )
        + make_records("entry code", (f"{keyword}!", "M"), vocabulary="mesh"),
        study_conditions=[{"original_value": "dry " * 200_001}],
        topics=[{"source_table": "study_topics", "original_value": keyword}],
    )
    assert to_multiset(
        find_terms_in_conditions(spark, data_dir).groupBy("icd_code").count()
    ) == to_multiset([("A", 1), ("B", 100_000)])
    assert to_multiset(
        suggest_topic_headings(spark, data_dir), "mesh_code"
    ) == to_multiset([("M",)])


def test_unmatched_names_get_first_applicable_reason(spark, tables):
    aliases = [
        (5, "École Verte", 1),
        (4, "ecole-verte", 2),
        (3, "Hidden", 10),
        (2, "HIDDEN", None),
    ]
    aliases += [
        (1, "Hidden!", 1),
        (None, "Orphan", 1),
        (6, "--", 10),
        (7, "...", 1),
        (8, "한국", 1),
        (9, "Søn", 1),
    ]
    cases = {
        "": ("blank", None),
        "--": ("blank", None),
        "hidden": ("excluded_alias", 2),
        "hid den": ("formatting", 1),
        "école verte.": ("formatting", 4),
        "한 국": ("formatting", 8),
        "son": ("unknown", None),
        "orphan": ("unknown", None),
    }
    data_dir = tables(
        org_names=make_records("org_id name qualifier_id", *aliases),
        org_mentions=make_mentions(
            [*cases, *(name.upper() for name in cases), "ÉCOLE VERTE", None]
        ),
    )
    reasons_df = explain_unmatched_organisations(spark, data_dir)
    assert to_multiset(reasons_df) == to_multiset(
        (name, 2, *expected) for name, expected in cases.items()
    )


def test_formatting_reasons_match_unicode_normalisation(spark, sample_dir):
    eligible_aliases = [
        row
        for row in read_table(sample_dir, "org_names")
        if row["qualifier_id"] not in (None, 10)
    ]
    org_id_by_normalised_name = {}
    for org_id, name in sorted(
        (row["org_id"], row["name"])
        for row in eligible_aliases
        if None not in row.values()
    ):
        org_id_by_normalised_name.setdefault(brute_force.normalise_text(name), org_id)
    reasons_df = explain_unmatched_organisations(spark, sample_dir).filter(
        "reason in ('formatting', 'unknown')"
    )
    rows = reasons_df.collect()
    assert len({row.reason for row in rows}) == 2
    assert all(
        row.near_org_id
        == org_id_by_normalised_name.get(brute_force.normalise_text(row.match_name))
        for row in rows
    )
