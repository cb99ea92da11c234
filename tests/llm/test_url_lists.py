"""Tests for the URL list temporal join against hand-computed results and a per-capture replay. All URLs are synthetic."""

import random
from datetime import datetime, timedelta

from lexibind.llm.url_lists import ACTIONS, classify_captures, build_validity_intervals
from tests.support import to_multiset, create_df, get_physical_plan

ENTRIES_SCHEMA = "pattern string, action string, effective_at timestamp_ntz, expires_at timestamp_ntz"
CAPTURES_SCHEMA = "url string, fetched_at timestamp_ntz"


def day(number: int | None) -> datetime | None:
    return None if number is None else datetime(2024, 1, 1) + timedelta(number)


def intervals_of(spark, *entries: tuple):
    return build_validity_intervals(
        create_df(
            spark,
            ENTRIES_SCHEMA,
            [(*entry[:2], *map(day, entry[2:])) for entry in entries],
        )
    )


def test_builds_validity_intervals_from_entries(spark):
    intervals = intervals_of(
        spark,
        ("a.example", "block", 1, None),
        ("a.example", "block", 1, None),
        ("A.example.", "allow", 1, None),
        ("*.a.example", "remove", 5, None),
        ("https://a.example/", "block", 7, 9),
        ("a.example", "allow", 12, None),
        ("b.example/x/", "block", 3, 20),
        ("b.example//x", "block", 4, 4),
        (None, "block", 1, None),
        ("", "block", 1, None),
        ("c.example", "block", None, None),
        ("c.example", None, 1, None),
        ("c.example", "unheard of", 1, None),
    )
    expected = [
        ("a.example", "block", 1, 5),
        ("a.example", "block", 7, 9),
        ("a.example", "allow", 12, None),
    ]
    expected += [("b.example/x", "block", 3, 4)]
    assert to_multiset(intervals) == to_multiset(
        (*row[:2], *map(day, row[2:])) for row in expected
    )


def test_handles_url_variants_boundaries_nulls_duplicates_and_column_collisions(spark):
    intervals = intervals_of(
        spark,
        ("bad.example", "block", 1, 5),
        ("bad.example/ok", "allow", 2, 4),
        ("0.1", "block", 0, None),
    )
    cases = [
        ("http://bad.example", 0, "unlisted"),
        ("http://bad.example", 1, "block"),
        ("http://bad.example", 1, "block"),
        ("http://bad.example", 5, "unlisted"),
        (" HTTPS://me@WWW.Bad.Example.:8080/a?b#c", 3, "block"),
        ("bad.example/ok/page", 3, "allow"),
        ("bad.example/ok/page", 4, "block"),
        ("http://bad.example/okay", 3, "block"),
        ("http://notbad.example", 3, "unlisted"),
        ("http://bad.example@good.example/?u=http://bad.example", 3, "unlisted"),
        ("http://192.0.0.1/", 3, "unlisted"),
        (f"http://{'a.' * 50_000}bad.example/ok{'/x' * 50_000}", 3, "allow"),
        ("http://bad.example", None, "unlisted"),
        ("", 3, "unlisted"),
        (None, 3, "unlisted"),
    ]
    captures = create_df(
        spark, CAPTURES_SCHEMA, [(url, day(fetch_day)) for url, fetch_day, _ in cases]
    )
    classified_df = classify_captures(
        captures.selectExpr("*", "1 as verdict", "2 as address"), intervals
    )
    assert to_multiset(
        classified_df, "url fetched_at address verdict kept"
    ) == to_multiset(
        (url, day(fetch_day), 2, verdict, verdict != "block")
        for url, fetch_day, verdict in cases
    )
    assert "Python" not in get_physical_plan(classified_df)


def test_matches_list_replay_with_skewed_host(spark, no_broadcasts):
    rng = random.Random(2)
    patterns_most_specific_first = "m.hot.example/a m.hot.example hot.example/a/b hot.example/a hot.example example".split()
    entries = [
        (
            pattern,
            rng.choice(ACTIONS),
            start,
            rng.choice([None, start + rng.randrange(6)]),
        )
        for pattern in patterns_most_specific_first
        for start in rng.sample(range(100), 15)
    ]
    hosts = ["hot.example"] * 3 + ["m.hot.example", "cold.example", "elsewhere.test"]
    captures = [
        (rng.choice(hosts) + rng.choice(["", "/a", "/a/b/c", "/b"]), rng.randrange(110))
        for _ in range(900)
    ]

    def classify_by_replay(url: str, fetch_day: int) -> tuple:
        for pattern in patterns_most_specific_first:
            history = [
                entry
                for entry in entries
                if entry[0] == pattern and entry[2] <= fetch_day
            ]
            if history and f".{pattern}/" in f".{url}/":
                _, action, _, expiry = max(history, key=lambda entry: entry[2])
                if action != "remove" and (expiry is None or fetch_day < expiry):
                    return action, pattern
        return "unlisted", None

    rows = [(url, day(fetch_day)) for url, fetch_day in captures]
    classified_df = classify_captures(
        create_df(spark, CAPTURES_SCHEMA, rows), intervals_of(spark, *entries)
    )
    expected = [
        (url, day(fetch_day), *classify_by_replay(url, fetch_day))
        for url, fetch_day in captures
    ]
    assert to_multiset(classified_df, "url fetched_at verdict pattern") == to_multiset(
        expected
    )


def test_empty_tables(spark):
    captures = create_df(spark, CAPTURES_SCHEMA, [("http://a.example", day(1))])
    assert to_multiset(
        classify_captures(captures, intervals_of(spark)), "verdict"
    ) == to_multiset([("unlisted",)])
    assert (
        classify_captures(
            captures.limit(0), intervals_of(spark, ("a.example", "block", 0, None))
        ).count()
        == 0
    )
