"""Tests that approximate aggregations stay within their stated error bounds."""

import random
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from lexibind.curation.backlog import (
    estimate_coding_delay,
    estimate_frequent_unmatched,
    estimate_queue_sizes,
)
from tests.support import EARLIER, to_multiset, make_records, settings
from tests.vocabularies import VOCABULARIES


def test_queue_sizes(spark, tables):
    rng = random.Random(0)
    rows = [
        (rng.randint(1, 2), "study_people", f"name {rng.randint(1, 40_000)}")
        for _ in range(80_000)
    ]
    rows += [(3, "data_objects", name) for name in ("", "a", "A", "a ", "a", "name 1")]
    names_by_group = defaultdict(list)
    for source, table, name in rows:
        for group in [("source", str(source)), ("table", table), ("all", "all")]:
            names_by_group[group].append(name)
    excluded_rows = [(4, "data_objects", "ACME"), (4, "data_objects", None)]
    mentions = make_records(
        "data_source_id source_table org_name", *rows, *excluded_rows
    )
    estimates = estimate_queue_sizes(
        spark, tables(org_mentions=mentions, **VOCABULARIES)
    ).collect()
    assert to_multiset(row[:3] for row in estimates) == to_multiset(
        (*group, len(names)) for group, names in names_by_group.items()
    )
    for row in estimates:
        assert row.n_names == pytest.approx(len(set(names_by_group[row[:2]])), rel=0.05)


def test_empty_queue_returns_zero_grand_total(spark, tables):
    assert to_multiset(estimate_queue_sizes(spark, tables())) == to_multiset(
        [("all", "all", 0, 0)]
    )


@pytest.mark.parametrize("n_rare", [0, 120_000])
def test_frequent_keywords(spark, tables, n_rare):
    keywords = [
        f"word {rank}" for rank in range(1, 60) for _ in range(n_rare // 20 // rank + 1)
    ]
    keywords += [""] * (n_rare // 100 + 1) + [f"rare {i}" for i in range(n_rare)]
    random.Random(0).shuffle(keywords)
    values = [*(keyword.upper() for keyword in keywords), None, "Aspirin"]
    for part in range(4):
        tables(
            topics=[
                {"source_table": "study_topics", "original_value": value}
                for value in values[part::4]
            ]
        )
    estimates = estimate_frequent_unmatched(spark, tables(**VOCABULARIES)).collect()
    counts, total = Counter(keywords), len(keywords)
    assert {row.keyword for row in estimates} >= {
        keyword for keyword, n in counts.items() if n >= 0.002 * total
    }
    for keyword, n_estimate, n_total in estimates:
        assert n_total == total
        assert counts[keyword] >= 0.001 * total
        assert abs(n_estimate - counts[keyword]) <= 0.001 * total


def test_coding_delays_ignore_session_time_zone(spark, tables):
    rng = random.Random(0)
    delays = {
        1: [timedelta(days=rng.expovariate(0.02)) for _ in range(20_000)],
        2: [timedelta(seconds=1.9)],
    }
    rows = [
        (source, EARLIER - delay, EARLIER)
        for source in delays
        for delay in delays[source]
    ]
    rows += [
        (3, None, EARLIER),
        (3, EARLIER, None),
        (3, EARLIER + timedelta(microseconds=1), EARLIER),
    ]
    data_dir = tables(
        study_conditions=make_records("data_source_id added_on coded_on", *rows)
    )
    with settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        estimates = estimate_coding_delay(spark, data_dir).collect()
    assert {row.data_source_id for row in estimates} == delays.keys()
    for source, _, n_rows, max_delay, *quantiles in estimates:
        seconds = [delay // timedelta(seconds=1) for delay in delays[source]]
        assert (n_rows, max_delay) == (len(seconds), max(seconds))
        for probability, value in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert value in seconds
            assert (
                sum(other < value for other in seconds) / n_rows <= probability + 0.01
            )
            assert (
                sum(other <= value for other in seconds) / n_rows >= probability - 0.01
            )
