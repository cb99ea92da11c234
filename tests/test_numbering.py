"""Tests for distributed ID generation and running totals, checked against plain Python."""

import random
from collections import Counter

from pyspark.sql import functions as F

from lexibind.operators.numbering import get_max_id, with_running_totals, with_new_ids
from tests.support import to_multiset, create_df, settings


def test_new_ids_are_unique_and_do_not_depend_on_partitioning(spark):
    df = spark.range(30_000).selectExpr("id % 20000 as value")
    results = [
        to_multiset(with_new_ids(df.repartition(n), F.lit(2**40)), "id value")
        for n in (1, 7)
    ]
    ids = {row_id for row_id, _ in results[0]}
    assert results[0] == results[1]
    assert len(ids) == 30_000
    assert min(ids) > 2**40


def test_new_ids_for_empty_table_are_positive(spark):
    assert (
        with_new_ids(spark.range(1).toDF("value"), get_max_id(spark.range(0)))
        .first()
        .id
        > 0
    )


def test_running_totals_accumulate_across_range_partitions(spark):
    rng = random.Random(0)
    rows = [
        (rng.choice(["hot"] * 5 + [None, None, "a", str(n)]), n, rng.randint(0, 9))
        for n in range(2000)
    ]
    counts, sums, expected = Counter(), Counter(), []
    for group, position, value in reversed(rows):
        counts[group] += 1
        sums[group] += value
        expected.append((group, position, value, counts[group], sums[group]))
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        totals_df = with_running_totals(
            create_df(spark, "name string, position int, value int", rows),
            within=["name"],
            order=[F.desc("position")],
            totals={"number": F.lit(1), "total": F.col("value")},
        )
        assert to_multiset(totals_df) == to_multiset(expected)
