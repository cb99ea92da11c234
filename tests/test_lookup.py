"""Tests that broadcast and salted lookup joins return the same rows and avoid partition skew."""

import pytest
from pyspark.sql import functions as F

from lexibind.operators.lookup import BROADCAST_LIMIT_SETTING, Lookup
from tests.support import (
    to_multiset,
    create_df,
    largest_partition_share,
    get_physical_plan,
    settings,
)

LOOKUP_ROWS = [(1, "one"), (2, "two"), (2, "second"), (3, None), (None, "nobody")]


def get_skewed_key(row_id):
    """Return a skewed join key: 2 for a third of the rows and null for another third."""
    return [2, None, row_id % 7][row_id % 3]


@pytest.mark.parametrize(
    ("limit", "join"), [("1000000", "BroadcastHashJoin"), ("0", "SortMergeJoin")]
)
def test_all_join_types_match_brute_force(spark, limit, join):
    rows = [(row_id, get_skewed_key(row_id)) for row_id in range(3000)]
    df = create_df(spark, "id bigint, wanted int", rows)
    matches = {
        row: [
            (value,) for key, value in LOOKUP_ROWS if key is not None and key == row[1]
        ]
        for row in rows
    }
    with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
        lookup = Lookup(
            create_df(spark, "key bigint, value string", LOOKUP_ROWS), "key"
        )
        joined_df = lookup.attach(df, "wanted", name="hit")
        assert join in get_physical_plan(joined_df)
        assert to_multiset(joined_df) == to_multiset(
            (*row, match) for row in rows for match in matches[row] or [None]
        )
        assert to_multiset(lookup.matched(df, "wanted")) == to_multiset(
            row for row in rows if matches[row]
        )
        assert to_multiset(lookup.unmatched(df, "wanted")) == to_multiset(
            row for row in rows if not matches[row]
        )


def test_smallest_selects_one_whole_row_per_key_with_nulls_last(spark):
    entries = [
        (1, None, "a"),
        (1, 5, None),
        (1, 5, "z"),
        (1, 6, "a"),
        (2, None, None),
        (3, 1, "😀"),
        (3, 1, "ﬁ"),
    ]
    df = create_df(spark, "key int, number int, text string", entries)
    lookup = Lookup.smallest(df, "key", payload=["number", "text"])
    assert to_multiset(lookup.rows) == to_multiset(
        [(1, 5, "z"), (2, None, None), (3, 1, "ﬁ")]
    )


@pytest.mark.parametrize("hot_key", ["7", "null"])
def test_salting_distributes_hot_key_evenly(spark, no_broadcasts, hot_key):
    df = spark.range(200_000).selectExpr(
        "id", f"if(id % 2 = 0, {hot_key}, id) as wanted"
    )
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"},
    ):
        joined_df = Lookup(spark.range(1000).toDF("key"), "key").attach(
            df, "wanted", name="hit"
        )
        assert largest_partition_share(joined_df) < 0.06


@pytest.mark.parametrize(
    "extra",
    ["map('a', id) as tags", "struct(parse_json('[1]')) as nested", "id as `meta.url`"],
)
def test_salting_supports_complex_types_and_dotted_column_names(
    spark, no_broadcasts, extra
):
    df = spark.range(2000).selectExpr("id % 2 as wanted", extra)
    matched_df = Lookup(spark.range(1).toDF("key"), "key").matched(df, "wanted")
    assert (matched_df.columns, matched_df.count()) == (df.columns, 1000)


def test_broadcast_threshold_applies_to_exploded_lookup_size(spark):
    lookup_df = spark.range(1).select(
        F.explode(F.sequence(F.lit(1), F.lit(10_000))).alias("key")
    )
    for limit, join in [("100000", "SortMergeJoin"), ("10000000", "BroadcastHashJoin")]:
        with settings(spark, {BROADCAST_LIMIT_SETTING: limit}):
            assert join in get_physical_plan(
                Lookup(lookup_df, "key").matched(spark.range(10), "id")
            )


def test_preserves_columns_that_collide_with_internal_names(spark, no_broadcasts):
    names = [
        "_salt",
        "_lookup_key",
        "_LOOKUP_KEY_0",
        "_lookup_key_0_",
        "_lookup_salt_of_row",
        "_lookup_salt_of_entry",
    ]
    df = spark.range(3).withColumns(dict.fromkeys(names, F.lit("mine")))
    unmatched_df = Lookup(spark.range(2).toDF("key"), "key").unmatched(df, "id")
    assert (unmatched_df.columns, to_multiset(unmatched_df)) == (
        df.columns,
        to_multiset([(2, *["mine"] * len(names))]),
    )


def test_duplicate_rows_stay_distributed_across_partitions(spark, no_broadcasts):
    df = spark.range(0, 50_000, numPartitions=16).selectExpr(
        "7 as wanted", "'the same text' as text"
    )
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "64"},
    ):
        assert (
            largest_partition_share(
                Lookup(spark.range(9).toDF("key"), "key").matched(df, "wanted")
            )
            < 0.2
        )
