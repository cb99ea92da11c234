"""Skew-tolerant running totals and occurrence numbering for data with any number of duplicate rows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexibind.operators.lookup import Lookup
from lexibind.operators.numbering import with_running_totals
from lexibind.sources.scratch import stage


def totals_in_ranges(
    rows: DataFrame,
    within: Sequence[str],
    order: Sequence[Column],
    totals: Mapping[str, Column],
) -> DataFrame:
    """Add running ``totals`` for groups of any size. Tied rows must be interchangeable and may span many tasks."""
    salted = rows.withColumn("_origin", F.spark_partition_id())
    return with_running_totals(
        salted, list(within), [*order, F.col("_origin")], totals
    ).drop("_origin")


def find_frequent_values(
    rows: DataFrame, key: str, more_than: int = 1
) -> Lookup | None:
    """Return a lookup of non-null ``key`` values whose row count exceeds ``more_than``, or None if there are none."""
    key_counts = rows.filter(F.isnotnull(key)).groupBy(key).count()
    frequent_keys = stage(key_counts.filter(F.col("count") > more_than).select(key))
    return None if frequent_keys.isEmpty() else Lookup(frequent_keys, key)


def with_occurrence_number(
    rows: DataFrame, key: str, duplicate_keys: Lookup | None, order: Sequence[Column]
) -> DataFrame:
    """Add ``occurrence``, the 1-based row number within each ``key``. Only rows in ``duplicate_keys`` are sorted."""
    increments = {"occurrence": F.lit(1).cast("bigint")}
    if duplicate_keys is None:
        return rows.withColumns(increments)
    numbered = totals_in_ranges(
        duplicate_keys.matched(rows, key), [key], order, increments
    )
    return (
        duplicate_keys.unmatched(rows, key)
        .withColumns(increments)
        .unionByName(numbered)
    )
