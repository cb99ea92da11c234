"""Distributed row ids and running totals that never process a whole table or group in a single task."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lexibind.operators.lookup import Lookup
from lexibind.session import get_shuffle_partitions
from lexibind.sources.scratch import stage

ID_BUCKETS = 8192


def get_max_id(df: DataFrame) -> Column:
    """Return the maximum ``id`` in ``df`` as a scalar subquery, or 0 if there is none."""
    return F.coalesce(df.agg(F.max("id")).scalar(), F.lit(0))


def shift_ids(df: DataFrame, above: Column) -> DataFrame:
    """Offset the ids to start at ``above + 1``, preserving their order."""
    return df.withColumn("id", F.col("id") - df.agg(F.min("id")).scalar() + above + 1)


def renumber(df: DataFrame, above: Column, order: list[Column]) -> DataFrame:
    """Assign consecutive ids sorted by ``order``, starting at ``above + 1``."""
    numbered = with_running_totals(df, [], order, {"_number": F.lit(1)})
    return numbered.withColumn("id", F.col("_number") + above).drop("_number")


def with_new_ids(df: DataFrame, above: Column) -> DataFrame:
    """Assign each row a unique ``id`` greater than ``above``.

    Rows are hashed into buckets, and bucket k assigns the id offsets equal to k modulo ``ID_BUCKETS``. Buckets
    need no coordination, the ids of a large table are almost dense, and the assignment is deterministic.
    """
    row_hash = F.xxhash64(*df.columns)
    bucket = F.pmod(row_hash, ID_BUCKETS)
    index_in_bucket = (
        F.row_number().over(Window.partitionBy(bucket).orderBy(row_hash)).cast("bigint")
        - 1
    )
    return df.withColumn("id", index_in_bucket * ID_BUCKETS + bucket).withColumn(
        "id", F.col("id") + above + 1
    )


def fill_missing_ids(df: DataFrame, above: Column) -> DataFrame:
    """Assign new ids to rows with a null ``id``. The other rows are not shuffled."""
    return df.filter("id is not null").unionByName(
        with_new_ids(df.filter("id is null"), above)
    )


def with_running_totals(
    df: DataFrame, within: list[str], order: list[Column], totals: Mapping[str, Column]
) -> DataFrame:
    """Add a per-group cumulative sum column for each name and expression in ``totals``.

    Groups are defined by ``within``, which may be empty, and ``order`` must have no ties in a group. Rows are
    range-partitioned, so a large group spans many partitions. Each partition is summed independently, then a
    group that continues from earlier partitions is offset by their totals: at most one such group per partition.
    """
    partitioned = stage(
        df.repartitionByRange(*within, *order).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_group": F.struct(F.lit(0).alias("_all"), *within),
                **totals,
            }
        )
    )
    offset_window = (
        Window.partitionBy("_group")
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = (
        partitioned.groupBy("_group", "_range")
        .agg(*(F.sum(name).alias(name) for name in totals))
        .withColumns({name: F.sum(name).over(offset_window) for name in totals})
        .dropna(how="all", subset=list(totals))
    )
    running_window = (
        Window.partitionBy("_group", "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    one_range_per_task = partitioned.repartitionById(
        get_shuffle_partitions(df.sparkSession), "_range"
    )
    partial_sums = one_range_per_task.withColumns(
        {name: F.sum(name).over(running_window) for name in totals}
    )
    return (
        Lookup(offsets, "_group", "_range")
        .attach(partial_sums, "_group", "_range", name="_carried")
        .withColumns(
            {
                name: F.col(name) + F.coalesce(f"_carried.{name}", F.lit(0))
                for name in totals
            }
        )
        .drop("_group", "_range", "_carried")
    )
