"""Exact and sketch-based reports on the size, distribution and age of the coding backlog."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexibind.operators.numbering import with_running_totals
from lexibind.operators.organisations import find_unmatched_mentions
from lexibind.operators.queues import HAS_QUEUED_ROLE
from lexibind.operators.vocabulary import Vocabulary
from lexibind.sources.schemas import CODED_TABLES, with_source_table
from lexibind.sources.scratch import owns_scratch
from lexibind.sources.store import Store
from lexibind.sources.tables import union_tables

# 2 ** 14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14

# Frequent keywords make up at least 0.15% of the backlog. Tracking 20,000 bounds count error at 0.011% of the backlog.
MIN_FREQUENT_FRACTION = 0.0015
MAX_TRACKED_KEYWORDS = 20_000
SKETCH_MERGE_GROUPS = 256

# Quantile rank error is at most 0.1% of the row count.
QUANTILE_ACCURACY = 1000
QUANTILES = {"p50_seconds": 0.5, "p90_seconds": 0.9, "p99_seconds": 0.99}


@owns_scratch
def rank_review_backlog(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rank unmatched organisation names by descending row count, with their cumulative share of the backlog."""
    store = Store(spark, data_dir, store_dir)
    name_counts = (
        find_unmatched_mentions(
            store.read("org_mentions").filter(HAS_QUEUED_ROLE), Vocabulary(store.read)
        )
        .groupBy("match_name")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("data_source_id").alias("n_sources"),
        )
    )
    ranked = with_running_totals(
        name_counts,
        within=[],
        order=[F.desc("n_rows"), F.asc("match_name")],
        totals={"priority": F.lit(1), "n_cleared": F.col("n_rows")},
    )
    total_rows = ranked.agg(F.sum("n_rows")).scalar()
    return ranked.withColumn("cumulative_share", F.col("n_cleared") / total_rows).drop(
        "n_cleared"
    )


@owns_scratch
def estimate_queue_sizes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate the number of distinct organisation names awaiting review per source, per table and overall.

    Only one small sketch per source and table is shuffled, and the totals are unions of those sketches.
    """
    store = Store(spark, data_dir, store_dir)

    def build_grouping_key(breakdown: str, label: Column) -> Column:
        return F.struct(
            F.lit(breakdown).alias("breakdown"), label.cast("string").alias("label")
        )

    # Hash the names first, because the sketch ignores empty strings.
    sketches = (
        find_unmatched_mentions(store.read("org_mentions"), Vocabulary(store.read))
        .groupBy("data_source_id", "source_table")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg(F.xxhash64("org_name"), DISTINCT_SKETCH_BITS).alias(
                "names"
            ),
        )
    )
    overall_key = build_grouping_key("all", F.lit("all"))
    grouping_keys = F.array(
        build_grouping_key("source", F.col("data_source_id")),
        build_grouping_key("table", F.col("source_table")),
        overall_key,
    )
    default_overall_row = spark.range(1).select(F.inline(F.array(overall_key)))
    return (
        union_tables(
            [
                sketches.select(F.inline(grouping_keys), "n_rows", "names"),
                default_overall_row,
            ]
        )
        .groupBy("breakdown", "label")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("names")).alias("n_names"),
        )
        .fillna(0)
    )


@owns_scratch
def estimate_frequent_unmatched(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate the most frequent unmatched keywords (heavy hitters) in a single pass.

    Tasks shuffle frequent-item sketches instead of keywords. The sketches are merged in a two-level aggregation.
    """
    store = Store(spark, data_dir, store_dir)
    uncoded = store.read("topics").filter(
        "mesh_code is null and original_value is not null"
    )
    max_candidates = int(2 / MIN_FREQUENT_FRACTION)
    return (
        uncoded.withColumn("keyword", F.lower("original_value"))
        .transform(Vocabulary(store.read).heading_by_entry.unmatched, "keyword")
        .groupBy(F.spark_partition_id() % SKETCH_MERGE_GROUPS)
        .agg(
            F.count("*").alias("n_rows"),
            F.expr(f"approx_top_k_accumulate(keyword, {MAX_TRACKED_KEYWORDS})").alias(
                "sketch"
            ),
        )
        # Without a grouping key, empty input would produce an empty sketch, which Spark cannot read.
        .groupBy(F.lit("all"))
        .agg(
            F.sum("n_rows").alias("n_total"),
            F.expr(f"approx_top_k_combine(sketch, {MAX_TRACKED_KEYWORDS})").alias(
                "sketch"
            ),
        )
        .select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {max_candidates})")),
            "n_total",
        )
        .toDF("keyword", "n_estimate", "n_total")
        .filter(F.col("n_estimate") >= MIN_FREQUENT_FRACTION * F.col("n_total"))
    )


@owns_scratch
def estimate_coding_delay(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Estimate import-to-coding latency percentiles, in seconds, per source and table."""
    store = Store(spark, data_dir, store_dir)
    return (
        union_tables(
            with_source_table(store.read(table), table) for table in CODED_TABLES
        )
        .filter(F.col("coded_on") >= F.col("added_on"))
        .withColumn("seconds", (F.col("coded_on") - F.col("added_on")).cast("bigint"))
        .groupBy("data_source_id", "source_table")
        .agg(
            F.count("*").alias("n_rows"),
            F.max("seconds").alias("max_seconds"),
            F.percentile_approx(
                "seconds", list(QUANTILES.values()), QUANTILE_ACCURACY
            ).alias("quantiles"),
        )
        .withColumns(
            {name: F.col("quantiles")[index] for index, name in enumerate(QUANTILES)}
        )
        .drop("quantiles")
    )
