"""Streaming aggregations that count the values the current vocabularies can and cannot code.

A row may arrive months after its import time and must still be counted, so there is no watermark. The state holds one
small row per distinct value. A vocabulary release also updates the counts of earlier rows, so the result does not
depend on whether a row arrived before or after it.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexibind.functions.measures import percent
from lexibind.operators.coding import Scope
from lexibind.operators.vocabulary import Vocabulary
from lexibind.sources.scratch import owns_scratch
from lexibind.streaming.feed import AVAILABLE_NOW, Feed, Pace
from lexibind.streaming.tallies import LiveReport


@owns_scratch
def stream_review_queue(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    vocabulary_dir: str | None = None,
) -> DataFrame:
    """Maintain running counts of incoming keywords with no MeSH heading. Returns the review queue.

    A keyword is removed once a vocabulary release gives it a heading, and is restored with its full count if that is
    withdrawn. Rows already marked as coded without a heading stay queued, since coding will not reprocess them.
    """
    feed = Feed(spark, data_dir, store_dir, pace, vocabulary_dir)
    report = LiveReport(
        "live_topic_queue",
        "topic_tallies",
        _build_keyword_queue,
        key=("data_source_id", "topic_value"),
    )
    counts_df = (
        feed.arrivals("topics")
        .filter("mesh_code is null")
        .withColumnRenamed("original_value", "topic_value")
        .groupBy(report.tally_key)
        .agg(
            _aggregate_occurrences("true").alias("all_rows"),
            _aggregate_occurrences(f"not ({Scope.PENDING})").alias("stamped_rows"),
        )
    )
    return report.keep_current(feed, counts_df)


@owns_scratch
def stream_weekly_coverage(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    vocabulary_dir: str | None = None,
) -> DataFrame:
    """Track the percentage of places whose country can be coded, per source and import week. Returns all weeks."""
    feed = Feed(spark, data_dir, store_dir, pace, vocabulary_dir)
    report = LiveReport(
        "weekly_coverage",
        "country_tallies",
        _compute_weekly_coverage,
        ("data_source_id", "week_start"),
        ("match_name",),
    )
    counts_df = (
        feed.arrivals("study_places")
        .filter("added_on is not null")
        .withColumn(
            "week_start",
            F.trunc(F.col("added_on").cast("date"), "week").cast("timestamp_ntz"),
        )
        .withColumn(
            "match_name", F.when(F.isnull("country_id"), F.lower("country_name"))
        )
        .groupBy(report.tally_key)
        .agg(F.count("*").alias("n_rows"), F.count("country_id").alias("n_with_id"))
    )
    return report.keep_current(feed, counts_df)


def _aggregate_occurrences(predicate: str) -> Column:
    """Aggregate the rows matching ``predicate`` into a struct of occurrence count and first and last seen times."""
    aggs = {
        "number_of": "count(topic_value)",
        "first_seen": "min(added_on)",
        "last_seen": "max(added_on)",
    }
    return F.struct(
        *(
            F.expr(f"{agg} filter (where {predicate})").alias(name)
            for name, agg in aggs.items()
        )
    )


def _build_keyword_queue(tallies: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    return (
        vocabulary.heading_by_entry.attach(
            tallies, "lower(topic_value)", name="heading"
        )
        .withColumn(
            "queued", F.expr("if(heading.code is null, all_rows, stamped_rows)")
        )
        .withColumn(
            "deleted", F.expr("heading.code is not null and queued.number_of = 0")
        )
        .select("data_source_id", "topic_value", "queued.*", "deleted")
    )


def _compute_weekly_coverage(tallies: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    return (
        vocabulary.country_by_alias.attach(tallies, "match_name", name="country")
        .withColumn(
            "n_coded", F.expr("if(country.country_id is null, n_with_id, n_rows)")
        )
        .groupBy("data_source_id", "week_start")
        .agg(F.sum("n_rows").alias("n_rows"), F.sum("n_coded").alias("n_coded"))
        .withColumn("pct", percent("n_coded", "n_rows"))
    )
