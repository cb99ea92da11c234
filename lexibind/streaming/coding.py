"""Streaming jobs that code each incoming row independently and append it to a table."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexibind.jobs.organisations import MENTION_COLUMNS
from lexibind.operators.coding import DEFAULT_RUN_TIME, Coding
from lexibind.operators.numbering import get_max_id, with_new_ids
from lexibind.operators.organisations import code_mentions
from lexibind.operators.topics import assign_headings, extract_diseases
from lexibind.sources.scratch import owns_scratch
from lexibind.sources.store import Release
from lexibind.streaming.feed import AVAILABLE_NOW, Feed, Pace

# Progress marker for the highest condition id, which avoids a full scan of the conditions in each micro-batch.
LAST_CONDITION_ID_KEY = "last condition id"


@owns_scratch
def stream_code_organisations(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    pace: Pace = AVAILABLE_NOW,
    vocabulary_dir: str | None = None,
) -> DataFrame:
    """Code organisation names as they arrive, appending each row exactly once. Returns the coded table."""
    feed = Feed(spark, data_dir, store_dir, pace, vocabulary_dir)

    def append_coded(release: Release, mentions_df: DataFrame) -> None:
        release.keep_columns("org_mentions", mentions_df.schema)
        release.append(
            "org_mentions", code_mentions(mentions_df, Coding(feed.edition(), run_time))
        )

    feed.publish(
        "code_organisations",
        feed.arrivals("org_mentions"),
        append_coded,
        fills=["org_mentions"],
    )
    return feed.store.read("org_mentions").select(*MENTION_COLUMNS)


@owns_scratch
def stream_route_topics(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    pace: Pace = AVAILABLE_NOW,
    vocabulary_dir: str | None = None,
) -> DataFrame:
    """Route incoming disease keywords to ``study_conditions``; code the rest and append them to ``topics``.

    Both appends are published in the same release. Returns the union of both tables with a ``destination`` column.
    """
    feed = Feed(spark, data_dir, store_dir, pace, vocabulary_dir)

    def route_batch(release: Release, topics_df: DataFrame) -> None:
        coding = Coding(feed.edition(), run_time)
        remaining_df, diseases_df = extract_diseases(topics_df, coding)
        last_id = release.marks.get(LAST_CONDITION_ID_KEY)
        max_id = (
            get_max_id(release.read("study_conditions"))
            if last_id is None
            else F.lit(last_id)
        )
        appended_df = release.append(
            "study_conditions", with_new_ids(diseases_df, max_id)
        )
        release.marks[LAST_CONDITION_ID_KEY] = (
            appended_df.agg(F.max("id")).first()[0] or last_id
        )
        release.keep_columns("topics", topics_df.schema)
        release.append("topics", assign_headings(remaining_df, coding))

    def read_routed(
        table: str, topic_id_col: str, code_col: str, term_col: str
    ) -> DataFrame:
        return feed.store.read(table, with_lineage=True).select(
            F.lit(table).alias("destination"),
            F.col(topic_id_col).alias("topic_id"),
            "data_source_id",
            "original_value",
            F.col(code_col).alias("code"),
            F.col(term_col).alias("term"),
            "coded_on",
        )

    feed.publish(
        "route_topics",
        feed.arrivals("topics"),
        route_batch,
        fills=["topics", "study_conditions"],
    )
    conditions_df = read_routed("study_conditions", "origin_id", "icd_code", "icd_name")
    return conditions_df.union(read_routed("topics", "id", "mesh_code", "mesh_value"))
