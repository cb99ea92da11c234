"""Streaming jobs that match related rows, regardless of the delay between their arrivals.

Both avoid stream-stream joins, which would keep every row in state and emit every pair of rows for a key.
Instead, they incrementally aggregate each key into one small state row.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexibind.functions.measures import min_struct
from lexibind.operators.coding import Coding, Scope
from lexibind.operators.lookup import Lookup
from lexibind.operators.organisations import resolve_aliases
from lexibind.operators.publishers import code_journals
from lexibind.operators.records import OBJECT_KEY, STUDY_KEY, data_objects
from lexibind.operators.roles import (
    STUDY_ORGANISATION_KEY,
    get_first_pairs,
    filter_to_stored_studies,
)
from lexibind.operators.vocabulary import Vocabulary
from lexibind.session import run_concurrently
from lexibind.sources.scratch import owns_scratch, stage
from lexibind.sources.store import Release
from lexibind.sources.tables import union_tables
from lexibind.streaming.feed import AVAILABLE_NOW, Feed, Pace, prefilter_by_batch_keys


@owns_scratch
def stream_merge_roles(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    vocabulary_dir: str | None = None,
) -> DataFrame:
    """Match sponsor and funder rows for the same organisation and study, and return the pairs to merge.

    State holds the minimum row ID per role. A late-arriving row with a smaller ID updates the pair.
    """
    feed = Feed(spark, data_dir, store_dir, pace, vocabulary_dir)
    studies_df = stage(feed.static.read("studies").select(*STUDY_KEY).orderBy("sd_sid"))

    def upsert_role_merges(release: Release, pairs_df: DataFrame) -> None:
        pairs_df = stage(pairs_df)
        merges_df = filter_to_stored_studies(
            pairs_df, prefilter_by_batch_keys(pairs_df, studies_df, "sd_sid")
        )
        release.merge("role_merges", merges_df, key=STUDY_ORGANISATION_KEY)

    def build_pair_stream(vocabulary: Vocabulary) -> DataFrame:
        return get_first_pairs(
            resolve_aliases(feed.arrivals("org_mentions"), Coding(vocabulary))
        )

    feed.publish_coded("merge_roles", build_pair_stream, upsert_role_merges)
    return feed.store.read("role_merges").select(
        "sponsor_row_id", "funder_row_id", *STUDY_KEY, "org_id"
    )


@owns_scratch
def stream_publishers_to_objects(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    pace: Pace = AVAILABLE_NOW,
    vocabulary_dir: str | None = None,
) -> DataFrame:
    """Enrich pending objects with their journal records' publisher, regardless of arrival order, and return them.

    State holds the publisher and up to two object IDs per key, so nearly every row is resolved without a lookup.
    """
    feed = Feed(spark, data_dir, store_dir, pace, vocabulary_dir)

    def build_publisher_stream(vocabulary: Vocabulary) -> DataFrame:
        journals_df = code_journals(
            feed.arrivals("journal_details").filter("sd_oid is not null"),
            Coding(vocabulary),
        )
        pending_df = data_objects(feed.arrivals("org_mentions")).filter(
            f"{Scope.PENDING} and sd_oid is not null"
        )
        objects_df = pending_df.select("id", *OBJECT_KEY)
        grouped = union_tables(
            [journals_df.select(*OBJECT_KEY, "publisher_id", "publisher"), objects_df]
        ).groupBy(*OBJECT_KEY)
        state_df = grouped.agg(
            min_struct("publisher_id", "publisher").alias("first"),
            F.count_if(F.isnull("id")).alias("n_journal_rows"),
            F.count("id").alias("n_objects"),
            F.array_distinct(F.array(F.min("id"), F.max("id"))).alias("object_ids"),
        )
        return union_tables([objects_df, state_df])

    feed.publish_coded(
        "publishers_to_objects", build_publisher_stream, _update_object_publishers
    )
    return feed.store.read("object_publishers")


def _update_object_publishers(release: Release, batch: DataFrame) -> None:
    """Upsert the publisher of every object under an updated key. Only keys with over two objects need a lookup."""
    batch = stage(batch)
    journal_cols = ["first.*", "n_journal_rows"]
    new_objects_df = batch.filter("id is not null").select("id", *OBJECT_KEY)
    changed_df = batch.filter("n_journal_rows > 0 and n_objects > 0")
    updates_df = changed_df.filter("n_objects <= 2").select(
        F.explode("object_ids").alias("id"), *OBJECT_KEY, *journal_cols
    )
    if not (
        overflow_df := changed_df.filter("n_objects > 2").select(
            *OBJECT_KEY, *journal_cols
        )
    ).isEmpty():
        objects_df = prefilter_by_batch_keys(
            overflow_df, release.read("pending_objects"), "sd_oid"
        ).union(new_objects_df)
        matched_df = Lookup(overflow_df, *OBJECT_KEY).attach(
            objects_df, *OBJECT_KEY, name="journals", how="inner"
        )
        updates_df = updates_df.union(
            matched_df.select("id", *OBJECT_KEY, "journals.*")
        )
    run_concurrently(
        batch.sparkSession,
        [
            partial(release.append, "pending_objects", new_objects_df),
            partial(release.merge, "object_publishers", updates_df, key=["id"]),
        ],
    )
