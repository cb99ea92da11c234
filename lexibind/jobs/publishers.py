"""Jobs for journals and their publishers. They process all stored rows, regardless of source registry settings."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lexibind.operators.coding import DEFAULT_RUN_TIME, Coding, Scope
from lexibind.operators.organisations import code_mentions
from lexibind.operators.publishers import (
    PUBLISHER_MENTION_FILTER,
    code_journals,
    copy_publishers,
    build_publisher_lookup,
)
from lexibind.operators.queues import QUEUE_FILTER_BY_TABLE, aggregate_unmatched_values
from lexibind.operators.records import OBJECT_KEY
from lexibind.operators.vocabulary import Vocabulary
from lexibind.session import run_concurrently
from lexibind.sources.scratch import owns_scratch
from lexibind.sources.store import Store


@owns_scratch
def code_journal_publishers(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Look up the publishers of pending journal records and upsert the matches. Returns the whole table."""
    store = Store(spark, data_dir, store_dir)
    pending = store.read("journal_details").filter(Scope.PENDING)
    matched = code_journals(pending, Coding(Vocabulary(store.read), run_time)).filter(
        "coded_on is not null"
    )
    with store.release() as release:
        release.keep_copy("journal_details")
        release.merge("journal_details", matched, key=["id"])
    return store.read("journal_details").drop("added_on")


@owns_scratch
def apply_publishers_to_objects(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Code pending journals and propagate publishers to pending objects and publisher identifiers.

    Returns all objects and publisher identifiers.
    """
    store = Store(spark, data_dir, store_dir)
    coding = Coding(Vocabulary(store.read), run_time)
    targets = store.read("org_mentions").filter(PUBLISHER_MENTION_FILTER)
    with store.release() as release:
        journals = release.overwrite(
            "journal_details", code_journals(store.read("journal_details"), coding)
        )
        updated = copy_publishers(targets, build_publisher_lookup(journals), coding)
        queue_entries = aggregate_unmatched_values(journals, "journal_details")
        written, _ = run_concurrently(
            spark,
            [
                partial(
                    release.replace, "org_mentions", updated, PUBLISHER_MENTION_FILTER
                ),
                partial(
                    release.replace,
                    "review_queue",
                    queue_entries,
                    QUEUE_FILTER_BY_TABLE["journal_details"],
                ),
            ],
        )
    return written.select(
        "id",
        "data_source_id",
        "source_table",
        "sd_oid",
        "org_name",
        "org_id",
        "ror_id",
        "coded_on",
    )


@owns_scratch
def recode_publishers(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Recode all publishers from the catalogue and propagate them with preferred names and ROR ids.

    Returns the objects and publisher identifiers of articles. Rows without a journal record are left unchanged.
    """
    store = Store(spark, data_dir, store_dir)
    coding = Coding(Vocabulary(store.read), run_time, Scope.ALL)
    targets = store.read("org_mentions").filter(PUBLISHER_MENTION_FILTER)
    with store.release() as release:
        journals = release.overwrite(
            "journal_details", code_journals(store.read("journal_details"), coding)
        )
        publishers = build_publisher_lookup(journals)
        article_mentions = copy_publishers(
            publishers.matched(targets, *OBJECT_KEY), publishers, coding
        )
        recoded = code_mentions(article_mentions, coding).unionByName(
            publishers.unmatched(targets, *OBJECT_KEY)
        )
        written = release.replace("org_mentions", recoded, PUBLISHER_MENTION_FILTER)
    return publishers.matched(written, *OBJECT_KEY).select(
        "id", "source_table", "org_name", "org_id", "ror_id", "coded_on"
    )
