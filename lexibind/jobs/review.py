"""Jobs that queue unmatched values for manual review and apply curator approvals.

The queue jobs count the values an incremental run would leave unmatched, without modifying the coded tables.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexibind.operators.coding import DEFAULT_RUN_TIME, Coding
from lexibind.operators.lookup import Lookup
from lexibind.operators.organisations import code_mentions, resolve_aliases
from lexibind.operators.places import code_places
from lexibind.operators.publishers import code_journals
from lexibind.operators.queues import QUEUE_FILTER_BY_TABLE, aggregate_unmatched_values
from lexibind.operators.topics import assign_headings, move_and_code_diseases
from lexibind.operators.vocabulary import Vocabulary
from lexibind.plans.planning import Plan
from lexibind.sources.scratch import owns_scratch
from lexibind.sources.store import Store
from lexibind.sources.tables import union_tables

# The qualifier_id assigned to curator-approved aliases.
APPROVED_ALIAS = 2

# Selects the org_mentions rows eligible for matching against a new alias.
UNCODED_FILTER = "org_id is null and coded_on is null"


@owns_scratch
def queue_organisation_names(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the counts of unmatched organisation names, per source and table."""
    store = Store(spark, data_dir, store_dir)
    mentions = resolve_aliases(
        store.read("org_mentions"), Coding(Vocabulary(store.read))
    )
    return _as_organisation_queue(_rebuild_queues(store, {"org_mentions": mentions}))


@owns_scratch
def queue_publishers(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the counts of publisher names with no id after the journal catalogue lookup."""
    store = Store(spark, data_dir, store_dir)
    journals = code_journals(
        store.read("journal_details"), Coding(Vocabulary(store.read))
    )
    return _as_organisation_queue(_rebuild_queues(store, {"journal_details": journals}))


@owns_scratch
def queue_place_names(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the counts of unmatched country and city names, per source and table."""
    store = Store(spark, data_dir, store_dir)
    places = code_places(store.read("study_places"), Coding(Vocabulary(store.read)))
    return _rebuild_queues(store, {"study_places": places})


@owns_scratch
def queue_topics_and_conditions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Rebuild and return the counts of unmatched keywords and conditions, per source."""
    store = Store(spark, data_dir, store_dir)
    coding = Coding(Vocabulary(store.read))
    topics, conditions = move_and_code_diseases(
        store.read("topics"), store.read("study_conditions"), coding
    )
    queue_entries = _rebuild_queues(
        store,
        {"topics": assign_headings(topics, coding), "study_conditions": conditions},
    )
    return queue_entries.groupBy("queue_name", "data_source_id", "raw_value").agg(
        F.sum("number_of").alias("number_of")
    )


@owns_scratch
def refresh_organisation_queue(store: Store, plan: Plan) -> DataFrame:
    """Rebuild the organisation queue for the sources in ``plan`` only, and return the whole queue.

    Their entries are cleared for any table with no remaining unmatched names. Other sources are left unchanged.
    """
    mentions = store.read("org_mentions").filter(plan.sources_with())
    queue_entries = aggregate_unmatched_values(
        resolve_aliases(mentions, Coding(Vocabulary(store.read))), "org_mentions"
    )
    with store.release() as release:
        release.replace(
            "review_queue",
            queue_entries,
            f"{QUEUE_FILTER_BY_TABLE['org_mentions']} and {plan.sources_with()}",
        )
    return _as_organisation_queue(
        store.read("review_queue").filter(QUEUE_FILTER_BY_TABLE["org_mentions"])
    )


@owns_scratch
def apply_approved_aliases(
    store: Store, approvals: DataFrame, run_time: datetime = DEFAULT_RUN_TIME
) -> DataFrame:
    """Upsert ``approvals`` (``name``, ``org_id``) into the alias table, and code the matching uncoded mentions.

    Returns the newly coded rows, each with the ``new_alias`` it matched. Idempotent: reapplying the same
    approvals adds no aliases and codes no rows.
    """
    aliases = (
        approvals.select("org_id", "name", F.lit(APPROVED_ALIAS).alias("qualifier_id"))
        .dropna()
        .distinct()
    )
    uncoded = (
        store.read("org_mentions")
        .filter(UNCODED_FILTER)
        .withColumn("new_alias", F.lower("org_name"))
    )
    with store.release() as release:
        release.keep_copy("org_names")
        upserted_aliases = release.merge("org_names", aliases, key=["org_id", "name"])
        approved_names = Lookup.of_keys(
            upserted_aliases.withColumn("name", F.lower("name")), "name"
        )
        coding = Coding(Vocabulary(release.read), run_time)
        coded = code_mentions(approved_names.matched(uncoded, "new_alias"), coding)
        written = release.merge("org_mentions", coded, key=["id"])
    return written.select("id", "new_alias", "org_id", "org_name", "ror_id", "coded_on")


def _rebuild_queues(store: Store, coded_tables: dict[str, DataFrame]) -> DataFrame:
    queue_entries = union_tables(
        aggregate_unmatched_values(df, table) for table, df in coded_tables.items()
    )
    with store.release() as release:
        written = release.replace(
            "review_queue",
            queue_entries,
            " or ".join(QUEUE_FILTER_BY_TABLE[table] for table in coded_tables),
        )
    return written


def _as_organisation_queue(queue_entries: DataFrame) -> DataFrame:
    return queue_entries.drop("queue_name").withColumnRenamed("raw_value", "org_name")
