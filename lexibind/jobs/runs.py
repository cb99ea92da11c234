"""Entry points for end-to-end pipeline runs. See ``lexibind.plans.run`` for the steps in a run."""

from collections.abc import Collection
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexibind.functions.measures import timestamp_literal
from lexibind.operators.coding import DEFAULT_RUN_TIME
from lexibind.operators.lookup import Lookup
from lexibind.operators.records import get_cohort_members
from lexibind.plans.deliveries import Delivery, count_deliveries
from lexibind.plans.levels import (
    ALL,
    AUDIT_ONLY,
    FULL_RECODE,
    INCREMENTAL,
    PENDING,
    TEST_COHORT,
    Levels,
)
from lexibind.plans.planning import Plan
from lexibind.plans.run import run_plan
from lexibind.plans.summary import SLICE, profile_tables, summarise_run, summarise_store
from lexibind.sources.schemas import CODED_TABLES
from lexibind.sources.scratch import owns_scratch
from lexibind.sources.store import Store

# After an organisation vocabulary update, recode all organisations and code new keywords incrementally.
AFTER_ORGANISATION_UPDATE = Levels(organisations=ALL, topics=PENDING)


@owns_scratch
def run_all_sources(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    source_ids: Collection[int] | None = None,
    levels: Levels = INCREMENTAL,
    sources_per_release: int | None = None,
) -> DataFrame:
    """Run the scheduled job for the given sources (default: all registered) and return the logged events.

    An empty list or an unknown id is rejected before anything is written.
    """
    store = Store(spark, data_dir, store_dir)
    plan = Plan.from_registry(store.read("source_parameters"), source_ids)
    event_ids = run_plan(store, plan, levels, run_time, sources_per_release)
    return store.read("coding_events").filter(
        f"event_id in ({', '.join(map(str, event_ids)) or 'null'})"
    )


@owns_scratch
def add_delivery(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Ingest delivered rows and revised vocabularies from ``data_dir``, and code the rows in the next day's run.

    The incremental run at ``run_time`` is completed first, so existing rows are coded against the vocabularies
    in effect at that time. Returns counts per source and table: the rows timestamped by each run, and
    ``n_with_ref``, the rows that retain a reference to their source file and line. This job is idempotent.
    """
    store = Store(spark, data_dir, store_dir)
    plan = Plan.from_registry(store.read("source_parameters"))
    delivery = Delivery.from_stacked(spark, data_dir)
    next_day = run_time + timedelta(days=1)
    if not count_deliveries(store) or delivery.is_new_to(store):
        run_plan(store, plan, INCREMENTAL, run_time)
    delivery.add_to(store)
    run_plan(store, plan, INCREMENTAL, next_day)
    has_import_ref = any(
        "import_ref" in store.schema(table).names for table in CODED_TABLES
    )
    count_filters = {
        "n_stamped_first": f"coded_on = {timestamp_literal(run_time)}",
        "n_stamped_second": f"coded_on = {timestamp_literal(next_day)}",
        "n_with_ref": "import_ref is not null" if has_import_ref else "false",
    }
    summary = summarise_store(store, plan, INCREMENTAL, **count_filters)
    return summary.select(*SLICE, "n_rows", "n_coded", "n_queued", *count_filters)


@owns_scratch
def run_study_sources(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Code the pending rows of every source that has studies, and return counts per source and table."""
    store = Store(spark, data_dir, store_dir)
    plan = Plan.from_registry(
        store.read("source_parameters").filter("has_study_tables")
    )
    run_plan(store, plan, INCREMENTAL, run_time)
    return summarise_run(store, plan, INCREMENTAL, run_time)


@owns_scratch
def run_object_sources(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Fully recode every source without studies, and return counts per source and table."""
    store = Store(spark, data_dir, store_dir)
    plan = Plan.from_registry(
        store.read("source_parameters").filter("has_study_tables is not true")
    )
    run_plan(store, plan, FULL_RECODE, run_time)
    return summarise_run(store, plan, FULL_RECODE, run_time)


@owns_scratch
def run_full_recode(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Recode all sources after a vocabulary update, and return the five rebuilt review queues."""
    store = Store(spark, data_dir, store_dir)
    run_plan(
        store,
        Plan.from_registry(store.read("source_parameters")),
        FULL_RECODE,
        run_time,
    )
    return store.read("review_queue")


@owns_scratch
def run_selected_families(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
    source_ids: Collection[int] | None = None,
    levels: Levels = AFTER_ORGANISATION_UPDATE,
    sources_per_release: int | None = None,
) -> DataFrame:
    """Run with a separate coding level for each data family, and return counts per source and table."""
    store = Store(spark, data_dir, store_dir)
    plan = Plan.from_registry(store.read("source_parameters"), source_ids)
    run_plan(store, plan, levels, run_time, sources_per_release)
    return summarise_run(store, plan, levels, run_time)


@owns_scratch
def run_test_cohort(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Recode only the records flagged for testing, and return counts per source and table.

    This is not a dry run: tables and queues are modified. Only the audit trail is left unchanged.
    """
    return run_selected_families(
        spark, data_dir, store_dir, run_time, levels=TEST_COHORT
    )


@owns_scratch
def report_run_coverage(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Complete the incremental run at ``run_time``, and return the coverage it recorded for each coded field."""
    store = Store(spark, data_dir, store_dir)
    run_plan(
        store,
        Plan.from_registry(store.read("source_parameters")),
        INCREMENTAL,
        run_time,
    )
    return (
        store.read("coverage")
        .filter(f"run_time = {timestamp_literal(run_time)}")
        .drop("run_time")
    )


@owns_scratch
def stamp_tracked_records(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Log an event per source and mark records as processed, without coding. Returns the tracking table."""
    store = Store(spark, data_dir, store_dir)
    run_plan(
        store, Plan.from_registry(store.read("source_parameters")), AUDIT_ONLY, run_time
    )
    return store.read("source_data").drop("for_testing")


@owns_scratch
def report_run_status(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Report per-source progress of the incremental run at ``run_time``. A completed source has one event."""
    store = Store(spark, data_dir, store_dir)
    plan = Plan.from_registry(store.read("source_parameters"))
    events = store.read("coding_events").filter(
        f"time_started = {timestamp_literal(run_time)}"
    )
    tracked_records = Lookup.of_keys(events, "data_source_id", "event_id").matched(
        store.read("source_data"), "data_source_id", "last_coding_id"
    )
    return (
        summarise_run(store, plan, INCREMENTAL, run_time)
        .groupBy("data_source_id")
        .agg(
            *(
                F.sum(metric).alias(metric)
                for metric in ("n_rows", "n_stamped", "n_queued")
            )
        )
        .join(
            events.groupBy("data_source_id").agg(F.count("*").alias("n_events")),
            "data_source_id",
            "left",
        )
        .join(
            tracked_records.groupBy("data_source_id").agg(
                F.count("*").alias("n_tracked")
            ),
            "data_source_id",
            "left",
        )
        .select(
            "data_source_id", "n_events", "n_rows", "n_stamped", "n_queued", "n_tracked"
        )
        .fillna(0)
    )


@owns_scratch
def plan_source_tables(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the tables that a run would code for each source, with their row count, pending count and id range."""
    store = Store(spark, data_dir, store_dir)
    return profile_tables(store, Plan.from_registry(store.read("source_parameters")))


@owns_scratch
def select_test_cohort(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """List the studies and objects that a test run may recode."""
    store = Store(spark, data_dir, store_dir)
    members = get_cohort_members(
        *map(
            store.read, ["source_data", "source_parameters", "studies", "org_mentions"]
        )
    )
    return members.withColumnsRenamed(
        {"record_type": "member_type", "record_key": "member_key"}
    )
