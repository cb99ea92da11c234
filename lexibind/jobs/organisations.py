"""Organisation name coding jobs. They process all stored rows, regardless of the source registry settings."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexibind.operators.changes import differs_from_stored, with_stored_snapshot
from lexibind.operators.coding import DEFAULT_RUN_TIME, Coding, Scope
from lexibind.operators.coverage import coverage
from lexibind.operators.lookup import Lookup
from lexibind.operators.organisations import code_mentions, resolve_aliases
from lexibind.operators.queues import aggregate_unmatched_values
from lexibind.operators.records import RECORD_KEY, get_cohort_members, flag_cohort
from lexibind.operators.roles import (
    CONTRIBUTOR_FILTER,
    merge_role_pairs,
    filter_to_stored_studies,
    merge_roles,
    get_ranked_pairs,
)
from lexibind.operators.staleness import stale_codes
from lexibind.operators.vocabulary import Vocabulary
from lexibind.plans.planning import Plan
from lexibind.session import run_concurrently
from lexibind.sources.scratch import owns_scratch, stage
from lexibind.sources.store import Store
from lexibind.sources.tables import union_tables

MENTION_COLUMNS = (
    "id",
    "data_source_id",
    "source_table",
    "org_name",
    "org_id",
    "ror_id",
    "coded_on",
)
CONTRIBUTOR_COLUMNS = (
    "id",
    "data_source_id",
    "sd_sid",
    "contrib_type_id",
    "org_name",
    "org_id",
)


@owns_scratch
def code_organisation_names(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Assign an organisation id, preferred name and ROR id to pending mentions. Returns every row."""
    store = Store(spark, data_dir, store_dir)
    coded_df = code_mentions(
        store.read("org_mentions"), Coding(Vocabulary(store.read), run_time)
    )
    with store.release() as release:
        release.overwrite("org_mentions", coded_df)
    return store.read("org_mentions").select(*MENTION_COLUMNS)


@owns_scratch
def recode_organisation_names(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Recode all organisation names. Returns old and new values for rows whose id, name or ROR id changed."""
    store = Store(spark, data_dir, store_dir)
    coding = Coding(Vocabulary(store.read), run_time, Scope.ALL)
    recoded_df = code_mentions(with_stored_snapshot(store.read("org_mentions")), coding)
    compared_cols = ("org_id", "org_name", "ror_id")
    # Write changed rows with their old values, so the report does not need a second pass.
    old_values = F.when(
        differs_from_stored(*compared_cols),
        F.struct(*(f"stored.{name}" for name in compared_cols)),
    )
    with store.release() as release:
        written_df = release.overwrite(
            "org_mentions", recoded_df.withColumn("stored", old_values)
        )
    diff_cols = [
        column
        for name in compared_cols
        for column in (
            F.col(f"stored.{name}").alias(f"old_{name}"),
            F.col(name).alias(f"new_{name}"),
        )
    ]
    return written_df.filter("stored is not null").select(
        "id", "source_table", *diff_cols
    )


@owns_scratch
def recode_cohort_organisations(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Recode only the test cohort's organisation names, and return them for inspection."""
    store = Store(spark, data_dir, store_dir)
    cohort_df = get_cohort_members(
        *map(
            store.read, ["source_data", "source_parameters", "studies", "org_mentions"]
        )
    )
    mentions_df = flag_cohort(
        store.read("org_mentions"), "org_mentions", Lookup(cohort_df, *RECORD_KEY)
    )
    recoded_df = code_mentions(
        mentions_df, Coding(Vocabulary(store.read), run_time, Scope.COHORT)
    )
    with store.release() as release:
        written_df = release.overwrite("org_mentions", recoded_df)
    return written_df.filter("in_cohort").select(*MENTION_COLUMNS)


@owns_scratch
def recode_stale_organisations(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Recode only rows whose organisation was renamed or retired, and return them with the reason in ``problem``.

    This avoids rewriting the whole table after a small change to the authority list.
    Retired ids are cleared, and those rows are rematched against the aliases of active organisations or returned
    to the review queue. If an alias would reassign a retired id, ``coded_on`` is set so that later runs leave the
    row in the queue. Queue entries are replaced only for planned tables that contain a recoded row.
    """
    store = Store(spark, data_dir, store_dir)
    coding = Coding(Vocabulary(store.read), run_time)
    active_aliases_df = coding.vocabulary.organisation_by_id.matched(
        store.read("org_names"), "org_id"
    )
    active_vocabulary = Vocabulary(
        {
            "organisations": store.read("organisations"),
            "org_names": active_aliases_df,
        }.get
    )
    is_renamed = F.col("problem") == "renamed"
    reset_df = stale_codes(
        store.read("org_mentions"), "org_mentions", coding.vocabulary
    ).withColumns(
        {
            "org_id": F.when(is_renamed, F.col("org_id")),
            "ror_id": F.when(is_renamed, F.col("ror_id")),
            "coded_on": F.lit(None).cast("timestamp_ntz"),
        }
    )
    recoded_df = coding.update(
        code_mentions(reset_df, Coding(active_vocabulary, run_time)),
        coding.vocabulary.organisation_by_alias,
        on=["lower(org_name)"],
        values={"coded_on": coding.stamp},
    )
    with store.release() as release:
        written_df = release.merge("org_mentions", recoded_df, key=["id"])
        # The stored version of every recoded row has an organisation id, so the union does not double-count it.
        mentions_df = union_tables(
            [resolve_aliases(store.read("org_mentions"), coding), written_df]
        )
        affected_plan = Plan.from_registry(store.read("source_parameters")).narrowed_to(
            written_df
        )
        queue_df = aggregate_unmatched_values(
            mentions_df.filter(affected_plan.rows_of("org_mentions")), "org_mentions"
        )
        release.replace(
            "review_queue", queue_df, affected_plan.queue_rows_of(["org_mentions"])
        )
    return written_df.select(*MENTION_COLUMNS, "problem")


@owns_scratch
def merge_sponsor_funder_roles(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Return the study contributors after one pass of merging sponsor and funder rows. Nothing is written."""
    store = Store(spark, data_dir, store_dir)
    contributors_df = store.read("org_mentions").filter(CONTRIBUTOR_FILTER)
    return merge_roles(contributors_df, store.read("studies")).select(
        *CONTRIBUTOR_COLUMNS
    )


@owns_scratch
def code_study_organisations(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Code study contributors, merge their roles and refresh their review queue. Returns the remaining contributors.

    Coverage is computed on the rows before the merge, so it reflects only the matching step.
    """
    store = Store(spark, data_dir, store_dir)
    coding = Coding(Vocabulary(store.read), run_time)
    coded_df = stage(
        code_mentions(store.read("org_mentions").filter(CONTRIBUTOR_FILTER), coding)
    )
    coverage_df = coverage(coded_df, "org_mentions").selectExpr(
        f"{coding.stamp} as run_time", "*"
    )
    with store.release() as release:
        merged_df = release.replace(
            "org_mentions",
            merge_roles(coded_df, store.read("studies")),
            CONTRIBUTOR_FILTER,
        )
        queue_df = aggregate_unmatched_values(merged_df, "org_mentions")
        run_concurrently(
            spark,
            [
                partial(release.replace, "review_queue", queue_df, CONTRIBUTOR_FILTER),
                partial(release.append, "coverage", coverage_df),
            ],
        )
    return merged_df.select(*CONTRIBUTOR_COLUMNS, "ror_id", "coded_on")


@owns_scratch
def merge_roles_until_stable(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Merge sponsor and funder rows until no pairs remain. Returns each pair with its merge pass number."""
    store = Store(spark, data_dir, store_dir)
    contributors_df = store.read("org_mentions").filter(CONTRIBUTOR_FILTER)
    pairs_df = stage(
        filter_to_stored_studies(
            get_ranked_pairs(contributors_df), store.read("studies")
        )
    )
    with store.release() as release:
        release.replace(
            "org_mentions",
            merge_role_pairs(contributors_df, pairs_df),
            CONTRIBUTOR_FILTER,
        )
    return pairs_df.select(
        "sponsor_row_id",
        "funder_row_id",
        "data_source_id",
        "sd_sid",
        F.col("pass_no").cast("int"),
    )


@owns_scratch
def report_organisation_coverage(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report organisation id and ROR id coverage per source and table, before and after coding."""
    store = Store(spark, data_dir, store_dir)
    coded_df = code_mentions(
        with_stored_snapshot(store.read("org_mentions")), Coding(Vocabulary(store.read))
    )
    return coverage(coded_df, "org_mentions")
