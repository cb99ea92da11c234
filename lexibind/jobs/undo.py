"""Roll back codings made with incorrect organisation aliases after a vocabulary release corrects them."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from lexibind.functions.measures import timestamp_literal
from lexibind.operators.coding import DEFAULT_RUN_TIME, Coding
from lexibind.operators.organisations import code_mentions
from lexibind.operators.places import as_organisations, code_sites
from lexibind.operators.provenance import (
    TRACE_COLUMN,
    find_stale_alias_matches,
    restore_imported_values,
    with_empty_trace,
)
from lexibind.operators.vocabulary import Vocabulary
from lexibind.plans.deliveries import Delivery
from lexibind.session import run_concurrently
from lexibind.sources.scratch import owns_scratch, scratch_space, stage
from lexibind.sources.store import Release, Store
from lexibind.sources.tables import union_tables

UNDO_LOG_TABLE = "undone_codings"

# The coding function for each table that is matched against organisation aliases.
CODERS = {"org_mentions": code_mentions, "study_places": code_sites}


@owns_scratch
def undo_withdrawn_aliases(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Load the revised vocabularies and recode rows whose alias was withdrawn or redirected.

    If the store has not been coded reversibly, that runs first, at ``run_time``. The rollback is timestamped one
    day later, and its log entries are returned. The job is idempotent.
    """
    store = Store(spark, data_dir, store_dir)
    if not _get_traced_tables(store):
        code_reversibly(store, run_time)
    Delivery.from_revised(spark, data_dir).add_to(store)
    return undo_misled_rows(store, run_time + timedelta(days=1))


def code_reversibly(store: Store, run_time: datetime) -> None:
    """Code pending organisation names and sites for all sources, preserving the values that aliases overwrite.

    The first call copies both tables into the store, which also makes its later runs and approvals reversible.
    Later calls write only pending rows.
    """
    coding = Coding(Vocabulary(store.read), run_time)
    traced_tables = _get_traced_tables(store)

    def write_coded_table(release: Release, table: str) -> None:
        if table in traced_tables:
            pending_filter = str(coding.scope)
            release.revise(
                table,
                CODERS[table](store.read(table).filter(pending_filter), coding),
                pending_filter,
            )
        else:
            coded = CODERS[table](with_empty_trace(store.read(table), table), coding)
            release.keep_columns(table, release.overwrite(table, coded).schema)

    with scratch_space(), store.release() as release:
        run_concurrently(
            store.spark,
            [partial(write_coded_table, release, table) for table in CODERS],
        )


@owns_scratch
def undo_misled_rows(store: Store, run_time: datetime) -> DataFrame:
    """Restore and recode rows whose alias match is no longer valid in the store's vocabulary.

    Only these rows are written, and they may remain pending. Each is logged with its alias, reason and outcome.
    Returns the log entries for ``run_time``. If no rows are affected, nothing is published.
    """
    if not (tables := _get_traced_tables(store)):
        raise ValueError("Nothing here was coded reversibly, so nothing can be undone.")
    coding = Coding(Vocabulary(store.read), run_time)

    def recode_stale_rows(table: str) -> tuple[str, DataFrame]:
        restored = restore_imported_values(
            find_stale_alias_matches(store.read(table), coding.vocabulary), table
        )
        return table, stage(CODERS[table](restored, coding))

    recoded = run_concurrently(
        store.spark, [partial(recode_stale_rows, table) for table in tables]
    )
    if affected := {table: df for table, df in recoded if not df.isEmpty()}:
        log_entries = union_tables(
            as_organisations(
                df,
                table,
                f"{coding.stamp} as run_time",
                f"'{table}' as table_name",
                "id",
                "misled.*",
            )
            for table, df in affected.items()
        )
        with store.release() as release:
            upserts = [
                partial(release.merge, table, df, key=["id"])
                for table, df in affected.items()
            ]
            run_concurrently(
                store.spark,
                [*upserts, partial(release.append, UNDO_LOG_TABLE, log_entries)],
            )
    return (
        store.read(UNDO_LOG_TABLE)
        .filter(f"run_time = {timestamp_literal(run_time)}")
        .drop("run_time")
    )


def _get_traced_tables(store: Store) -> list[str]:
    return [table for table in CODERS if TRACE_COLUMN in store.schema(table).names]
