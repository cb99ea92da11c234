"""Topic and condition coding jobs. They process all stored rows, regardless of the source registry.

Condition rows are written with lineage columns: ``origin_table`` and ``origin_id`` identify the source row,
and ``piece`` is the position within a split compound code.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexibind.functions.measures import percent
from lexibind.operators.changes import differs_from_stored, with_stored_snapshot
from lexibind.operators.coding import DEFAULT_RUN_TIME, Coding, Scope
from lexibind.operators.conditions import (
    FIRST_PIECE_FILTER,
    CONTENT_COLUMNS,
    deduplicate_conditions,
    match_diseases,
    split_compound_codes,
    with_origin,
)
from lexibind.operators.lookup import Lookup
from lexibind.operators.numbering import fill_missing_ids, get_max_id, with_new_ids
from lexibind.operators.topics import (
    assign_headings,
    code_keywords,
    extract_diseases,
    move_and_code_diseases,
)
from lexibind.operators.vocabulary import Vocabulary
from lexibind.session import run_concurrently
from lexibind.sources.scratch import owns_scratch, stage
from lexibind.sources.store import Release, Store
from lexibind.sources.tables import union_tables

TOPIC_COLUMNS = (
    "id",
    "data_source_id",
    "source_table",
    "original_value",
    "topic_type_id",
    "mesh_code",
    "mesh_value",
    "coded_on",
)
CONDITION_COLUMNS = (
    "data_source_id",
    "sd_sid",
    "original_value",
    "icd_code",
    "icd_name",
    "coded_on",
)

CHANGE_SETS = {"topics": "topic_changes", "study_conditions": "condition_changes"}


@owns_scratch
def code_topics(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Tag pending keywords that name a country and give keywords their heading. Returns every keyword."""
    store = Store(spark, data_dir, store_dir)
    coded = code_keywords(
        store.read("topics"), Coding(Vocabulary(store.read), run_time)
    )
    with store.release() as release:
        release.overwrite("topics", coded)
    return store.read("topics").select(*TOPIC_COLUMNS)


@owns_scratch
def move_topics_to_conditions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Move pending study topics that name a disease to the conditions table. Returns the new conditions."""
    store = Store(spark, data_dir, store_dir)
    remaining, diseases = extract_diseases(
        store.read("topics"), Coding(Vocabulary(store.read), run_time)
    )
    moved = _write_moved_topics(store, remaining, diseases)
    return moved.select(
        "id", F.col("origin_id").alias("topic_id"), *CONTENT_COLUMNS, "coded_on"
    )


@owns_scratch
def recode_topics(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Recode all topics, moving diseases to conditions for sources that have them. Returns the remaining topics."""
    store = Store(spark, data_dir, store_dir)
    coding = Coding(Vocabulary(store.read), run_time, Scope.ALL)
    condition_sources = Lookup(
        store.read("source_parameters").filter("has_study_conditions").select("id"),
        "id",
    )
    topics = condition_sources.attach(
        store.read("topics"), "data_source_id", name="_keeper"
    )
    remaining, diseases = extract_diseases(topics, coding, "_keeper is not null")
    _write_moved_topics(
        store, code_keywords(remaining.drop("_keeper"), coding), diseases
    )
    return store.read("topics").select(*TOPIC_COLUMNS)


@owns_scratch
def split_compound_conditions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Explode conditions with a list of disease codes into one row per code. Returns all conditions."""
    store = Store(spark, data_dir, store_dir)
    written = _write_split_conditions(store, store.read("study_conditions"))
    return written.select(
        "origin_id", "piece", "id", *CONTENT_COLUMNS, "added_on", "coded_on"
    )


@owns_scratch
def code_conditions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Code pending conditions by cited code, falling back to text, and split compound codes. Returns all conditions."""
    store = Store(spark, data_dir, store_dir)
    matched = match_diseases(
        store.read("study_conditions"), Coding(Vocabulary(store.read), run_time)
    )
    return _write_split_conditions(store, matched).select(
        "origin_id", "piece", *CONDITION_COLUMNS
    )


@owns_scratch
def recode_conditions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Recode all conditions by text, falling back to cited code, and split compound codes. Returns all conditions.

    Rows from an earlier split are matched and split again; ``collapse_repeated_conditions`` removes the duplicates.
    """
    store = Store(spark, data_dir, store_dir)
    coding = Coding(Vocabulary(store.read), run_time, Scope.ALL)
    matched = match_diseases(store.read("study_conditions"), coding)
    return _write_split_conditions(store, matched).select(
        "origin_id", "piece", *CONDITION_COLUMNS
    )


@owns_scratch
def collapse_repeated_conditions(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Remove duplicates left by repeated imports and recodes. Returns the deduplicated rows with ``n_copies``."""
    store = Store(spark, data_dir, store_dir)
    with store.release() as release:
        written = release.overwrite(
            "study_conditions", deduplicate_conditions(store.read("study_conditions"))
        )
    return written.select("id", *CONDITION_COLUMNS, "n_copies")


@owns_scratch
def code_topics_then_conditions(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Move diseases out of the topics, then code the conditions. Returns the conditions with their lineage."""
    store = Store(spark, data_dir, store_dir)
    coding = Coding(Vocabulary(store.read), run_time)
    stored_conditions = store.read("study_conditions")
    topics, conditions = move_and_code_diseases(
        store.read("topics"), stored_conditions, coding
    )
    conditions_with_ids = fill_missing_ids(conditions, get_max_id(stored_conditions))
    with store.release() as release:
        _, written = run_concurrently(
            spark,
            [
                partial(release.overwrite, "topics", topics),
                partial(release.overwrite, "study_conditions", conditions_with_ids),
            ],
        )
    return written.select(
        "id", "origin_table", "origin_id", "piece", *CONDITION_COLUMNS
    )


@owns_scratch
def merge_coded_changes(
    spark: SparkSession,
    data_dir: str,
    store_dir: str | None = None,
    run_time: datetime = DEFAULT_RUN_TIME,
) -> DataFrame:
    """Code pending topics and conditions, and merge only the changed rows into the store's copies of the tables.

    Returns each stored row that was updated or deleted, with the number of new conditions derived from it.
    """
    store = Store(spark, data_dir, store_dir)
    write_change_sets(store, Coding(Vocabulary(store.read), run_time))
    apply_change_sets(store)
    topics = store.read("topic_changes").selectExpr(
        "'topics' as table_name", "id", "change_type"
    )
    conditions_by_origin = store.read("condition_changes").selectExpr(
        "if(origin_table = 'study_topics', 'topics', origin_table)",
        "origin_id",
        "change_type",
    )
    is_insert = F.col("change_type") == "insert"
    origin_change_type = F.max(F.when(~is_insert, F.col("change_type")))
    return (
        topics.union(conditions_by_origin)
        .groupBy("table_name", "id")
        .agg(
            origin_change_type.alias("change_type"),
            F.count_if(is_insert).alias("n_inserted"),
        )
    )


def write_change_sets(store: Store, coding: Coding) -> None:
    """Write the coding changes to ``topic_changes`` and ``condition_changes`` without applying them.

    Inserts and updates contain the full new row, including its id. Deletes contain only the id, source and lineage.
    """
    stored_topics = store.read("topics")
    stored_conditions = store.read("study_conditions")
    remaining, conditions = move_and_code_diseases(
        stored_topics, with_stored_snapshot(stored_conditions), coding
    )
    topic_updates = (
        code_keywords(with_stored_snapshot(remaining), coding)
        .filter(differs_from_stored(*stored_topics.columns))
        .select(*stored_topics.columns, F.lit("update").alias("change_type"))
    )
    condition_upserts = stage(
        conditions.filter(differs_from_stored(*stored_conditions.columns))
        .withColumn("change_type", F.when(F.isnull("id"), "insert").otherwise("update"))
        .drop("stored")
    )

    def build_deletes(origin_table: str) -> DataFrame:
        inserts = condition_upserts.filter(
            F.isnull("id") & (F.col("origin_table") == origin_table)
        )
        origins = inserts.select(
            "data_source_id", "origin_table", "origin_id"
        ).distinct()
        return origins.withColumns(
            {"id": F.col("origin_id"), "change_type": F.lit("delete")}
        )

    upserts_with_ids = fill_missing_ids(
        condition_upserts, get_max_id(stored_conditions)
    )
    change_sets = {
        "topic_changes": union_tables([topic_updates, build_deletes("study_topics")]),
        "condition_changes": union_tables(
            [upserts_with_ids, build_deletes("study_conditions")]
        ),
    }
    with store.release() as release:
        for table, change_set in CHANGE_SETS.items():
            release.keep_columns(change_set, store.schema(table))
        run_concurrently(
            store.spark,
            [
                partial(release.overwrite, *change_set)
                for change_set in change_sets.items()
            ],
        )


def apply_change_sets(store: Store) -> None:
    """Merge the stored change sets into both tables by id. The merge is idempotent."""

    def merge(release: Release, table: str, change_set: str) -> None:
        changes = store.read(change_set).withColumn(
            "deleted", F.col("change_type") == "delete"
        )
        release.keep_copy(table)
        release.merge(table, changes, key=["id"])

    with store.release() as release:
        run_concurrently(
            store.spark,
            [partial(merge, release, *tables) for tables in CHANGE_SETS.items()],
        )


@owns_scratch
def report_term_coverage(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report per-source coverage from a dry run of topic and condition coding.

    ``n_stored`` counts the current rows, ``n_rows`` and ``n_coded`` the rows after moving and matching,
    and ``n_final`` the rows after splitting.
    """
    store = Store(spark, data_dir, store_dir)
    coding = Coding(Vocabulary(store.read))
    stored_topics = store.read("topics")
    topics, conditions = move_and_code_diseases(
        stored_topics, store.read("study_conditions"), coding
    )
    is_first_piece = F.expr(FIRST_PIECE_FILTER)
    flagged_dfs = [
        stored_topics.withColumn("n_stored", F.lit(True)),
        assign_headings(topics, coding).withColumns(
            {
                "n_rows": F.lit(True),
                "n_coded": F.isnotnull("mesh_code"),
                "n_final": F.lit(True),
            }
        ),
        conditions.withColumns(
            {
                "source_table": F.lit("study_conditions"),
                "n_stored": is_first_piece
                & (F.col("origin_table") == "study_conditions"),
                "n_rows": is_first_piece,
                "n_coded": is_first_piece & F.isnotnull("icd_code"),
                "n_final": F.lit(True),
            }
        ),
    ]
    return (
        union_tables(flagged_dfs)
        .groupBy("data_source_id", "source_table")
        .agg(
            *(
                F.count_if(metric).alias(metric)
                for metric in ("n_stored", "n_rows", "n_coded", "n_final")
            )
        )
        .withColumn("pct", percent("n_coded", "n_rows"))
        .select(
            "data_source_id",
            "source_table",
            "n_stored",
            "n_rows",
            "n_coded",
            "pct",
            "n_final",
        )
    )


def _write_moved_topics(
    store: Store, remaining: DataFrame, diseases: DataFrame
) -> DataFrame:
    diseases_with_ids = with_new_ids(
        diseases, get_max_id(store.read("study_conditions"))
    )
    with store.release() as release:
        _, moved = run_concurrently(
            store.spark,
            [
                partial(release.overwrite, "topics", remaining),
                partial(release.append, "study_conditions", diseases_with_ids),
            ],
        )
    return moved


def _write_split_conditions(store: Store, conditions: DataFrame) -> DataFrame:
    split_conditions = split_compound_codes(with_origin(conditions, "study_conditions"))
    conditions_with_ids = fill_missing_ids(
        split_conditions, get_max_id(store.read("study_conditions"))
    )
    with store.release() as release:
        written = release.overwrite("study_conditions", conditions_with_ids)
    return written
