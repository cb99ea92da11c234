"""Reports on conflicts between the data and the vocabularies that coding would skip or resolve silently."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexibind.functions.text import list_items
from lexibind.operators.changes import with_stored_snapshot
from lexibind.operators.coding import DEFAULT_RUN_TIME, Scope
from lexibind.operators.coverage import measure_codes
from lexibind.operators.lookup import Lookup
from lexibind.operators.places import SITE_FILTER, with_stated_country
from lexibind.operators.staleness import CHECKED_FIELDS, stale_codes
from lexibind.operators.vocabulary import Vocabulary
from lexibind.plans.levels import FULL_RECODE
from lexibind.plans.planning import Plan
from lexibind.plans.steps import JOINED_MENTIONS, Steps
from lexibind.sources.scratch import owns_scratch
from lexibind.sources.store import Store
from lexibind.sources.tables import union_tables

_EFFECT_AGGREGATES = {
    "n_gained": "count_if(not deleted and stored.id is not null and stored.{0} is null and {0} is not null)",
    "n_changed": "count_if(not deleted and stored.{0} <> {0})",
    "n_lost": "count_if(not deleted and stored.{0} is not null and {0} is null)",
    "n_removed": "count_if(deleted)",
    "n_added": "count_if(stored.id is null)",
}


@owns_scratch
def find_stale_codes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find coded rows whose code has since been retired or renamed. Incremental runs never reprocess them."""
    store = Store(spark, data_dir, store_dir)
    vocabulary = Vocabulary(store.read)
    stale = union_tables(
        stale_codes(store.read(table), table, vocabulary).selectExpr(
            f"'{table}' as table_name", "*"
        )
        for table in CHECKED_FIELDS
    )
    return stale.select("table_name", "id", "field_name", "held_name", "problem")


@owns_scratch
def find_condition_conflicts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find conditions whose original code and text map to different diseases.

    Incremental runs match on the code and recodes match on the text, so these rows flip between runs.
    ``shares_piece`` flags partial conflicts, where the two compound codes share a component.
    """
    store = Store(spark, data_dir, store_dir)
    vocabulary = Vocabulary(store.read)

    def split_compound_code(code_col: str) -> Column:
        return F.array_remove(
            F.transform(list_items(code_col), lambda part: F.trim(part)), ""
        )

    return (
        store.read("study_conditions")
        .transform(
            vocabulary.disease_by_code.attach,
            "original_ct_code",
            "original_ct_type_id",
            name="cited",
        )
        .transform(
            vocabulary.disease_by_text.attach, "lower(original_value)", name="named"
        )
        .filter(F.col("cited.code") != F.col("named.code"))
        .select(
            "id",
            "data_source_id",
            "original_value",
            F.col("cited.code").alias("code_by_code"),
            F.col("named.code").alias("code_by_term"),
            F.arrays_overlap(
                split_compound_code("cited.code"), split_compound_code("named.code")
            ).alias("shares_piece"),
        )
    )


@owns_scratch
def find_facility_place_conflicts(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Find pending sites whose stated country would be overwritten because their facility has no location there."""
    store = Store(spark, data_dir, store_dir)
    vocabulary = Vocabulary(store.read)
    org_countries = (
        vocabulary.places("org_locations")
        .filter("country_id is not null")
        .groupBy("org_id")
        .agg(F.sort_array(F.collect_set("country_id")).alias("seat_country_ids"))
    )
    return (
        store.read("study_places")
        .filter(f"{SITE_FILTER} and {Scope.PENDING}")
        .transform(with_stated_country, vocabulary)
        .transform(
            vocabulary.organisation_by_alias.attach, "lower(facility)", name="alias"
        )
        .withColumn("org_id", F.coalesce("alias.org_id", "facility_org_id"))
        .transform(
            Lookup(org_countries, "org_id").attach, "org_id", name="seats", how="inner"
        )
        .filter(~F.array_contains("seats.seat_country_ids", F.col("country_id")))
        .select(
            "id",
            "data_source_id",
            "facility",
            "org_id",
            F.col("country_id").alias("stated_country_id"),
            "seats.seat_country_ids",
        )
    )


@owns_scratch
def preview_full_recode(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Dry-run ``run_full_recode`` and count the changes to each code column of each planned table.

    A full recode is expensive and overwrites codes, so use this to check whether a new vocabulary warrants one.
    Of the ``n_rows`` existing rows, ``n_removed`` would be removed by moves, merges or splits, and others would
    have their code set, changed or cleared. ``n_added`` counts the conditions created by moves and splits.
    """
    store = Store(spark, data_dir, store_dir)
    plan = Plan.from_registry(store.read("source_parameters"))
    vocabulary = Vocabulary(store.read)
    return union_tables(
        measure_codes(df, table, _EFFECT_AGGREGATES).withColumn(
            "n_rows", F.col("n_rows") - F.col("n_added")
        )
        for page in plan.pages()
        for table, df in _simulate_recoding(
            store, Steps(page, FULL_RECODE, vocabulary, DEFAULT_RUN_TIME)
        ).items()
    )


def _simulate_recoding(store: Store, steps: Steps) -> dict[str, DataFrame]:
    """Apply the coding steps to the planned rows, adding ``deleted`` and a ``stored`` snapshot (null for new rows)."""

    def read_with_snapshot(table: str) -> DataFrame:
        return with_stored_snapshot(store.read_slice(table, steps.plan.rows_of(table)))

    journals = steps.journals(read_with_snapshot("journal_details"))
    topics = steps.topics(read_with_snapshot("topics"))
    joined_mentions, other_mentions = (
        read_with_snapshot("org_mentions").filter(predicate)
        for predicate in (JOINED_MENTIONS, f"not ({JOINED_MENTIONS})")
    )
    role_pairs = steps.role_pairs(joined_mentions, read_with_snapshot("studies"))
    conditions = steps.conditions(
        read_with_snapshot("study_conditions"), steps.moved(topics)
    )
    # The first component of an existing compound code also emits a delete record for the row it replaces.
    deleted_expr = "explode(if(piece = 1 and stored is not null, array(false, true), array(false))) as deleted"
    snapshot_expr = F.expr("if(id is not null or deleted, stored, null)")
    return {
        "org_mentions": steps.mentions(
            joined_mentions, other_mentions, journals, role_pairs
        ).fillna({"deleted": False}),
        "journal_details": journals.withColumn("deleted", F.lit(False)),
        "study_places": steps.places(read_with_snapshot("study_places")).withColumn(
            "deleted", F.lit(False)
        ),
        "topics": topics,
        "study_conditions": conditions.selectExpr("*", deleted_expr).withColumn(
            "stored", snapshot_expr
        ),
    }
