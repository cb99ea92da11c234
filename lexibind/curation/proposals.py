"""Proposed vocabulary entries derived from the data, with support counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexibind.functions.measures import most_frequent
from lexibind.operators.coding import Coding, Scope
from lexibind.operators.lookup import Lookup
from lexibind.operators.places import (
    SITE_FILTER,
    code_facilities,
    code_site_cities,
    code_site_countries,
)
from lexibind.operators.vocabulary import Vocabulary
from lexibind.sources.scratch import owns_scratch
from lexibind.sources.store import Store


@owns_scratch
def harvest_organisation_aliases(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Propose aliases from rows with a known organisation ID and a name missing from the vocabulary.

    ``n_support`` of the name's ``n_labelled`` rows have the proposed ID, and approving the alias would code
    ``n_unlocked`` pending rows.
    """
    store = Store(spark, data_dir, store_dir)
    known_names = Lookup.of_keys(
        store.read("org_names").select(F.lower("name").alias("name")), "name"
    )
    is_labelled = F.isnotnull("listed")
    return (
        store.read("org_mentions")
        .filter(F.col("org_name") != "")
        .groupBy(F.lower("org_name").alias("new_alias"), "org_id")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.isnull("coded_on")).alias("n_pending"),
        )
        .transform(known_names.unmatched, "new_alias")
        .transform(
            Vocabulary(store.read).organisation_by_id.attach, "org_id", name="listed"
        )
        .withColumn("n_votes", F.when(is_labelled, F.col("n_rows")).otherwise(0))
        .groupBy("new_alias")
        .agg(
            most_frequent("org_id", "n_votes").alias("org_id"),
            F.max("n_votes").alias("n_support"),
            F.sum("n_votes").alias("n_labelled"),
            F.sum(F.when(F.isnull("org_id"), F.col("n_pending")).otherwise(0)).alias(
                "n_unlocked"
            ),
        )
        .filter("n_labelled > 0")
    )


@owns_scratch
def derive_condition_crosswalk(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Propose a disease for each original code missing from the crosswalk, using its most frequent text match.

    Of the ``n_rows`` with the code, ``n_votes`` match a disease by text and ``n_support`` match the proposed one.
    """
    store = Store(spark, data_dir, store_dir)
    vocabulary = Vocabulary(store.read)
    key_cols = ["original_ct_type_id", "original_ct_code"]
    return (
        store.read("study_conditions")
        .dropna(subset=key_cols)
        .transform(
            vocabulary.disease_by_code.unmatched,
            "original_ct_code",
            "original_ct_type_id",
        )
        .transform(
            vocabulary.disease_by_text.attach, "lower(original_value)", name="named"
        )
        .groupBy(*key_cols, F.col("named.code").alias("vote"))
        .agg(F.count("*").alias("n_rows"), F.count("named.code").alias("n_votes"))
        .transform(_get_top_votes, *key_cols)
        .withColumnRenamed("vote", "icd_code")
    )


@owns_scratch
def derive_organisation_seats(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Propose a location for each facility without one, using the most frequent city among its sites.

    Of its ``n_sites``, ``n_votes`` have a known city and country, and ``n_support`` match the proposed location.
    Adding the location would also resolve the remaining sites.
    """
    store = Store(spark, data_dir, store_dir)
    coding = Coding(Vocabulary(store.read), scope=Scope.ALL)
    location = F.when(
        F.isnotnull("city_id") & F.isnotnull("country_id"),
        F.struct("city_id", "country_id"),
    )
    return (
        code_facilities(store.read("study_places").filter(SITE_FILTER), coding)
        .filter("facility_org_id is not null")
        .transform(coding.vocabulary.seat_by_organisation.unmatched, "facility_org_id")
        .transform(code_site_countries, coding)
        .transform(code_site_cities, coding)
        .groupBy(F.col("facility_org_id").alias("org_id"), location.alias("vote"))
        .agg(F.count("*").alias("n_rows"), F.count(location).alias("n_votes"))
        .transform(_get_top_votes, "org_id")
        .selectExpr("org_id", "vote.*", "n_support", "n_votes", "n_rows as n_sites")
    )


def _get_top_votes(votes: DataFrame, *subject: str) -> DataFrame:
    """Return the most frequent ``vote`` for each ``subject`` group with votes, breaking ties by smallest value."""
    return (
        votes.groupBy(*subject)
        .agg(
            most_frequent("vote", "n_votes").alias("vote"),
            F.max("n_votes").alias("n_support"),
            F.sum("n_votes").alias("n_votes"),
            F.sum("n_rows").alias("n_rows"),
        )
        .filter("n_votes > 0")
    )
