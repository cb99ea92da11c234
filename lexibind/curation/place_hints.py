"""Match suggestions for sites with an unmatched country or city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexibind.functions.measures import most_frequent
from lexibind.operators.components import with_component
from lexibind.operators.lookup import Lookup
from lexibind.operators.numbering import with_new_ids
from lexibind.operators.places import (
    LISTED_COUNTRY_FILTER,
    SITE_FILTER,
    with_stated_country,
)
from lexibind.operators.records import STUDY_KEY
from lexibind.operators.similarity import build_one_edit_edges
from lexibind.operators.vocabulary import Vocabulary
from lexibind.sources.scratch import owns_scratch, stage
from lexibind.sources.store import Store

# Shorter city names are often one edit apart without being the same city.
MIN_LENGTH_FOR_GROUPING = 6


@owns_scratch
def suggest_site_countries(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Suggest a country for sites that lack one.

    ``basis`` is 'city' if the city name matches only one country, and 'study' if it matches several but the
    study lists exactly one of them.
    """
    store = Store(spark, data_dir, store_dir)
    vocabulary = Vocabulary(store.read)
    places = with_stated_country(store.read("study_places"), vocabulary)
    cities = vocabulary.places("city_names").filter("country_id is not null")

    def build_country_lookup(df: DataFrame, *key_cols: str) -> Lookup:
        return Lookup(
            df.groupBy(*key_cols).agg(F.collect_set("country_id").alias("countries")),
            *key_cols,
        )

    # Collect only countries with a known city, so each set is bounded by the number of countries in the gazetteer.
    study_countries = Lookup.of_keys(cities, "country_id").matched(
        places.filter(LISTED_COUNTRY_FILTER), "country_id"
    )
    is_only_candidate = F.col("n_candidates") == 1
    matching_countries = F.when(is_only_candidate, F.col("city.countries")).otherwise(
        F.array_intersect("city.countries", "study.countries")
    )
    return (
        places.filter(f"{SITE_FILTER} and country_id is null")
        .transform(
            build_country_lookup(cities, "match_name").attach,
            "lower(city_name)",
            name="city",
            how="inner",
        )
        .transform(
            build_country_lookup(study_countries, *STUDY_KEY).attach,
            *STUDY_KEY,
            name="study",
        )
        .withColumn("n_candidates", F.array_size("city.countries").cast("bigint"))
        .filter(F.array_size(matching_countries) == 1)
        .select(
            "id",
            F.get(matching_countries, 0).alias("country_id"),
            "n_candidates",
            F.when(is_only_candidate, "city").otherwise("study").alias("basis"),
        )
    )


@owns_scratch
def group_unmatched_city_spellings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Cluster unmatched city spellings within each country into connected components at edit distance 1.

    The most frequent spelling represents each cluster, and one review decision covers ``group_rows`` sites.
    """
    store = Store(spark, data_dir, store_dir)
    vocabulary = Vocabulary(store.read)
    unmatched_counts = (
        store.read("study_places")
        .filter(f"{SITE_FILTER} and city_id is null")
        .transform(with_stated_country, vocabulary)
        .withColumn("spelling", F.lower("city_name"))
        .filter(
            F.isnotnull("country_id")
            & (F.length("spelling") >= MIN_LENGTH_FOR_GROUPING)
        )
        .transform(
            Lookup.of_keys(vocabulary.places("city_names"), "match_name").unmatched,
            "spelling",
        )
        .groupBy("country_id", "spelling")
        .agg(F.count("*").alias("n_rows"))
    )
    spellings = stage(with_new_ids(unmatched_counts, above=F.lit(0)))
    cluster_members = stage(
        with_component(
            spellings, "id", build_one_edit_edges(spellings, "spelling", ["country_id"])
        )
    )
    cluster_stats = cluster_members.groupBy("component").agg(
        most_frequent("spelling", "n_rows").alias("lead_spelling"),
        F.count("*").alias("group_size"),
        F.sum("n_rows").alias("group_rows"),
    )
    return (
        Lookup(cluster_stats, "component")
        .attach(cluster_members, "component", name="totals")
        .select("country_id", "spelling", "n_rows", "totals.*")
    )
