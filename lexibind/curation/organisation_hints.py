"""Match suggestions for unmatched organisation names."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexibind.functions.measures import min_struct
from lexibind.functions.text import normalise_unaccented
from lexibind.operators.lookup import Lookup
from lexibind.operators.organisations import find_unmatched_mentions
from lexibind.operators.similarity import join_within_two_edits
from lexibind.operators.vocabulary import USABLE_ALIAS_FILTER, Vocabulary
from lexibind.sources.scratch import owns_scratch
from lexibind.sources.store import Store

# Shorter names are within two edits of too many unrelated aliases to give useful suggestions.
MIN_LENGTH_FOR_SPELLING = 8


@owns_scratch
def explain_unmatched_organisations(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Report why each name failed to match and which organisation it nearly matched.

    ``reason`` indicates whether the name is blank, is an excluded alias, differs from an alias only in
    formatting (accents, spaces, punctuation), or is unknown.
    """
    store = Store(spark, data_dir, store_dir)
    vocabulary = Vocabulary(store.read)
    excluded_aliases = store.read("org_names").filter(
        f"org_id is not null and not ({USABLE_ALIAS_FILTER})"
    )
    excluded_lookup = Lookup.smallest(
        excluded_aliases.withColumn("name", F.lower("name")), "name", payload=["org_id"]
    )
    normalised_lookup = Lookup.smallest(
        vocabulary.aliases.withColumn("form", normalise_unaccented("match_name")),
        "form",
        payload=["org_id"],
    )
    is_blank = F.col("form") == ""
    reason = (
        F.when(is_blank, "blank")
        .when(F.isnotnull("excluded"), "excluded_alias")
        .when(F.isnotnull("alike"), "formatting")
        .otherwise("unknown")
    )
    return (
        _count_unmatched_names(store, vocabulary)
        .withColumn("form", normalise_unaccented("match_name"))
        .transform(excluded_lookup.attach, "match_name", name="excluded")
        .transform(normalised_lookup.attach, "form", name="alike")
        .select(
            "match_name",
            "n_rows",
            reason.alias("reason"),
            F.when(~is_blank, F.coalesce("excluded.org_id", "alike.org_id")).alias(
                "near_org_id"
            ),
        )
    )


@owns_scratch
def suggest_organisations_by_spelling(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Suggest the closest alias within edit distance 2 for each unmatched name, with no false negatives."""
    store = Store(spark, data_dir, store_dir)
    vocabulary = Vocabulary(store.read)
    names = _count_unmatched_names(store, vocabulary).filter(
        F.length("match_name") >= MIN_LENGTH_FOR_SPELLING
    )
    aliases = vocabulary.organisation_by_alias.rows.withColumnRenamed(
        "match_name", "best_alias"
    )
    return (
        join_within_two_edits(names, "match_name", aliases, "best_alias")
        .groupBy("match_name", "n_rows")
        .agg(min_struct("distance", "org_id", "best_alias").alias("best"))
        .select(
            "match_name", "best.best_alias", "best.org_id", "best.distance", "n_rows"
        )
    )


@owns_scratch
def find_aliases_in_affiliations(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Split unmatched affiliations on commas and semicolons, and match each segment against known aliases."""
    store = Store(spark, data_dir, store_dir)
    vocabulary = Vocabulary(store.read)
    affiliations = store.read("org_mentions").filter(
        "source_table in ('study_people', 'object_people')"
    )
    return (
        find_unmatched_mentions(affiliations, vocabulary)
        .select(
            "id", F.posexplode(F.split("org_name", "[,;]")).alias("position", "segment")
        )
        .withColumn("match_name", F.lower(F.trim("segment")))
        .filter(F.col("match_name") != "")
        .transform(
            vocabulary.organisation_by_alias.attach,
            "match_name",
            name="alias",
            how="inner",
        )
        .groupBy("id", "alias.org_id")
        .agg(
            (F.min("position") + 1).alias("segment_no"),
            F.min_by("match_name", "position").alias("match_name"),
        )
    )


def _count_unmatched_names(store: Store, vocabulary: Vocabulary) -> DataFrame:
    unmatched = find_unmatched_mentions(store.read("org_mentions"), vocabulary)
    return unmatched.groupBy("match_name").agg(F.count("*").alias("n_rows"))
