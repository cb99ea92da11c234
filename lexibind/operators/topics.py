"""Keyword coding: move diseases to the conditions table, then tag countries and assign MeSH headings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexibind.operators.coding import Coding, Scope
from lexibind.operators.conditions import (
    match_diseases,
    split_compound_codes,
    with_origin,
)
from lexibind.sources.schemas import GEOGRAPHIC_TOPIC, LINEAGE_SCHEMA, SCHEMAS
from lexibind.sources.tables import union_tables

# Columns retained when a keyword is converted to a condition.
_INHERITED_COLUMNS = (
    *SCHEMAS["study_conditions"].names,
    *LINEAGE_SCHEMA.names,
    Scope.COHORT,
)


def extract_diseases(
    topics: DataFrame, coding: Coding, predicate: str = "true"
) -> tuple[DataFrame, DataFrame]:
    """Extract study keywords that name a disease, returning the remaining topics and the new conditions.

    Only in-scope keywords that satisfy the SQL ``predicate`` are moved.
    """
    remaining = (
        mark_diseases(topics, coding, predicate).filter("not deleted").drop("deleted")
    )
    return remaining, topics_to_conditions(
        topics.filter(_build_movable_filter(coding, predicate)), coding
    )


def mark_diseases(
    topics: DataFrame, coding: Coding, predicate: str = "true"
) -> DataFrame:
    """Add a ``deleted`` flag that is true for keywords ``extract_diseases`` would move."""
    join_key = (
        f"if({_build_movable_filter(coding, predicate)}, lower(original_value), null)"
    )
    joined = coding.vocabulary.disease_texts.attach(topics, join_key, name="deleted")
    return joined.withColumn("deleted", F.isnotnull("deleted"))


def topics_to_conditions(topics: DataFrame, coding: Coding) -> DataFrame:
    """Create one coded condition, with a null ``id``, per keyword and matching vocabulary row."""
    conditions = (
        with_origin(topics, "study_topics")
        .transform(
            coding.vocabulary.all_diseases_by_text.attach,
            "lower(original_value)",
            name="hit",
            how="inner",
        )
        .withColumns(
            {
                "id": F.lit(None).cast("bigint"),
                "icd_code": F.col("hit.code"),
                "icd_name": F.col("hit.term"),
                "added_on": F.expr(coding.stamp),
                "coded_on": F.expr(coding.stamp),
            }
        )
    )
    return conditions.select(
        *(name for name in conditions.columns if name in _INHERITED_COLUMNS)
    )


def tag_countries(topics: DataFrame, coding: Coding) -> DataFrame:
    """Tag keywords that name a country. Matching is case-sensitive to distinguish "Turkey" from "turkey"."""
    return coding.update(
        topics,
        coding.vocabulary.country_spellings,
        on=["original_value"],
        values={"topic_type_id": str(GEOGRAPHIC_TOPIC)},
    )


def assign_headings(topics: DataFrame, coding: Coding) -> DataFrame:
    """Assign MeSH headings by lower-cased keyword text and set ``coded_on`` on the matched rows."""
    return coding.update(
        topics,
        coding.vocabulary.heading_by_entry,
        on=["lower(original_value)"],
        values={
            "mesh_code": "hit.code",
            "mesh_value": "hit.term",
            "coded_on": coding.stamp,
        },
    )


def code_keywords(topics: DataFrame, coding: Coding) -> DataFrame:
    """Tag countries without setting ``coded_on``, then assign headings to both tagged and untagged keywords."""
    return assign_headings(tag_countries(topics, coding), coding)


def move_and_code_diseases(
    topics: DataFrame, conditions: DataFrame, coding: Coding
) -> tuple[DataFrame, DataFrame]:
    """Move disease keywords to the conditions table, then match the conditions and split compound codes.

    Returns the remaining topics and the updated conditions. New rows have no ids yet.
    """
    remaining, new_conditions = extract_diseases(topics, coding)
    all_conditions = union_tables(
        [with_origin(conditions, "study_conditions"), new_conditions]
    )
    return remaining, split_compound_codes(match_diseases(all_conditions, coding))


def _build_movable_filter(coding: Coding, predicate: str) -> str:
    return f"{coding.scope} and source_table = 'study_topics' and ({predicate})"
