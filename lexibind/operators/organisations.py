"""Code the organisation names of studies and data objects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexibind.operators.coding import Coding
from lexibind.operators.provenance import build_trace_updates
from lexibind.operators.vocabulary import Vocabulary

# An alias match overwrites an existing id in these two source tables. Elsewhere it only fills null ids.
ALIAS_RESOLUTION_FILTER = (
    "org_id is null or source_table in ('study_identifiers', 'study_organisations')"
)


def resolve_aliases(mentions: DataFrame, coding: Coding) -> DataFrame:
    """Set ``org_id`` where ``org_name`` matches a usable alias, ignoring case."""
    return coding.update(
        mentions,
        coding.vocabulary.organisation_by_alias,
        on=["lower(org_name)"],
        values={
            "org_id": "hit.org_id",
            **build_trace_updates(mentions, "org_mentions", "lower(org_name)"),
        },
        where=ALIAS_RESOLUTION_FILTER,
    )


def apply_authority_list(mentions: DataFrame, coding: Coding) -> DataFrame:
    """Set the preferred name, ``coded_on`` and ROR id (except for hosting systems) where ``org_id`` is listed."""
    return coding.update(
        mentions,
        coding.vocabulary.organisation_by_id,
        on=["org_id"],
        values={
            "org_name": "hit.default_name",
            "ror_id": "if(source_table = 'object_instances', ror_id, hit.ror_id)",
            "coded_on": coding.stamp,
        },
    )


def code_mentions(mentions: DataFrame, coding: Coding) -> DataFrame:
    """Code ``org_mentions`` rows. Rows whose id is not in the authority list keep it and stay pending."""
    return apply_authority_list(resolve_aliases(mentions, coding), coding)


def find_unmatched_mentions(mentions: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return rows without an id whose name matches no usable alias, with the lower-cased name as ``match_name``."""
    uncoded = mentions.filter("org_id is null and org_name is not null")
    return vocabulary.organisation_by_alias.unmatched(
        uncoded.withColumn("match_name", F.lower("org_name")), "match_name"
    )
