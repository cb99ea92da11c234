"""Resolve the publisher of each journal article and propagate it to the article's mentions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexibind.operators.coding import Coding, Scope
from lexibind.operators.lookup import Lookup
from lexibind.operators.records import OBJECT_KEY
from lexibind.sources.schemas import PUBLISHER_IDENTIFIER

# The org_mentions rows that name an article's publisher: the object itself, and publisher-issued identifiers.
PUBLISHER_MENTION_FILTER = (
    "source_table = 'data_objects'"
    f" or (source_table = 'object_identifiers' and identifier_type_id <=> {PUBLISHER_IDENTIFIER})"
)


def code_journals(journals: DataFrame, coding: Coding) -> DataFrame:
    """Set each journal record's publisher from the catalogue.

    A full recode clears all publishers first, so removed catalogue entries leave no stale values.
    """
    updates = {
        "publisher_id": "hit.org_id",
        "publisher": "hit.term",
        "coded_on": coding.stamp,
    }
    if coding.scope is Scope.ALL:
        journals = journals.withColumns(
            {name: _null_like(journals, name) for name in updates}
        )
    return coding.update(
        journals, coding.vocabulary.publisher_by_journal, ["journal_nlm_id"], updates
    )


def build_publisher_lookup(journals: DataFrame) -> Lookup:
    """Map each source and object key to the minimum (``publisher_id``, ``publisher``) among its journals."""
    return Lookup.smallest(journals, *OBJECT_KEY, payload=["publisher_id", "publisher"])


def copy_publishers(
    mentions: DataFrame, publishers: Lookup, coding: Coding
) -> DataFrame:
    """Copy each article's publisher, even if null, to its publisher mentions and set ``coded_on``.

    The journal table grows with the data, so this join may shuffle; all other mentions bypass it.
    """
    updated = join_publishers(
        mentions.filter(PUBLISHER_MENTION_FILTER), publishers, coding
    )
    return mentions.filter(f"not ({PUBLISHER_MENTION_FILTER})").unionByName(updated)


def join_publishers(
    publisher_mentions: DataFrame, publishers: Lookup, coding: Coding
) -> DataFrame:
    """Apply the ``copy_publishers`` update to rows already filtered to publisher mentions."""
    updates = {
        "org_id": "hit.publisher_id",
        "org_name": "hit.publisher",
        "coded_on": coding.stamp,
    }
    return coding.update(publisher_mentions, publishers, list(OBJECT_KEY), updates)


def _null_like(df: DataFrame, column: str) -> Column:
    return F.lit(None).cast(df.schema[column].dataType)
