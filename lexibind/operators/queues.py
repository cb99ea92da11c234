"""Review queues: counts of the values left uncoded, so that curators can map the most frequent ones.

The five queues share the ``review_queue`` table. A slice is the set of rows from one table of one source.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexibind.sources.schemas import UNQUEUED_ROLE, with_source_table
from lexibind.sources.tables import union_tables


@dataclass(frozen=True)
class QueueRule:
    """A rule that adds the SQL expression ``value`` to ``queue`` for rows satisfying the predicate ``unmatched``."""

    queue: str
    value: str
    unmatched: str


# Study contributors whose role is UNQUEUED_ROLE or null are never queued for review.
HAS_QUEUED_ROLE = (
    f"(source_table <> 'study_organisations' or contrib_type_id <> {UNQUEUED_ROLE})"
)

QUEUE_RULES = {
    "org_mentions": [
        QueueRule(
            "orgs",
            "org_name",
            f"org_id is null and org_name is not null and {HAS_QUEUED_ROLE}",
        )
    ],
    "journal_details": [QueueRule("orgs", "publisher", "publisher_id is null")],
    "study_places": [
        QueueRule(
            "countries",
            "country_name",
            "country_id is null and source_table in ('study_countries', 'study_locations')",
        ),
        QueueRule(
            "cities",
            "city_name",
            "city_id is null and source_table = 'study_locations'",
        ),
    ],
    "topics": [QueueRule("topics", "original_value", "mesh_code is null")],
    "study_conditions": [
        QueueRule("conditions", "lower(original_value)", "icd_code is null")
    ],
}

# Selects the review_queue rows derived from each coded table, across all sources.
QUEUE_FILTER_BY_TABLE = {
    "org_mentions": "queue_name = 'orgs' and source_table <> 'journal_details'",
    "journal_details": "queue_name = 'orgs' and source_table = 'journal_details'",
    "study_places": "queue_name in ('countries', 'cities')",
    "topics": "queue_name = 'topics'",
    "study_conditions": "queue_name = 'conditions'",
}


def aggregate_unmatched_values(df: DataFrame, table: str) -> DataFrame:
    """Aggregate a coded table's unmatched values into ``review_queue`` rows, regardless of ``coded_on``.

    If a rule allows null values, they appear as one row with a count of 0: there is nothing to map, but
    the missing data is still worth reporting.
    """
    df = with_source_table(df, table)
    unmatched_values = union_tables(
        df.filter(rule.unmatched).selectExpr(
            f"'{rule.queue}' as queue_name",
            "data_source_id",
            "source_table",
            f"{rule.value} as raw_value",
        )
        for rule in QUEUE_RULES[table]
    )
    return unmatched_values.groupBy(*unmatched_values.columns).agg(
        F.count("raw_value").alias("number_of")
    )
