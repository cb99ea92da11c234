"""DuckDB SQL equivalents of the jobs in ``publishers``."""

from lexibind.operators.steps_sql import (
    ALL_ROWS,
    PUBLISHER_MENTION_FILTER,
    coded_journals,
    coded_mentions,
    build_query,
    with_publishers,
)

CODED_JOURNALS = build_query(
    "SELECT * EXCLUDE (added_on) FROM journals",
    journals=coded_journals("journal_details"),
)

OBJECTS_WITH_PUBLISHERS = build_query(
    f"""
    SELECT id, data_source_id, source_table, sd_oid, org_name, org_id, ror_id, coded_on
    FROM published r WHERE {PUBLISHER_MENTION_FILTER}""",
    journals=coded_journals("journal_details"),
    published=with_publishers("org_mentions", "journals"),
)

RECODED_PUBLISHERS = build_query(
    f"""
    SELECT id, source_table, org_name, org_id, ror_id, coded_on
    FROM coded r SEMI JOIN journals USING (data_source_id, sd_oid) WHERE {PUBLISHER_MENTION_FILTER}""",
    journals=coded_journals("journal_details", ALL_ROWS),
    published=with_publishers("org_mentions", "journals", ALL_ROWS),
    coded=coded_mentions("published", ALL_ROWS),
)
