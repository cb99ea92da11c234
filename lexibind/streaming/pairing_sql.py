"""DuckDB reference SQL for the output of the streams in ``pairing`` once they have caught up."""

from lexibind.operators.steps_sql import (
    coded_journals,
    coded_mentions,
    build_query,
    role_pairs,
)

ROLE_MERGES = build_query(
    "SELECT sponsor_row_id, funder_row_id, data_source_id, sd_sid, org_id FROM pairs WHERE pass_no = 1",
    coded=coded_mentions("contributors"),
    pairs=role_pairs("coded"),
)

OBJECT_PUBLISHERS = build_query(
    """
    SELECT o.id, data_source_id, sd_oid, publisher_id, publisher,
        count(*) OVER (PARTITION BY o.id) AS n_journal_rows
    FROM objects o JOIN journals USING (data_source_id, sd_oid) WHERE o.coded_on IS NULL
    QUALIFY row_number() OVER (PARTITION BY o.id ORDER BY publisher_id, publisher) = 1""",
    journals=coded_journals("journal_details"),
)
