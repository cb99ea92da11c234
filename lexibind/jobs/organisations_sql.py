"""DuckDB SQL equivalents of the jobs in ``organisations``."""

from lexibind.jobs.runs_sql import COHORT, with_cohort_flag
from lexibind.operators.steps_sql import (
    ALL_ROWS,
    CODED_PERCENT_EXPR,
    RUN_TIMESTAMP,
    coded_mentions,
    merged_roles,
    build_query,
    role_pairs,
)

_MENTION_COLUMNS = (
    "id, data_source_id, source_table, org_name, org_id, ror_id, coded_on"
)
_CONTRIBUTOR_COLUMNS = "id, data_source_id, sd_sid, contrib_type_id, org_name, org_id"

CODED_MENTIONS = build_query(
    f"SELECT {_MENTION_COLUMNS} FROM coded", coded=coded_mentions("org_mentions")
)

CHANGED_MENTIONS = build_query(
    """
    SELECT id, o.source_table, o.org_id AS old_org_id, n.org_id AS new_org_id, o.org_name AS old_org_name,
        n.org_name AS new_org_name, o.ror_id AS old_ror_id, n.ror_id AS new_ror_id
    FROM org_mentions o JOIN coded n USING (id)
    WHERE (o.org_id, o.org_name, o.ror_id) IS DISTINCT FROM (n.org_id, n.org_name, n.ror_id)""",
    coded=coded_mentions("org_mentions", ALL_ROWS),
)

RECODED_COHORT_MENTIONS = build_query(
    f"SELECT {_MENTION_COLUMNS} FROM coded WHERE in_cohort",
    cohort=COHORT,
    coded=coded_mentions(with_cohort_flag("org_mentions"), ALL_ROWS),
)

RECODED_STALE_MENTIONS = build_query(
    f"SELECT {_MENTION_COLUMNS}, problem FROM held",
    usable="""
        SELECT DISTINCT lower(name) AS name, org_id FROM org_names
        WHERE qualifier_id <> 10 AND org_id IN (SELECT id FROM organisations)""",
    reopened="""
        SELECT r.* REPLACE (o.id AS org_id, if(o.id IS NULL, NULL, r.ror_id) AS ror_id, NULL::TIMESTAMP AS coded_on),
            if(o.id IS NULL, 'retired', 'renamed') AS problem
        FROM org_mentions r LEFT JOIN organisations o ON o.id = r.org_id
        WHERE r.coded_on IS NOT NULL AND r.org_id IS NOT NULL
            AND (o.id IS NULL OR o.default_name IS DISTINCT FROM r.org_name)""",
    coded=coded_mentions("reopened"),
    held=f"""
        SELECT * REPLACE (if(lower(org_name) IN (
            SELECT lower(name) FROM org_names WHERE qualifier_id <> 10 AND org_id IS NOT NULL
        ), {RUN_TIMESTAMP}, coded_on) AS coded_on) FROM coded""",
)

MERGED_CONTRIBUTORS = build_query(
    f"SELECT {_CONTRIBUTOR_COLUMNS} FROM merged", merged=merged_roles("contributors")
)

CODED_CONTRIBUTORS = build_query(
    f"SELECT {_CONTRIBUTOR_COLUMNS}, ror_id, coded_on FROM merged",
    coded=coded_mentions("contributors"),
    merged=merged_roles("coded"),
)

ALL_ROLE_PAIRS = build_query(
    "SELECT sponsor_row_id, funder_row_id, data_source_id, sd_sid, pass_no::INT AS pass_no FROM pairs",
    pairs=role_pairs("contributors"),
)

ORGANISATION_COVERAGE = build_query(
    f"SELECT *, {CODED_PERCENT_EXPR} AS pct FROM counts",
    coded=coded_mentions("org_mentions"),
    counts="""
        SELECT o.data_source_id, o.source_table, 'org_id' AS field_name, count(*) AS n_rows,
            count(o.org_id) AS n_before, count(n.org_id) AS n_coded
        FROM org_mentions o JOIN coded n USING (id) GROUP BY ALL
        UNION ALL
        SELECT o.data_source_id, o.source_table, 'ror_id', count(*), count(o.ror_id), count(n.ror_id)
        FROM org_mentions o JOIN coded n USING (id) WHERE o.source_table <> 'object_instances' GROUP BY ALL""",
)
