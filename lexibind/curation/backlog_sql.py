"""DuckDB reference query for the exact report in ``backlog``."""

from lexibind.operators.steps_sql import build_query

RANKED_BACKLOG = build_query(
    """
    SELECT *, row_number() OVER ranking AS priority,
        sum(n_rows) OVER ranking / sum(n_rows) OVER () AS cumulative_share
    FROM backlog WINDOW ranking AS (ORDER BY n_rows DESC, match_name)""",
    backlog="""
        SELECT match_name, count(*) AS n_rows, count(DISTINCT data_source_id) AS n_sources FROM unmatched
        WHERE source_table <> 'study_organisations' OR contrib_type_id <> 70 GROUP BY match_name""",
)
