"""DuckDB reference queries for the reports in ``organisation_hints`` that can be expressed in SQL."""

from lexibind.operators.steps_sql import build_query

ALIASES_IN_AFFILIATIONS = build_query(
    """
    SELECT id, org_id, min(segment_no)::INT AS segment_no, arg_min(name, segment_no) AS match_name
    FROM segments JOIN org_alias ON name = lower(trim(segment, ' ')) WHERE name <> '' GROUP BY id, org_id""",
    segments="""
        SELECT id, unnest(parts) AS segment, generate_subscripts(parts, 1) AS segment_no
        FROM (SELECT *, regexp_split_to_array(org_name, '[,;]') AS parts FROM unmatched)
        WHERE source_table IN ('study_people', 'object_people')""",
)
