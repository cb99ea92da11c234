"""DuckDB SQL equivalents of the jobs in ``places``."""

from lexibind.operators.steps_sql import (
    ALL_ROWS,
    CODED_PERCENT_EXPR,
    coded_places,
    build_query,
)

_SITES = "SELECT * EXCLUDE (source_table, sd_sid, added_on) FROM coded WHERE source_table = 'study_locations'"

CODED_COUNTRIES = build_query(
    """
    SELECT id, data_source_id, sd_sid, country_name, country_id, coded_on
    FROM coded WHERE source_table = 'study_countries'""",
    coded=coded_places("study_places"),
)

CODED_SITES = build_query(_SITES, coded=coded_places("study_places"))
RECODED_SITES = build_query(_SITES, coded=coded_places("study_places", ALL_ROWS))

PLACE_COVERAGE = build_query(
    f"SELECT *, {CODED_PERCENT_EXPR} AS pct FROM counts WHERE source_table = 'study_locations' OR field_name = 'country_id'",
    coded=coded_places("study_places"),
    counts=" UNION ALL ".join(
        f"""
        SELECT o.data_source_id, o.source_table, '{field}' AS field_name, count(*) AS n_rows,
            count(o.{field}) AS n_before, count(n.{field}) AS n_coded
        FROM study_places o JOIN coded n USING (id) GROUP BY ALL"""
        for field in ("facility_org_id", "city_id", "country_id")
    ),
)
