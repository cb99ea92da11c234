"""DuckDB reference queries for the reports in ``place_hints`` that can be expressed in SQL."""

from lexibind.operators.steps_sql import build_query

SUGGESTED_COUNTRIES = build_query(
    """
    SELECT id, min(country_id) AS country_id, n_candidates, if(n_candidates = 1, 'city', 'study') AS basis
    FROM candidates c
    WHERE n_candidates = 1 OR EXISTS (
        FROM stated_places p WHERE p.source_table = 'study_countries' AND p.data_source_id = c.data_source_id
            AND p.sd_sid = c.sd_sid AND p.country_id = c.country_id)
    GROUP BY id, n_candidates HAVING count(*) = 1""",
    candidates="""
        SELECT id, data_source_id, sd_sid, v.country_id, count(*) OVER (PARTITION BY id) AS n_candidates
        FROM stated_places r JOIN (SELECT DISTINCT lower(alt_name) AS name, country_id FROM cities) v
            ON v.name = lower(r.city_name)
        WHERE source_table = 'study_locations' AND r.country_id IS NULL AND v.country_id IS NOT NULL""",
)
