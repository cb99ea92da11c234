"""DuckDB SQL equivalent of the report in ``shared_aliases``."""

from lexibind.operators.steps_sql import build_query

RESOLVED_SHARED_ALIASES = build_query(
    """
    SELECT id, data_source_id, source_table, match_name, n_candidates, default_org_id, org_id, CASE
        WHEN is_contributor THEN 'contributor' WHEN is_facility THEN 'facility' WHEN in_city THEN 'city'
        WHEN in_country THEN 'country' WHEN n_mentions > 0 THEN 'usage' ELSE 'smallest_id' END AS basis
    FROM weighed QUALIFY row_number() OVER (
        PARTITION BY id
        ORDER BY list_position([is_contributor, is_facility, in_city, in_country], true), n_mentions DESC, org_id
    ) = 1""",
    aliases="SELECT name, min(org_id) AS default_org_id, count(*) AS n_candidates FROM usable GROUP BY name",
    mentions="""
        SELECT m.*, a.*, if(n_candidates > 1, NULL, coalesce(default_org_id, m.org_id)) AS certain_id,
            m.data_source_id || coalesce(' study ' || coalesce(m.sd_sid, (
                SELECT min(o.sd_sid) FROM objects o
                WHERE o.data_source_id = m.data_source_id AND o.sd_oid = m.sd_oid
            )), ' object ' || m.sd_oid) AS context
        FROM org_mentions m LEFT JOIN aliases a ON a.name = lower(m.org_name)""",
    places="""
        SELECT data_source_id || ' study ' || sd_sid AS context, country_id,
            if(n_candidates > 1, NULL, coalesce(default_org_id, facility_org_id)) AS certain_id,
            coalesce(p.city_id, (
                SELECT min(c.city_id) FROM cities c
                WHERE lower(c.alt_name) = lower(p.city_name) AND c.country_id = p.country_id)) AS city_id
        FROM stated_places p LEFT JOIN aliases ON name = lower(facility)""",
    weighed="""
        SELECT id, data_source_id, source_table, name AS match_name, n_candidates, default_org_id, u.org_id,
            (SELECT count(*) FROM mentions x WHERE x.certain_id = u.org_id) AS n_mentions,
            EXISTS (FROM mentions x WHERE x.context = m.context AND x.certain_id = u.org_id) AS is_contributor,
            EXISTS (FROM places x WHERE x.context = m.context AND x.certain_id = u.org_id) AS is_facility,
            EXISTS (FROM places x JOIN seats s USING (city_id)
                WHERE x.context = m.context AND s.org_id = u.org_id) AS in_city,
            EXISTS (FROM places x JOIN seats s USING (country_id)
                WHERE x.context = m.context AND s.org_id = u.org_id) AS in_country
        FROM mentions m JOIN usable u USING (name)
        WHERE n_candidates > 1 AND coded_on IS NULL
            AND (m.org_id IS NULL OR source_table IN ('study_identifiers', 'study_organisations'))""",
)
