"""DuckDB reference queries for the reports in ``proposals``."""

from lexibind.operators.steps_sql import ALL_ROWS, coded_places, build_query

PROPOSED_ALIASES = build_query(
    """
    SELECT new_alias, org_id, n AS n_support, (sum(n) OVER (PARTITION BY new_alias))::BIGINT AS n_labelled,
        (SELECT count(*) FROM bearers b
            WHERE b.new_alias = v.new_alias AND b.org_id IS NULL AND b.coded_on IS NULL) AS n_unlocked
    FROM votes v QUALIFY row_number() OVER (PARTITION BY new_alias ORDER BY n DESC, org_id) = 1""",
    bearers="""
        SELECT lower(org_name) AS new_alias, org_id, coded_on
        FROM org_mentions ANTI JOIN (SELECT name FROM org_names) ON lower(name) = lower(org_name)
        WHERE org_name <> ''""",
    votes="""
        SELECT new_alias, org_id, count(*) AS n FROM bearers
        WHERE org_id IN (SELECT id FROM organisations) GROUP BY ALL""",
)

PROPOSED_CROSSWALK = build_query(
    """
    SELECT original_ct_type_id, original_ct_code, vote AS icd_code, n AS n_support,
        (sum(n) FILTER (vote IS NOT NULL) OVER cited)::BIGINT AS n_votes, (sum(n) OVER cited)::BIGINT AS n_rows
    FROM (SELECT *, count(*) AS n FROM voters GROUP BY ALL)
    WINDOW cited AS (PARTITION BY original_ct_type_id, original_ct_code)
    QUALIFY vote IS NOT NULL AND row_number() OVER (cited ORDER BY vote IS NULL, n DESC, vote) = 1""",
    voters="""
        SELECT original_ct_type_id, original_ct_code,
            (SELECT min(code) FROM icd_terms WHERE lower(entry) = lower(original_value)) AS vote
        FROM study_conditions
        ANTI JOIN icd_codes v ON v.entry = original_ct_code AND v.entry_type_id = original_ct_type_id
        WHERE original_ct_type_id IS NOT NULL AND original_ct_code IS NOT NULL""",
)

PROPOSED_SEATS = build_query(
    """
    SELECT org_id, city_id, country_id, n AS n_support,
        (sum(n) FILTER (is_vote) OVER facility)::BIGINT AS n_votes, (sum(n) OVER facility)::BIGINT AS n_sites
    FROM stated WINDOW facility AS (PARTITION BY org_id)
    QUALIFY is_vote AND row_number() OVER (facility ORDER BY NOT is_vote, n DESC, city_id, country_id) = 1""",
    coded=coded_places("study_places", ALL_ROWS),
    stated="""
        SELECT facility_org_id AS org_id, city_id, country_id, count(*) AS n,
            city_id IS NOT NULL AND country_id IS NOT NULL AS is_vote
        FROM coded ANTI JOIN (SELECT org_id AS seated FROM seats) ON seated = facility_org_id
        WHERE source_table = 'study_locations' AND facility_org_id IS NOT NULL GROUP BY ALL""",
)
