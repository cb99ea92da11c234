"""DuckDB SQL equivalents of the results returned by the jobs in ``exchange``."""

from lexibind.operators.steps_sql import STORED_RELATIONS, build_query, union_relations

_MAIN_TEXT = "if(table_name = 'studies', sd_sid, coalesce(org_name, publisher, original_value, country_name))"

FOLDER_PROFILES = f"""
    SELECT data_source_id, source_table, count(*) AS n_rows, min(id) AS min_id, max(id) AS max_id,
        count(*) - count(main) AS n_null, count(*) FILTER (main = '') AS n_empty,
        coalesce(sum(length(main)), 0)::BIGINT AS n_chars
    FROM {union_relations(f"*, {_MAIN_TEXT} AS main", **STORED_RELATIONS, studies="studies")} GROUP BY ALL"""

INVALID_ROWS = build_query(
    "SELECT * FROM checked WHERE problem IS NOT NULL",
    children=union_relations(
        "*, starts_with(source_table, 'study_') AS of_study, if(of_study, sd_sid, sd_oid) AS parent_key",
        **STORED_RELATIONS,
    ),
    parents="""
        SELECT data_source_id, true AS of_study, sd_sid AS parent_key, true AS found FROM studies
        UNION SELECT data_source_id, false, sd_oid, true FROM objects""",
    checked="""
        SELECT table_name, id, data_source_id, source_table, parent_key, CASE
            WHEN data_source_id NOT IN (SELECT id FROM source_parameters) THEN 'unknown_source'
            WHEN parent_key IS NULL THEN 'no_key'
            WHEN found IS NULL THEN 'no_parent' END AS problem
        FROM children LEFT JOIN (SELECT DISTINCT * FROM parents) USING (data_source_id, of_study, parent_key)""",
)

ALIAS_LOOKUPS = build_query(
    """
    SELECT vocabulary, match_name, within_country_id, min(target) AS target_id,
        count(DISTINCT target) AS n_targets
    FROM aliases WHERE match_name IS NOT NULL AND target IS NOT NULL GROUP BY ALL""",
    aliases="""
        SELECT vocabulary, lower(alt_name) AS match_name, country_id AS within_country_id, city_id AS target
        FROM cities WHERE country_id IS NOT NULL
        UNION ALL SELECT vocabulary, lower(alt_name), NULL, country_id FROM countries
        UNION ALL SELECT 'org_names', name, NULL, org_id FROM usable""",
)

_STUDY_CHILDREN = union_relations(
    "*",
    org_mentions="contributors",
    study_places="study_places",
    topics="(FROM topics WHERE source_table = 'study_topics')",
    study_conditions="study_conditions",
)

STUDY_PROFILES = build_query(f"""
    SELECT data_source_id, sd_sid,
        list_sort(list_distinct(list(if(contrib_type_id IN (54, 112), org_id, NULL)))) AS sponsor_ids,
        list_sort(list_distinct(list(if(contrib_type_id IN (58, 112), org_id, NULL)))) AS funder_ids,
        list_sort(list_distinct(list(country_id))) AS country_ids,
        list_sort(list_distinct(list(mesh_code))) AS mesh_codes,
        list_sort(list_distinct(list(icd_code))) AS icd_codes,
        count(id) AS n_children,
        count(id) - count(org_id) - count(country_id) - count(mesh_code) - count(icd_code) AS n_uncoded
    FROM (SELECT DISTINCT data_source_id, sd_sid FROM studies WHERE sd_sid IS NOT NULL)
    LEFT JOIN {_STUDY_CHILDREN} USING (data_source_id, sd_sid) GROUP BY ALL""")
