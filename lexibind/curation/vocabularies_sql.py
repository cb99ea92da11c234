"""DuckDB SQL equivalents of the reports in ``vocabularies``."""

from lexibind.operators.steps_sql import build_query

VOCABULARY_PROBLEMS = build_query(
    "SELECT *, count(*) AS n_rows FROM problems GROUP BY ALL",
    diseases="FROM term_lookup WHERE vocabulary IN ('icd_terms', 'icd_codes')",
    problems="""
        SELECT 'org_names' AS vocabulary, 'unknown_org' AS problem, name AS entry FROM org_names
            WHERE org_id IS NOT NULL AND org_id NOT IN (SELECT id FROM organisations)
        UNION ALL SELECT vocabulary, 'unknown_org', entry FROM periodicals
            WHERE org_id IS NOT NULL AND org_id NOT IN (SELECT id FROM organisations)
        UNION ALL SELECT vocabulary, 'unknown_country', alt_name FROM cities ANTI JOIN countries USING (country_id)
        UNION ALL SELECT vocabulary, 'not_lower_case', entry FROM mesh WHERE entry <> lower(entry)
        UNION ALL SELECT vocabulary, 'no_code', entry FROM mesh WHERE code IS NULL
        UNION ALL SELECT vocabulary, 'no_code', entry FROM diseases WHERE code IS NULL
        UNION ALL SELECT vocabulary, 'no_type', entry FROM icd_codes WHERE entry_type_id IS NULL
        UNION ALL SELECT vocabulary, 'unequal_lists', entry FROM diseases
            WHERE contains(code, '//') AND (term IS NULL OR len(split(code, '//')) <> len(split(term, '//')))""",
)

AMBIGUOUS_ENTRIES = build_query(
    """
    SELECT vocabulary, match_key, n_targets, count(id) FILTER (coded_on IS NULL) AS n_pending
    FROM targets LEFT JOIN uses USING (vocabulary, match_key)
    WHERE n_targets > 1 AND match_key IS NOT NULL GROUP BY ALL""",
    targets="""
        SELECT 'org_names' AS vocabulary, name AS match_key, count(*) AS n_targets FROM usable GROUP BY ALL
        UNION ALL SELECT vocabulary, lower(alt_name), count(DISTINCT country_id) FROM countries GROUP BY ALL
        UNION ALL SELECT vocabulary, entry, count(DISTINCT code) FROM mesh GROUP BY ALL
        UNION ALL SELECT vocabulary, lower(entry), count(DISTINCT code) FROM icd_terms GROUP BY ALL
        UNION ALL SELECT vocabulary, entry, count(DISTINCT org_id) FROM periodicals GROUP BY ALL""",
    uses="""
        SELECT 'org_names' AS vocabulary, lower(org_name) AS match_key, id, coded_on FROM org_mentions
        UNION ALL SELECT 'country_names', lower(country_name), id, coded_on FROM study_places
        UNION ALL SELECT 'mesh', lower(original_value), id, coded_on FROM topics
        UNION ALL SELECT 'icd_terms', lower(original_value), id, coded_on FROM study_conditions
        UNION ALL SELECT 'periodicals', journal_nlm_id, id, coded_on FROM journal_details""",
)

ALIAS_USAGE = build_query(
    """
    SELECT org_id, name AS match_name, count(*) FILTER (NOT is_site) AS n_mentions,
        count(*) FILTER (is_site) AS n_sites, count(DISTINCT data_source_id) AS n_sources,
        max(added_on) AS last_seen
    FROM usable LEFT JOIN uses USING (name) GROUP BY ALL""",
    uses="""
        SELECT lower(org_name) AS name, false AS is_site, data_source_id, added_on FROM org_mentions
        UNION ALL SELECT lower(facility), true, data_source_id, added_on FROM study_places""",
)

ORGANISATION_GROUPS = build_query(
    """
    SELECT org_id, group_id, count(*) OVER members AS group_size,
        (sum(coalesce(n, 0)) OVER members)::BIGINT AS group_mentions
    FROM (SELECT org_id, min(other) AS group_id FROM reach GROUP BY org_id)
    LEFT JOIN (SELECT org_id, count(*) AS n FROM org_mentions GROUP BY org_id) USING (org_id)
    WINDOW members AS (PARTITION BY group_id)""",
    links="SELECT DISTINCT a.org_id AS here, b.org_id AS there FROM usable a JOIN usable b USING (name)",
    reach="""
        SELECT org_id, org_id AS other FROM usable
        UNION SELECT there, other FROM reach JOIN links ON here = org_id WHERE other < there""",
)
