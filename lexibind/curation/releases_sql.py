"""DuckDB SQL equivalent of the report in ``releases``."""


def _vocabulary_changes_sql(
    name: str,
    table: str,
    key: str,
    target: str,
    usage_sql: str,
    scope: str = "NULL",
    used_scope: str = "NULL",
) -> str:
    revised_table = (
        "revised_lookups" if table.endswith("_lookup") else f"revised_{table}"
    )
    vocabulary_filter = {
        "organisations": "true",
        "org_names": "qualifier_id <> 10",
    }.get(name, f"vocabulary = '{name}'")
    not_null_filter = " AND ".join(
        f"{expr} IS NOT NULL" for expr in (key, target, scope) if expr != "NULL"
    )
    old_subquery, new_subquery = (
        f"""(SELECT {key}::VARCHAR AS match_key, [{scope}::BIGINT] AS scope, min({target})::VARCHAR AS {version}_target
            FROM {relation} WHERE {vocabulary_filter} AND {not_null_filter} GROUP BY 1, 2)"""
        for version, relation in (("old", table), ("new", revised_table))
    )
    return f"""
        SELECT '{name}' AS vocabulary, match_key, scope[1] AS scope_id,
            if(old_target IS NULL, 'added', if(new_target IS NULL, 'removed', 'changed')) AS change_type,
            old_target, new_target, count(id) - count(coded_on) AS n_pending, count(coded_on) AS n_stamped
        FROM (FROM {old_subquery} FULL JOIN {new_subquery} USING (match_key, scope))
        LEFT JOIN (SELECT id, coded_on, [{used_scope}::BIGINT], {usage_sql}) u(id, coded_on, scope, match_key)
            USING (match_key, scope)
        WHERE old_target IS DISTINCT FROM new_target GROUP BY ALL"""


_PLACES = "FROM study_places"
_CONDITIONS = "FROM study_conditions"

RELEASE_CHANGES = " UNION ALL ".join(
    [
        _vocabulary_changes_sql(
            "organisations",
            "organisations",
            "id",
            "default_name",
            "org_id::VARCHAR FROM org_mentions",
        ),
        _vocabulary_changes_sql(
            "org_names",
            "org_names",
            "lower(name)",
            "org_id",
            "lower(org_name) FROM org_mentions",
        ),
        _vocabulary_changes_sql(
            "org_locations",
            "place_lookup",
            "org_id",
            "city_id",
            f"facility_org_id::VARCHAR {_PLACES}",
        ),
        _vocabulary_changes_sql(
            "country_names",
            "place_lookup",
            "lower(alt_name)",
            "country_id",
            f"lower(country_name) {_PLACES}",
        ),
        _vocabulary_changes_sql(
            *(
                "city_names",
                "place_lookup",
                "lower(alt_name)",
                "city_id",
                f"lower(city_name) {_PLACES}",
            ),
            scope="country_id",
            used_scope="country_id",
        ),
        _vocabulary_changes_sql(
            "mesh", "term_lookup", "entry", "code", "lower(original_value) FROM topics"
        ),
        _vocabulary_changes_sql(
            "icd_terms",
            "term_lookup",
            "lower(entry)",
            "code",
            f"lower(original_value) {_CONDITIONS}",
        ),
        _vocabulary_changes_sql(
            *(
                "icd_codes",
                "term_lookup",
                "entry",
                "code",
                f"original_ct_code {_CONDITIONS}",
            ),
            scope="entry_type_id",
            used_scope="original_ct_type_id",
        ),
        _vocabulary_changes_sql(
            "periodicals",
            "term_lookup",
            "entry",
            "org_id",
            "journal_nlm_id FROM journal_details",
        ),
    ]
)
