"""DuckDB reference queries for the reports in ``conflicts``."""

from lexibind.jobs.runs_sql import after_run
from lexibind.operators.steps_sql import (
    ALL_ROWS,
    STORED_RELATIONS,
    build_query,
    union_relations,
)


def _stale_codes_sql(
    table: str, code_col: str, name: str, vocabulary_sql: str, where: str = "true"
) -> str:
    code_subquery = f"FROM ({vocabulary_sql}) v(code, name) WHERE v.code = r.{code_col}"
    return f"""
        SELECT '{table}' AS table_name, id, '{code_col}' AS field_name, {name} AS held_name,
            if(EXISTS ({code_subquery}), 'renamed', 'retired') AS problem
        FROM {table} r WHERE coded_on IS NOT NULL AND {code_col} IS NOT NULL AND {where}
            AND NOT EXISTS ({code_subquery} AND v.name IS NOT DISTINCT FROM r.{name})"""


STALE_CODES = build_query(
    " UNION ALL ".join(
        [
            _stale_codes_sql(
                "org_mentions",
                "org_id",
                "org_name",
                "SELECT id, default_name FROM organisations",
            ),
            _stale_codes_sql(
                "study_places",
                "country_id",
                "country_name",
                "SELECT country_id, country_name FROM countries",
            ),
            _stale_codes_sql(
                "study_places",
                "city_id",
                "city_name",
                "SELECT city_id, city_name FROM cities",
            ),
            _stale_codes_sql(
                "topics", "mesh_code", "mesh_value", "SELECT code, term FROM mesh"
            ),
            _stale_codes_sql(
                "study_conditions",
                "icd_code",
                "icd_name",
                "SELECT code, term FROM (FROM icd_terms UNION ALL FROM icd_codes)",
                where="NOT contains(icd_code, '//')",
            ),
        ]
    )
)

CONDITION_CONFLICTS = build_query(
    """
    SELECT *, list_has_any(
        [trim(piece, ' ') FOR piece IN split(code_by_code, '//') IF trim(piece, ' ') <> ''],
        [trim(piece, ' ') FOR piece IN split(code_by_term, '//')]) AS shares_piece
    FROM both_codes WHERE code_by_code <> code_by_term""",
    both_codes="""
        SELECT id, data_source_id, original_value,
            (SELECT min(code) FROM icd_codes
                WHERE entry = original_ct_code AND entry_type_id = original_ct_type_id) AS code_by_code,
            (SELECT min(code) FROM icd_terms WHERE lower(entry) = lower(original_value)) AS code_by_term
        FROM study_conditions""",
)

FACILITY_CONFLICTS = build_query(
    """
    SELECT id, data_source_id, facility, org_id, stated_country_id, seat_country_ids
    FROM sites JOIN seat_lists USING (org_id) WHERE NOT list_contains(seat_country_ids, stated_country_id)""",
    sites="""
        SELECT id, data_source_id, facility, coalesce(org_id, facility_org_id) AS org_id,
            country_id AS stated_country_id
        FROM stated_places LEFT JOIN org_alias ON name = lower(facility)
        WHERE source_table = 'study_locations' AND coded_on IS NULL AND country_id IS NOT NULL""",
    seat_lists="""
        SELECT org_id, list_sort(list(DISTINCT country_id)) AS seat_country_ids
        FROM seats WHERE country_id IS NOT NULL GROUP BY org_id""",
)

_HAS_FIELD = {
    "org_id": "table_name = 'org_mentions'",
    "ror_id": "table_name = 'org_mentions' AND source_table <> 'object_instances'",
    "publisher_id": "table_name = 'journal_details'",
    "facility_org_id": "source_table = 'study_locations'",
    "city_id": "source_table = 'study_locations'",
    "country_id": "table_name = 'study_places'",
    "mesh_code": "table_name = 'topics'",
    "icd_code": "table_name = 'study_conditions'",
}

# At this point, split conditions still have their compound row's ID and moved conditions have a placeholder ID.
_BEFORE_AND_AFTER = f"""
    (FROM {union_relations("*", **STORED_RELATIONS)} SEMI JOIN planned USING (data_source_id, source_table)) o
    FULL JOIN (SELECT * REPLACE (if(piece > 0 OR origin_table = 'study_topics', NULL, id) AS id) FROM written) n
    USING (table_name, id, data_source_id, source_table)"""

RECODE_EFFECTS = after_run(
    " UNION ALL ".join(
        f"""
        SELECT data_source_id, source_table, '{field}' AS field_name, count(o.id) AS n_rows,
            count(n.{field}) FILTER (o.id = n.id AND o.{field} IS NULL) AS n_gained,
            count(*) FILTER (o.{field} <> n.{field}) AS n_changed,
            count(o.{field}) FILTER (o.id = n.id AND n.{field} IS NULL) AS n_lost,
            count(o.id) - count(n.id) AS n_removed, count(*) - count(o.id) AS n_added
        FROM {_BEFORE_AND_AFTER} WHERE {where} GROUP BY ALL"""
        for field, where in _HAS_FIELD.items()
    ),
    ALL_ROWS,
)
