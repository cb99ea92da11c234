"""Reference implementation of the coding steps in plain DuckDB SQL.

The ``*_sql`` module next to each job module uses these steps to define the expected job output. The jobs never
run this SQL: it is an independent implementation of the rules, and the tests compare the two.

Each step takes a relation name and a scope, which is a predicate on that relation, aliased as ``r``.
"""

from lexibind.sources.schemas import REVISED_TABLES

RUN_TIMESTAMP = "TIMESTAMP '2025-01-01 00:00:00'"
PENDING = "r.coded_on IS NULL"
ALL_ROWS = "true"

LOOKUPS = {
    "usable": """
        SELECT DISTINCT lower(name) AS name, org_id FROM org_names
        WHERE qualifier_id <> 10 AND org_id IS NOT NULL AND name IS NOT NULL""",
    "org_alias": "SELECT name, min(org_id) AS org_id FROM usable GROUP BY name",
    "countries": "SELECT * FROM place_lookup WHERE vocabulary = 'country_names'",
    "cities": "SELECT * FROM place_lookup WHERE vocabulary = 'city_names'",
    "seats": "SELECT * FROM place_lookup WHERE vocabulary = 'org_locations'",
    "mesh": "SELECT * FROM term_lookup WHERE vocabulary = 'mesh'",
    "icd_terms": "SELECT * FROM term_lookup WHERE vocabulary = 'icd_terms'",
    "icd_codes": "SELECT * FROM term_lookup WHERE vocabulary = 'icd_codes'",
    "periodicals": "SELECT * FROM term_lookup WHERE vocabulary = 'periodicals'",
    "objects": "SELECT * FROM org_mentions WHERE source_table = 'data_objects'",
    "contributors": "SELECT * FROM org_mentions WHERE source_table = 'study_organisations'",
    "unmatched": """
        SELECT r.*, lower(r.org_name) AS match_name
        FROM org_mentions r ANTI JOIN usable v ON lower(r.org_name) = v.name
        WHERE r.org_id IS NULL AND r.org_name IS NOT NULL""",
    "stated_places": """
        SELECT * REPLACE (coalesce(r.country_id, (
            SELECT min(v.country_id) FROM countries v WHERE lower(v.alt_name) = lower(r.country_name)
        )) AS country_id) FROM study_places r""",
}


def build_query(final_select: str, **steps: str) -> str:
    """Build a complete query from ``final_select``, with the lookups and the named ``steps`` as CTEs."""
    ctes = ",\n".join(f"{name} AS ({sql})" for name, sql in (LOOKUPS | steps).items())
    return f"WITH RECURSIVE {ctes}\n{final_select}"


def with_revised_vocabularies(relation: str) -> str:
    """Return SQL that evaluates ``relation`` against the revised vocabularies, with a run timestamp one day later."""
    override_ctes = ", ".join(
        f"{table} AS (FROM {name})" for table, name in REVISED_TABLES.items()
    )
    next_day_sql = relation.replace(
        RUN_TIMESTAMP, f"({RUN_TIMESTAMP} + INTERVAL 1 DAY)"
    )
    return f"WITH {override_ctes} FROM ({build_query(f'FROM {next_day_sql}')})"


def update(
    relation: str, scope: str, lookup: str, on: dict[str, str], **values: str
) -> str:
    """Emulate UPDATE ``relation`` FROM ``lookup`` (aliased ``v``), using the first match ordered by ``values``."""
    replacements = ", ".join(
        f"if(v.found AND {scope}, {expr}, r.{name}) AS {name}"
        for name, expr in values.items()
    )
    return f"""(
        SELECT r.* REPLACE ({replacements})
        FROM {relation} r LEFT JOIN (SELECT *, true AS found FROM {lookup}) v
        ON {" AND ".join(f"{left} = {right}" for left, right in on.items())}
        QUALIFY row_number() OVER (PARTITION BY r.id ORDER BY {", ".join(values.values())}) = 1)"""


def coded_mentions(relation: str, scope: str = PENDING) -> str:
    """Return SQL that resolves organisation names to their id, preferred name and ROR id."""
    can_update_id = "(r.org_id IS NULL OR r.source_table IN ('study_identifiers', 'study_organisations'))"
    relation = update(
        relation,
        f"{scope} AND {can_update_id}",
        "usable",
        {"lower(r.org_name)": "v.name"},
        org_id="v.org_id",
    )
    org_values = {
        "org_name": "v.default_name",
        "ror_id": "if(r.source_table = 'object_instances', r.ror_id, v.ror_id)",
    }
    return update(
        relation,
        scope,
        "organisations",
        {"r.org_id": "v.id"},
        **org_values,
        coded_on=RUN_TIMESTAMP,
    )


def role_pairs(relation: str) -> str:
    """Return SQL that pairs the k-th sponsor row with the k-th funder row per organisation and stored study."""
    return f"""(
        WITH ranked AS (
            SELECT r.*, coalesce('id ' || org_id, 'name ' || org_name) AS who, row_number() OVER (
                PARTITION BY data_source_id, sd_sid, who, contrib_type_id ORDER BY id) AS pass_no
            FROM {relation} r SEMI JOIN studies USING (data_source_id, sd_sid)
            WHERE source_table = 'study_organisations')
        SELECT s.id AS sponsor_row_id, f.id AS funder_row_id, data_source_id, sd_sid, s.org_id, pass_no
        FROM ranked s JOIN ranked f USING (data_source_id, sd_sid, who, pass_no)
        WHERE s.contrib_type_id = 54 AND f.contrib_type_id = 58)"""


def merged_roles(relation: str) -> str:
    """Return SQL for the organisation rows after one sponsor/funder merge pass."""
    return f"""(
        WITH pairs AS (SELECT * FROM {role_pairs(relation)} WHERE pass_no = 1)
        SELECT * REPLACE (if(id IN (SELECT sponsor_row_id FROM pairs), 112, contrib_type_id) AS contrib_type_id)
        FROM {relation} WHERE id NOT IN (SELECT funder_row_id FROM pairs))"""


PUBLISHER_MENTION_FILTER = """(
    r.source_table = 'data_objects' OR r.source_table = 'object_identifiers' AND r.identifier_type_id = 34)"""


def coded_journals(relation: str, scope: str = PENDING) -> str:
    """Return SQL that assigns publishers to journal records, clearing old values first if all rows are in scope."""
    if scope == ALL_ROWS:
        null_columns = "NULL::BIGINT AS publisher_id, NULL::VARCHAR AS publisher, NULL::TIMESTAMP AS coded_on"
        relation = f"(SELECT * REPLACE ({null_columns}) FROM {relation})"
    publisher_values = {
        "publisher_id": "v.org_id",
        "publisher": "v.term",
        "coded_on": RUN_TIMESTAMP,
    }
    return update(
        relation,
        scope,
        "periodicals",
        {"r.journal_nlm_id": "v.entry"},
        **publisher_values,
    )


def with_publishers(relation: str, journals: str, scope: str = PENDING) -> str:
    """Return SQL that copies publishers from ``journals`` to the matching organisation rows."""
    join_keys = {"r.data_source_id": "v.data_source_id", "r.sd_oid": "v.sd_oid"}
    publisher_values = {
        "org_id": "v.publisher_id",
        "org_name": "v.publisher",
        "coded_on": RUN_TIMESTAMP,
    }
    return update(
        relation,
        f"{scope} AND {PUBLISHER_MENTION_FILTER}",
        journals,
        join_keys,
        **publisher_values,
    )


def coded_places(relation: str, scope: str = PENDING) -> str:
    """Return SQL that applies all coding steps to study countries and sites."""
    country_scope = f"{scope} AND r.source_table = 'study_countries'"
    site_scope = f"{scope} AND r.source_table = 'study_locations'"
    country_alias_keys = {"lower(r.country_name)": "lower(v.alt_name)"}
    city_alias_keys = {
        "lower(r.city_name)": "lower(v.alt_name)",
        "r.country_id": "v.country_id",
    }
    country_keys = {"r.country_id": "v.country_id"}
    facility_values = {"facility": "v.default_name", "facility_ror_id": "v.ror_id"}
    location_values = {
        name: f"v.{name}"
        for name in ("city_id", "city_name", "country_id", "country_name")
    }
    relation = update(
        relation,
        country_scope,
        "countries",
        country_alias_keys,
        country_id="v.country_id",
    )
    relation = update(
        relation,
        country_scope,
        "countries",
        country_keys,
        country_name="v.country_name",
        coded_on=RUN_TIMESTAMP,
    )
    relation = update(
        relation,
        site_scope,
        "usable",
        {"lower(r.facility)": "v.name"},
        facility_org_id="v.org_id",
    )
    relation = update(
        relation,
        site_scope,
        "organisations",
        {"r.facility_org_id": "v.id"},
        **facility_values,
    )
    relation = update(
        relation,
        site_scope,
        "seats",
        {"r.facility_org_id": "v.org_id"},
        **location_values,
        coded_on=RUN_TIMESTAMP,
    )
    relation = update(
        relation,
        f"{site_scope} AND r.country_id IS NULL",
        "countries",
        country_alias_keys,
        country_id="v.country_id",
    )
    relation = update(
        relation, site_scope, "countries", country_keys, country_name="v.country_name"
    )
    relation = update(
        relation,
        f"{site_scope} AND r.city_id IS NULL",
        "cities",
        city_alias_keys,
        city_id="v.city_id",
    )
    return update(
        relation,
        site_scope,
        "cities",
        {"r.city_id": "v.city_id"},
        city_name="v.city_name",
        coded_on=RUN_TIMESTAMP,
    )


def coded_topics(relation: str, scope: str = PENDING) -> str:
    """Return SQL that tags country keywords and assigns MeSH headings."""
    relation = update(
        relation,
        scope,
        "countries",
        {"r.original_value": "v.alt_name"},
        topic_type_id="16",
    )
    heading_values = {
        "mesh_code": "v.code",
        "mesh_value": "v.term",
        "coded_on": RUN_TIMESTAMP,
    }
    return update(
        relation,
        scope,
        "mesh",
        {"lower(r.original_value)": "v.entry"},
        **heading_values,
    )


def moved_topics(relation: str, scope: str = PENDING) -> str:
    """Return SQL that converts disease keywords to conditions with placeholder ids."""
    return f"""(
        SELECT (SELECT coalesce(max(id), 0) FROM study_conditions) + row_number() OVER () AS id,
            'study_topics' AS origin_table, r.id AS origin_id,
            r.* EXCLUDE (id, source_table, sd_oid, topic_type_id, mesh_code, mesh_value, added_on, coded_on),
            v.code AS icd_code, v.term AS icd_name, {RUN_TIMESTAMP} AS coded_on
        FROM {relation} r JOIN icd_terms v ON lower(r.original_value) = lower(v.entry)
        WHERE r.source_table = 'study_topics' AND {scope})"""


def conditions_with_origin(relation: str) -> str:
    """Return SQL that adds lineage columns to stored conditions, with each row as its own origin."""
    return f"(SELECT *, 'study_conditions' AS origin_table, id AS origin_id FROM {relation})"


def matched_conditions(relation: str, scope: str = PENDING) -> str:
    """Return SQL that matches conditions by their original code and then by text."""
    disease_values = {
        "icd_code": "v.code",
        "icd_name": "v.term",
        "coded_on": RUN_TIMESTAMP,
    }
    code_keys = {
        "r.original_ct_code": "v.entry",
        "r.original_ct_type_id": "v.entry_type_id",
    }
    relation = update(relation, scope, "icd_codes", code_keys, **disease_values)
    return update(
        relation,
        scope,
        "icd_terms",
        {"lower(r.original_value)": "lower(v.entry)"},
        **disease_values,
    )


def split_conditions(relation: str) -> str:
    """Return SQL that explodes conditions with compound codes into one row per component."""
    return f"""(
        SELECT *, 0 AS piece FROM {relation} WHERE contains(icd_code, '//') IS NOT TRUE
        UNION ALL BY NAME
        SELECT * EXCLUDE (codes, terms)
            REPLACE (trim(codes[piece], ' ') AS icd_code, trim(terms[piece], ' ') AS icd_name)
        FROM (
            SELECT *, unnest(generate_series(1, greatest(len(codes), len(terms))))::INT AS piece
            FROM (
                SELECT *, split(icd_code, '//') AS codes, split(nullif(icd_name, ''), '//') AS terms
                FROM {relation} WHERE contains(icd_code, '//'))))"""


def queued(
    queue_name: str,
    relation: str,
    value_expr: str,
    predicate: str,
    source_table: str = "source_table",
) -> str:
    """Return SQL for the value counts that one table contributes to a review queue."""
    return f"""(
        SELECT '{queue_name}' AS queue_name, data_source_id, {source_table} AS source_table, {value_expr} AS raw_value,
            count({value_expr}) AS number_of
        FROM {relation} WHERE {predicate} GROUP BY ALL)"""


def queued_mentions(relation: str) -> str:
    """Return review queue SQL for organisation names without an id."""
    eligible_filter = "org_name IS NOT NULL AND (source_table <> 'study_organisations' OR contrib_type_id <> 70)"
    return queued("orgs", relation, "org_name", f"org_id IS NULL AND {eligible_filter}")


def queued_journals(relation: str) -> str:
    """Return review queue SQL for publishers without an id."""
    return queued(
        "orgs", relation, "publisher", "publisher_id IS NULL", "'journal_details'"
    )


def queued_places(relation: str) -> str:
    """Return review queue SQL for countries and cities without an id."""
    countries = queued("countries", relation, "country_name", "country_id IS NULL")
    cities = queued(
        "cities",
        relation,
        "city_name",
        "city_id IS NULL AND source_table = 'study_locations'",
    )
    return f"({countries} UNION ALL {cities})"


def queued_topics(relation: str) -> str:
    """Return review queue SQL for keywords without a MeSH heading."""
    return queued("topics", relation, "original_value", "mesh_code IS NULL")


def queued_conditions(relation: str) -> str:
    """Return review queue SQL for conditions without an ICD code."""
    return queued(
        "conditions",
        relation,
        "lower(original_value)",
        "icd_code IS NULL",
        "'study_conditions'",
    )


def union_relations(columns: str, **relations: str) -> str:
    """``columns`` of several tables, each given under its name. Rows get ``table_name`` and ``source_table``."""
    union_sql = " UNION ALL BY NAME ".join(
        f"SELECT *, '{table}' AS table_name FROM {relation}"
        for table, relation in relations.items()
    )
    return f"""(
        SELECT {columns}
        FROM (SELECT * REPLACE (coalesce(source_table, table_name) AS source_table) FROM ({union_sql})))"""


NAME_AND_PLACE_COLUMNS = (
    "org_name, org_id, ror_id, city_name, city_id, country_name, country_id, coded_on"
)


def as_organisations(columns: str, mentions: str, places: str) -> str:
    """Union ``columns`` and ``NAME_AND_PLACE_COLUMNS`` from both tables, treating facilities as organisations."""
    return f"""(
        SELECT {columns}, org_name, org_id, ror_id, coded_on FROM {mentions}
        UNION ALL BY NAME
        SELECT {columns}, facility AS org_name, facility_org_id AS org_id, facility_ror_id AS ror_id,
            city_name, city_id, country_name, country_id, coded_on
        FROM {places})"""


STORED_RELATIONS = {
    table: table
    for table in (
        "org_mentions",
        "journal_details",
        "study_places",
        "topics",
        "study_conditions",
    )
}

CODED_PERCENT_EXPR = "floor(1000 * n_coded / nullif(n_rows, 0) + 0.5) / 10"
