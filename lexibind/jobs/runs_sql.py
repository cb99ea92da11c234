"""DuckDB SQL equivalents of the jobs in ``runs``."""

from lexibind.operators import steps_sql as steps
from lexibind.operators.steps_sql import (
    ALL_ROWS,
    STORED_RELATIONS,
    PENDING,
    CODED_PERCENT_EXPR,
    RUN_TIMESTAMP,
    build_query,
    union_relations,
)
from lexibind.sources.schemas import IMPORTED_SCHEMAS, REVISED_TABLES

_PLANNED_TABLES = """
    SELECT * FROM (
        SELECT id AS data_source_id, unnest(['data_objects'] || if(
            has_study_tables,
            ['study_identifiers', 'object_instances',
                if(has_study_organisations, 'study_organisations', NULL),
                if(has_study_people, 'study_people', NULL)],
            [if(has_object_identifiers, 'object_identifiers', NULL),
                if(has_object_instances, 'object_instances', NULL),
                if(has_object_people, 'object_people', NULL),
                if(has_object_organisations, 'object_organisations', NULL)]
        ) || [
            if(has_journal_details, 'journal_details', NULL),
            if(has_study_countries, 'study_countries', NULL),
            if(has_study_locations, 'study_locations', NULL),
            if(has_study_conditions, 'study_conditions', NULL),
            if(source_type = 'study' AND has_study_topics, 'study_topics', NULL),
            if(source_type = 'object', 'object_topics', NULL)
        ]) AS source_table FROM source_parameters)
    WHERE source_table IS NOT NULL"""

COHORT = """
    WITH flagged AS (
        SELECT d.*, p.source_type IS NOT DISTINCT FROM 'study' AS by_study
        FROM source_data d JOIN source_parameters p ON p.id = d.data_source_id WHERE for_testing),
    test_studies AS (SELECT * FROM flagged SEMI JOIN studies USING (data_source_id, sd_sid) WHERE by_study)
    SELECT data_source_id, 'study' AS member_type, sd_sid AS member_key FROM test_studies
    UNION SELECT data_source_id, 'object', sd_oid
        FROM objects SEMI JOIN test_studies USING (data_source_id, sd_sid) WHERE sd_oid IS NOT NULL
    UNION SELECT data_source_id, 'object', sd_oid
        FROM flagged SEMI JOIN objects USING (data_source_id, sd_oid) WHERE NOT by_study"""

_EVENT_IDS = """
    SELECT id AS data_source_id, has_study_tables,
        (SELECT coalesce(max(last_coding_id), 10000) FROM source_data) + row_number() OVER (ORDER BY id) AS event_id
    FROM source_parameters"""

_PROCESSED_RECORDS = """
    SELECT d.id, data_source_id, event_id FROM source_data d JOIN event_ids USING (data_source_id)
    WHERE if(
        has_study_tables,
        EXISTS (FROM studies s WHERE s.data_source_id = d.data_source_id AND s.sd_sid = d.sd_sid),
        EXISTS (FROM objects o WHERE o.data_source_id = d.data_source_id AND o.sd_oid = d.sd_oid))"""

_SKIPPED = "false"
_IN_COHORT = "r.in_cohort"


def with_cohort_flag(table: str) -> str:
    """Build a subquery that adds an ``in_cohort`` column to a stored table. Requires the ``cohort`` relation."""
    union_sql = union_relations(
        "table_name, id, data_source_id, source_table, sd_sid, sd_oid",
        **STORED_RELATIONS,
    )
    return f"""(
        SELECT *, id IN (
            SELECT id FROM {union_sql} r JOIN cohort c ON c.data_source_id = r.data_source_id
                AND member_type = if(starts_with(source_table, 'study_'), 'study', 'object')
                AND member_key = if(starts_with(source_table, 'study_'), sd_sid, sd_oid)
            WHERE table_name = '{table}') AS in_cohort
        FROM {table})"""


def _planned_rows(table: str, source_table: str = "r.source_table") -> str:
    return f"""(
        SELECT * FROM {with_cohort_flag(table)} r
        SEMI JOIN planned p ON p.data_source_id = r.data_source_id AND p.source_table = {source_table})"""


def after_run(
    query: str, default_scope: str, sources: str = "true", **family_scopes: str
) -> str:
    """Wrap ``query`` with CTEs for the post-run tables. Families not in ``family_scopes`` use ``default_scope``."""
    (
        publisher_scope,
        organisation_scope,
        location_scope,
        topic_scope,
        condition_scope,
    ) = (
        family_scopes.get(family, default_scope)
        for family in (
            "publishers",
            "organisations",
            "locations",
            "topics",
            "conditions",
        )
    )
    has_conditions = "r.data_source_id IN (SELECT id FROM source_parameters WHERE has_study_conditions)"
    stored_conditions = steps.conditions_with_origin(
        _planned_rows("study_conditions", "'study_conditions'")
    )
    queue_scopes = {
        steps.queued_journals("journals"): publisher_scope,
        steps.queued_mentions("mentions"): organisation_scope,
        steps.queued_places("places"): location_scope,
        steps.queued_topics("keywords"): topic_scope,
        steps.queued_conditions("conditions"): condition_scope,
    }
    shared_relations = {
        "journal_details": "journals",
        "study_places": "places",
        "topics": "keywords",
    }
    return build_query(
        query,
        planned=f"{_PLANNED_TABLES} AND data_source_id IN (SELECT id FROM source_parameters WHERE {sources})",
        cohort=COHORT,
        event_ids=_EVENT_IDS,
        seen=_PROCESSED_RECORDS,
        journals=steps.coded_journals(
            _planned_rows("journal_details", "'journal_details'"), publisher_scope
        ),
        published=steps.with_publishers(
            _planned_rows("org_mentions"), "journals", publisher_scope
        ),
        named=steps.coded_mentions("published", organisation_scope),
        mentions=(
            "FROM named"
            if organisation_scope == _SKIPPED
            else steps.merged_roles("named")
        ),
        places=steps.coded_places(_planned_rows("study_places"), location_scope),
        moved=steps.moved_topics(
            _planned_rows("topics"), f"{topic_scope} AND {has_conditions}"
        ),
        remaining=f"FROM {_planned_rows('topics')} WHERE id NOT IN (SELECT origin_id FROM moved)",
        keywords=steps.coded_topics("remaining", topic_scope),
        matched=steps.matched_conditions(
            f"(FROM {stored_conditions} UNION ALL BY NAME FROM moved)", condition_scope
        ),
        conditions=(
            "FROM matched"
            if condition_scope == _SKIPPED
            else steps.split_conditions("matched")
        ),
        written=union_relations(
            "*",
            org_mentions="mentions",
            study_conditions="conditions",
            **shared_relations,
        ),
        measured=union_relations(
            "*", org_mentions="named", study_conditions="matched", **shared_relations
        ),
        queue=" UNION ALL ".join(
            sql
            for sql, family_scope in queue_scopes.items()
            if family_scope != _SKIPPED
        ),
    )


_SUMMARY = f"""
    SELECT data_source_id, source_table, count(id) AS n_rows,
        count(*) FILTER (
            coalesce(org_id, publisher_id, if(source_table = 'study_locations', city_id, country_id)) IS NOT NULL
            OR coalesce(mesh_code, icd_code) IS NOT NULL) AS n_coded,
        count(*) FILTER (coded_on = {RUN_TIMESTAMP}) AS n_stamped,
        coalesce(any_value(n_queued), 0) AS n_queued
    FROM planned
    LEFT JOIN written USING (data_source_id, source_table)
    LEFT JOIN (SELECT data_source_id, source_table, count(*) AS n_queued FROM queue GROUP BY ALL)
        USING (data_source_id, source_table)
    GROUP BY ALL"""

STUDY_SOURCE_COUNTS = after_run(_SUMMARY, PENDING, sources="has_study_tables")
OBJECT_SOURCE_COUNTS = after_run(
    _SUMMARY, ALL_ROWS, sources="has_study_tables IS NOT TRUE"
)
SELECTED_FAMILY_COUNTS = after_run(
    _SUMMARY, _SKIPPED, organisations=ALL_ROWS, topics=PENDING
)
COHORT_RUN_COUNTS = after_run(_SUMMARY, _IN_COHORT)
REBUILT_QUEUES = after_run("SELECT * FROM queue", ALL_ROWS)

# Excludes time_ended, which depends on wall-clock time.
LOGGED_EVENTS = after_run(
    f"""
    SELECT data_source_id, event_id, {RUN_TIMESTAMP} AS time_started,
        count(*) FILTER (queue_name = 'orgs' AND source_table <> 'journal_details') AS num_orgs_to_match,
        count(*) FILTER (queue_name = 'countries') AS num_countries_to_match,
        count(*) FILTER (queue_name = 'cities') AS num_cities_to_match,
        count(*) FILTER (queue_name = 'topics') AS num_topics_to_match,
        count(*) FILTER (queue_name = 'conditions') AS num_conditions_to_match,
        count(*) FILTER (source_table = 'journal_details') AS num_publishers_to_match
    FROM event_ids LEFT JOIN queue USING (data_source_id) GROUP BY ALL""",
    PENDING,
)

FINISHED_RUN_STATUS = after_run(
    f"""
    SELECT data_source_id, 1::BIGINT AS n_events, sum(n_rows)::BIGINT AS n_rows,
        sum(n_stamped)::BIGINT AS n_stamped, sum(n_queued)::BIGINT AS n_queued,
        (SELECT count(*) FROM seen WHERE seen.data_source_id = s.data_source_id) AS n_tracked
    FROM ({_SUMMARY}) s GROUP BY data_source_id""",
    PENDING,
)

RUN_COVERAGE = after_run(
    f"""
    SELECT data_source_id, source_table, field.key AS field_name, count(*) AS n_rows,
        count(field.value) AS n_coded, {CODED_PERCENT_EXPR} AS pct
    FROM (
        SELECT data_source_id, source_table, unnest(map_entries(CASE
            WHEN source_table = 'object_instances' THEN MAP {{'org_id': org_id::VARCHAR}}
            WHEN table_name = 'org_mentions' THEN MAP {{'org_id': org_id::VARCHAR, 'ror_id': ror_id}}
            WHEN table_name = 'journal_details' THEN MAP {{'publisher_id': publisher_id::VARCHAR}}
            WHEN source_table = 'study_countries' THEN MAP {{'country_id': country_id::VARCHAR}}
            WHEN source_table = 'study_locations' THEN MAP {{'country_id': country_id::VARCHAR,
                'city_id': city_id::VARCHAR, 'facility_org_id': facility_org_id::VARCHAR}}
            WHEN table_name = 'topics' THEN MAP {{'mesh_code': mesh_code}}
            ELSE MAP {{'icd_code': icd_code}} END)) AS field
        FROM measured)
    GROUP BY 1, 2, 3""",
    PENDING,
)


def _with_delivered_rows(table: str) -> str:
    """Build a CTE that appends delivered rows to a table's first-run output. Only relative id order matters."""
    columns = ", ".join(IMPORTED_SCHEMAS[table].names)
    return f"""{table} AS (
        SELECT * EXCLUDE (is_new) REPLACE (row_number() OVER (ORDER BY is_new, id) AS id) FROM (
            SELECT {columns}, NULL AS import_ref, false AS is_new FROM first_run WHERE table_name = '{table}'
            UNION ALL SELECT {columns}, import_ref, true FROM delivered_rows WHERE target_table = '{table}'))"""


_SECOND_RUN = after_run(
    f"""
    SELECT data_source_id, source_table, n_rows, n_coded, n_queued,
        count(*) FILTER (coded_on = {RUN_TIMESTAMP} - INTERVAL 1 DAY) AS n_stamped_first, n_stamped AS n_stamped_second,
        count(import_ref) FILTER ((piece > 0 OR origin_table = 'study_topics') IS NOT TRUE) AS n_with_ref
    FROM ({_SUMMARY}) LEFT JOIN written USING (data_source_id, source_table) GROUP BY ALL""",
    PENDING,
).replace(RUN_TIMESTAMP, f"({RUN_TIMESTAMP} + INTERVAL 1 DAY)")

# The inner CTEs shadow the imported tables, so the second run reads the post-delivery data.
COUNTS_AFTER_DELIVERY = f"""
    WITH first_run AS MATERIALIZED ({after_run("FROM written", PENDING)}),
    all_studies AS (FROM studies UNION ALL BY NAME FROM delivered_rows WHERE target_table = 'studies')
    FROM (
        WITH studies AS (FROM all_studies), {", ".join(map(_with_delivered_rows, STORED_RELATIONS))},
        {", ".join(f"{table} AS (FROM {revised})" for table, revised in REVISED_TABLES.items())}
        FROM ({_SECOND_RUN}))"""

STAMPED_TRACKING = build_query(
    f"""
    SELECT id, d.data_source_id, sd_sid, sd_oid, coalesce(event_id, last_coding_id) AS last_coding_id,
        if(event_id IS NULL, last_coded, {RUN_TIMESTAMP}) AS last_coded
    FROM source_data d LEFT JOIN seen USING (id)""",
    event_ids=_EVENT_IDS,
    seen=_PROCESSED_RECORDS,
)

PLANNED_TABLE_PROFILES = build_query(
    f"""
    SELECT data_source_id, source_table, count(id) AS n_rows, count(id) - count(coded_on) AS n_pending,
        min(id) AS min_id, max(id) AS max_id
    FROM planned LEFT JOIN {union_relations("*", **STORED_RELATIONS)} USING (data_source_id, source_table) GROUP BY ALL""",
    planned=_PLANNED_TABLES,
)

COHORT_MEMBERS = build_query("SELECT * FROM cohort", cohort=COHORT)
