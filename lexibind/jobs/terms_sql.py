"""DuckDB SQL equivalents of the job results in ``terms``. The ids of new rows are omitted."""

from lexibind.operators.steps_sql import (
    ALL_ROWS,
    CODED_PERCENT_EXPR,
    coded_topics,
    matched_conditions,
    moved_topics,
    build_query,
    split_conditions,
    union_relations,
    conditions_with_origin,
)

_TOPIC_COLUMNS = "id, data_source_id, source_table, original_value, topic_type_id, mesh_code, mesh_value, coded_on"
_CONDITION_COLUMNS = (
    "data_source_id, sd_sid, original_value, icd_code, icd_name, coded_on"
)
_CONTENT_COLUMNS = "data_source_id, sd_sid, original_value, original_ct_type_id, original_ct_code, icd_code, icd_name"
_STORED_CONDITIONS = conditions_with_origin("study_conditions")
_REMAINING_TOPICS = "FROM topics WHERE id NOT IN (SELECT origin_id FROM moved)"

# CTEs that code pending topics and conditions together. The outputs are ``keywords`` and ``conditions``.
TERM_STEPS = {
    "moved": moved_topics("topics"),
    "remaining": _REMAINING_TOPICS,
    "keywords": coded_topics("remaining"),
    "matched": matched_conditions(
        f"(FROM {_STORED_CONDITIONS} UNION ALL BY NAME FROM moved)"
    ),
    "conditions": split_conditions("matched"),
}

CODED_TOPICS = build_query(
    f"SELECT {_TOPIC_COLUMNS} FROM coded", coded=coded_topics("topics")
)

MOVED_TOPICS = build_query(
    f"SELECT origin_id AS topic_id, {_CONTENT_COLUMNS}, coded_on FROM moved",
    **TERM_STEPS,
)

RECODED_TOPICS = build_query(
    f"SELECT {_TOPIC_COLUMNS} FROM coded",
    moved=moved_topics(
        "topics",
        "r.data_source_id IN (SELECT id FROM source_parameters WHERE has_study_conditions)",
    ),
    remaining=_REMAINING_TOPICS,
    coded=coded_topics("remaining", ALL_ROWS),
)

SPLIT_CONDITIONS = build_query(
    f"SELECT origin_id, piece, {_CONTENT_COLUMNS}, added_on, coded_on FROM pieces",
    pieces=split_conditions(_STORED_CONDITIONS),
)

CODED_CONDITIONS = build_query(
    f"SELECT origin_id, piece, {_CONDITION_COLUMNS} FROM pieces",
    matched=matched_conditions(_STORED_CONDITIONS),
    pieces=split_conditions("matched"),
)

RECODED_CONDITIONS = build_query(
    f"SELECT origin_id, piece, {_CONDITION_COLUMNS} FROM pieces",
    matched=matched_conditions(_STORED_CONDITIONS, ALL_ROWS),
    pieces=split_conditions("matched"),
)

COLLAPSED_CONDITIONS = f"""
    SELECT id, {_CONDITION_COLUMNS}, count(*) OVER copies AS n_copies FROM study_conditions
    WINDOW copies AS (PARTITION BY {_CONTENT_COLUMNS}, if(sd_sid IS NULL, id, NULL))
    QUALIFY id = min(id) OVER copies"""

FINAL_CONDITIONS = build_query(
    f"SELECT origin_table, origin_id, piece, {_CONDITION_COLUMNS} FROM conditions",
    **TERM_STEPS,
)

TOUCHED_ROWS = build_query(
    """
    SELECT if(origin_table = 'study_topics', 'topics', origin_table) AS table_name, origin_id AS id,
        'delete' AS change_type, count(*) AS n_inserted
    FROM conditions WHERE piece > 0 OR origin_table = 'study_topics' GROUP BY 1, 2
    UNION ALL
    SELECT 'topics', id, 'update', 0 FROM (FROM keywords EXCEPT FROM topics)
    UNION ALL
    SELECT 'study_conditions', id, 'update', 0 FROM (
        SELECT * EXCLUDE (origin_table, origin_id, piece) FROM conditions
        WHERE piece = 0 AND origin_table = 'study_conditions'
        EXCEPT FROM study_conditions)""",
    **TERM_STEPS,
)

_COVERAGE_COLUMNS = (
    "data_source_id, source_table, coalesce(mesh_code, icd_code) AS code"
)

TERM_COVERAGE = build_query(
    f"""
    SELECT data_source_id, source_table, count(*) FILTER (phase = 'stored') AS n_stored,
        count(*) FILTER (phase = 'matched') AS n_rows, count(code) FILTER (phase = 'matched') AS n_coded,
        {CODED_PERCENT_EXPR} AS pct, count(*) FILTER (phase = 'final') AS n_final
    FROM (
        SELECT *, 'stored' AS phase FROM {union_relations(_COVERAGE_COLUMNS, topics="topics", study_conditions="study_conditions")}
        UNION ALL SELECT *, 'matched' FROM {union_relations(_COVERAGE_COLUMNS, topics="keywords", study_conditions="matched")}
        UNION ALL SELECT *, 'final' FROM {union_relations(_COVERAGE_COLUMNS, topics="keywords", study_conditions="conditions")})
    GROUP BY 1, 2""",
    **TERM_STEPS,
)
