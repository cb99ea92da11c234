"""DuckDB SQL for the expected output of the streams in ``coding`` once all input is processed."""

from lexibind.jobs.organisations_sql import CODED_MENTIONS
from lexibind.jobs.terms_sql import TERM_STEPS
from lexibind.operators.steps_sql import build_query

STREAMED_MENTIONS = CODED_MENTIONS

ROUTED_TOPICS = build_query(
    """
    SELECT 'study_conditions' AS destination, origin_id AS topic_id, data_source_id, original_value,
        icd_code AS code, icd_name AS term, coded_on
    FROM moved
    UNION ALL SELECT 'topics', id, data_source_id, original_value, mesh_code, mesh_value, coded_on FROM keywords""",
    **TERM_STEPS,
)
