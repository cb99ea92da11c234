"""DuckDB SQL equivalents of the queue jobs in ``review``."""

from lexibind.jobs.terms_sql import TERM_STEPS
from lexibind.operators import steps_sql as steps
from lexibind.operators.steps_sql import build_query

_AS_ORGANISATION_QUEUE = (
    "SELECT data_source_id, source_table, raw_value AS org_name, number_of FROM queue"
)

ORGANISATION_QUEUE = build_query(
    _AS_ORGANISATION_QUEUE,
    queue=steps.queued_mentions(steps.coded_mentions("org_mentions")),
)

PUBLISHER_QUEUE = build_query(
    _AS_ORGANISATION_QUEUE,
    queue=steps.queued_journals(steps.coded_journals("journal_details")),
)

PLACE_QUEUES = build_query(
    "SELECT * FROM queue",
    coded=steps.coded_places("study_places"),
    queue=steps.queued_places("coded"),
)

TERM_QUEUES = build_query(
    "SELECT queue_name, data_source_id, raw_value, sum(number_of)::BIGINT AS number_of FROM queue GROUP BY ALL",
    **TERM_STEPS,
    queue=f"{steps.queued_topics('keywords')} UNION ALL {steps.queued_conditions('conditions')}",
)
