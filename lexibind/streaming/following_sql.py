"""DuckDB reference SQL for the output of the stream in ``following`` once it has caught up."""

from lexibind.operators.steps_sql import (
    NAME_AND_PLACE_COLUMNS,
    as_organisations,
    coded_mentions,
    coded_places,
    build_query,
    with_revised_vocabularies,
)

_ORIGIN = "origin_table, origin_id, data_source_id, source_table"


def _stored_and_delivered(table: str) -> str:
    return f"""(
        SELECT * REPLACE (origin_table || id AS id), id AS origin_id
        FROM (
            SELECT *, '{table}' AS origin_table FROM first_{table}
            UNION ALL BY NAME
            SELECT *, 'delivered_rows' AS origin_table FROM delivered_rows WHERE target_table = '{table}'))"""


ROWS_AFTER_ROLL_OUT = build_query(
    f"SELECT {_ORIGIN}, {NAME_AND_PLACE_COLUMNS} FROM {as_organisations(_ORIGIN, 'last_mentions', 'last_places')}",
    first_org_mentions=coded_mentions("org_mentions"),
    first_study_places=coded_places("study_places"),
    last_mentions=with_revised_vocabularies(
        coded_mentions(_stored_and_delivered("org_mentions"))
    ),
    last_places=with_revised_vocabularies(
        coded_places(_stored_and_delivered("study_places"))
    ),
)
