"""DuckDB SQL equivalent of the job result in ``undo``. Unlike the job, it starts from the imported rows."""

from lexibind.operators.steps_sql import (
    NAME_AND_PLACE_COLUMNS,
    as_organisations,
    coded_mentions,
    coded_places,
    build_query,
    with_revised_vocabularies,
)

_FINDING_COLUMNS = "table_name, id, match_name, reason, old_org_id"


def _miscoded_rows_sql(table: str, name: str, eligibility_filter: str) -> str:
    return f"""
        SELECT r.*, '{table}' AS table_name, was.name AS match_name, was.org_id AS old_org_id,
            if(now.name IS NULL, 'withdrawn', 'redirected') AS reason
        FROM {table} r JOIN org_alias was ON was.name = lower(r.{name}) LEFT JOIN new_alias now ON now.name = was.name
        WHERE r.coded_on IS NULL AND ({eligibility_filter}) AND now.org_id IS DISTINCT FROM was.org_id"""


REDONE_ROWS = build_query(
    f"SELECT {_FINDING_COLUMNS}, {NAME_AND_PLACE_COLUMNS} FROM {as_organisations(_FINDING_COLUMNS, 'redone_mentions', 'redone_sites')}",
    new_alias=with_revised_vocabularies("org_alias"),
    misled_mentions=_miscoded_rows_sql(
        "org_mentions",
        "org_name",
        "r.org_id IS NULL OR source_table IN ('study_identifiers', 'study_organisations')",
    ),
    misled_sites=_miscoded_rows_sql(
        "study_places", "facility", "source_table = 'study_locations'"
    ),
    redone_mentions=with_revised_vocabularies(coded_mentions("misled_mentions")),
    redone_sites=with_revised_vocabularies(coded_places("misled_sites")),
)
