"""DuckDB SQL for the expected output of the streams in ``counts`` once all input is processed."""

from lexibind.operators.steps_sql import CODED_PERCENT_EXPR, build_query

LIVE_TOPIC_QUEUE = build_query("""
    SELECT data_source_id, original_value AS topic_value, count(original_value) AS number_of,
        min(added_on) AS first_seen, max(added_on) AS last_seen
    FROM topics WHERE mesh_code IS NULL AND NOT (
        coded_on IS NULL AND EXISTS (FROM mesh WHERE entry = lower(original_value) AND code IS NOT NULL))
    GROUP BY ALL""")

WEEKLY_COVERAGE = build_query(f"""
    SELECT data_source_id, date_trunc('week', added_on)::TIMESTAMP AS week_start, count(*) AS n_rows,
        count(country_id) AS n_coded, {CODED_PERCENT_EXPR} AS pct
    FROM stated_places WHERE added_on IS NOT NULL GROUP BY 1, 2""")
