"""DuckDB SQL equivalent of the streaming event summary, computed over all export lines."""

from dayloom.plans.ingest_sql import PARSED_LINES

STORED_EVENT_SUMMARY = f"""
WITH {PARSED_LINES}
SELECT CAST(event_time AS DATE) AS obs_date, var_name, count(*) AS n_records, count(reading) AS n_values,
       min(reading) AS min_value, max(reading) AS max_value
FROM parsed WHERE outcome = 'valid' GROUP BY ALL
"""
