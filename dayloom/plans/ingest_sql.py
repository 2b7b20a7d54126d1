"""DuckDB reference queries for the ingestion jobs."""

from dayloom.plans.shared_sql import format_each

_LINE_PATTERN = ",".join(['("[^"]*"|[^",]*)'] * 5)

PARSED_LINES = rf"""
split AS (
    SELECT file_name, line_no, count(*) AS n_copies, regexp_full_match(line_text, '{_LINE_PATTERN}') AS well_formed,
           regexp_extract(line_text, '^{_LINE_PATTERN}$', ['row_index', 'id', 'time', 'variable', 'value']) AS field
    FROM export_lines GROUP BY file_name, line_no, line_text
),
fields AS (
    SELECT *, trim(field.id, '"') AS person_id, trim(field.time, '"') AS time_text,
           trim(field.variable, '"') AS var_name, trim(field.value, '"') AS value_text
    FROM split
),
typed AS (
    SELECT *,
           CASE WHEN regexp_full_match(time_text, '\d{{4}}-\d\d-\d\d[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{{1,6}})?')
                 AND NOT starts_with(time_text, '0000')
                THEN try_cast(time_text AS TIMESTAMP) END AS event_time,
           CASE WHEN regexp_full_match(value_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                THEN try_cast(value_text AS DOUBLE) END AS reading
    FROM fields
),
parsed AS (
    SELECT *, CASE WHEN line_no = 1 THEN 'header'
                   WHEN NOT well_formed THEN 'bad_shape'
                   WHEN person_id = '' OR var_name = '' THEN 'no_key'
                   WHEN event_time IS NULL THEN 'bad_time'
                   WHEN value_text IN ('', 'NA', 'NaN') OR isfinite(reading) THEN 'valid'
                   ELSE 'bad_value' END AS outcome
    FROM typed
)"""

TYPED_EVENTS = f"""
WITH {PARSED_LINES}
SELECT person_id, event_time, CAST(event_time AS DATE) AS obs_date, strftime(event_time, '%H:%M:%S.%f') AS time_of_day,
       var_name, reading
FROM parsed WHERE outcome = 'valid'
"""

_OUTCOMES = ("bad_shape", "no_key", "bad_time", "bad_value", "valid")

LINE_VALIDATION_COUNTS = f"""
WITH {PARSED_LINES}
SELECT file_name, CAST(sum(n_copies - 1) AS BIGINT) AS n_repeats, count(*) FILTER (line_no <> 1) AS n_lines,
       {format_each("count(*) FILTER (outcome = '{0}') AS n_{0}", _OUTCOMES)}
FROM parsed GROUP BY file_name
"""
