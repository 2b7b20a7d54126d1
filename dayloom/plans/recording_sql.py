"""DuckDB reference queries for the record count and phone usage jobs."""

from dayloom.plans.profile_sql import COVERAGE_MATRIX
from dayloom.plans.shared_sql import LOG


def _person_date_grid_sql(table: str) -> str:
    return f"""
grid AS (
    SELECT person_id, unnest((SELECT list(DISTINCT obs_date) FROM {table})) AS obs_date
    FROM (SELECT DISTINCT person_id FROM {table})
)"""


_RECORD_GRID = f"""{LOG}, {_person_date_grid_sql("log")},
counts AS (
    SELECT person_id, obs_date, count(record_id) AS n_records, count(*) FILTER (var_name = 'mood') AS n_reports
    FROM grid LEFT JOIN log USING (person_id, obs_date) GROUP BY ALL
)"""

MOOD_REPORT_GRID = (
    f"WITH {_RECORD_GRID} SELECT person_id, obs_date, n_reports FROM counts"
)

VARIABLE_REPORT_GRID = f"""
WITH counts AS ({COVERAGE_MATRIX}), {_person_date_grid_sql("counts")}
SELECT person_id, obs_date, coalesce(COLUMNS('^n_'), 0) FROM grid LEFT JOIN counts USING (person_id, obs_date)
"""

ROLLING_RECORD_COUNTS = f"""
WITH {_RECORD_GRID}
SELECT person_id, obs_date, n_records,
       CASE WHEN count(*) OVER recent = 5 THEN avg(n_records) OVER recent END AS rolling_mean
FROM counts WINDOW recent AS (PARTITION BY person_id ORDER BY obs_date ROWS 4 PRECEDING)
"""

RECORD_COUNTS_BY_PERSON = f"""
WITH {_RECORD_GRID}
SELECT person_id, list(n_records ORDER BY obs_date) AS daily_counts, CAST(sum(n_records) AS BIGINT) AS n_records
FROM counts GROUP BY person_id
"""

DAILY_USAGE_HOURS = f"""
WITH {LOG}, uses AS (SELECT * FROM log WHERE starts_with(var_name, 'appCat') AND reading > 0), {_person_date_grid_sql("uses")}
SELECT person_id, obs_date, coalesce(sum(reading), 0) / 3600 AS usage_hours
FROM grid LEFT JOIN uses USING (person_id, obs_date) GROUP BY ALL
"""

USAGE_TIMELINE = f"""
WITH {LOG},
uses AS (
    SELECT *, epoch_us(event_time) + try_cast(round(reading * 1e6) AS HUGEINT) AS end_us
    FROM log WHERE starts_with(var_name, 'appCat')
)
SELECT record_id, person_id, obs_date,
       row_number() OVER (PARTITION BY person_id, obs_date ORDER BY event_time, record_id) AS seq_no,
       var_name, event_time,
       CASE WHEN end_us BETWEEN epoch_us(TIMESTAMP '0001-01-01') AND epoch_us(TIMESTAMP '9999-12-31 23:59:59.999999')
            THEN make_timestamp(CAST(end_us AS BIGINT)) END AS end_time,
       CAST(hour(event_time) * 100 + minute(event_time) AS INT) AS start_clock,
       CAST(hour(end_time) * 100 + minute(end_time) AS INT) AS end_clock
FROM uses
"""
