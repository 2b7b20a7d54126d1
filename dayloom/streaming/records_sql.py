"""DuckDB SQL equivalents of the sensor log streaming jobs' final results, computed over the full table."""

from dayloom.plans.audit_sql import DURATION_ANOMALY_COUNTS
from dayloom.plans.shared_sql import CLEANED, DAILY_MOODS, LOG, consecutive_runs_sql

CAPPED_DAILY_MEASURES = f"""
WITH {CLEANED}
SELECT person_id, obs_date, daily_column AS measure_name, count(*) AS n_readings,
       least(if(daily_rule = 'mean', avg(reading), sum(reading)), daily_cap) AS daily_value
FROM cleaned JOIN variable_spec USING (var_name) WHERE reading IS NOT NULL
GROUP BY person_id, obs_date, daily_column, daily_rule, daily_cap
"""

DURATION_ANOMALIES_BY_ARRIVAL = f"""
WITH {LOG}
SELECT CAST(received_at AS DATE) AS received_date, var_name, count(reading) AS n_values,
       count(*) - count(reading) AS n_missing, {DURATION_ANOMALY_COUNTS}
FROM log WHERE starts_with(var_name, 'appCat') GROUP BY ALL
"""

DUPLICATE_KEYS = """
SELECT person_id, event_time, var_name, count(*) AS n_records,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM sensor_log GROUP BY ALL HAVING n_records > 1
"""

SLIDING_RECORD_COUNTS = f"""
WITH {LOG}
SELECT person_id, first_date, first_date + 4 AS last_date, count(*) AS n_records, count(*) / 5 AS records_per_day
FROM (SELECT person_id, obs_date - unnest([0, 1, 2, 3, 4]) AS first_date FROM log) GROUP BY ALL
"""

MOOD_RUNS = f"""
WITH {DAILY_MOODS}
SELECT person_id, run_start AS first_date, max(obs_date) AS last_date, CAST(count(*) AS INT) AS n_days,
       CAST(sum(n_readings) AS BIGINT) AS n_readings, count(*) >= 6 AS long_enough
FROM ({consecutive_runs_sql("moods")}) GROUP BY ALL
"""
