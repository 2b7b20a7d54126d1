"""DuckDB reference queries for the audit jobs."""

from dayloom.plans.shared_sql import CLEANED, LOG, format_each

DURATION_ANOMALY_COUNTS = """
    count(*) FILTER (reading < 0) AS n_negative, count(*) FILTER (reading < 1) AS n_small,
    count(*) FILTER (reading > 10800) AS n_large"""

APP_DURATION_ANOMALIES = f"""
WITH {LOG}
SELECT var_name, count(reading) AS n_values, {DURATION_ANOMALY_COUNTS},
       {format_each("100 * n_{0} / n_values AS pct_{0}", ("negative", "small", "large"))}
FROM log WHERE starts_with(var_name, 'appCat') GROUP BY var_name HAVING n_small > 0 OR n_large > 0
"""

SUSPECT_DURATIONS = f"""
WITH {LOG}
SELECT record_id, person_id, event_time, var_name, reading
FROM log WHERE (var_name = 'screen' OR starts_with(var_name, 'appCat')) AND (reading < 1 OR reading > 10800)
"""

DUPLICATE_RECORDS = f"""
WITH {LOG},
repeated AS (SELECT person_id, event_time, var_name, count(*) AS n_in_key FROM log GROUP BY ALL HAVING n_in_key > 1)
SELECT record_id, person_id, event_time, var_name, reading, n_in_key,
       (SELECT count(*) FROM repeated) AS n_duplicate_keys
FROM log JOIN repeated USING (person_id, event_time, var_name)
"""

CLEANED_RECORDS = f"""
WITH {CLEANED}, marked AS (SELECT *, starts_with(var_name, 'appCat') AND reading > 10800 AS was_capped FROM cleaned)
SELECT record_id, person_id, event_time, var_name, if(was_capped, 10800, reading) AS reading, was_capped FROM marked
"""

CLEANING_LOSSES = f"""
WITH {CLEANED},
scoped AS (
    SELECT unnest(['person', 'date', 'variable', 'total']) AS scope_name,
           unnest([person_id, CAST(obs_date AS VARCHAR), var_name, 'all']) AS scope_value,
           record_id NOT IN (SELECT record_id FROM cleaned) AS dropped
    FROM log
)
SELECT scope_name, scope_value, count(*) AS n_records, count(*) FILTER (dropped) AS n_dropped,
       100 * n_dropped / n_records AS pct_dropped
FROM scoped GROUP BY scope_name, scope_value
"""
