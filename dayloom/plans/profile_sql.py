"""DuckDB reference queries for the profiling jobs."""

from dayloom.plans.shared_sql import LOG
from dayloom.study import MEASURES

LOG_PROFILE = f"""
WITH {LOG}
SELECT var_name, count(reading) AS n_values, min(reading) AS min_value, max(reading) AS max_value,
       avg(reading) AS mean_value, median(reading) AS median_value,
       (SELECT count(*) FROM log) AS log_records,
       (SELECT count(DISTINCT person_id) FROM log) AS log_people,
       (SELECT count(DISTINCT var_name) FROM log) AS log_variables,
       (SELECT count(DISTINCT obs_date) FROM log) AS log_dates,
       (SELECT min(obs_date) FROM log) AS first_date,
       (SELECT max(obs_date) FROM log) AS last_date
FROM log GROUP BY var_name
"""

OBSERVED_DATES = f"""
WITH {LOG}
SELECT obs_date, CAST(row_number() OVER (ORDER BY obs_date) AS INT) AS date_no,
       count(*) AS n_records, count(DISTINCT person_id) AS n_people
FROM log GROUP BY obs_date
"""

VARIABLE_COVERAGE = """
SELECT var_name,
       CASE WHEN daily_rule IS NULL THEN 'undeclared' WHEN n IS NULL THEN 'unobserved' ELSE 'covered' END AS status,
       daily_rule, coalesce(n, 0) AS n_records
FROM (SELECT var_name, count(*) AS n FROM sensor_log GROUP BY var_name) FULL JOIN variable_spec USING (var_name)
"""

_VARIABLE_ALIASES = {
    measure.variables[0]: measure.name.partition("_")[2] for measure in MEASURES
}

COVERAGE_MATRIX = f"""
WITH {LOG}
SELECT person_id, obs_date,
       {", ".join(f"count(*) FILTER (var_name = {variable!r}) AS n_{name}" for variable, name in _VARIABLE_ALIASES.items())},
       count(*) FILTER (var_name NOT IN {tuple(_VARIABLE_ALIASES)}) AS n_undeclared
FROM log GROUP BY ALL
"""

COOCCURRENCE_RATES = f"""
WITH {LOG}, days AS (SELECT list(DISTINCT var_name) AS seen FROM log GROUP BY person_id, obs_date)
SELECT count(*) AS n_mood_days,
       avg(CAST(list_has_all(seen, ['circumplex.arousal', 'circumplex.valence']) AS INT)) AS share_arousal_valence,
       avg(CAST(list_contains(seen, 'activity') AS INT)) AS share_activity,
       avg(CAST(list_contains(seen, 'screen') AS INT)) AS share_screen
FROM days WHERE list_contains(seen, 'mood')
"""
