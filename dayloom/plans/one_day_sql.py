"""DuckDB reference queries for the one-day jobs."""

from dayloom.plans.shared_sql import CLEANED, DAILY, DAILY_MOODS, format_each
from dayloom.study import MEASURE_NAMES

SHIFTED_MOODS = f"""
WITH {DAILY_MOODS}
SELECT today.person_id, today.obs_date, today.average_mood,
       later.average_mood AS next_day_mood, earlier.average_mood AS previous_day_mood
FROM moods today
LEFT JOIN moods later ON later.person_id = today.person_id AND later.obs_date = today.obs_date + 1
LEFT JOIN moods earlier ON earlier.person_id = today.person_id AND earlier.obs_date = today.obs_date - 1
"""

VALUES_PER_MOOD_DAY = f"""
WITH {CLEANED},
grid AS (
    SELECT *, unnest((SELECT list(DISTINCT var_name) FROM cleaned)) AS var_name
    FROM (SELECT DISTINCT person_id, obs_date FROM cleaned WHERE var_name = 'mood' AND reading IS NOT NULL)
)
SELECT person_id, obs_date, var_name, coalesce(if(daily_rule = 'sum', sum(reading), avg(reading)), 0) AS daily_value
FROM grid LEFT JOIN cleaned USING (person_id, obs_date, var_name) LEFT JOIN variable_spec USING (var_name)
GROUP BY person_id, obs_date, var_name, daily_rule
"""

# Covers every output column except the random split.
DAYS_WITH_NEXT_CLASS = f"""
WITH {DAILY}
SELECT today.person_id, today.obs_date, {format_each("coalesce(today.{0}, 0) AS {0}", MEASURE_NAMES)},
       printf('%.1f', round_even(later.average_mood * 2, 0) / 2) AS next_mood_class
FROM daily today JOIN daily later ON later.person_id = today.person_id AND later.obs_date = today.obs_date + 1
WHERE today.average_mood IS NOT NULL AND later.average_mood IS NOT NULL
"""
