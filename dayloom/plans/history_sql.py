"""DuckDB reference queries for the history jobs."""

from dayloom.plans.shared_sql import (
    CAPPED,
    DAILY,
    FEATURE_LIST,
    TRAILING_FIVE_DAY_WINDOW,
    LOG,
    format_each,
    consecutive_runs_sql,
)
from dayloom.study import MEASURE_NAMES, MOOD, TOTALS

_MOOD_DAYS = "(SELECT * FROM day_panel WHERE average_mood IS NOT NULL)"
_EVENT_TYPES = ("view", "click", "purchase", "signup", "error")

FIVE_DAY_HISTORY = f"""
WITH {DAILY}, capped AS (SELECT * REPLACE ({CAPPED}) FROM daily WHERE average_mood IS NOT NULL)
SELECT person_id, obs_date, average_mood, {format_each("avg({0}) OVER before AS last_5day_{0}", (MOOD, *TOTALS))}
FROM capped WINDOW {TRAILING_FIVE_DAY_WINDOW} QUALIFY count(*) OVER before = 5
"""

EVENT_HISTORY = f"""
WITH daily AS (
    SELECT user_id AS person_id, CAST(ts AS DATE) AS obs_date,
           avg(value) FILTER (event_type IN ('view', 'click', 'purchase')) AS daily_target,
           {format_each("least(coalesce(sum(value) FILTER (event_type = '{0}'), 0), 200) AS total_{0}", _EVENT_TYPES)}
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND isfinite(value)
      AND (event_type NOT IN ('signup', 'error') OR value > 0)
    GROUP BY ALL HAVING daily_target IS NOT NULL
)
SELECT person_id AS user_id, obs_date, daily_target, avg(daily_target) OVER before AS last_5day_target,
       {format_each("avg(total_{0}) OVER before AS last_5day_total_{0}", _EVENT_TYPES)}
FROM daily WINDOW {TRAILING_FIVE_DAY_WINDOW} QUALIFY count(*) OVER before = 5
"""

MOOD_RUNS = f"""
WITH runs AS (
    SELECT person_id, run_start AS first_date, max(obs_date) AS last_date, CAST(count(*) AS INT) AS n_days
    FROM ({consecutive_runs_sql(_MOOD_DAYS)}) GROUP BY ALL
)
SELECT person_id, CAST(row_number() OVER own AS INT) AS run_no, first_date, last_date, n_days,
       CAST(coalesce(first_date - lag(last_date) OVER own, 1) AS INT) AS gap_days, n_days >= 6 AS long_enough
FROM runs WINDOW own AS (PARTITION BY person_id ORDER BY first_date)
"""

DAYS_IN_LONG_RUNS = f"""
SELECT person_id, obs_date, run_start, day_no, {format_each("{0}", MEASURE_NAMES)}
FROM ({consecutive_runs_sql(_MOOD_DAYS)}) WHERE run_days >= 6
"""

TRAILING_MEANS = f"""
SELECT person_id, obs_date,
       {format_each("CASE WHEN count({0}) OVER before = 5 THEN avg({0}) OVER before END AS last_5day_{0}", MEASURE_NAMES)}
FROM ({consecutive_runs_sql(_MOOD_DAYS)})
WINDOW before AS (PARTITION BY person_id, run_start ORDER BY obs_date ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""

SLIDING_SEQUENCES = f"""
SELECT person_id, obs_date, list({FEATURE_LIST}) OVER before AS history,
       average_mood AS target_mood, mood_class - 1 AS target_index
FROM feature_days WINDOW {TRAILING_FIVE_DAY_WINDOW} QUALIFY count(*) OVER before = 5
"""

TRAINING_DAY_ATTRITION = f"""
WITH {LOG},
days AS (
    SELECT person_id, obs_date, count(*) AS n_records, count(reading) FILTER (var_name = 'mood') > 0 AS has_mood
    FROM log GROUP BY ALL
),
runs AS ({consecutive_runs_sql("(SELECT person_id, obs_date FROM days WHERE has_mood)")}),
spans AS (SELECT person_id, min(obs_date) AS first_mood, max(obs_date) AS last_mood FROM runs GROUP BY ALL),
judged AS (
    SELECT person_id, n_records,
           CASE WHEN day_no > 5 THEN 'example' WHEN run_days >= 6 THEN 'history' WHEN has_mood THEN 'short_run'
                WHEN first_mood IS NULL THEN 'never_rated' WHEN obs_date < first_mood THEN 'leading'
                WHEN obs_date > last_mood THEN 'trailing' ELSE 'gap' END AS fate
    FROM days LEFT JOIN runs USING (person_id, obs_date) LEFT JOIN spans USING (person_id)
),
fates AS (SELECT unnest(['never_rated', 'leading', 'trailing', 'gap', 'short_run', 'history', 'example']) AS fate),
counted AS (
    SELECT fate, count(DISTINCT person_id) AS n_people, count(person_id) AS n_days,
           CAST(coalesce(sum(n_records), 0) AS BIGINT) AS n_records
    FROM fates LEFT JOIN judged USING (fate) GROUP BY fate
)
SELECT *, 100 * n_days / nullif(sum(n_days) OVER (), 0) AS pct_days,
       100 * n_records / nullif(sum(n_records) OVER (), 0) AS pct_records
FROM counted
"""
