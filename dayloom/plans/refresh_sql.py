"""DuckDB reference queries that rebuild the incrementally refreshed tables from the full log."""

from dayloom.plans.shared_sql import (
    CLEANED,
    DAILY_MEASURES,
    DAILY_MOODS,
    TRAILING_FIVE_DAY_WINDOW,
)

REBUILT_DAILY_TABLE = f"""
WITH {CLEANED}
SELECT person_id, obs_date, {DAILY_MEASURES},
       CAST(count(DISTINCT date_trunc('month', received_at)) AS INT) AS n_batches, max(received_at) AS last_received
FROM cleaned LEFT JOIN variable_spec USING (var_name) GROUP BY ALL
"""

REBUILT_MOOD_HISTORY = f"""
WITH {DAILY_MOODS}
SELECT person_id, obs_date, average_mood, avg(average_mood) OVER before AS last_5day_average_mood,
       strftime(greatest(first_received, max(first_received) OVER before), '%Y-%m') AS first_batch,
       strftime(greatest(last_received, max(last_received) OVER before), '%Y-%m') AS last_batch
FROM moods WINDOW {TRAILING_FIVE_DAY_WINDOW} QUALIFY count(*) OVER before = 5
"""
