"""DuckDB SQL for the stored stage summaries. None of the statistics depend on imputed values."""

from dayloom.plans.shared_sql import (
    CAPPED,
    DAILY,
    TRAILING_FIVE_DAY_WINDOW,
    format_each,
    consecutive_runs_sql,
)

_SCALED = format_each(
    "coalesce(({0} - min({0}) OVER ()) / nullif(max({0}) OVER () - min({0}) OVER (), 0), 0) AS {0}",
    ("average_mood", "total_other"),
)
_SUMMARY = """
SELECT '{0}' AS table_name, count(*) AS n_rows, count(DISTINCT person_id) AS n_people,
       avg(average_mood) AS mean_mood, avg(total_other) AS mean_other
FROM {0}"""

STAGE_SUMMARIES = f"""
WITH {DAILY},
capped AS (SELECT * REPLACE ({CAPPED}) FROM daily),
temporal AS (SELECT * FROM ({consecutive_runs_sql("(SELECT * FROM capped WHERE average_mood IS NOT NULL)")}) WHERE run_days >= 6),
lagged AS (
    SELECT person_id, average_mood, avg(total_other) OVER before AS total_other
    FROM temporal WINDOW {TRAILING_FIVE_DAY_WINDOW} QUALIFY day_no > 5
),
temporal_scaled AS (SELECT person_id, {_SCALED} FROM temporal),
lagged_scaled AS (SELECT person_id, {_SCALED} FROM lagged)
{format_each(_SUMMARY, ("daily", "capped", "temporal", "lagged", "temporal_scaled", "lagged_scaled"), " UNION ALL ")}
"""
