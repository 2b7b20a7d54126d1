"""SQL fragments shared by the DuckDB reference queries, which read views named after the input tables."""

from collections.abc import Iterable

from dayloom.study import FEATURES, IMPUTED, MEASURE_NAMES, MOOD, TOTALS


def format_each(template: str, values: Iterable[object], separator: str = ", ") -> str:
    """Substitute each value for ``{0}`` in ``template`` and join the results with ``separator``."""
    return separator.join(template.format(value) for value in values)


MEANS = (MOOD, *IMPUTED)

LOG = """
log AS (
    SELECT * REPLACE (CASE WHEN NOT isnan(reading) THEN reading END AS reading), CAST(event_time AS DATE) AS obs_date
    FROM sensor_log
)"""

CLEANED = f"{LOG}, cleaned AS (SELECT * FROM log WHERE NOT starts_with(var_name, 'appCat') OR reading > 0)"

DAILY_MEASURES = f"""
    {format_each("avg(reading) FILTER (daily_column = '{0}') AS {0}", MEANS)},
    {format_each("coalesce(sum(reading) FILTER (daily_column = '{0}'), 0) AS {0}", TOTALS)}"""

DAILY = f"""{CLEANED},
daily AS (
    SELECT person_id, obs_date, {DAILY_MEASURES} FROM cleaned LEFT JOIN variable_spec USING (var_name) GROUP BY ALL
)"""

CAPPED = format_each(
    "least({0}, (SELECT daily_cap FROM variable_spec WHERE daily_column = '{0}')) AS {0}",
    TOTALS,
)

DAILY_MOODS = f"""{LOG},
moods AS (
    SELECT person_id, obs_date, avg(reading) AS average_mood, count(*) AS n_readings,
           min(received_at) AS first_received, max(received_at) AS last_received
    FROM log WHERE var_name = 'mood' AND reading IS NOT NULL GROUP BY ALL
)"""

PANEL_CELLS = f"""
cells AS (SELECT * FROM day_panel UNPIVOT INCLUDE NULLS (value FOR measure_name IN ({format_each("{0}", MEASURE_NAMES)})))"""

TRAILING_FIVE_DAY_WINDOW = (
    "before AS (PARTITION BY person_id ORDER BY obs_date"
    " RANGE BETWEEN INTERVAL 5 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING)"
)

FEATURE_LIST = f"[{format_each('{0}', FEATURES)}]"


def consecutive_runs_sql(table: str) -> str:
    """Build a gaps-and-islands query that adds ``run_start``, ``day_no`` and ``run_days`` to a daily table."""
    return f"""
    SELECT * EXCLUDE (anchor), min(obs_date) OVER run AS run_start, count(*) OVER run AS run_days,
           CAST(row_number() OVER (PARTITION BY person_id, anchor ORDER BY obs_date) AS INT) AS day_no
    FROM (
        SELECT *, obs_date - CAST(row_number() OVER (PARTITION BY person_id ORDER BY obs_date) AS INT) AS anchor
        FROM {table}
    )
    WINDOW run AS (PARTITION BY person_id, anchor)"""
