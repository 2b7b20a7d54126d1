"""DuckDB reference queries for the feature and label jobs."""

from dayloom.plans.shared_sql import MEANS, format_each
from dayloom.study import MEASURE_NAMES

COMPOSITE_FEATURES = f"""
SELECT person_id, obs_date, {format_each("{0}", MEANS)}, total_sms, total_calls, total_other,
       total_game + total_office AS attr1,
       total_travel + total_utilities AS attr2,
       total_communication + total_screen + total_entertainment AS attr3,
       total_finance + total_weather + total_social + total_unknown AS attr4
FROM day_panel
"""

THEMED_FEATURES = f"""
SELECT person_id, obs_date, {format_each("{0}", MEANS)},
       total_screen, total_sms, total_calls, total_built_in, total_communication,
       total_office + total_finance AS total_professional,
       total_game + total_entertainment + total_social AS total_recreation,
       total_travel + total_utilities + total_weather AS total_convenience,
       total_other + total_unknown AS total_other
FROM day_panel
"""

_SCALED = "({0} - min({0}) OVER ()) / coalesce(nullif(max({0}) OVER () - min({0}) OVER (), 0), 1) AS {0}"

SCALED_MEASURES = (
    f"SELECT person_id, obs_date, {format_each(_SCALED, MEASURE_NAMES)} FROM day_panel"
)

MOOD_ZSCORES = """
SELECT person_id, obs_date, average_mood,
       CASE WHEN min(average_mood) OVER () < max(average_mood) OVER ()
            THEN (average_mood - avg(average_mood) OVER ()) / stddev_samp(average_mood) OVER () END AS mood_z
FROM day_panel
"""

MOOD_CLASSES = """
SELECT person_id, obs_date, average_mood,
       CASE WHEN average_mood < 3 THEN NULL
            WHEN average_mood <= 6.45e0 THEN 1
            WHEN average_mood <= 6.9e0 THEN 2
            WHEN average_mood <= 7.1e0 THEN 3
            WHEN average_mood <= 7.59e0 THEN 4
            WHEN average_mood <= 9.333333333333334e0 THEN 5 END AS mood_class
FROM day_panel
"""

QUANTILE_MOOD_CLASSES = """
WITH moods AS (SELECT person_id, obs_date, average_mood FROM day_panel WHERE average_mood IS NOT NULL),
positions AS (
    SELECT sorted, unnest([0, 10, 20, 30, 40, 55, 60, 70, 80, 90, 100]) * (len(sorted) - 1) AS hundredths
    FROM (SELECT list(average_mood ORDER BY average_mood) AS sorted FROM moods)
),
neighbours AS (
    SELECT sorted[hundredths // 100 + 1] AS below, sorted[(hundredths + 99) // 100 + 1] AS above, hundredths
    FROM positions
),
quantiles AS (SELECT DISTINCT below + hundredths % 100 / 100 * (above - below) AS edge FROM neighbours),
labelled AS (SELECT *, (SELECT list(edge ORDER BY edge) FROM quantiles) AS edges FROM moods)
SELECT person_id, obs_date, average_mood,
       CAST(greatest(len(list_filter(edges, lambda edge: edge < average_mood)), 1) AS INT) AS mood_class,
       edges[mood_class] AS class_low, coalesce(edges[mood_class + 1], edges[1]) AS class_high
FROM labelled
"""

FEATURE_DAYS_PREVIEW = "SELECT * FROM feature_days ORDER BY person_id, obs_date LIMIT 5"
