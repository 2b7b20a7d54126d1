"""DuckDB reference queries for the distribution jobs."""

from dayloom.plans.shared_sql import LOG, PANEL_CELLS, format_each
from dayloom.study import FEATURES, MOOD

_READINGS = f"{LOG}, readings AS (SELECT *, reading AS value FROM log WHERE reading IS NOT NULL)"


def _histogram_sql(table: str, key: str, n_bins: int) -> str:
    return f"""
ranges AS (
    SELECT {key}, if(min(value) = max(value), 0.5, 0) AS margin, min(value) - margin AS lo, max(value) + margin AS hi
    FROM {table} GROUP BY {key}
),
counts AS (
    SELECT {key}, least(floor((value - lo) * {n_bins} / (hi - lo)), {n_bins - 1}) AS bin_no, count(*) AS n
    FROM {table} JOIN ranges USING ({key}) GROUP BY ALL
)
SELECT {key}, CAST(bin_no AS INT) AS bin_no, lo + bin_no * (hi - lo) / {n_bins} AS bin_low,
       lo + (bin_no + 1) * (hi - lo) / {n_bins} AS bin_high, coalesce(n, 0) AS n_values
FROM (SELECT *, unnest(range({n_bins})) AS bin_no FROM ranges) LEFT JOIN counts USING ({key}, bin_no)"""


def _iqr_fences_sql(table: str, keys: str) -> str:
    return f"""
fences AS (
    SELECT {keys}, count(value) AS n_values,
           quantile_cont(value, 0.25) AS q1, quantile_cont(value, 0.5) AS q2, quantile_cont(value, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM {table} GROUP BY {keys}
)"""


_BOX_PLOT_STATS = """n_values, q1, q2, q3,
    min(value) FILTER (value BETWEEN low AND high) AS whisker_low,
    max(value) FILTER (value BETWEEN low AND high) AS whisker_high"""

VARIABLE_DESCRIPTIONS = f"""
WITH {LOG}
SELECT var_name, count(reading) AS n_values, avg(reading) AS mean_value, stddev_samp(reading) AS std_value,
       min(reading) AS min_value, quantile_cont(reading, 0.25) AS q1, quantile_cont(reading, 0.5) AS q2,
       quantile_cont(reading, 0.75) AS q3, max(reading) AS max_value
FROM log GROUP BY var_name
"""

VARIABLE_HISTOGRAMS = f"WITH {_READINGS}, {_histogram_sql('readings', 'var_name', 30)}"

VARIABLE_BOX_STATS = f"""
WITH {_READINGS}, {_iqr_fences_sql("readings", "var_name")}
SELECT var_name, {_BOX_PLOT_STATS}, count(*) FILTER (value < low) AS n_below, count(*) FILTER (value > high) AS n_above
FROM readings JOIN fences USING (var_name) GROUP BY ALL
"""

OUTLIER_RECORDS = f"""
WITH {_READINGS}, {_iqr_fences_sql("readings", "var_name")}
SELECT record_id, person_id, event_time, var_name, reading,
       if(value < low, 'low', 'high') AS side, if(value < low, low, high) AS fence
FROM readings JOIN fences USING (var_name) WHERE value < low OR value > high
"""

CAP_BOX_COMPARISON = f"""
WITH {PANEL_CELLS},
staged AS (
    SELECT measure_name, daily_cap, unnest(['raw', 'capped']) AS stage_name,
           unnest([value, if(value > daily_cap, daily_cap, value)]) AS value
    FROM cells JOIN variable_spec ON daily_column = measure_name
),
{_iqr_fences_sql("staged", "measure_name, stage_name")}
SELECT measure_name, stage_name, daily_cap, {_BOX_PLOT_STATS},
       count(*) FILTER (value < low OR value > high) AS n_outliers, count(*) FILTER (value > daily_cap) AS n_above_cap
FROM staged JOIN fences USING (measure_name, stage_name) GROUP BY ALL
"""

MEASURE_HISTOGRAMS = f"""
WITH {PANEL_CELLS},
capped AS (
    SELECT measure_name, least(value, daily_cap) AS value
    FROM cells JOIN variable_spec ON daily_column = measure_name WHERE cells.value IS NOT NULL
),
{_histogram_sql("capped", "measure_name", 50)}
"""

SCALED_FEATURE_HISTOGRAMS = f"""
WITH scaled AS (
    SELECT feature_name, coalesce((x - min(x) OVER own) / nullif(max(x) OVER own - min(x) OVER own, 0), 0) AS value
    FROM feature_days UNPIVOT (x FOR feature_name IN ({format_each("{0}", (MOOD, *FEATURES))}))
    WINDOW own AS (PARTITION BY feature_name)
),
{_histogram_sql("scaled", "feature_name", 50)}
"""
