"""DuckDB reference queries for the daily table jobs."""

from dayloom.plans.shared_sql import CLEANED, DAILY_MEASURES, format_each
from dayloom.spec import get_caps
from dayloom.study import MEASURES, TOTALS

DAILY_TABLE = f"""
WITH {CLEANED},
declared(var_name, daily_column) AS (VALUES {format_each("{0}", ((*measure.variables, measure.name) for measure in MEASURES))})
SELECT person_id, obs_date, {DAILY_MEASURES} FROM cleaned LEFT JOIN declared USING (var_name) GROUP BY ALL
"""

CAPPED_DAILY_TABLE = f"""
SELECT * REPLACE ({format_each("least({0[0]}, {0[1]}) AS {0[0]}", get_caps(MEASURES).items())}) FROM day_panel
"""

UNIFORMLY_CAPPED_TABLE = f"SELECT * REPLACE ({format_each('least({0}, 28800) AS {0}', TOTALS)}) FROM day_panel"
