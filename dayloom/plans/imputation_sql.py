"""DuckDB reference queries for the KNN imputation jobs. The brute-force search is only suitable for small tables."""

from dayloom.plans.shared_sql import CAPPED, format_each, consecutive_runs_sql
from dayloom.study import CLASS_EDGES, COMPOSITES, IMPUTED, TOTALS

_DISTANCE_COLUMNS = (*IMPUTED, *TOTALS)

_DISTANCE = f"""sqrt(
    18 / ({format_each("CAST(day.{0} - donor.{0} IS NOT NULL AS INT)", _DISTANCE_COLUMNS, " + ")})
    * ({format_each("coalesce((day.{0} - donor.{0}) * (day.{0} - donor.{0}), 0)", _DISTANCE_COLUMNS, " + ")})
)"""


def _knn_imputation_sql(
    donor_condition: str, fallback: str, table: str = "day_panel"
) -> str:
    join_template = f"""
    LEFT JOIN (
        SELECT person_id, obs_date, (
            SELECT avg({{0}}) FROM (
                SELECT donor.{{0}} FROM {table} donor WHERE donor.{{0}} IS NOT NULL AND {donor_condition}
                ORDER BY round({_DISTANCE}, 6), donor.person_id, donor.obs_date LIMIT 5
            )
        ) AS filled_{{0}}
        FROM {table} AS day WHERE {{0}} IS NULL
    ) USING (person_id, obs_date)"""
    columns = format_each(
        f"coalesce({{0}}, filled_{{0}}, {fallback}) AS {{0}}", IMPUTED
    )
    return f"SELECT person_id, obs_date, {columns} FROM {table} {format_each(join_template, IMPUTED, '')}"


KNN_IMPUTED = _knn_imputation_sql("true", "NULL")

KNN_IMPUTED_PER_PERSON = _knn_imputation_sql(
    "donor.person_id = day.person_id", "(SELECT avg({0}) FROM day_panel)"
)

_COMPOSITE_SUMS = ", ".join(
    format_each(
        f"if((SELECT composite FROM variable_spec WHERE daily_column = '{{0}}') = '{name}', {{0}}, 0)",
        TOTALS,
        " + ",
    )
    + f" AS {name}"
    for name in COMPOSITES
)

KNN_IMPUTED_TEMPORAL_TABLE = f"""
WITH capped AS (SELECT * REPLACE ({CAPPED}) FROM day_panel WHERE average_mood IS NOT NULL),
kept AS MATERIALIZED (SELECT * FROM ({consecutive_runs_sql("capped")}) WHERE run_days >= 6),
filled AS ({_knn_imputation_sql("true", "NULL", "kept")})
SELECT person_id, obs_date, run_start,
       CASE WHEN average_mood BETWEEN {CLASS_EDGES[0]}e0 AND {CLASS_EDGES[-1]}e0
            THEN 1 + {format_each("CAST(average_mood > {0}e0 AS INT)", CLASS_EDGES[1:-1], " + ")} END AS mood_class,
       average_mood, {format_each("filled.{0}", IMPUTED)}, total_sms, total_calls, total_other, {_COMPOSITE_SUMS}
FROM kept JOIN filled USING (person_id, obs_date)
"""
