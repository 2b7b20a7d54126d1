"""DuckDB reference queries for the exact correlation and mutual information jobs."""

from dayloom.plans.shared_sql import format_each
from dayloom.study import FEATURES, MOOD, MOOD_CLASS

_AVERAGE_RANK = (
    "rank() OVER (PARTITION BY column_a, column_b ORDER BY {0})"
    " + (count(*) OVER (PARTITION BY column_a, column_b, {0}) - 1) / 2 AS rank_{0}"
)

SPEARMAN_MATRIX = f"""
WITH cells AS (
    SELECT * FROM (SELECT * REPLACE (CAST(mood_class AS DOUBLE) AS mood_class) FROM feature_days)
    UNPIVOT (value FOR name IN ({format_each("{0}", (MOOD_CLASS, MOOD, *FEATURES))}))
),
paired AS (
    SELECT x.name AS column_a, y.name AS column_b, x.value AS a, y.value AS b
    FROM cells x JOIN cells y USING (person_id, obs_date)
),
ranked AS (SELECT column_a, column_b, {format_each(_AVERAGE_RANK, "ab")} FROM paired),
names AS (SELECT {[MOOD_CLASS, MOOD, *FEATURES]} AS names),
matrix AS (SELECT column_a, unnest(names) AS column_b FROM (SELECT unnest(names) AS column_a, names FROM names))
SELECT column_a, column_b, count(rank_a) AS n_pairs,
       CASE WHEN min(rank_a) < max(rank_a) AND min(rank_b) < max(rank_b) THEN corr(rank_a, rank_b) END AS correlation
FROM matrix LEFT JOIN ranked USING (column_a, column_b) GROUP BY ALL
"""

MUTUAL_INFORMATION_RANKING = f"""
WITH binned AS (
    SELECT {format_each("10 * (rank() OVER (ORDER BY {0}) - 1) // count(*) OVER () AS {0}", (MOOD, *FEATURES))}
    FROM feature_days
),
cells AS (
    SELECT feature_name, x, average_mood AS y, count(*) / (SELECT count(*) FROM binned) AS p
    FROM binned UNPIVOT (x FOR feature_name IN ({format_each("{0}", FEATURES)})) GROUP BY feature_name, x, y
),
terms AS (
    SELECT feature_name,
           p * ln(p / sum(p) OVER (PARTITION BY feature_name, x) / sum(p) OVER (PARTITION BY feature_name, y)) AS term
    FROM cells
)
SELECT feature_name, sum(term) AS score,
       CAST(row_number() OVER (ORDER BY round(sum(term), 9) DESC, feature_name) AS INT) AS rank_no
FROM terms GROUP BY feature_name QUALIFY rank_no <= 20
"""
