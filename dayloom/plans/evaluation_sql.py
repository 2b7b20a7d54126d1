"""DuckDB reference queries for the evaluation jobs."""

from dayloom.plans.shared_sql import DAILY_MOODS, TRAILING_FIVE_DAY_WINDOW, format_each

_REGRESSION_PREDICTIONS = "scored AS (SELECT *, abs(predicted - actual) AS miss FROM value_forecasts WHERE miss IS NOT NULL)"

_CLASS_PREDICTIONS = """
scored AS (
    SELECT *, list_position(scores, list_max(scores)) AS predicted_class, predicted_class = actual_class AS is_right
    FROM class_forecasts WHERE actual_class IS NOT NULL AND scores IS NOT NULL
),
labelled AS (
    SELECT model_name, split_name, list_distinct(list(actual_class) || list(predicted_class)) AS labels
    FROM scored GROUP BY ALL
)"""

_CLASS_METRICS = ("precision_score", "recall_score", "f1_score")

REGRESSION_METRICS = f"""
WITH {_REGRESSION_PREDICTIONS}
SELECT model_name, split_name, count(*) AS n_rows, avg(miss * miss) AS mse, sqrt(mse) AS rmse, avg(miss) AS mae,
       avg(miss / greatest(abs(actual), 2.220446049250313e-16)) AS mape,
       CASE WHEN n_rows = 1 THEN NULL
            WHEN min(actual) = max(actual) THEN if(mse = 0, 1, 0)
            ELSE 1 - mse / var_pop(actual) END AS r2,
       avg(if(miss < 0.1e0, 1, 0)) AS share_within
FROM scored GROUP BY model_name, split_name
"""

RUN_LOG_ENTRIES = f"""
SELECT split_name AS run_name, model_name, metric_name, metric_value, n_rows
FROM ({REGRESSION_METRICS}) UNPIVOT INCLUDE NULLS (metric_value FOR metric_name IN (mse, rmse, mae, share_within, r2))
"""

ACCURACY_AND_LOSS = f"""
WITH {_CLASS_PREDICTIONS}
SELECT model_name, split_name, count(*) AS n_rows, count(*) FILTER (is_right) AS n_correct,
       n_correct / n_rows AS accuracy, avg(-ln(greatest(scores[actual_class], 1e-15))) AS mean_loss
FROM scored GROUP BY model_name, split_name
"""

CONFUSION_COUNTS = f"""
WITH {_CLASS_PREDICTIONS},
square AS (SELECT *, unnest(labels) AS predicted_class FROM (SELECT *, unnest(labels) AS actual_class FROM labelled))
SELECT model_name, split_name, actual_class, predicted_class, count(scores) AS n_rows
FROM square LEFT JOIN scored USING (model_name, split_name, actual_class, predicted_class) GROUP BY ALL
"""

PER_CLASS_REPORT = f"""
WITH {_CLASS_PREDICTIONS},
counted AS (
    SELECT model_name, split_name, label, count(*) FILTER (actual_class = label) AS support,
           count(*) FILTER (predicted_class = label) AS n_picked,
           count(*) FILTER (actual_class = label AND is_right) AS n
    FROM (SELECT *, unnest(labels) AS label FROM labelled) JOIN scored USING (model_name, split_name) GROUP BY ALL
),
classes AS (
    SELECT model_name, split_name, CAST(label AS VARCHAR) AS label_name,
           if(n = 0, 0, n / n_picked) AS precision_score, if(n = 0, 0, n / support) AS recall_score,
           if(n = 0, 0, 2 * precision_score * recall_score / (precision_score + recall_score)) AS f1_score, support
    FROM counted
)
SELECT * FROM classes
UNION ALL
SELECT model_name, split_name, 'macro', {format_each("avg({0})", _CLASS_METRICS)}, CAST(sum(support) AS BIGINT)
FROM classes GROUP BY ALL
UNION ALL
SELECT model_name, split_name, 'weighted', {format_each("weighted_avg({0}, support)", _CLASS_METRICS)}, CAST(sum(support) AS BIGINT)
FROM classes GROUP BY ALL
"""

REGRESSION_MODEL_COMPARISONS = f"""
WITH {_REGRESSION_PREDICTIONS}
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_shared,
       avg(a.miss * a.miss) AS mse_a, avg(b.miss * b.miss) AS mse_b, avg(a.miss) AS mae_a, avg(b.miss) AS mae_b,
       count(*) FILTER (a.miss < b.miss) AS n_a_closer, count(*) FILTER (b.miss < a.miss) AS n_b_closer
FROM scored a JOIN scored b USING (person_id, obs_date, split_name, actual)
WHERE split_name = 'test' AND a.model_name < b.model_name GROUP BY ALL
"""

CLASS_MODEL_COMPARISONS = f"""
WITH {_CLASS_PREDICTIONS}
SELECT a.model_name AS model_a, b.model_name AS model_b, count(*) AS n_shared,
       avg(if(a.is_right, 1, 0)) AS accuracy_a, avg(if(b.is_right, 1, 0)) AS accuracy_b,
       count(*) FILTER (a.is_right AND NOT b.is_right) AS n_only_a,
       count(*) FILTER (b.is_right AND NOT a.is_right) AS n_only_b,
       avg(if(a.predicted_class = b.predicted_class, 1, 0)) AS agreement
FROM scored a JOIN scored b USING (person_id, obs_date, split_name, actual_class)
WHERE split_name = 'test' AND a.model_name < b.model_name GROUP BY ALL
"""

DECODED_TEST_CLASSES = """
SELECT model_name, person_id, obs_date, actual_class AS true_class,
       list_position(scores, list_max(scores)) AS predicted_class
FROM class_forecasts WHERE split_name = 'test' AND scores IS NOT NULL
"""

TRAILING_MEAN_ERRORS = f"""
WITH {DAILY_MOODS},
examples AS (
    SELECT person_id, average_mood AS actual, abs(avg(average_mood) OVER before - average_mood) AS gap
    FROM moods WINDOW {TRAILING_FIVE_DAY_WINDOW} QUALIFY count(*) OVER before = 5
),
scoped AS (
    SELECT unnest(['person', 'total']) AS scope_name, unnest([person_id, 'all']) AS scope_value,
           actual, if(gap < 1e-9, 0, gap) AS miss
    FROM examples
)
SELECT scope_name, scope_value, count(*) AS n_rows, avg(miss * miss) AS mse, sqrt(mse) AS rmse, avg(miss) AS mae,
       CASE WHEN n_rows = 1 THEN NULL
            WHEN max(actual) - min(actual) < 1e-9 THEN if(mse = 0, 1, 0)
            ELSE 1 - mse / var_pop(actual) END AS r2
FROM scoped GROUP BY scope_name, scope_value
"""
