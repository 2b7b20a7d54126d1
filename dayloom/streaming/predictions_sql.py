"""DuckDB SQL equivalent of the streaming forecast error metrics, computed over all predictions."""

DAILY_TEST_ERRORS = """
SELECT model_name, obs_date, count(miss) AS n_scored, count(*) - count(miss) AS n_skipped,
       avg(miss) AS mae, sqrt(avg(miss * miss)) AS rmse, avg(CAST(miss < 0.1e0 AS INT)) AS share_within
FROM (SELECT *, abs(predicted - actual) AS miss FROM value_forecasts WHERE split_name = 'test') GROUP BY ALL
"""
