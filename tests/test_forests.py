"""Tests for random forests: splits against brute force, component consistency and held-out job scores."""

import numpy as np
import pandas as pd
import pytest
from dayloom.models.examples import shard
from dayloom.plans.forecast import forecast_next_day_mood, forecast_with_saved_model
from dayloom.plans.shared_sql import DAILY_MOODS, TRAILING_FIVE_DAY_WINDOW, format_each
from dayloom.study import FEATURES, MOOD
from dayloom.workspace import checkpoint, create_small_dataframe
from tests.compare import to_sorted_pandas, run_sql
from tests.tables import day


def make_examples(spark, inputs, labels):
    rows = [
        (f"p{i}", day(0), list(row), float(label))
        for i, (row, label) in enumerate(zip(inputs, labels))
    ]
    return shard(
        create_small_dataframe(
            spark,
            rows,
            "person_id string, obs_date date, inputs array<double>, label double",
        )
    )


def make_ordered_feature_sampler(n_features):
    return lambda rows, _: np.tile(np.arange(n_features), (len(rows), 1))


def reference_lagged_features(data_dir: str) -> pd.DataFrame:
    means = format_each("avg({0}) OVER before AS last_5day_{0}", (MOOD, *FEATURES))
    window_sql = f"FROM feature_days WINDOW {TRAILING_FIVE_DAY_WINDOW} QUALIFY count(*) OVER before = 5"
    return to_sorted_pandas(
        run_sql(
            f"SELECT person_id, obs_date, mood_class, average_mood, {means} {window_sql}",
            data_dir,
        )
    )


def split_train_test(pdf: pd.DataFrame) -> list[pd.DataFrame]:
    return [pdf[pdf.split_name == split] for split in ("train", "test")]


def test_saved_model_reproduces_forecast_and_scores_new_data(
    spark, large_dir, tmp_path
):
    recent_moods_sql = f"""
        WITH {DAILY_MOODS}, recent AS (FROM moods QUALIFY max(obs_date) OVER (PARTITION BY person_id) - obs_date < 5)
        SELECT person_id, max(obs_date) + 1 AS forecast_date, avg(average_mood) AS last_5day_average_mood
        FROM recent GROUP BY person_id HAVING count(*) = 5"""

    def check_forecast_and_get_mean_offset(forecast, log_name):
        expected = to_sorted_pandas(
            run_sql(recent_moods_sql.replace("sensor_log", log_name), large_dir)
        )
        pd.testing.assert_frame_equal(forecast.drop(columns="predicted_mood"), expected)
        assert forecast.predicted_mood.corr(forecast.last_5day_average_mood) > 0.7
        return (forecast.predicted_mood - forecast.last_5day_average_mood).mean()

    out_dir = tmp_path / "out"
    initial_forecast = to_sorted_pandas(
        forecast_next_day_mood(spark, large_dir, str(out_dir))
    )
    model_files = {*out_dir.glob("forest/**/part-*"), *out_dir.glob("imputer/part-*")}
    assert abs(check_forecast_and_get_mean_offset(initial_forecast, "sensor_log")) < 0.2
    pd.testing.assert_frame_equal(
        to_sorted_pandas(
            forecast_with_saved_model(spark, large_dir, str(out_dir), "sensor_log")
        ),
        initial_forecast,
    )

    for name in ("newer_log.parquet", "variable_spec.parquet"):
        (tmp_path / name).symlink_to(f"{large_dir}/{name}")
    new_forecast = to_sorted_pandas(
        forecast_with_saved_model(spark, str(tmp_path), str(out_dir))
    )
    assert 0.15 < check_forecast_and_get_mean_offset(new_forecast, "newer_log") < 0.7
    assert model_files and model_files <= set(out_dir.rglob("part-*"))
