"""Tests for LSTM inference against a NumPy reference and for training quality on held-out data."""

from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from dayloom.plans import scoring
from dayloom.plans.history_sql import FIVE_DAY_HISTORY
from dayloom.plans.study_comparison import FORECASTS, compare_forest_and_network
from dayloom.streaming.predictions import stream_sequence_scoring
from dayloom.study import FEATURES
from tests.compare import (
    to_sorted_pandas,
    read_pandas_table,
    collect_sorted_rows,
    run_sql,
)
from tests.tables import make_log_rows, make_edge_case_tables, day, moment, write_tables


def parse_tensors(pdf: pd.DataFrame) -> dict[str, np.ndarray]:
    shapes = (
        row.n_rows if row.n_cols == 1 else (row.n_rows, row.n_cols)
        for row in pdf.itertuples()
    )
    return {
        name: weights.reshape(shape)
        for name, weights, shape in zip(pdf.tensor_name, pdf.weights, shapes)
    }


def read_stored_tensors(data_dir: str, name: str) -> dict[str, np.ndarray]:
    return parse_tensors(
        pd.read_parquet(
            f"{data_dir}/network_weights.parquet", filters=[("network_name", "=", name)]
        )
    )


def reference_forward_pass(
    tensors: dict[str, np.ndarray], window: np.ndarray
) -> np.ndarray:
    """Run the forward pass on a single window, one daily time step at a time."""

    def sigmoid(x):
        return 1 / (1 + np.exp(-x))

    sequence = (window - tensors["input_min"]) / (
        tensors["input_max"] - tensors["input_min"]
    )
    for layer in ("lstm1", "lstm2"):
        hidden = cell = np.zeros(tensors[f"{layer}_hidden"].shape[1])
        hidden_states = []
        for x in sequence:
            gates = (
                tensors[f"{layer}_input"] @ x
                + tensors[f"{layer}_hidden"] @ hidden
                + tensors[f"{layer}_bias"]
            )
            i, f, g, o = np.split(gates, 4)
            cell = sigmoid(f) * cell + sigmoid(i) * np.tanh(g)
            hidden = sigmoid(o) * np.tanh(cell)
            hidden_states.append(hidden)
        sequence = hidden_states
    dense = np.maximum(
        tensors["dense_weight"] @ np.maximum(sequence[-1], 0) + tensors["dense_bias"], 0
    )
    return tensors["output_weight"] @ dense + tensors["output_bias"]


def reference_scored_windows(
    data_dir: str, tensors: dict[str, np.ndarray]
) -> pd.DataFrame:
    """Score each window of five consecutive days and join the next day's labels where available."""
    daily_pdf = read_pandas_table(data_dir, "feature_days")
    features = daily_pdf[list(FEATURES)].to_numpy()
    moods = daily_pdf.average_mood.to_numpy()
    rows = []
    for end, (person, date) in enumerate(zip(daily_pdf.person_id, daily_pdf.obs_date)):
        if end >= 4 and (daily_pdf.person_id[end - 4], daily_pdf.obs_date[end - 4]) == (
            person,
            date - timedelta(4),
        ):
            window = slice(end - 4, end + 1)
            rows.append(
                (
                    person,
                    date + timedelta(1),
                    reference_forward_pass(tensors, features[window]),
                    moods[window],
                )
            )
    windows_pdf = pd.DataFrame(
        rows, columns=["person_id", "obs_date", "outputs", "moods"]
    )
    return windows_pdf.merge(
        daily_pdf[["person_id", "obs_date", "mood_class", "average_mood"]], how="left"
    )


def test_stored_classifier_matches_reference(spark, data_dir):
    expected = reference_scored_windows(
        data_dir, read_stored_tensors(data_dir, "class_net")
    ).dropna(subset="average_mood")
    actual = to_sorted_pandas(scoring.score_sequence_classes(spark, data_dir))
    exp_logits = np.exp(np.stack(expected.outputs))
    np.testing.assert_allclose(
        actual.filter(regex=r"p\d"),
        exp_logits / exp_logits.sum(axis=1, keepdims=True),
        atol=1e-12,
    )
    np.testing.assert_array_equal(actual.predicted_class, exp_logits.argmax(axis=1) + 1)
    np.testing.assert_array_equal(actual.actual_class, expected.mood_class)
    assert actual.obs_date.tolist() == expected.obs_date.tolist()


def test_stored_regressor_and_baseline_metrics_match_reference(spark, data_dir):
    expected = reference_scored_windows(
        data_dir, read_stored_tensors(data_dir, "value_net")
    ).dropna(subset="average_mood")
    moods = np.stack(expected.moods)
    y_true = expected.average_mood.to_numpy()
    forecasts = {
        "value_net": np.hstack(expected.outputs),
        "trailing_mean": moods.mean(1),
        "previous_day": moods[:, -1],
    }
    scores = {
        name: metrics
        for name, *metrics in scoring.evaluate_stored_regressor(
            spark, data_dir
        ).collect()
    }
    for name, y_pred in forecasts.items():
        mse = np.mean((y_pred - y_true) ** 2)
        mae = np.mean(np.abs(y_pred - y_true))
        assert scores[name] == pytest.approx(
            [len(y_true), mse, mse**0.5, mae, 1 - mse / y_true.var()], rel=1e-10
        )


def test_streaming_forecasts_match_reference(spark, data_dir):
    expected = reference_scored_windows(
        data_dir, read_stored_tensors(data_dir, "value_net")
    )
    actual = to_sorted_pandas(stream_sequence_scoring(spark, data_dir))
    assert actual.forecast_date.tolist() == expected.obs_date.tolist()
    np.testing.assert_allclose(
        actual.predicted_mood, np.hstack(expected.outputs), atol=1e-11
    )


def test_raw_log_is_cleaned_capped_and_combined_before_scoring(spark, tmp_path):
    readings = [
        ("mood", 7.0),
        ("activity", 0.5),
        ("call", 1.0),
        ("appCat.game", 9000.0),
        ("appCat.office", -5.0),
    ]
    records = [
        ("a", moment(n), *reading)
        for n in range(5)
        for reading in [*readings, ("appCat.office", n + 1.0)]
    ]
    records += [("b", moment(n), "mood", None if n == 2 else 7.0) for n in range(6)]
    data_dir = write_tables(
        tmp_path,
        sensor_log=make_log_rows(records),
        network_weights=make_edge_case_tables()["network_weights"],
    )
    window = np.array([[0, 0, 0.5, 0, 1, 0, 3500 + n + 1, 0, 0, 0] for n in range(5)])
    (expected,) = reference_forward_pass(
        read_stored_tensors(data_dir, "value_net"), window
    )
    assert collect_sorted_rows(scoring.score_raw_log(spark, data_dir)) == [
        ("a", day(5), pytest.approx(expected))
    ]


def test_forest_and_network_generalize_to_held_out_people(spark, large_dir, tmp_path):
    predictions = to_sorted_pandas(
        compare_forest_and_network(spark, large_dir, str(tmp_path))
    )
    expected = to_sorted_pandas(run_sql(FIVE_DAY_HISTORY, large_dir))[
        ["average_mood", "last_5day_average_mood"]
    ]
    np.testing.assert_allclose(predictions[["actual", "predicted_trailing"]], expected)
    train, test = (
        predictions[predictions.split_name == split] for split in ("train", "test")
    )
    assert not set(train.person_id) & set(test.person_id)
    assert 0.18 < test.person_id.nunique() / predictions.person_id.nunique() < 0.32
    reported_mse = pd.read_parquet(tmp_path / "test_scores").set_index("model_name").mse
    for name in FORECASTS:
        assert reported_mse[name] == pytest.approx(
            ((test[f"predicted_{name}"] - test.actual) ** 2).mean()
        )
        assert (
            reported_mse[name] < 0.9 * ((train.actual.mean() - test.actual) ** 2).mean()
        )
    assert sorted(pd.read_parquet(tmp_path / "run_log").epoch) == list(
        range(0, 100, 10)
    )
    assert spark.read.csv(str(tmp_path / "predictions"), header=True).count() == len(
        test
    )
