"""Tests that approximate statistics stay within their error bounds and exact statistics match the reference."""

import numpy as np
import pandas as pd
import pytest

from dayloom.plans.distributions import approx_variable_box_stats
from dayloom.plans.features import approx_mood_class_edges
from dayloom.plans.profile import approx_variable_reach
from dayloom.plans.relations import approx_measure_correlations
from dayloom.study import MEASURE_NAMES
from tests.compare import assert_same_rows, read_pandas_table


def assert_near_quantile(values, estimate, probability):
    assert estimate in values
    assert (values < estimate).sum() <= (probability + 0.001) * len(values) + 1
    assert (values <= estimate).sum() >= (probability - 0.001) * len(values) - 1


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    log = pd.read_parquet(f"{data_dir}/sensor_log.parquet")
    rows = approx_variable_reach(spark, data_dir).collect()
    assert len(rows) == log.var_name.nunique()
    for row in rows:
        variable_log = log[log.var_name == row.var_name]
        assert row.n_records == len(variable_log)
        assert row.approx_people == pytest.approx(
            variable_log.person_id.nunique(), rel=0.05, abs=2
        )
        person_days = set(zip(variable_log.person_id, variable_log.event_time.dt.date))
        assert row.approx_person_days == pytest.approx(
            len(person_days), rel=0.05, abs=2
        )


def test_approx_distinct_counts_ignore_duplicates_and_row_order(
    spark, sample_dir, tmp_path
):
    log = spark.read.parquet(f"{sample_dir}/sensor_log.parquet")
    log.union(log).repartition(7).write.parquet(str(tmp_path / "sensor_log.parquet"))
    expected, actual = (
        approx_variable_reach(spark, path).drop("n_records")
        for path in (sample_dir, str(tmp_path))
    )
    assert_same_rows(actual, expected)


def test_box_stats_are_exact_given_approx_quartiles(spark, data_dir):
    log = pd.read_parquet(f"{data_dir}/sensor_log.parquet").dropna()
    rows = approx_variable_box_stats(spark, data_dir).collect()
    assert len(rows) == log.var_name.nunique()
    for row in rows:
        values = log.reading[log.var_name == row.var_name].to_numpy()
        for estimate, probability in ((row.q1, 0.25), (row.q2, 0.5), (row.q3, 0.75)):
            assert_near_quantile(values, estimate, probability)
        iqr_margin = 1.5 * (row.q3 - row.q1)
        inliers = values[
            (values >= row.q1 - iqr_margin) & (values <= row.q3 + iqr_margin)
        ]
        assert (row.n_values, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        assert (row.whisker_low, row.whisker_high) == (inliers.min(), inliers.max())
        assert row.n_outliers == len(values) - len(inliers)


def test_class_sizes_are_exact_given_approx_edges(spark, data_dir):
    moods = read_pandas_table(data_dir, "day_panel").average_mood.dropna().to_numpy()
    rows = sorted(approx_mood_class_edges(spark, data_dir).collect())
    edges = [row.upper_edge for row in rows]
    for mood_class, edge in enumerate(edges, start=1):
        assert_near_quantile(moods, edge, mood_class / 5)
    assert edges[-1] == moods.max()
    assert [row.n_days for row in rows] == np.bincount(
        np.searchsorted(edges, moods), minlength=5
    ).tolist()
    assert {row.n_moods for row in rows} == {len(moods)}


def test_approx_correlations_are_close_to_exact_spearman(spark, data_dir):
    days = read_pandas_table(data_dir, "day_panel")[list(MEASURE_NAMES)]
    expected = days.corr("spearman")
    not_null = days.notna()
    rows = approx_measure_correlations(spark, data_dir).collect()
    assert len({row[:2] for row in rows}) == len(rows) == len(MEASURE_NAMES) ** 2
    for a, b, n_pairs, correlation in rows:
        assert n_pairs == (not_null[a] & not_null[b]).sum()
        assert correlation == (
            None
            if np.isnan(expected[a][b])
            else pytest.approx(expected[a][b], abs=0.005)
        )


def test_empty_tables(spark, empty_dir):
    for job in (
        approx_variable_reach,
        approx_variable_box_stats,
        approx_mood_class_edges,
    ):
        assert job(spark, empty_dir).count() == 0
    assert {
        row[2:] for row in approx_measure_correlations(spark, empty_dir).collect()
    } == {(0, None)}
