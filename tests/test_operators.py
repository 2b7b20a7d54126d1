"""Unit tests for operators, using small inputs with hand-computed expected results."""

import math

import pytest
from pyspark.sql.functions import col, flatten

from dayloom.operators.cleaning import (
    combine_columns,
    drop_invalid_durations,
    normalize_log,
    select_records,
)
from dayloom.operators.correlation import rank_correlations
from dayloom.operators.daily import fill_variables
from dayloom.operators.distributions import compute_boxplot_stats, histogram
from dayloom.operators.evaluation import accuracy, class_report, error_scores
from dayloom.operators.history import (
    filter_days_with_history,
    keep_long_runs,
    mean_summaries,
    merge_date_ranges,
    sequence_summary,
)
from dayloom.operators.information import binned_mutual_information
from dayloom.operators.quantiles import describe
from dayloom.plans.features import minmax_scale, quantile_mood_classes
from dayloom.plans.history import events_five_day_history
from dayloom.spec import LogColumnMapping, Measure
from dayloom.workspace import create_small_dataframe
from tests.compare import collect_sorted_rows
from tests.tables import NAN, day, moment, write_tables

LOG_SCHEMA = (
    "person_id string, event_time timestamp_ntz, var_name string, reading double"
)
DAILY_SCHEMA = "person_id string, obs_date date, x double"


def make_grouped_values(spark, **values):
    return create_small_dataframe(
        spark,
        [(key, float(x)) for key, xs in values.items() for x in xs],
        "key string, value double",
    )


def test_only_durations_must_be_positive(spark):
    records = [("use", x) for x in (-1.0, 0.0, 0.5, None, NAN)] + [
        ("score", -2.0),
        ("score", NAN),
    ]
    log_df = normalize_log(
        create_small_dataframe(
            spark, [("a", moment(0), *record) for record in records], LOG_SCHEMA
        )
    )
    valid_df = drop_invalid_durations(log_df, col("var_name") == "use")
    assert collect_sorted_rows(valid_df.select("var_name", "reading")) == [
        ("score", -2.0),
        ("score", None),
        ("use", 0.5),
    ]


def test_select_records_applies_only_given_filters(spark):
    records = [("a", "x", 1.0), ("a", "xy", 5.0), ("b", "y", 9.0), ("b", "x", NAN)]
    log_df = create_small_dataframe(
        spark,
        [(person, moment(0), name, reading) for person, name, reading in records],
        LOG_SCHEMA,
    )
    assert select_records(log_df).count() == 4
    assert select_records(log_df, names=["x"]).count() == 2
    assert select_records(log_df, prefix="x", above=1.0).count() == 1
    assert select_records(log_df, below=10.0, people=["b"]).count() == 1
    assert select_records(log_df, people=[]).count() == 0


def test_combine_columns_skips_nulls_and_can_overwrite_input_column(spark):
    df = create_small_dataframe(
        spark, [(1.0, None, 4.0)], "a double, b double, c double"
    )
    assert combine_columns(df, {"a": ["a", "b"], "none": []}).first().asDict() == {
        "c": 4.0,
        "a": 1.0,
        "none": 0.0,
    }


def test_runs_split_on_date_gaps_and_person_boundaries(spark):
    offsets_by_person = {
        "a": [1, 2, 3],
        "b": [4, 5, 6],
        "c": [*range(1, 6), *range(7, 13)],
    }
    daily_df = create_small_dataframe(
        spark,
        [
            (person, day(n), 0.0)
            for person, offsets in offsets_by_person.items()
            for n in offsets
        ],
        DAILY_SCHEMA,
    )
    assert collect_sorted_rows(keep_long_runs(daily_df, 6).drop("x")) == [
        ("c", day(n), day(7), n - 6) for n in range(7, 13)
    ]


def test_history_contains_only_prior_days_in_chronological_order(spark):
    daily_df = create_small_dataframe(
        spark, [("a", day(n), float(n)) for n in (7, 3, 1, 2, 6, 5, 4, 9)], DAILY_SCHEMA
    )
    windows_df = filter_days_with_history(
        daily_df, {**mean_summaries(["x"], 5), **sequence_summary(["x"])}, 5
    )
    assert collect_sorted_rows(
        windows_df.select("x", "last_5day_x", flatten("history"))
    ) == [
        (6.0, 3.0, [1.0, 2.0, 3.0, 4.0, 5.0]),
        (7.0, 4.0, [2.0, 3.0, 4.0, 5.0, 6.0]),
    ]


def test_merges_adjacent_and_nested_date_ranges(spark):
    rows = [
        ("a", day(start), day(end), 1)
        for start, end in [(0, 9), (2, 2), (10, 10), (12, 13)]
    ]
    ranges_df = create_small_dataframe(
        spark, rows, "person_id string, first_date date, last_date date, n int"
    )
    assert collect_sorted_rows(merge_date_ranges(ranges_df, ["n"])) == [
        ("a", day(0), day(10), 3),
        ("a", day(12), day(13), 1),
    ]


def test_fill_variables_handles_many_variables(spark):
    rows = [("a", day(n % 2), f"v{n}", n + 1.0) for n in range(300)]
    values_df = create_small_dataframe(
        spark, rows, "person_id string, obs_date date, var_name string, x double"
    )
    filled_df = fill_variables(
        values_df,
        create_small_dataframe(spark, [("a", day(0), 0.0)], DAILY_SCHEMA),
        "x",
    )
    assert collect_sorted_rows(filled_df) == sorted(
        ("a", day(0), f"v{n}", 0.0 if n % 2 else n + 1.0) for n in range(300)
    )


def test_histogram_includes_upper_edge_and_widens_constant_range(spark):
    assert collect_sorted_rows(
        histogram(make_grouped_values(spark, rising=range(5), flat=[1, 1]), ["key"], 2)
    ) == [
        ("flat", 0, 0.5, 1.0, 0),
        ("flat", 1, 1.0, 1.5, 2),
        ("rising", 0, 0.0, 2.0, 2),
        ("rising", 1, 2.0, 4.0, 3),
    ]


def test_boxplot_whiskers_end_at_last_value_within_iqr_fences(spark):
    values_df = make_grouped_values(spark, a=[1, 2, 3, 4, 100])
    stats = compute_boxplot_stats(
        values_df, describe(values_df, ["key"]), ["key"]
    ).first()
    assert (
        stats.q1,
        stats.q2,
        stats.q3,
        stats.whisker_low,
        stats.whisker_high,
        stats.n_outliers,
    ) == (2, 3, 4, 1, 4, 1)


def test_rank_correlations_average_ties_over_pairwise_complete_rows(spark):
    rows = [
        (0, 1.0, 1.0, None),
        (1, 2.0, 2.0, None),
        (2, 2.0, 3.0, None),
        (3, 3.0, 4.0, None),
        (4, 1.5, None, None),
    ]
    df = create_small_dataframe(spark, rows, "id int, x double, y double, z double")
    correlations = {
        (a, b): stats
        for a, b, *stats in rank_correlations(df, ["x", "y", "z"], ["id"]).collect()
    }
    assert (
        correlations["x", "y"]
        == correlations["y", "x"]
        == [4, pytest.approx(3 / math.sqrt(10))]
    )
    assert correlations["x", "x"] == [5, 1.0]
    assert correlations["x", "z"] == correlations["z", "z"] == [0, None]


def test_mutual_information_of_target_copy_and_constant_feature(spark):
    df = create_small_dataframe(
        spark,
        [(0.0, 5.0, 0.0), (1.0, 5.0, 1.0)] * 10,
        "copy double, flat double, y double",
    )
    scores = dict(binned_mutual_information(df, ["copy", "flat"], "y").collect())
    assert scores == pytest.approx({"copy": math.log(2), "flat": 0})


def test_error_scores(spark):
    df = create_small_dataframe(
        spark, [(1.0, 1.0), (2.0, 3.0), (4.0, 2.0)], "actual double, predicted double"
    )
    expected = (3, 5 / 3, math.sqrt(5 / 3), 1, 1 / 3, -1 / 14, 1 / 3)
    assert tuple(df.agg(*error_scores(near_miss=1.0)).first()) == pytest.approx(
        expected
    )


def test_zero_support_class_counts_only_in_macro_average(spark):
    df = create_small_dataframe(
        spark, [(1, 1), (1, 1), (1, 3), (2, 1)], "actual int, predicted int"
    )
    report = {name: metrics for name, *metrics in class_report(df, []).collect()}
    assert report["1"] == pytest.approx([2 / 3, 2 / 3, 2 / 3, 3])
    assert report["3"] == [0, 0, 0, 0]
    assert report["macro"] == pytest.approx([2 / 9, 2 / 9, 2 / 9, 4])
    assert report["weighted"][1] == pytest.approx(df.agg(accuracy()).first()[0])


def test_class_report_for_known_confusion_matrix(spark):
    # Test-set day counts by true class (rows) and predicted class (columns), then expected precision, recall and F1 to two decimals.
    confusion_matrix = [
        [27, 11, 9, 6, 6],
        [13, 7, 9, 12, 9],
        [6, 3, 6, 21, 9],
        [9, 11, 8, 19, 12],
        [6, 3, 4, 12, 25],
    ]
    expected = {
        "1": [0.44, 0.46, 0.45],
        "2": [0.20, 0.14, 0.16],
        "3": [0.17, 0.13, 0.15],
        "4": [0.27, 0.32, 0.29],
        "5": [0.41, 0.50, 0.45],
        "macro": [0.30, 0.31, 0.30],
        "weighted": [0.30, 0.32, 0.31],
    }
    rows = [
        (a, p)
        for a, counts in enumerate(confusion_matrix, 1)
        for p, count in enumerate(counts, 1)
        for _ in range(count)
    ]
    report = class_report(
        create_small_dataframe(spark, rows, "actual int, predicted int"), []
    ).collect()
    assert {
        name: [round(score, 2) for score in scores] for name, *scores, _ in report
    } == expected


def test_constant_mood_is_assigned_to_first_class(spark, tmp_path):
    data_dir = write_tables(tmp_path, day_panel=[("a", day(n), 7.1) for n in range(3)])
    assert {
        row[3:] for row in collect_sorted_rows(quantile_mood_classes(spark, data_dir))
    } == {(1, 7.1, 7.1)}


def test_event_history_supports_custom_column_mapping_and_measures(spark, tmp_path):
    rows = [
        ("pump", moment(n), sensor, n + 1)
        for n in range(3)
        for sensor in ("heat", "load", "load")
    ]
    log_df = create_small_dataframe(
        spark, rows, "machine string, at timestamp_ntz, sensor string, level int"
    )
    log_df.write.parquet(str(tmp_path / "plant.parquet"))
    column_mapping = LogColumnMapping("machine", "at", "sensor", "level")
    heat = Measure("heat", ("heat",), "mean")
    load = Measure("load", ("load",), "sum", cap=3)
    history_df = events_five_day_history(
        spark,
        str(tmp_path),
        "plant",
        column_mapping,
        heat,
        [load],
        durations=[],
        length=2,
    )
    assert [row.asDict() for row in history_df.collect()] == [
        {
            "machine": "pump",
            "obs_date": day(2),
            "daily_heat": 3.0,
            "last_2day_heat": 1.5,
            "last_2day_load": 2.5,
        }
    ]
