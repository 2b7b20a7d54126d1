"""Tests for the nearest-neighbour join and k-NN mutual information against brute-force references."""

import math

import numpy as np
import pytest

from dayloom.operators import neighbours
from dayloom.operators.information import build_jittered_points, knn_mutual_information
from dayloom.operators.intervals import count_within_radius
from dayloom.operators.nearest_imputer import (
    distance_to_six_decimals,
    fill_from_nearest,
    fill_from_own_days,
)
from dayloom.operators.neighbours import NeighbourSearch
from dayloom.operators.skew import spread_groups
from dayloom.plans.imputation import (
    DISTANCE_COLUMNS,
    DONOR_DISTANCE_TOLERANCE,
    impute_approx_knn,
    impute_knn_per_person,
)
from dayloom.plans.imputation_sql import KNN_IMPUTED, KNN_IMPUTED_PER_PERSON
from dayloom.plans.relations import mutual_information_unbinned
from dayloom.sources.tables import read_table
from dayloom.spec import DAY_KEY
from dayloom.study import FEATURES, IMPUTED, MOOD
from dayloom.workspace import create_small_dataframe
from tests.compare import (
    assert_same_rows,
    to_sorted_pandas,
    read_pandas_table,
    collect_sorted_rows,
    run_sql,
)
from tests.tables import make_edge_case_tables, day, write_tables


def test_small_cells_and_salted_tasks_find_same_donors(spark, awkward_dir):
    search = NeighbourSearch(5, distance_to_six_decimals, cell_rows=20, task_rows=8)
    imputed_df = fill_from_nearest(
        read_table(spark, awkward_dir, "day_panel"), IMPUTED, DISTANCE_COLUMNS, search
    )
    assert_same_rows(
        imputed_df.select(*DAY_KEY, *IMPUTED), run_sql(KNN_IMPUTED, awkward_dir)
    )


def test_shuffle_size_scales_near_linearly_with_small_initial_cell_map(
    spark, monkeypatch
):
    shuffled_row_counts = []

    def spread_groups_spy(df, keys):
        shuffled_row_counts[-1] += df.count()
        return spread_groups(df, keys)

    monkeypatch.setattr(neighbours, "spread_groups", spread_groups_spy)
    search = NeighbourSearch(
        3, distance_to_six_decimals, cell_rows=50, task_rows=100, map_cells=2
    )
    for n_points in (400, 1600):
        points = np.random.default_rng(0).random((n_points, 2))
        queries_df = create_small_dataframe(
            spark, enumerate(points), "at int, point array<double>"
        ).selectExpr("*", "0 AS group")
        shuffled_row_counts.append(0)
        result_df = search.join(
            queries_df,
            queries_df.selectExpr("group", "point", "struct(at) AS donor"),
            n_groups=1,
            n_axes=2,
        )
        expected = np.argsort(
            np.linalg.norm(points[:, None] - points, axis=2).round(6),
            axis=1,
            kind="stable",
        )[:, :3]
        assert sorted(result_df.select("at", "neighbours.donor.at").collect()) == list(
            enumerate(expected.tolist())
        )
    assert shuffled_row_counts[1] < 5 * shuffled_row_counts[0]


def test_per_person_knn_handles_one_person_with_many_tied_days(spark, tmp_path):
    rows = [
        ("a", day(i), *row[2:])
        for i, row in enumerate(make_edge_case_tables()["day_panel"])
    ]
    rows += [
        ("a", day(-i), 7.0, None, None, None if i % 3 else i / 500, *[0.0] * 15)
        for i in range(1, 500)
    ]
    data_dir = write_tables(tmp_path, day_panel=rows)
    assert_same_rows(
        impute_knn_per_person(spark, data_dir),
        run_sql(KNN_IMPUTED_PER_PERSON, data_dir),
    )


@pytest.mark.parametrize("fill", [fill_from_nearest, fill_from_own_days])
def test_imputation_handles_too_few_or_no_donors(spark, fill):
    rows = [
        ("a", day(n), x, y, None)
        for n, (x, y) in enumerate([(1.0, 10.0), (2.0, 20.0), (9.0, 90.0), (1.4, None)])
    ]
    daily_df = create_small_dataframe(
        spark, rows, "person_id string, obs_date date, x double, y double, z double"
    )
    assert collect_sorted_rows(fill(daily_df, ["y", "z"], ["x", "y", "z"]))[-1] == (
        "a",
        day(3),
        1.4,
        40.0,
        None,
    )


def test_approx_knn_meets_recall_and_distance_tolerance(spark, data_dir):
    daily_pdf = read_pandas_table(data_dir, "day_panel")
    points = daily_pdf[list(DISTANCE_COLUMNS)].to_numpy()
    index_by_key = {
        key: i for i, key in enumerate(zip(daily_pdf.person_id, daily_pdf.obs_date))
    }
    result_pdf = to_sorted_pandas(impute_approx_knn(spark, data_dir))
    donor_groups = result_pdf.sort_values("donor_no").groupby(
        [*DAY_KEY, "measure_name"]
    )
    assert donor_groups.ngroups == np.isnan(points).sum()
    hits = []
    for (*key, measure), donors in donor_groups:
        squared_diffs = (points - points[index_by_key[tuple(key)]]) ** 2
        values = daily_pdf[measure].to_numpy()
        distances = np.sqrt(18 * np.nanmean(squared_diffs, axis=1))
        donor_indices = [
            index_by_key[donor]
            for donor in zip(donors.donor_person_id, donors.donor_date)
        ]
        kth_distance = np.sort(distances[~np.isnan(values)])[4]
        assert (
            donors.donor_no.tolist() == [1, 2, 3, 4, 5] and len(set(donor_indices)) == 5
        )
        assert donors.distance.is_monotonic_increasing
        np.testing.assert_allclose(
            donors.distance, distances[donor_indices], rtol=1e-12
        )
        np.testing.assert_allclose(
            donors.filled_value,
            values[donor_indices].mean(),
            atol=1e-12,
            equal_nan=False,
        )
        assert (
            distances[donor_indices].max()
            <= (1 + DONOR_DISTANCE_TOLERANCE) * kth_distance
        )
        hits.extend(distances[donor_indices] <= kth_distance)
    assert np.mean(hits) >= 0.95


def digamma(count):
    return (
        np.concatenate([[0], np.cumsum(1 / np.arange(1, np.max(count)))])[count - 1]
        - np.euler_gamma
    )


def test_knn_mutual_information_matches_brute_force(spark, awkward_dir):
    daily_df = read_table(spark, awkward_dir, "feature_days")
    points_pdf = (
        build_jittered_points(daily_df, FEATURES, MOOD, DAY_KEY).toArrow().to_pandas()
    )
    ranking = sorted(
        mutual_information_unbinned(spark, awkward_dir).collect(),
        key=lambda row: row.rank_no,
    )
    assert [row.score for row in ranking] == sorted(
        (row.score for row in ranking), reverse=True
    )
    assert sorted(row.feature_name for row in ranking) == sorted(FEATURES)
    for row in ranking:
        feature_points = np.stack(
            points_pdf.point[points_pdf.group == FEATURES.index(row.feature_name)]
        )
        abs_diffs = np.abs(feature_points[:, None] - feature_points[None])
        marginal_counts = (
            abs_diffs < np.sort(abs_diffs.max(axis=2), axis=1)[:, 3, None, None]
        ).sum(axis=1)
        expected = (
            digamma(len(feature_points))
            + digamma(3)
            - digamma(marginal_counts).sum(axis=1).mean()
        )
        assert row.score == pytest.approx(max(expected, 0), abs=1e-7)


@pytest.mark.parametrize("task_rows", [1000, 70])
def test_kth_distances_match_brute_force(spark, task_rows):
    points = np.random.default_rng(0).integers(60, size=(400, 2)).astype(float)
    rows = [(i, 0, point) for i, point in enumerate(points.tolist())] + [
        (400, 1, [0.0, 0.0])
    ]
    df = create_small_dataframe(spark, rows, "row long, group int, point array<double>")
    search = NeighbourSearch(
        4, lambda diffs: np.abs(diffs).max(axis=1), cell_rows=70, task_rows=task_rows
    )
    actual = search.kth_distances(df, 2, n_axes=2).select("row", "distance").collect()
    assert sorted(actual) == list(
        enumerate(np.sort(np.abs(points[:, None] - points).max(axis=2))[:, 3])
    )


def test_count_within_radius_handles_slice_boundaries_and_ties(spark):
    rng = np.random.default_rng(0)
    points = rng.integers(-200, 200, size=(600, 2)).clip(0).astype(float)
    radii = rng.integers(1, 90, size=600)
    rows = [(i % 2, point, float(radii[i])) for i, point in enumerate(points.tolist())]
    queries_df = create_small_dataframe(
        spark, rows, "group int, point array<double>, radius double"
    )
    grouped_counts = (
        count_within_radius(queries_df, 300, slice_rows=50)
        .toArrow()
        .to_pandas()
        .groupby(["group", "axis"])
    )
    assert len(grouped_counts) == 4
    for (group, axis), counts_pdf in grouped_counts:
        centres = points[group::2, axis]
        expected = (np.abs(centres[:, None] - centres) < radii[group::2, None]).sum(
            axis=1
        )
        assert sorted(np.repeat(counts_pdf.n_inside, counts_pdf.n_balls)) == sorted(
            expected
        )


def test_knn_mutual_information_matches_gaussian_closed_form(spark):
    y, noise, unrelated = np.random.default_rng(0).normal(size=(3, 4000))
    rows = zip(range(4000), 0.8 * y + 0.6 * noise, unrelated.round(), y)
    df = create_small_dataframe(
        spark, rows, "id int, related double, unrelated double, y double"
    )
    scores = dict(
        knn_mutual_information(df, ["related", "unrelated"], "y", ["id"]).collect()
    )
    assert scores == pytest.approx(
        {"related": -math.log(0.6), "unrelated": 0}, abs=0.04
    )


def test_empty_input_returns_no_rows(spark, empty_dir):
    assert mutual_information_unbinned(spark, empty_dir).count() == 0
    assert impute_approx_knn(spark, empty_dir).count() == 0
