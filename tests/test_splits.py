"""Tests that random splits have the expected proportions and are determined only by the row keys."""

import math

import pytest
from pyspark.sql.functions import dayofmonth, lit

from dayloom.functions.sampling import assign_fold, holdout
from dayloom.plans.features import holdout_split, holdout_split_by_run
from dayloom.plans.shared_sql import consecutive_runs_sql
from tests.compare import assert_same_rows, to_sorted_pandas, read_pandas_table, run_sql
from tests.tables import day


def assert_test_fraction(splits, fraction):
    assert set(splits) <= {"train", "test"}
    assert abs((splits == "test").sum() - fraction * len(splits)) <= 2 * math.sqrt(
        len(splits)
    )


def test_holds_out_quarter_of_each_class(spark, data_dir):
    split_pdf = to_sorted_pandas(holdout_split(spark, data_dir))
    daily_pdf = read_pandas_table(data_dir, "feature_days")
    assert split_pdf.obs_date.equals(daily_pdf.obs_date)
    for _, splits in split_pdf.split_name.groupby(daily_pdf.mood_class, dropna=False):
        assert_test_fraction(splits, 0.25)


def test_split_is_independent_of_other_rows_and_row_order(spark, sample_dir, tmp_path):
    date_filter = dayofmonth("obs_date") < 10
    subset_df = (
        spark.read.parquet(f"{sample_dir}/feature_days.parquet")
        .where(date_filter)
        .withColumn("attr1", lit(0.0))
    )
    subset_df.repartition(5).write.parquet(str(tmp_path / "feature_days.parquet"))
    assert_same_rows(
        holdout_split(spark, str(tmp_path)),
        holdout_split(spark, sample_dir).where(date_filter),
    )


def test_each_run_is_assigned_to_single_split(spark, data_dir):
    split_df = holdout_split_by_run(spark, data_dir)
    expected = run_sql(
        f"SELECT person_id, obs_date, run_start FROM ({consecutive_runs_sql('feature_days')})",
        data_dir,
    )
    assert_same_rows(split_df.drop("split_name"), expected)
    splits_by_run = (
        to_sorted_pandas(split_df).groupby(["person_id", "run_start"]).split_name
    )
    assert set(splits_by_run.nunique()) == {1}
    assert_test_fraction(splits_by_run.first(), 0.25)


def test_folds_are_balanced_within_training_set(spark):
    train_df = spark.range(40_000).where(holdout(["id"], 0.25) == "train")
    fold_sizes = dict(train_df.groupBy(assign_fold(["id"], 5)).count().collect())
    assert fold_sizes == pytest.approx(dict.fromkeys(range(5), 6000), rel=0.05)
