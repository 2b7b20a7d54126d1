"""Tests that code paths for large or skewed data return the same rows as the default paths."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    lit,
    nullif,
    repeat,
    row_number,
    spark_partition_id,
    xxhash64,
)

from dayloom.operators import skew
from dayloom.operators.correlation import rank_correlations
from dayloom.operators.ordering import number_rows, running_totals
from dayloom.operators.quantiles import describe
from dayloom.operators.sieve import split_by_bloom_filter
from dayloom.operators.skew import BROADCAST_BYTES_CONF, ROWS_PER_KEY, attach
from dayloom.workspace import checkpoint, create_small_dataframe
from tests.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def many_partitions(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture
def skewed(spark):
    """Return a skewed DataFrame in which about half of the rows have key 0."""
    return spark.range(6000, numPartitions=4).selectExpr(
        "id", "IF(id % 2 = 0, 0, id % 101) AS key", "id % 3 AS time"
    )


def largest_partition_fraction(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_uses_salted_join_when_lookup_exceeds_broadcast_limit(spark, skewed, how):
    lookup_df = spark.range(90).selectExpr("id AS key", "id * 10 AS figure")
    salted = checkpoint(
        attach(skewed, lookup_df, ["key"], how, broadcast_bytes=100, rows_per_key=100)
    )
    assert_same_rows(salted, skewed.join(lookup_df, "key", how))
    assert largest_partition_fraction(salted) < 0.3


@pytest.mark.parametrize("how", ["inner", "left"])
def test_bloom_filtered_join_handles_null_keys_and_mixed_integer_types(
    spark, skewed, how
):
    df = skewed.withColumn("key", nullif("key", lit(7)).cast("int"))
    lookup_df = spark.range(40).selectExpr("id AS key", "id * 10 AS figure")
    joined = attach(df, lookup_df, ["key"], how, broadcast_bytes=1024, rows_per_key=100)
    assert_same_rows(joined, df.join(lookup_df, "key", how))


@pytest.mark.parametrize(
    ("max_bytes", "most_passing"), [(100_000, 2_300), (1_024, 6_000), (0, 20_000)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, max_bytes, most_passing
):
    splits = split_by_bloom_filter(
        spark.range(20_000), spark.range(0, 20_000, 10), xxhash64("id"), max_bytes
    )
    candidate_ids, rejected_ids = (
        split.toArrow()["id"].to_pylist() for split in splits
    )
    assert (
        set(range(0, 20_000, 10)) <= set(candidate_ids)
        and len(candidate_ids) <= most_passing
    )
    assert sorted(candidate_ids + rejected_ids) == list(range(20_000))


def test_salted_join_uses_precomputed_key_counts(skewed):
    counts = checkpoint(skewed.groupBy("key").count())
    salted = checkpoint(
        attach(
            skewed,
            counts,
            ["key"],
            counted_in="count",
            broadcast_bytes=100,
            rows_per_key=100,
        )
    )
    assert_same_rows(salted, skewed.join(counts, "key"))
    assert largest_partition_fraction(salted) < 0.3


@pytest.mark.parametrize("kind", ["string", "binary"])
def test_small_lookup_is_broadcast_unless_rows_are_wide(spark, skewed, capsys, kind):
    for width, join_strategy in ((1, "BroadcastHashJoin"), (100_000, "SortMergeJoin")):
        lookup_df = spark.range(3).select(
            col("id").alias("key"), repeat(lit("x"), width).cast(kind).alias("wide")
        )
        attach(skewed, lookup_df, ["key"], broadcast_bytes=10_000).explain()
        assert f"{join_strategy} [key" in capsys.readouterr().out


def test_session_config_lowers_broadcast_limit(spark):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_CONF, "0")
    joined = attach(session.range(10), session.range(3), ["id"])
    assert "SortMergeJoin [id" in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 3


def test_small_heap_lowers_broadcast_limit(spark, skewed, monkeypatch):
    assert skew.get_broadcast_limit(spark) == skew.DEFAULT_BROADCAST_BYTES
    monkeypatch.setattr(skew, "_heap_bytes", lambda _: 2**20)
    joined = attach(skewed, spark.range(1000), ["id"])
    assert "SortMergeJoin [id" in joined._jdf.queryExecution().executedPlan().toString()
    assert joined.count() == 1000


def test_running_totals_carry_across_partitions(skewed):
    window = Window.partitionBy("key").orderBy("time", "id")
    totals = checkpoint(
        running_totals(skewed, ["key"], ["time", "id"], {"total": col("id")})
    )
    assert_same_rows(
        totals.select("id", "total"),
        skewed.select("id", F.sum("id").over(window).alias("total")),
    )
    assert largest_partition_fraction(totals) < 0.45


def test_number_rows_matches_row_number_for_hot_and_regular_keys(skewed):
    expected = (
        row_number()
        .over(Window.partitionBy("key").orderBy("time", "id"))
        .cast("bigint")
    )
    numbered = number_rows(skewed, ["key"], ["time", "id"], "number", rows_per_key=100)
    assert_same_rows(numbered, skewed.withColumn("number", expected))


_VALUES = st.one_of(
    st.floats(-1e12, 1e12),
    st.sampled_from([0.0, -0.0, 1.0, 5e-324, 1.0000000000000002]),
)


@settings(max_examples=4, deadline=None, derandomize=True, database=None)
@given(st.lists(st.lists(_VALUES, min_size=1, max_size=30), min_size=25, max_size=25))
def test_quantiles_match_numpy(spark, samples):
    df = create_small_dataframe(
        spark,
        [(key, x) for key, xs in enumerate(samples) for x in xs],
        "key int, value double",
    )
    rows = describe(df, ["key"]).collect()
    assert len(rows) == len(samples)
    for row in rows:
        values = np.array(samples[row.key])
        expected = [*np.quantile(values, [0, 0.25, 0.5, 0.75, 1]), values.mean()]
        actual = [row.min_value, row.q1, row.q2, row.q3, row.max_value, row.mean_value]
        assert actual == pytest.approx(
            expected, rel=1e-12, abs=1e-300 + 1e-14 * np.abs(values).max()
        )


def test_quantiles_are_exact_when_all_values_fall_in_one_bucket(spark):
    n = 2 * ROWS_PER_KEY + 1
    row = describe(
        spark.range(n).selectExpr("0 AS key", "1e12 + id AS value"), ["key"]
    ).first()
    assert (row.q1, row.q2, row.q3) == tuple(
        1e12 + (n - 1) * probability for probability in (0.25, 0.5, 0.75)
    )
    assert row.std_value == pytest.approx(np.arange(n).std(ddof=1))


def test_ranks_are_exact_when_column_spans_partitions(spark):
    df = spark.range(ROWS_PER_KEY + 1000).selectExpr(
        "id",
        "IF(id % 3 = 0, 0, id * 7919 % 100003) AS x",
        "nullif(id * 7919 % 100003 DIV 500 + id % 50, 77) AS y",
    )
    row = (
        rank_correlations(df, ["x", "y"], ["id"])
        .where("column_a = 'x' AND column_b = 'y'")
        .first()
    )
    pdf = df.toArrow().to_pandas().dropna()
    assert row.n_pairs == len(pdf)
    assert row.correlation == pytest.approx(pdf.x.rank().corr(pdf.y.rank()), abs=1e-12)
