"""Tests that rank correlations aggregate ranks back into rows in tasks of bounded size."""

import pytest
from pyspark.sql.functions import col, sin

from dayloom.operators import skew
from dayloom.operators.correlation import rank_correlations


def test_repartitions_by_row_key_before_aggregating_ranks(spark, monkeypatch, capsys):
    monkeypatch.setattr(skew, "VALUES_PER_TASK", 100)
    session = spark.newSession()
    session.conf.set(skew.BROADCAST_BYTES_CONF, "0")
    df = session.range(650).select(
        "id", (col("id") % 97).alias("x"), sin("id").alias("y")
    )
    matrix = rank_correlations(df, ["x", "y"], ["id"])
    matrix.explain()
    plan = capsys.readouterr().out.splitlines()
    partial_agg_index = next(i for i, line in enumerate(plan) if "partial_max" in line)
    assert (
        "Exchange hashpartitioning(id#" in plan[partial_agg_index + 1]
        and ", 13)" in plan[partial_agg_index + 1]
    )
    expected = df.toArrow().to_pandas().rank().corr().x.y
    assert matrix.where(
        "column_a = 'x' AND column_b = 'y'"
    ).first().correlation == pytest.approx(expected, abs=1e-12)
