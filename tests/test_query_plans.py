"""Tests for the physical plan properties that jobs rely on for performance at scale."""

import re

import pytest

from dayloom.plans import (
    audit,
    evaluation,
    features,
    history,
    profile,
    recording,
    scoring,
)


@pytest.fixture
def plan_of(spark, tiny_dir, capsys):
    def explain(job):
        job(spark, tiny_dir).explain("formatted")
        return capsys.readouterr().out

    return explain


def count_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}", plan, re.MULTILINE))


@pytest.mark.parametrize(
    ("job", "n_shuffles"),
    [
        (audit.suspect_duration_records, 0),
        (audit.clean_and_cap_records, 0),
        (features.holdout_split, 0),
        (features.minmax_scale, 0),
        (audit.audit_app_durations, 1),
        (audit.cleaning_losses, 1),
        (profile.coverage_matrix, 1),
        (history.mood_runs, 1),
        (history.trim_short_runs, 1),
        (history.sliding_sequences, 1),
        (recording.usage_timeline, 1),
        (history.log_to_five_day_history, 2),
        (evaluation.compare_value_models, 2),
        (evaluation.confusion_counts, 2),
    ],
)
def test_plan_has_single_scan_expected_shuffles_and_no_joins_or_udfs(
    plan_of, job, n_shuffles
):
    plan = plan_of(job)
    assert (count_nodes(plan, "Scan parquet"), count_nodes(plan, "Exchange")) == (
        1,
        n_shuffles,
    )
    assert not re.search("Join|Cartesian|Python|SinglePartition", plan)


def test_scan_uses_predicate_pushdown_and_column_pruning(plan_of):
    plan = plan_of(audit.audit_app_durations)
    assert (
        "StringStartsWith(var_name,appCat)" in plan
        and "ReadSchema: struct<var_name:string,reading:double>" in plan
    )
    assert "Or(LessThan(reading,1.0),GreaterThan(reading,10800.0))" in plan_of(
        audit.suspect_duration_records
    )
    assert "EqualTo(var_name,mood)" in plan_of(evaluation.trailing_mean_baseline)


def test_person_date_grid_avoids_cross_join_and_extra_shuffle(plan_of):
    plan = plan_of(recording.rolling_record_counts)
    assert (
        not re.search("Cartesian|NestedLoop", plan)
        and count_nodes(plan, "Exchange") == 1
    )
    assert plan.index("Generate") < plan.index(" Exchange")


def test_scoring_udf_is_evaluated_once(plan_of):
    assert count_nodes(plan_of(scoring.score_sequence_classes), "ArrowEvalPython") == 1
