"""Tests for output storage: round trips, reruns and recovery from interrupted jobs."""

from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest

from dayloom.plans import evaluation, refresh, refresh_sql
from dayloom.plans.daily import build_daily_table
from dayloom.plans.ingest import ingest_export_files, ingest_log_export
from dayloom.sources import files
from dayloom.sources.stages import StageStore, read_csv, read_written_csv, write_csv
from dayloom.sources.tables import SchemaError
from dayloom.sources.upserts import UpsertTable
from dayloom.workspace import (
    collect_at_most,
    resolve_output_dir,
    ensure_shared_dir,
    create_small_dataframe,
)
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.failures import Stopped, stop_before_marker
from tests.tables import EXPORT_LINES, PEOPLE, make_log_rows, day, moment, write_tables


def list_data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("part-*"))


def test_csv_round_trip_preserves_precision_and_special_characters(spark, tmp_path):
    rows = [
        (text, day(0), 0.1 + 0.2, None) for text in (*PEOPLE, "back\\", "#", "a\r\nb")
    ] + [(None, None, 5e-324, 0)]
    df = create_small_dataframe(spark, rows, "text string, date date, x double, n int")
    write_csv(df, str(tmp_path))
    assert sorted(
        collect_sorted_rows(read_written_csv(spark, str(tmp_path), df.schema)), key=repr
    ) == sorted(rows, key=repr)


@pytest.mark.parametrize("index_name", ["", '""', "Unnamed: 0"])
def test_read_csv_drops_leading_index_column(spark, tmp_path, index_name):
    (tmp_path / "days.csv").write_text(f"{index_name},person_id,x\n0,a,1.5\n1,b,\n")
    schema = create_small_dataframe(spark, [], "person_id string, x double").schema
    assert collect_sorted_rows(read_csv(spark, str(tmp_path / "days.csv"), schema)) == [
        ("a", 1.5),
        ("b", None),
    ]
    with pytest.raises(SchemaError, match="lacks the columns y"):
        read_csv(spark, str(tmp_path / "days.csv"), schema.add("y", "double"))


def test_rerun_overwrites_events_and_quarantine(spark, tiny_dir, awkward_dir, tmp_path):
    ingest_log_export(spark, tiny_dir, str(tmp_path))
    assert ingest_log_export(spark, awkward_dir, str(tmp_path)).count() == 14
    expected = [
        ("a.csv", line_no, reason, text)
        for line_no, (text, reason) in enumerate(EXPORT_LINES, start=2)
        if reason
    ]
    assert (
        collect_sorted_rows(spark.read.parquet(str(tmp_path / "quarantine")))
        == expected
    )


def test_line_numbers_are_preserved_across_input_splits(spark, tmp_path):
    # Synthetic export in which every hundredth line is truncated.
    lines = [
        f"{n},p,2024-01-01 10:00:00,mood,{n}" if n % 100 else f"{n},p"
        for n in range(2, 1001)
    ]
    (tmp_path / "site é+1%.csv").write_text(
        "\r\n".join([",id,time,variable,value", *lines])
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        events_df = ingest_export_files(spark, str(tmp_path), str(tmp_path / "out"))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert collect_sorted_rows(events_df.select("reading")) == [
        (n,) for n in range(2, 1001) if n % 100
    ]
    assert collect_sorted_rows(events_df.select("file_name").distinct()) == [
        ("site é+1%.csv",)
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "out/quarantine")).select(
        "line_no", "line_text"
    )
    assert collect_sorted_rows(quarantine_df) == [
        (n, f"{n},p") for n in range(100, 1001, 100)
    ]


def test_unused_variables_are_reported(spark, awkward_dir, tmp_path):
    build_daily_table(spark, awkward_dir, str(tmp_path))
    unused_variables = set(pd.read_parquet(tmp_path / "unused_variables").var_name)
    assert {
        "Mood",
        "screen ",
        "appCat.dropped",
    } <= unused_variables and "mood" not in unused_variables


def test_export_removes_stale_model_partitions(spark, awkward_dir, tiny_dir, tmp_path):
    for data_dir in (awkward_dir, tiny_dir):
        exported_df = evaluation.export_class_predictions(
            spark, data_dir, str(tmp_path)
        )
        assert (
            len(list(tmp_path.glob("predictions/*=*")))
            == exported_df.select("model_name").distinct().count()
        )


def test_append_run_log_preserves_existing_entries(spark, tiny_dir, tmp_path):
    initial_rows = collect_sorted_rows(
        evaluation.append_run_log(spark, tiny_dir, str(tmp_path))
    )
    initial_files = list_data_files(tmp_path)
    assert evaluation.append_run_log(
        spark, tiny_dir, str(tmp_path), near_miss=0.5
    ).count() == 2 * len(initial_rows)
    log_pdf = pd.read_parquet(tmp_path / "run_log")
    assert (
        initial_files < list_data_files(tmp_path) and log_pdf.logged_at.nunique() == 4
    )
    assert {dict(settings)["near_miss"] for settings in log_pdf.settings} == {
        "0.1",
        "0.5",
    }


def test_stage_is_rebuilt_when_input_changes(spark, tmp_path):
    input_path = tmp_path / "input.txt"
    for content, n_rows, expected_count in (("a", 1, 1), (None, 2, 1), ("ab", 3, 3)):
        if content:
            input_path.write_text(content)
        stages = StageStore(spark, str(tmp_path), [str(input_path)])
        assert (
            stages.run("numbers", lambda n=n_rows: spark.range(n)).count()
            == expected_count
        )


@pytest.mark.parametrize("marker", ["_batch/second", "_applied/second"])
def test_interrupted_upsert_is_applied_exactly_once(spark, tmp_path, marker):
    def make_batch(n, *day_offsets):
        return create_small_dataframe(
            spark,
            [("a", day(offset), n) for offset in day_offsets],
            "key string, date date, n bigint",
        )

    table = UpsertTable(
        spark, str(tmp_path), make_batch(0).schema, ["key", "date"], "date"
    )
    table.upsert("first", make_batch(1, 0, 1, 5))
    unaffected_files = list_data_files(tmp_path / f"date={day(0)}")
    with stop_before_marker(marker), pytest.raises(Stopped):
        table.upsert("second", make_batch(2, 1, 2), removals=make_batch(1, 5))
    for n in (2, 3):
        table.upsert("second", make_batch(n, 1, 2), removals=make_batch(1, 5))
    assert collect_sorted_rows(table.read()) == [
        ("a", day(0), 1),
        ("a", day(1), 2),
        ("a", day(2), 2),
    ]
    assert unaffected_files and unaffected_files <= list_data_files(tmp_path)
    assert spark.read.parquet(str(tmp_path)).count() == 3


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (refresh.refresh_daily_table, refresh_sql.REBUILT_DAILY_TABLE),
        (refresh.refresh_mood_history, refresh_sql.REBUILT_MOOD_HISTORY),
    ],
    ids=["daily", "history"],
)
def test_resumed_incremental_refresh_matches_full_rebuild(
    spark, tmp_path, job, statement
):
    on_time_records = [
        ("a", moment(n), "mood", float(n)) for n in (-30, *range(10)) if n != 4
    ]
    late_records = [("a", moment(n), "mood", 9.0, moment(20)) for n in (4, 7)]
    data_dir = write_tables(
        tmp_path, sensor_log=make_log_rows(on_time_records + late_records)
    )
    output_dir = tmp_path / "out"
    with stop_before_marker("_applied/2024-04"), pytest.raises(Stopped):
        job(spark, data_dir, str(output_dir))
    assert_same_rows(
        job(spark, data_dir, str(output_dir)), run_sql(statement, data_dir)
    )
    files_before_rerun = list_data_files(output_dir)
    job(spark, data_dir, str(output_dir))
    assert list_data_files(output_dir) == files_before_rerun

    oldest_partition_files = list_data_files(min(output_dir.glob("*/*=*")))
    all_records = on_time_records + late_records
    all_records += [
        ("a", moment(n), "mood", 2.0, moment(20, 43_200.000001)) for n in (3, 4, 7, 10)
    ]
    tied_arrival = moment(20)
    backdated_arrival = moment(-60)
    all_records += [("b", moment(n), "mood", 3.0, tied_arrival) for n in range(6)]
    all_records += [("a", moment(11), "mood", 4.0, backdated_arrival), late_records[0]]
    write_tables(tmp_path, sensor_log=make_log_rows(all_records))
    assert_same_rows(
        job(spark, data_dir, str(output_dir)), run_sql(statement, data_dir)
    )
    assert oldest_partition_files and oldest_partition_files <= list_data_files(
        output_dir
    )


def test_output_dir_defaults_to_unique_path_under_shared_dir(spark):
    first_dir, second_dir = (resolve_output_dir(spark, None, "job") for _ in range(2))
    assert first_dir != second_dir and first_dir.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
    assert not files.exists(spark, first_dir)


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_collect_at_most_raises_instead_of_truncating(spark):
    with pytest.raises(ValueError, match="at most 3 things"):
        collect_at_most(spark.range(4), 3, "things")
