"""Tests that streams recover from failures and process late-arriving files without data loss or duplicates."""

from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from dayloom.streaming import exports, exports_sql, predictions, records, records_sql
from dayloom.streaming.predictions import stream_sequence_scoring
from tests.compare import assert_same_rows, collect_sorted_rows, run_sql
from tests.failures import Stopped, stop_before_marker
from tests.tables import (
    EXPORT_LINES,
    make_log_rows,
    make_edge_case_tables,
    day,
    moment,
    write_file,
    write_tables,
)


@pytest.mark.parametrize(
    ("job", "statement", "marker"),
    [
        (
            records.stream_daily_measures,
            records_sql.CAPPED_DAILY_MEASURES,
            "_applied/1",
        ),
        (records.stream_duplicate_keys, records_sql.DUPLICATE_KEYS, "_batch/1"),
        (records.stream_mood_runs, records_sql.MOOD_RUNS, "_applied/1"),
    ],
    ids=["measures", "duplicates", "runs"],
)
def test_stream_resumes_after_mid_batch_failure(
    spark, awkward_dir, tmp_path, job, statement, marker
):
    with stop_before_marker(marker), pytest.raises(
        StreamingQueryException, match="Stopped"
    ):
        job(spark, awkward_dir, str(tmp_path))
    assert_same_rows(
        job(spark, awkward_dir, str(tmp_path)), run_sql(statement, awkward_dir)
    )
    assert len(list(tmp_path.glob("position/commits/[0-9]*"))) >= 3


def test_restart_does_not_duplicate_ingested_lines(spark, awkward_dir, tmp_path):
    original_store_all = exports.store_all

    def store_then_fail(tables, output_dir):
        original_store_all(tables, output_dir)
        raise Stopped(output_dir)

    with mock.patch.object(exports, "store_all", store_then_fail), pytest.raises(
        StreamingQueryException
    ):
        exports.stream_ingest_export(spark, awkward_dir, str(tmp_path))
    summary_df = exports.stream_ingest_export(spark, awkward_dir, str(tmp_path))
    assert_same_rows(summary_df, run_sql(exports_sql.STORED_EVENT_SUMMARY, awkward_dir))
    assert spark.read.parquet(str(tmp_path / "quarantine")).count() == sum(
        bool(reason) for _, reason in EXPORT_LINES
    )


def test_late_arriving_day_merges_two_mood_runs(spark, tmp_path):
    def write_log_file(name, day_offsets):
        readings = make_log_rows(
            [("a", moment(offset), "mood", 7.0) for offset in day_offsets]
        )
        write_file(
            tmp_path / f"sensor_log.parquet/{name}.parquet", "sensor_log", readings
        )

    def run_stream():
        return collect_sorted_rows(
            records.stream_mood_runs(spark, str(tmp_path), str(tmp_path / "out"))
        )

    for name, day_offsets in (
        ("first", [-40, -19, 9, 10]),
        ("second", [12, 13]),
        ("third", [14, 14]),
    ):
        write_log_file(name, day_offsets)
    single_day_runs = [
        ("a", day(offset), day(offset), 1, 1, False) for offset in (-40, -19)
    ]
    assert run_stream() == [
        *single_day_runs,
        ("a", day(9), day(10), 2, 2, False),
        ("a", day(12), day(14), 3, 4, False),
    ]
    february_files = set(tmp_path.glob("out/table/month=2024-02-01/*"))
    write_log_file("late", [11, -70])
    assert run_stream() == [
        ("a", day(-70), day(-70), 1, 1, False),
        *single_day_runs,
        ("a", day(9), day(14), 6, 7, True),
    ]
    assert february_files and february_files == set(
        tmp_path.glob("out/table/month=2024-02-01/*")
    )
    assert {path.name for path in (tmp_path / "out").iterdir()} == {"position", "table"}


def test_restart_does_not_duplicate_forecasts(spark, awkward_dir, tmp_path):
    original_store = predictions.store

    def store_then_fail(df, path):
        if original_store(df, path).count() and "batch=0" not in path:
            raise Stopped(path)

    with mock.patch.object(predictions, "store", store_then_fail), pytest.raises(
        StreamingQueryException
    ):
        stream_sequence_scoring(spark, awkward_dir, str(tmp_path))
    resumed_df = stream_sequence_scoring(spark, awkward_dir, str(tmp_path))
    assert_same_rows(resumed_df, stream_sequence_scoring(spark, awkward_dir))


def test_late_day_completes_windows_and_duplicate_day_is_ignored(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, network_weights=make_edge_case_tables()["network_weights"]
    )

    def ingest_and_get_forecast_dates(name, day_offsets):
        rows = [("a", day(offset), 3, 7.0, *[0.5] * 10) for offset in day_offsets]
        write_file(
            tmp_path / f"feature_days.parquet/{name}.parquet", "feature_days", rows
        )
        return [
            row[1]
            for row in collect_sorted_rows(
                stream_sequence_scoring(spark, data_dir, str(tmp_path / "out"))
            )
        ]

    assert ingest_and_get_forecast_dates("first", [0, 1, 2, 3, 4, 6, 7]) == [day(5)]
    assert ingest_and_get_forecast_dates("late", [5, 4]) == [
        day(5),
        day(6),
        day(7),
        day(8),
    ]


def test_windows_spanning_month_boundary_are_scored_once(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, network_weights=make_edge_case_tables()["network_weights"]
    )
    month_start_offset = next(
        offset for offset in range(10, 45) if day(offset).day == 1
    )
    late_offsets = [month_start_offset - 2, month_start_offset + 1]
    for name, day_offsets in (
        ("first", set(range(50)) - set(late_offsets)),
        ("second", late_offsets[:1]),
        ("third", late_offsets),
    ):
        rows = [("a", day(offset), 3, 7.0, *[0.5] * 10) for offset in day_offsets]
        write_file(
            tmp_path / f"feature_days.parquet/{name}.parquet", "feature_days", rows
        )
    forecasts = collect_sorted_rows(
        stream_sequence_scoring(spark, data_dir, str(tmp_path / "out"))
    )
    assert [row[1] for row in forecasts] == [day(offset) for offset in range(5, 51)]
