"""Tests for the command-line interface."""

import pandas as pd
import pytest

from dayloom import cli


def test_run_writes_outputs_and_result(spark, tiny_dir, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)
    cli.main(
        [
            "run",
            "build_daily_table",
            "--data",
            tiny_dir,
            "--out",
            str(tmp_path),
            "--show",
            "1",
        ]
    )
    assert "average_mood" in capsys.readouterr().out
    assert (
        len(pd.read_parquet(tmp_path / "result"))
        == len(pd.read_parquet(tmp_path / "daily"))
        > 0
    )


def test_rejects_unknown_job(tiny_dir):
    with pytest.raises(SystemExit):
        cli.main(["run", "forecast_from_folder", "--data", tiny_dir])
