"""Helpers for comparing results with DuckDB queries and with each other, ignoring row order."""

import math
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(query: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            conn.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return pa.table(conn.sql(query))


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-10, abs_tol=1e-10)
    if isinstance(got, list) and isinstance(wanted, list):
        return len(got) == len(wanted) and all(map(_is_close, got, wanted))
    return got == wanted


def _sorted_rows(table: pa.Table) -> list[list]:
    """Return rows sorted by non-float columns first, so that rounding error does not determine the order."""
    fields = sorted(table.schema, key=lambda field: pa.types.is_floating(field.type))
    sorted_table = table.sort_by(
        [
            (field.name, "ascending")
            for field in fields
            if not pa.types.is_nested(field.type)
        ]
    )
    return [list(row.values()) for row in sorted_table.to_pylist()]


def assert_same_rows(got: DataFrame | pa.Table, wanted: DataFrame | pa.Table) -> None:
    got, wanted = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (got, wanted)
    )
    assert got.column_names == wanted.column_names
    assert [field.type.id for field in got.schema] == [
        field.type.id for field in wanted.schema
    ]
    assert got.num_rows == wanted.num_rows
    for got_row, wanted_row in zip(_sorted_rows(got), _sorted_rows(wanted)):
        assert _is_close(got_row, wanted_row), f"{got_row} != {wanted_row}"


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    return [tuple(row) for row in _sorted_rows(df.toArrow())]


def read_pandas_table(data_dir: str, name: str) -> pd.DataFrame:
    return to_sorted_pandas(pd.read_parquet(f"{data_dir}/{name}.parquet"))


def to_sorted_pandas(table: DataFrame | pa.Table | pd.DataFrame) -> pd.DataFrame:
    """Convert a table to a pandas DataFrame sorted by person and date."""
    if isinstance(table, DataFrame):
        table = table.toArrow()
    pdf = table.to_pandas() if isinstance(table, pa.Table) else table
    date_column = "obs_date" if "obs_date" in pdf else "forecast_date"
    return pdf.sort_values(["person_id", date_column], kind="stable", ignore_index=True)
