"""Input table readers. Each table is read from ``<data_dir>/<name>.parquet`` and validated against its schema."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from dayloom.operators.cleaning import normalize_log
from dayloom.spec import Measure
from dayloom.study import FEATURES, MEASURE_NAMES
from dayloom.workspace import collect_at_most

MAX_DECLARED_VARIABLES = 1000

_LOG_SCHEMA = {
    "record_id": "bigint",
    "person_id": "string",
    "event_time": "timestamp_ntz",
    "var_name": "string",
    "reading": "double",
    "received_at": "timestamp_ntz",
}
_DAY_KEY_SCHEMA = {"person_id": "string", "obs_date": "date"}
_FORECAST_KEY_SCHEMA = {
    "model_name": "string",
    **_DAY_KEY_SCHEMA,
    "split_name": "string",
}

TABLE_SCHEMAS = {
    "sensor_log": _LOG_SCHEMA,
    "newer_log": _LOG_SCHEMA,
    "export_lines": {"file_name": "string", "line_no": "bigint", "line_text": "string"},
    "day_panel": {**_DAY_KEY_SCHEMA, **dict.fromkeys(MEASURE_NAMES, "double")},
    "feature_days": {
        **_DAY_KEY_SCHEMA,
        "mood_class": "int",
        "average_mood": "double",
        **dict.fromkeys(FEATURES, "double"),
    },
    "value_forecasts": {
        **_FORECAST_KEY_SCHEMA,
        "actual": "double",
        "predicted": "double",
    },
    "class_forecasts": {
        **_FORECAST_KEY_SCHEMA,
        "actual_class": "int",
        "scores": "array<double>",
    },
    "variable_spec": {
        "var_name": "string",
        "daily_column": "string",
        "daily_rule": "string",
        "daily_cap": "double",
        "composite": "string",
    },
    "network_weights": {
        "network_name": "string",
        "tensor_name": "string",
        "n_rows": "int",
        "n_cols": "int",
        "weights": "array<double>",
    },
    "events": {
        "user_id": "bigint",
        "ts": "timestamp_ntz",
        "event_type": "string",
        "value": "double",
    },
}

# Source types that can be cast to each expected type. Zoned timestamps are converted using the session time zone.
_COMPATIBLE_TYPES = {
    "int": {"tinyint", "smallint", "bigint"},
    "bigint": {"tinyint", "smallint", "int"},
    "double": {"float", "tinyint", "smallint", "int", "bigint"},
    "array<double>": {"array<float>"},
    "timestamp_ntz": {"timestamp"},
}


class SchemaError(ValueError):
    """Raised when a required column is missing or has an incompatible type."""


def enforce_schema(
    df: DataFrame, schema: Mapping[str, str], table_name: str
) -> DataFrame:
    """Select and cast the columns in ``schema``, or raise a ``SchemaError`` listing every mismatch."""
    actual_types = dict(df.dtypes)
    errors = [
        f"{column} is {actual_types.get(column, 'missing')}, expected {dtype}"
        for column, dtype in schema.items()
        if actual_types.get(column) not in {dtype, *_COMPATIBLE_TYPES.get(dtype, ())}
    ]
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")
    return df.selectExpr(
        *(f"CAST({column} AS {dtype}) AS {column}" for column, dtype in schema.items())
    )


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table, which may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table and validate its schema eagerly, before the job writes anything."""
    return enforce_schema(
        spark.read.parquet(get_table_path(data_dir, name)), TABLE_SCHEMAS[name], name
    )


def read_log(spark: SparkSession, data_dir: str, name: str = "sensor_log") -> DataFrame:
    """Read a sensor log, adding a date column and replacing NaN readings with null."""
    return normalize_log(read_table(spark, data_dir, name))


def read_measures(spark: SparkSession, data_dir: str) -> tuple[Measure, ...]:
    """Read the measure definitions from ``variable_spec``, in the column order of the daily table."""
    rows = collect_at_most(
        read_table(spark, data_dir, "variable_spec"),
        MAX_DECLARED_VARIABLES,
        "declared variables",
    )
    if sorted(row.daily_column for row in rows) != sorted(MEASURE_NAMES):
        raise SchemaError(
            f"variable_spec must name each of these daily columns once: {', '.join(MEASURE_NAMES)}"
        )
    rows.sort(key=lambda row: MEASURE_NAMES.index(row.daily_column))
    return tuple(
        Measure(column, (variable,), rule, cap, composite)
        for variable, column, rule, cap, composite in rows
    )
