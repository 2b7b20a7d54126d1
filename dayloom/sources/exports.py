"""Parse CSV exports of the sensor log into typed records, with a rejection reason for each invalid line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    from_csv,
    lit,
    monotonically_increasing_id,
    replace,
    url_decode,
    when,
)

from dayloom.functions.clock import time_of_day
from dayloom.functions.values import is_finite
from dayloom.operators.ordering import number_rows
from dayloom.spec import DATE, PERSON, READING, TIME, VARIABLE

LINE_KEY = ("file_name", "line_no")
HEADER_LINE = 1

# The CSV schema, the tokens export tools use for missing values, and the rejection reasons in order of precedence.
EXPORT_SCHEMA = (
    "row_index string, id string, time string, variable string, value string"
)
MISSING_TOKENS = ("NA", "NaN")
REJECTION_REASONS = ("bad_shape", "no_key", "bad_time", "bad_value")

# Possessive quantifiers keep matching linear on lines of any length.
_FIELD_PATTERN = r'(?:"[^"]*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{4}}\z"
_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d[ T]\d\d:\d\d:[0-5]\d(?:\.\d{1,6})?\z"
_NUMBER_PATTERN = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"


def read_export_files(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read a CSV directory as ``file_name``, ``line_no`` and ``line_text``. Large files are split across tasks."""
    # Spark returns the file name URI-encoded. Escape literal plus signs so they aren't decoded as spaces.
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    lines = spark.read.text(export_dir, pathGlobFilter="*.[cC][sS][vV]").select(
        file_name.alias("file_name"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line_text"),
    )
    return number_rows(lines, ["file_name"], ["block", "position"], "line_no").select(
        *LINE_KEY, "line_text"
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into typed columns and add a rejection ``reason``, which is null for valid lines."""
    text = col("line_text")
    fields = when(
        text.rlike(_LINE_PATTERN), from_csv(text, EXPORT_SCHEMA, {"escape": '"'})
    )
    # The generator blocks predicate pushdown, so each line is parsed once rather than once per field reference.
    fields_df = lines.withColumn("fields", explode(array(fields)))

    time = col("fields.time")
    value = col("fields.value")
    typed_df = fields_df.withColumns(
        {
            PERSON: col("fields.id"),
            TIME: when(time.rlike(_TIMESTAMP_PATTERN), time.try_cast("timestamp_ntz")),
            VARIABLE: col("fields.variable"),
            READING: when(value.rlike(_NUMBER_PATTERN), value.try_cast("double")),
        }
    )
    is_valid_value = (
        value.isNull()
        | value.isin(*MISSING_TOKENS)
        | is_finite(col(READING)).eqNullSafe(True)
    )
    rejection_conditions = (
        col("fields").isNull(),
        col(PERSON).isNull() | col(VARIABLE).isNull(),
        col(TIME).isNull(),
        ~is_valid_value,
    )
    reason = coalesce(
        *(
            when(condition, name)
            for condition, name in zip(rejection_conditions, REJECTION_REASONS)
        )
    )
    return typed_df.withColumn("reason", reason).drop("fields")


def select_valid_records(parsed_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one typed event record per valid non-header line, with ``passthrough_cols`` as the leading columns."""
    return parsed_df.filter(
        (col("line_no") != HEADER_LINE) & col("reason").isNull()
    ).select(
        *passthrough_cols,
        PERSON,
        TIME,
        col(TIME).cast("date").alias(DATE),
        time_of_day(col(TIME)).alias("time_of_day"),
        VARIABLE,
        READING,
    )


def select_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return invalid non-header lines for quarantine, with file name, line number, rejection reason and raw text."""
    rejected_df = parsed_df.filter(
        (col("line_no") != HEADER_LINE) & col("reason").isNotNull()
    )
    return rejected_df.select(*LINE_KEY, "reason", "line_text")
