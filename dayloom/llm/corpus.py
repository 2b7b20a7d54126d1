"""Corpus table reader and column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    crc32,
    exists,
    explode,
    forall,
    greatest,
    inline,
    lit,
    regexp_extract_all,
    sequence,
    struct,
    when,
    xxhash64,
)

from dayloom.sources.tables import get_table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``embeddings`` or ``pages`` from a data directory."""
    return spark.read.parquet(get_table_path(data_dir, name))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Return an empty array for null input."""
    return regexp_extract_all(null_to_empty(text), lit(WORD_PATTERN), 0)


def fingerprint(*columns: Column | str) -> Column:
    """Hash the columns to a 128-bit grouping key to avoid shuffling long values."""
    return struct(
        xxhash64(*columns).alias("high"), xxhash64(lit("low"), *columns).alias("low")
    )


def document_key(id_column: str, text_column: str) -> Column:
    """Build a non-null join key that distinguishes different texts with the same id."""
    return struct(col(id_column).alias("id"), xxhash64(text_column).alias("text_hash"))


def in_fold(id_column: str, n_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the id string, modulo ``n_folds``, equals ``fold``. False for null ids."""
    return (crc32(col(id_column).cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def is_usable_vector(vector: Column) -> Column:
    """Return whether a vector is non-null, with all components finite and at least one non-zero."""
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < float("inf"))
    )
    return coalesce(is_finite & exists(vector, lambda value: value != 0), lit(False))


def with_optimizer_barrier(**columns: Column) -> Column:
    """Wrap expensive columns so the optimizer can't inline their expressions into later filters and projections."""
    return inline(
        array(struct(*(column.alias(name) for name, column in columns.items())))
    )


def pack_row() -> Column:
    """Pack all input columns into a ``row`` struct to avoid name collisions with an operator's internal columns."""
    return struct("*").alias("row")


def unpack_row(df: DataFrame, **extra_cols: Column) -> DataFrame:
    """Reverse ``pack_row``. Each of ``extra_cols`` replaces the input column of the same name or is appended."""
    input_cols = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    return df.select(
        *(
            input_cols
            | {name.lower(): column.alias(name) for name, column in extra_cols.items()}
        ).values()
    )


def explode_range(count: Column) -> Column:
    """Generate one row per integer in ``[0, count)``, or no rows if ``count`` is 0."""
    return explode(when(count > 0, sequence(lit(0), count - 1)))


def count_blocks(n_rows: Column, block_rows: int) -> Column:
    """Return the number of blocks of about ``block_rows`` rows needed for a group, with a minimum of one."""
    return greatest(ceil(n_rows / block_rows), lit(1)).cast("int")
