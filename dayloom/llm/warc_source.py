"""The ``warc`` data source, which exposes web archives as a table with one row per record.

Planning only lists files and bin-packs them into partitions. Each task parses a record's headers first, evaluates the
pushed-down predicates, and decodes the block only if the record matches and a selected column needs it. Files are not
splittable, since record boundaries can't be found from an arbitrary offset, so the writer keeps files small.
Paths are opened with Arrow, so they can be local or on HDFS, S3, GCS or Azure.
"""

import io
import operator
import os
import uuid
import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timezone

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import datasource as ds
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dayloom.arrays import iter_slices
from dayloom.llm.corpus import with_optimizer_barrier
from dayloom.llm.warc_format import (
    WarcError,
    format_record,
    gzip_member,
    join_http,
    read_records,
    split_http,
)

# Maps column names to standard WARC headers. Any other string column maps to the header of the same name.
HEADER_COLUMNS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "date": "WARC-Date",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "refers_to": "WARC-Refers-To",
    "content_type": "Content-Type",
    "content_length": "Content-Length",
}
OTHER_COLUMNS = ("headers", "http_head", "payload", "file")

_COLUMN_TYPES = {
    "content_length": "long",
    "headers": "map<string, string>",
    "payload": "binary",
}
_SUFFIXES = (".warc", ".warc.gz")
_IN_PROGRESS_SUFFIX = ".open"
_FILE_BYTES = 128 * 2**20
_OPEN_COST_BYTES = 2**18
_BATCH_BYTES = 8 * 2**20

_COMPARISONS = {
    ds.EqualTo: operator.eq,
    ds.GreaterThan: operator.gt,
    ds.GreaterThanOrEqual: operator.ge,
    ds.LessThan: operator.lt,
    ds.LessThanOrEqual: operator.le,
    ds.StringStartsWith: str.startswith,
    ds.StringEndsWith: str.endswith,
    ds.StringContains: operator.contains,
    ds.In: lambda value, candidates: value in candidates
    or (None if None in candidates else False),
}


def _resolve_path(path: str) -> tuple[fs.FileSystem, str]:
    return (
        fs.FileSystem.from_uri(path)
        if ":/" in path
        else (fs.LocalFileSystem(), os.path.abspath(path))
    )


def _get_header_value(headers: dict[str, str], column: str) -> str | int | None:
    value = headers.get(HEADER_COLUMNS.get(column, column).lower())
    return int(value) if column == "content_length" else value


def _needs_only_headers(predicate: ds.Filter) -> bool:
    if isinstance(predicate, ds.Not):
        return _needs_only_headers(predicate.child)
    is_supported = type(predicate) in {
        *_COMPARISONS,
        ds.IsNull,
        ds.IsNotNull,
        ds.EqualNullSafe,
    }
    return is_supported and predicate.attribute[0] not in OTHER_COLUMNS


def _evaluate_predicate(predicate: ds.Filter, headers: dict[str, str]) -> bool | None:
    """Evaluate a predicate using SQL three-valued logic, treating a missing header as null."""
    if isinstance(predicate, ds.Not):
        child_result = _evaluate_predicate(predicate.child, headers)
        return None if child_result is None else not child_result
    value = _get_header_value(headers, predicate.attribute[0])
    if isinstance(predicate, (ds.IsNull, ds.IsNotNull)):
        return (value is None) == isinstance(predicate, ds.IsNull)
    if isinstance(predicate, ds.EqualNullSafe):
        return value == predicate.value
    return (
        None if value is None else _COMPARISONS[type(predicate)](value, predicate.value)
    )


class WarcReader(ds.DataSourceReader):
    """Batch reader for WARC files.

    Options: ``path``, ``partition_bytes``, ``min_partitions`` and ``skip_damaged`` (read a corrupt file up to its
    first error instead of failing).
    """

    def __init__(self, schema: StructType, options: dict[str, str]) -> None:
        self.schema = to_arrow_schema(schema)
        self.options = options
        self.predicates: list[ds.Filter] = []

    def pushFilters(self, filters: list[ds.Filter]) -> list[ds.Filter]:
        """Push down supported header predicates and return the rest for Spark to evaluate."""
        self.predicates = [
            predicate for predicate in filters if _needs_only_headers(predicate)
        ]
        return [
            predicate for predicate in filters if not _needs_only_headers(predicate)
        ]

    def partitions(self) -> list[ds.InputPartition]:
        """Bin-pack the input files, largest first, into partitions of roughly equal size on disk."""
        file_system, path = _resolve_path(self.options["path"])
        files = [file_system.get_file_info(path)]
        if not files[0].is_file:
            listing = file_system.get_file_info(fs.FileSelector(path, recursive=True))
            files = [
                file
                for file in listing
                if file.is_file and file.path.endswith(_SUFFIXES)
            ]
        target_bytes = sum(file.size + _OPEN_COST_BYTES for file in files) / int(
            self.options.get("min_partitions", 1)
        )
        max_bytes = min(
            int(self.options.get("partition_bytes", _FILE_BYTES)), target_bytes
        )
        groups, group_bytes = [[]], 0
        for file in sorted(files, key=lambda file: (-file.size, file.path)):
            if group_bytes and group_bytes + file.size > max_bytes:
                groups, group_bytes = [*groups, []], 0
            groups[-1].append(file.path)
            group_bytes += file.size + _OPEN_COST_BYTES
        return [ds.InputPartition(group) for group in groups]

    def _rows(
        self, file_system: fs.FileSystem, path: str
    ) -> Iterator[tuple[list, int]]:
        """Yield the column values and approximate size in bytes of each record that matches the predicates."""
        names = self.schema.names
        needs_block = "payload" in names or "http_head" in names
        try:
            with file_system.open_input_file(path) as file:
                for record in read_records(io.BufferedReader(file, 2**16), file.size()):
                    headers = {
                        name.lower(): value for name, value in record.headers.items()
                    }
                    if all(
                        _evaluate_predicate(predicate, headers)
                        for predicate in self.predicates
                    ):
                        block = record.block() if needs_block else b""
                        fields = (
                            record.headers,
                            *split_http(headers.get("content-type"), block),
                            path,
                        )
                        fields = dict(zip(OTHER_COLUMNS, fields))
                        yield [
                            (
                                fields[name]
                                if name in fields
                                else _get_header_value(headers, name)
                            )
                            for name in names
                        ], len(block)
        except (WarcError, zlib.error) as error:
            if self.options.get("skip_damaged", "false").lower() != "true":
                raise WarcError(f"{path}: {error}") from error

    def read(self, partition: ds.InputPartition) -> Iterator[pa.RecordBatch]:
        """Stream a partition's records in batches of bounded size."""
        file_system, _ = _resolve_path(self.options["path"])
        rows, n_bytes = [], 0
        for row, size in (
            item for path in partition.value for item in self._rows(file_system, path)
        ):
            rows.append(row)
            n_bytes += size + 1024
            if n_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(map(list, zip(*rows))), schema=self.schema)
                rows, n_bytes = [], 0
        if rows:
            yield pa.record_batch(list(map(list, zip(*rows))), schema=self.schema)


@dataclass
class WrittenFiles(ds.WriterCommitMessage):
    """Commit message listing the final paths of the files written by one task."""

    paths: list[str]


def _serialize_row(row: dict) -> bytes:
    """Serialize a row as a WARC record, with defaults for required headers. Columns override the ``headers`` map."""
    is_http = row.get("http_head") is not None
    overrides = [
        (HEADER_COLUMNS.get(name, name), value)
        for name, value in row.items()
        if name not in OTHER_COLUMNS
    ]
    defaults = [
        ("WARC-Type", "response" if is_http else "resource"),
        ("WARC-Record-ID", row.get("record_id") or f"<{uuid.uuid4().urn}>"),
        (
            "WARC-Date",
            row.get("date") or f"{datetime.now(timezone.utc):%Y-%m-%dT%H:%M:%SZ}",
        ),
        (
            "Content-Type",
            (
                "application/http; msgtype=response"
                if is_http
                else "application/octet-stream"
            ),
        ),
    ]
    header_items = [*defaults, *(row.get("headers") or []), *overrides]
    headers = {
        name.lower(): (name, value) for name, value in header_items if value is not None
    }
    headers.pop("content-length", None)
    return format_record(
        dict(headers.values()), join_http(row.get("http_head"), row.get("payload"))
    )


class WarcWriter(ds.DataSourceArrowWriter):
    """Batch writer for WARC files.

    Options: ``path``, ``compression`` (``gzip`` or ``none``) and ``file_bytes`` (the file rollover threshold).

    Tasks write to temporary names that readers ignore. Only files from committed task attempts are renamed to their
    final paths, so retries and speculative execution produce no duplicates.
    """

    def __init__(self, options: dict[str, str]) -> None:
        self.path = options["path"]
        self.file_bytes = int(options.get("file_bytes", _FILE_BYTES))
        self.is_gzipped = {"gzip": True, "none": False}[
            options.get("compression", "gzip")
        ]

    def write(self, iterator: Iterator[pa.RecordBatch]) -> WrittenFiles:
        """Write one task's rows to temporary files."""
        file_system, output_dir = _resolve_path(self.path)
        file_system.create_dir(output_dir)
        rows = (
            row
            for batch in iterator
            for chunk in iter_slices(batch, 256)
            for row in chunk.to_pylist()
        )
        records = (
            map(gzip_member, map(_serialize_row, rows))
            if self.is_gzipped
            else map(_serialize_row, rows)
        )
        paths = []
        for record in records:
            paths.append(
                f"{output_dir.rstrip('/')}/{uuid.uuid4().hex}{_SUFFIXES[self.is_gzipped]}"
            )
            with file_system.open_output_stream(
                paths[-1] + _IN_PROGRESS_SUFFIX, None, 2**20
            ) as file:
                n_bytes = file.write(record)
                while n_bytes < self.file_bytes and (record := next(records, None)):
                    n_bytes += file.write(record)
        return WrittenFiles(paths)

    def commit(self, messages: Sequence[WrittenFiles]) -> None:
        """Rename every task's temporary files to their final paths."""
        file_system, output_dir = _resolve_path(self.path)
        file_system.create_dir(output_dir)
        for path in (path for message in messages for path in message.paths):
            file_system.move(path + _IN_PROGRESS_SUFFIX, path)


class WarcDataSource(ds.DataSource):
    """The WARC data source. Prefer ``read_warc``, which explains why a direct ``load`` is only safe for one query."""

    @classmethod
    def name(cls) -> str:
        """Return the format name."""
        return "warc"

    def schema(self) -> str:
        """Return the default schema of all standard columns. A narrower schema avoids decoding unused data."""
        return _schema([*HEADER_COLUMNS, *OTHER_COLUMNS])

    def reader(self, schema: StructType) -> WarcReader:
        """Create a reader for the given schema."""
        return WarcReader(schema, dict(self.options))

    def writer(self, schema: StructType, overwrite: bool) -> WarcWriter:
        """Create an append-only writer. Existing archives are never removed."""
        if overwrite:
            raise ValueError(
                "archives can only be appended to; write to a new folder instead"
            )
        return WarcWriter(dict(self.options))


def _schema(columns: Sequence[str]) -> str:
    return ", ".join(
        f"`{name}` {_COLUMN_TYPES.get(name, 'string')}" for name in columns
    )


def register_warc(spark: SparkSession) -> None:
    """Register the ``warc`` format and enable filter pushdown for Python data sources."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(WarcDataSource)


def read_warc(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] = (*HEADER_COLUMNS, *OTHER_COLUMNS),
    where: Column | str | None = None,
    **options: object,
) -> DataFrame:
    """Read ``columns`` for the records matching ``where`` from a WARC file or directory.

    Spark caches the last pushed-down predicates on a loaded Python source, even for later queries on the same
    DataFrame. Only ``where`` is pushed down here, so the result is safe to filter and reuse. Missing headers are null,
    a directory without archives gives an empty DataFrame, and a corrupt file raises unless ``skip_damaged`` is set.
    """
    register_warc(spark)
    options = {"min_partitions": spark.sparkContext.defaultParallelism, **options}
    records = (
        spark.read.format("warc").schema(_schema(columns)).options(**options).load(path)
    )
    filtered = records if where is None else records.where(where)
    return filtered.select(
        with_optimizer_barrier(**{name: col(f"`{name}`") for name in columns})
    )


def write_warc(records: DataFrame, path: str, **options: object) -> None:
    """Append one record per row to the directory ``path``. Accepts the columns of ``read_warc``, all optional."""
    register_warc(records.sparkSession)
    records.write.format("warc").options(**options).mode("append").save(path)
