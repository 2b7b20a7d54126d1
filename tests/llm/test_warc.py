"""Tests for WARC round trips, predicate pushdown and column pruning. All pages are synthetic."""

import gzip
import hashlib
import io
import random

import pytest
from pyspark.sql import datasource as ds
from pyspark.sql.types import StringType, StructType

from dayloom.llm.warc_format import WarcError, format_record, gzip_member, read_records
from dayloom.llm.warc_source import WarcReader, read_warc, write_warc
from dayloom.llm.web_archive import archive_pages, read_archived_payloads
from tests.llm.corpora import table, with_conflicting_columns

WARC_ENCODERS = {
    "plain": b"".join,
    "skippable members": lambda records: b"".join(map(gzip_member, records)),
    "ordinary members": lambda records: b"".join(map(gzip.compress, records)),
    "one member": lambda records: gzip.compress(b"".join(records)),
}


@pytest.mark.parametrize("packing", WARC_ENCODERS)
def test_any_blocks_can_be_read_or_skipped(packing):
    rng = random.Random(0)
    blocks = [
        b"",
        b"\r\n\r\nWARC/1.1\r\n",
        *map(rng.randbytes, [*range(960, 1000), 5000, 3_000_000, 70_000]),
    ]
    content = WARC_ENCODERS[packing](
        [format_record({"Number": str(n)}, block) for n, block in enumerate(blocks)]
    )
    for read_indices in (
        range(len(blocks)),
        range(0, len(blocks), 2),
        range(1, len(blocks), 2),
        [],
    ):
        records = enumerate(read_records(io.BytesIO(content), len(content)))
        actual = [
            (record.headers["Number"], n in read_indices and record.block())
            for n, record in records
        ]
        assert actual == [
            (str(n), n in read_indices and block) for n, block in enumerate(blocks)
        ]
    with pytest.raises(WarcError):
        list(read_records(io.BytesIO(content[:-500]), len(content) - 500))


def test_members_are_standard_gzip_and_folded_headers_are_joined():
    record = b"WARC/1.0\r\nX-Note: one\r\n\ttwo\r\nX-Note: three\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    assert gzip.decompress(gzip_member(record) * 2) == record * 2
    assert (
        next(read_records(io.BytesIO(record), len(record))).headers["X-Note"]
        == "one two, three"
    )


def test_packs_files_into_partitions_and_ignores_incomplete_files(tmp_path):
    for name, size in {
        "a.warc": 900_000,
        "b.warc.gz": 10,
        "c.warc": 20,
        "d.warc.gz.open": 5,
    }.items():
        (tmp_path / name).write_bytes(bytes(size))
    reader = WarcReader(
        StructType().add("date", StringType()),
        {"path": str(tmp_path), "partition_bytes": "1000000"},
    )
    file_names = [
        [path.rpartition("/")[2] for path in partition.value]
        for partition in reader.partitions()
    ]
    assert file_names == [["a.warc"], ["c.warc", "b.warc.gz"]]
    payload_filter = ds.IsNotNull(("payload",))
    assert reader.pushFilters([ds.Not(ds.EqualTo(("date",), "x")), payload_filter]) == [
        payload_filter
    ]


def test_unselected_payloads_are_not_decompressed(spark, tmp_path):
    valid_member = gzip_member(format_record({"WARC-Type": "response"}, b"fine"))
    # Corrupt the payload well past the headers so that they remain readable.
    corrupt_member = bytearray(
        gzip_member(
            format_record({"WARC-Type": "request"}, random.Random(0).randbytes(50_000))
        )
    )
    corrupt_member[30_000:40_000] = bytes(10_000)
    (tmp_path / "a.warc.gz").write_bytes(valid_member + corrupt_member + valid_member)
    path = str(tmp_path)
    assert [
        row.payload
        for row in read_warc(spark, path, where="record_type = 'response'").collect()
    ] == [b"fine"] * 2
    assert read_warc(spark, path, ["record_type"]).count() == 3
    assert read_warc(spark, path, skip_damaged=True).count() == 1
    with pytest.raises(Exception, match="a.warc.gz"):
        read_warc(spark, path).collect()


def test_predicate_pushdown_matches_spark_filter(spark, tmp_path):
    rows = zip(
        ["request", "metadata"] * 3, ["a:1", "b:2", None] * 2, map(bytes, range(6))
    )
    records = table(
        spark, rows, "record_type string, target_uri string, payload binary"
    )
    path = str(tmp_path)
    columns = ["record_type", "target_uri", "content_length", "payload"]
    write_warc(records, path, compression="none", file_bytes=1)
    assert len(list(tmp_path.glob("*.warc"))) == 6
    unfiltered_df = read_warc(spark, path, columns, min_partitions=1)
    for condition in (
        "target_uri != 'a:1' AND content_length >= 2",
        "target_uri IS NULL AND record_type IN ('request', 'revisit')",
        "NOT (target_uri <=> 'b:2') AND record_type LIKE 'meta%' AND length(payload) < 5",
    ):
        actual = read_warc(spark, path, columns, condition, min_partitions=1).collect()
        assert actual and actual == unfiltered_df.filter(condition).collect()
    assert unfiltered_df.count() == 6


def test_edge_case_pages_round_trip(spark, tmp_path):
    large, small = "é" * 500, "é" * 499 + "x"
    html_by_id = {
        1: large,
        7: large,
        None: large,
        2: small,
        3: small,
        4: None,
        5: "",
        6: "\r\n\r\nWARC/1.1\r\n" * 100_000,
    }
    rows = [
        (n, None if n == 4 else "http://a.example/\r\nWARC-Type: request", html)
        for n, html in html_by_id.items()
    ]
    rows += rows[:2]
    archive_pages(
        with_conflicting_columns(
            table(spark, rows, "page_id long, url string, html string")
        ),
        str(tmp_path),
    )

    def make_expected_row(page_id, payload):
        dedup_fields = ("revisit", 7) if page_id in (1, None) else ("response", None)
        return page_id, len(payload), hashlib.sha1(payload).hexdigest(), *dedup_fields

    expected = [
        make_expected_row(page_id, (html or "").encode()) for page_id, _, html in rows
    ]
    assert sorted(
        map(tuple, read_archived_payloads(spark, str(tmp_path)).collect()), key=repr
    ) == sorted(expected, key=repr)
    assert (
        b"".join(
            gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
        ).count(large.encode())
        == 2
    )


def test_empty_archive_returns_no_rows(spark, tmp_path):
    archive_pages(
        table(spark, [], "page_id long, url string, html string"), str(tmp_path / "new")
    )
    assert read_archived_payloads(spark, str(tmp_path / "new")).count() == 0
