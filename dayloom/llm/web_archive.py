"""Write web pages to WARC with large payloads deduplicated, and read back payload sizes and digests."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    length,
    lit,
    md5,
    regexp_replace,
    sha1,
    when,
)

from dayloom.llm.corpus import with_optimizer_barrier, null_to_empty
from dayloom.llm.warc_source import read_warc, write_warc
from dayloom.operators.skew import attach
from dayloom.workspace import checkpoint

PAGE_ID_HEADER = "Page-ID"
MIN_REVISIT_BYTES = 1000

# Standard WARC profile URI for a revisit whose payload digest matches an earlier record.
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def _record_id(page_id: Column, digest: Column) -> Column:
    """Build a deterministic, name-based UUID, so a revisit can reference its response without looking it up."""
    name_hash = md5(concat_ws(" ", page_id.cast("string"), digest))
    return regexp_replace(
        name_hash, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def archive_pages(
    pages: DataFrame,
    path: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Append one WARC record per page to the directory ``path``, with the UTF-8 encoded HTML as its payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id is written as a response,
    and its duplicates as revisits with no payload. Duplicate detection groups by digest, not by the full payload.

    Edge cases: null HTML becomes an empty payload, and a null URL is written as ``about:blank``. Null ids sort lowest.
    Rows that tie for the largest id are all responses, and rows with the same id and payload share a record id. Other
    columns are ignored. Empty input produces an empty directory.
    """
    page_id = col("page_id")
    payload = col("payload")
    digest = col("digest")
    df = pages.select(
        col(id_column).cast("long"),
        url_column,
        null_to_empty(html_column).cast("binary"),
    )
    df = df.toDF("page_id", "url", "payload").select(
        "*", with_optimizer_barrier(digest=sha1(payload))
    )

    groups = df.filter(length(payload) >= min_revisit_bytes).groupBy("digest")
    duplicates = (
        groups.agg(F.max(page_id).alias("response_id"), count("*").alias("n"))
        .filter("n > 1")
        .drop("n")
    )
    df = attach(df, checkpoint(duplicates), ["digest"], "left")

    is_revisit = col("response_id").isNotNull() & ~page_id.eqNullSafe(
        col("response_id")
    )
    columns = {
        "record_type": when(is_revisit, "revisit").otherwise("response"),
        "record_id": _record_id(page_id, digest),
        "target_uri": coalesce("url", lit("about:blank")),
        "payload_digest": concat(lit("sha1:"), digest),
        "refers_to": when(is_revisit, _record_id(col("response_id"), digest)),
        "WARC-Profile": when(is_revisit, _SAME_PAYLOAD_PROFILE),
        PAGE_ID_HEADER: page_id.cast("string"),
        "http_head": concat(lit(_HTTP_HEAD), length(payload).cast("string")),
        "payload": when(~is_revisit, payload),
    }
    write_warc(
        df.select(*(column.alias(name) for name, column in columns.items())), path
    )


def read_archived_payloads(spark: SparkSession, path: str) -> DataFrame:
    """Return payload metadata for each response and revisit record.

    The columns are ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type`` and ``refers_to``. Size and
    SHA-1 are recomputed from the stored payload, not taken from headers. A revisit inherits both from its response and
    has that response's page id as ``refers_to``; all three are null if the response is missing.
    """
    page_id = col(PAGE_ID_HEADER).try_cast("long").alias("page_id")

    def read_by_type(record_type: str, *columns: str) -> DataFrame:
        return read_warc(
            spark,
            path,
            ["record_type", PAGE_ID_HEADER, *columns],
            col("record_type") == record_type,
        )

    metadata = [
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    ]
    responses = read_by_type("response", "record_id", "payload")
    responses = checkpoint(
        responses.select(page_id, *metadata, "record_type", "record_id")
    )
    revisits = read_by_type("revisit", "refers_to").select(
        page_id, "record_type", col("refers_to").alias("record_id")
    )
    originals = (
        responses.drop("record_type")
        .withColumnRenamed("page_id", "refers_to")
        .dropDuplicates(["record_id"])
    )
    # Disable broadcasting, since nearly every page has a response. Hot keys (responses with many revisits) are salted.
    resolved = attach(
        checkpoint(revisits),
        checkpoint(originals),
        ["record_id"],
        "left",
        broadcast_bytes=0,
    )
    return responses.unionByName(resolved, allowMissingColumns=True).drop("record_id")
