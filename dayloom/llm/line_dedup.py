"""Remove exact and near-duplicate lines using a partition-based edit distance join (Li et al., 2011).

Each line is split into ``max_edits + 1`` segments, so a near duplicate must contain at least one segment unchanged and
close to its original offset. Segments are indexed by number and width, which depends on the line length. Each line
probes the index with the few substrings that could be a segment of an equally long or slightly shorter line.
Candidate pairs are verified with a banded bit-parallel edit distance. The join is exact and uses only built-in
expressions.

The index is first built from hashes alone, so text is shuffled only for lines that collide with another line. A semi
join stops at each line's first earlier match and never materialises pairs. Templated lines skew the buckets of their
shared segments, so they are split into much shorter segments and reindexed by the rarest, most selective ones. Any
remaining large buckets are split into tiles.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_except,
    array_join,
    asc_nulls_first,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    explode,
    expr,
    floor,
    get,
    length,
    lit,
    ltrim,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from dayloom.llm.corpus import (
    WORD_PATTERN,
    with_optimizer_barrier,
    document_key,
    explode_range,
    fingerprint,
    unpack_row,
    pack_row,
)
from dayloom.llm.edit_distance import (
    slice_characters,
    count_characters,
    to_fixed_width,
    evaluate_once,
    within_edit_distance,
)
from dayloom.llm.tiles import grid_side, in_grid
from dayloom.operators.skew import attach
from dayloom.workspace import checkpoint

_FINE_WIDTH = 5
# Must exceed the maximum edit distance, so each line probes at most two length classes.
_FINE_LENGTHS = 32


@dataclass(frozen=True)
class LineMatchConfig:
    """Lines match if they are equal, or if both have at least ``min_chars`` characters and are within ``max_edits``.

    The other two settings only affect performance. Buckets with more than ``tile_rows`` lines are tiled. Buckets with
    more than ``crowd_rows`` are reindexed, roughly the size at which that is cheaper than comparing all signatures.
    """

    max_edits: int = 2
    min_chars: int = 20
    tile_rows: int = 256
    crowd_rows: int = 16_384

    def __post_init__(self) -> None:
        if self.min_chars <= self.max_edits:
            raise ValueError(
                "min_chars must exceed max_edits, so that no segment is empty"
            )


def _explode_lines(docs: DataFrame) -> DataFrame:
    """Return one row per non-blank line, with its ``doc``, ``line_no`` and content fingerprint ``line_id``."""
    lines = docs.select("doc", posexplode(split("text", "\n")).alias("line_no", "line"))
    return lines.filter(ltrim("line", lit(" \t\v\f\r")) != "").withColumn(
        "line_id", fingerprint("line")
    )


def _segment_width(n_chars: Column, match: LineMatchConfig) -> Column:
    """Compute the segment width for a line length.

    Widths of 16 or more are rounded down to a multiple of four, so similar lengths usually share an index and probes.
    """
    width = (n_chars / (match.max_edits + 1)).cast("int")
    return when(width < 16, width).otherwise(width - width % 4)


def _build_index_entries(lines: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Build each line's segment and probe entries as rows of ``line_id``, ``bucket`` and ``is_segment``.

    At least one unchanged segment has no more edits than segments on each side of it, which bounds its shift.
    The last segment is anchored to the end of the line, so it never shifts.
    """
    max_edits = match.max_edits
    wide = col("wide")
    width = col("width")
    n_chars = col("n_chars")
    encoded = lines.select(
        "line_id", with_optimizer_barrier(wide=to_fixed_width("line"))
    )
    encoded = encoded.withColumn("n_chars", count_characters(wide)).filter(
        n_chars >= match.min_chars
    )
    widths = array_distinct(
        array(
            _segment_width(n_chars, match), _segment_width(n_chars - max_edits, match)
        )
    )

    segments = [
        *((seg_no, width * seg_no) for seg_no in range(max_edits)),
        (max_edits, n_chars - width),
    ]
    shifted = [
        (seg_no, width * seg_no + shift)
        for seg_no in range(max_edits)
        for shift in range(-min(seg_no, max_edits - seg_no), seg_no + 1)
        if shift
    ]
    buckets = [
        xxhash64(width, lit(seg_no), slice_characters(wide, start, width))
        for seg_no, start in segments + shifted
    ]
    by_width = encoded.select("*", posexplode(widths).alias("width_no", "width"))
    entries = by_width.select(
        "line_id", "width_no", posexplode(array(*buckets)).alias("entry_no", "bucket")
    )
    is_segment = (col("width_no") == 0) & (col("entry_no") < len(segments))
    return entries.select("line_id", "bucket", is_segment.alias("is_segment"))


def _find_colliding_entries(lines: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return the distinct entries of buckets that contain a segment and more than one distinct line."""
    entries = _build_index_entries(lines, match)
    line_hash = col("line_id.high")
    buckets = entries.groupBy("bucket").agg(
        ((F.min(line_hash) < F.max(line_hash)) & F.max("is_segment")).alias("is_shared")
    )
    shared_buckets = checkpoint(buckets.filter("is_shared").select("bucket"))
    return checkpoint(attach(entries, shared_buckets, ["bucket"]).distinct())


def _signature(wide: Column) -> Column:
    """Compute a 64-bit signature by flipping one bit per character bigram. One edit changes at most four bits."""

    def flip_bit(acc: Column, position: Column) -> Column:
        bit = F.hash(slice_characters(wide, position, 2)).bitwiseAND(63)
        return acc.bitwiseXOR(call_function("shiftleft", lit(1).cast("long"), bit))

    return aggregate(
        sequence(lit(0), count_characters(wide) - 2), lit(0).cast("long"), flip_bit
    )


def _index_rarest_segments(
    skewed_lines: DataFrame, match: LineMatchConfig
) -> DataFrame:
    """Split distinct lines into short segments and index each line by its ``max_edits + 1`` rarest ones.

    Any choice of that many segments is correct as long as they don't overlap. Returns the entries of buckets where a
    selected segment collides with another line.
    """
    max_edits = match.max_edits
    width = min(_FINE_WIDTH, match.min_chars // (match.max_edits + 1))
    n_chars = col("n_chars")
    start = col("number") * width + col("shift")
    length_classes = array_distinct(
        array(*(floor((n_chars - delta) / _FINE_LENGTHS) for delta in (0, max_edits)))
    )
    entries = (
        skewed_lines.select(
            "line_id", "n_chars", with_optimizer_barrier(wide=to_fixed_width("line"))
        )
        .select("*", posexplode(length_classes).alias("class_no", "length_class"))
        .withColumn("number", explode_range((n_chars / width).cast("int")))
        .withColumn(
            "shift", explode(lit(list(range(-(max_edits // 2), max_edits + 1))))
        )
        .filter(start >= 0)
        .select(
            "line_id",
            xxhash64(
                "length_class", "number", slice_characters(col("wide"), start, width)
            ).alias("bucket"),
            expr("class_no = 0 AND shift = 0").alias("is_segment"),
        )
    )
    bucket_sizes = checkpoint(entries.groupBy("bucket").count().filter("count > 1"))
    rank = row_number().over(
        Window.partitionBy("line_id").orderBy(asc_nulls_first("count"), "bucket")
    )
    segments = attach(
        entries.filter("is_segment"), bucket_sizes, ["bucket"], "left", "count"
    ).withColumn("rank", rank)
    rarest_segments = checkpoint(
        segments.filter(f"rank <= {max_edits + 1} AND count > 1").select(
            *entries.columns
        )
    )
    probes = attach(
        entries, checkpoint(rarest_segments.select("bucket").distinct()), ["bucket"]
    )
    combined = rarest_segments.unionByName(probes.withColumn("is_segment", lit(False)))
    return combined.groupBy("line_id", "bucket").agg(
        F.max("is_segment").alias("is_segment")
    )


def _find_large_buckets(entries: DataFrame, match: LineMatchConfig) -> DataFrame:
    bucket_sizes = entries.groupBy("bucket").agg(
        count("*").alias("n_lines"), count_if("is_segment").alias("n_segments")
    )
    return checkpoint(bucket_sizes.filter(col("n_lines") > match.tile_rows))


def _get_line_metadata(lines: DataFrame, entries: DataFrame) -> DataFrame:
    """Return each distinct line in ``entries`` with its ``first`` occurrence, ``n_chars`` and ``signature``."""
    texts = attach(lines, checkpoint(entries.select("line_id").distinct()), ["line_id"])
    texts = texts.groupBy("line_id", "line").agg(
        F.min(struct("doc", "line_no")).alias("first")
    )
    return texts.select(
        "*",
        with_optimizer_barrier(
            n_chars=length("line"),
            signature=evaluate_once(to_fixed_width("line"), _signature),
        ),
    )


def _find_near_duplicate_lines(lines: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return the ``line_id`` of each near duplicate of a different line with an earlier first occurrence."""
    entries = _find_colliding_entries(lines, match)
    metadata = _get_line_metadata(lines, entries)
    large_buckets = _find_large_buckets(entries, match)
    if (
        skewed_buckets := large_buckets.filter(col("n_lines") > match.crowd_rows)
    ).count():
        metadata = checkpoint(metadata)
        flagged = attach(entries, skewed_buckets, ["bucket"], "left", "n_lines")
        reindexed = _index_rarest_segments(
            metadata.join(
                flagged.filter("n_lines IS NOT NULL"), "line_id", "left_semi"
            ),
            match,
        )
        entries = checkpoint(
            reindexed.unionByName(
                flagged.filter("n_lines IS NULL").select(*reindexed.columns)
            )
        )
        large_buckets = _find_large_buckets(entries, match)

    members = checkpoint(
        attach(entries, large_buckets, ["bucket"], "left", "n_lines").join(
            metadata, "line_id"
        )
    )
    grid_dims = (
        grid_side(col(count_column), match.tile_rows)
        for count_column in ("n_segments", "n_lines")
    )
    tiled = in_grid(members, col("line_id.low"), col("is_segment"), *grid_dims)
    is_candidate = expr(
        f"a.bucket = b.bucket AND a.cell = b.cell AND bit_count(a.signature ^ b.signature) <= {4 * match.max_edits}"
        " AND (a.in_row AND b.in_column OR b.in_row AND a.in_column)"
        f" AND abs(a.n_chars - b.n_chars) <= {match.max_edits} AND b.first < a.first"
    )
    is_match = within_edit_distance(col("a.line"), col("b.line"), match.max_edits)
    duplicates = tiled.alias("a").join(
        tiled.alias("b").hint("merge"), is_candidate & is_match, "left_semi"
    )
    return duplicates.select("line_id").distinct()


def _find_duplicate_lines(docs: DataFrame, match: LineMatchConfig) -> DataFrame:
    """Return the ``doc`` and ``line_no`` of each line that matches an earlier one."""
    lines = _explode_lines(docs)
    occurrences = checkpoint(
        lines.select("line_id", struct("doc", "line_no").alias("place"))
    )
    near_duplicates = _find_near_duplicate_lines(lines, match).withColumn(
        "is_near", lit(True)
    )
    line_stats = occurrences.unionByName(
        near_duplicates, allowMissingColumns=True
    ).groupBy("line_id")
    line_stats = line_stats.agg(
        count("*").alias("n"),
        when(F.max("is_near").isNull(), F.min("place")).alias("stays"),
    )
    duplicates = checkpoint(line_stats.filter("n > 1").drop("n"))
    return (
        attach(occurrences, duplicates, ["line_id"])
        .filter(~col("place").eqNullSafe(col("stays")))
        .select("place.*")
    )


def _remove_duplicate_lines(
    docs: DataFrame, match: LineMatchConfig, id_column: str, text_column: str
) -> DataFrame:
    keyed = docs.select(
        pack_row(), document_key(id_column, text_column), text_column
    ).toDF("row", "doc", "text")
    removals = _find_duplicate_lines(keyed.drop("row"), match).groupBy("doc")
    removals = checkpoint(
        removals.agg(sort_array(collect_set("line_no")).alias("removed"))
    )
    rows = attach(keyed, removals, ["doc"], "left")

    has_removals = col("removed").isNotNull()
    rows = rows.select(
        "*", with_optimizer_barrier(lines=when(has_removals, split("text", "\n")))
    )
    retained_line_nos = array_except(sequence(lit(0), size("lines") - 1), "removed")
    deduped_text = array_join(
        transform(retained_line_nos, lambda line_no: get("lines", line_no)), "\n"
    )
    return rows.select(
        "row",
        with_optimizer_barrier(
            text=when(has_removals, deduped_text).otherwise(col("text")),
            removed=coalesce("removed", array().cast("array<int>")),
        ),
    )


def dedup_lines(
    docs: DataFrame,
    match: LineMatchConfig = LineMatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove lines that match an earlier line and list their numbers in ``removed_lines``. All rows are returned.

    Lines are split on line feeds and numbered from 0. They are ordered by document id, then by line number. A removed
    line still counts as an earlier match for later lines.

    Edge cases: blank lines are always kept, and null text stays null. Null ids sort first. Rows with the same id and
    text are treated as one document and get the same result; different texts with the same id are ordered by hash.
    Other columns pass through, but an existing ``removed_lines`` is overwritten. Empty input returns an empty result.
    """
    rows = _remove_duplicate_lines(docs, match, id_column, text_column)
    return unpack_row(
        rows, **{text_column: col("text"), "removed_lines": col("removed")}
    )


def dedup_lines_and_drop_emptied(
    docs: DataFrame,
    match: LineMatchConfig = LineMatchConfig(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Deduplicate like ``dedup_lines``, but return only the input columns and drop rows whose words were all removed."""
    rows = _remove_duplicate_lines(docs, match, id_column, text_column)
    return unpack_row(
        rows.filter((size("removed") == 0) | col("text").rlike(WORD_PATTERN)),
        **{text_column: col("text")},
    )
