"""Helpers for processing Arrow batches on executors."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_SHORT_STRING_BYTES = 24
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``start .. start + length - 1`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def iter_text_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield slices of about ``max_bytes`` without splitting any text, to limit the memory of intermediate results."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)[
        :-1
    ]
    boundaries = [
        *np.flatnonzero(np.diff(starts // max_bytes, prepend=-1)).tolist(),
        len(texts),
    ]
    return (slice(start, stop) for start, stop in zip(boundaries, boundaries[1:]))


def tokenize_lowercase(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return all words in order, ASCII-lowercased, and the word count of each text. Null texts have no words."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    words = tokens.flatten()
    is_word = pc.binary_length(words).to_numpy() > 0
    counts = np.diff(lengths_to_offsets(is_word)[tokens.offsets.to_numpy()])
    return words.dictionary_encode().filter(is_word), counts


def get_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets that delimit each text."""
    _, offsets, data = (texts := texts.cast(pa.large_binary())).buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Hash each string to a uint64. Vectorised over 8-byte chunks; only long strings are hashed individually."""
    data, offsets = get_bytes_and_offsets(strings)
    uint64_view = np.ndarray(
        len(data) + 1, "<u8", np.append(data, np.zeros(8, np.uint8)), strides=1
    )
    lengths = np.diff(offsets)
    rows = np.arange(len(strings))
    hashes = lengths.astype(np.uint64)
    for pos in range(0, _SHORT_STRING_BYTES, 8):
        chunk = (
            uint64_view[offsets[rows] + pos]
            & _LOW_BYTE_MASKS[np.minimum(lengths[rows] - pos, 8)]
        )
        hashes[rows] = mix64(hashes[rows] * HASH_MULTIPLIER + chunk)
        rows = rows[lengths[rows] > pos + 8]
    for row in rows.tolist():
        hashes[row] = xxhash.xxh3_64_intdigest(data[offsets[row] : offsets[row + 1]])
    return hashes


def to_padded_matrix(vectors: pa.Array, width: int | None = None) -> np.ndarray:
    """Stack vectors into a float64 matrix, zero-padded to the longest vector, or padded or truncated to ``width``."""
    lengths = pc.list_value_length(vectors).to_numpy()
    matrix = np.zeros((len(vectors), max(lengths.max(initial=0), width or 0)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm without overflow or underflow. All-zero rows are unchanged."""
    scaled = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 0.5)


def _rebatch_by_key(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Regroup batches sorted by integer ``keys`` into one batch per key."""
    pending, pending_key = [], None
    for batch in filter(len, batches):
        values = np.column_stack([batch[key].to_numpy() for key in keys])
        boundaries = [
            0,
            *(np.flatnonzero((values[1:] != values[:-1]).any(axis=1)) + 1).tolist(),
            len(batch),
        ]
        for start, stop in zip(boundaries, boundaries[1:]):
            if pending and values[start].tolist() != pending_key:
                yield pending[0] if len(pending) == 1 else pa.concat_batches(pending)
                pending = []
            pending.append(batch[start:stop])
            pending_key = values[start].tolist()
    if pending:
        yield pa.concat_batches(pending)


def map_tiles(
    df: DataFrame,
    keys: Sequence[str],
    func: Callable[[pa.RecordBatch], Iterable[Sequence[np.ndarray]]],
    schema: str,
) -> DataFrame:
    """Shuffle rows into tiles (bounded-size groups identified by integer ``keys``) and apply ``func`` to each.

    ``func`` yields columns matching ``schema``. Unlike a grouped map, small tiles share input and output Arrow batches.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def build_batch(parts: list[Sequence[np.ndarray]]) -> pa.RecordBatch:
        return pa.record_batch(
            [np.concatenate(column) for column in zip(*parts)], schema=arrow_schema
        )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        parts, n_rows = [], 0
        for tile in _rebatch_by_key(batches, keys):
            for columns in func(tile):
                parts.append(columns)
                n_rows += len(columns[0]) + 1
            if n_rows >= 50_000:
                yield build_batch(parts)
                parts, n_rows = [], 0
        if parts:
            yield build_batch(parts)

    # Tiles are small but compute-heavy; an explicit partition count stops AQE from coalescing partitions by size.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(n_partitions, *keys)
        .sortWithinPartitions(*keys)
        .mapInArrow(process_partition, schema)
    )
