"""Shuffle large numbers of small rows as compressed columnar blocks.

With one row per token, each shuffle costs about 25 bytes and a microsecond per row, several times the cost of the
token's text. Tasks that already use Arrow tables can instead send each shard its rows as one small Parquet block. Spark
still partitions, sorts and recovers the blocks like any other rows.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod

from dayloom.arrays import iter_slices

BLOCK_SCHEMA = "shard long, kind long, block binary"

_BLOCK_ROWS = 2**17
_ROWS_PER_BATCH = 2**19
_DESTINATION = "destination"
_SEPARATOR = "\t"
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "compression_level": 3,
    "use_dictionary": False,
    "write_statistics": False,
    "store_schema": False,
}

TaggedTables = Iterator[tuple[int, pa.Table]]


def _pack_strings(strings: pa.ChunkedArray) -> pa.Array:
    """Join all strings into the first element. Delimited words compress a third better than length-prefixed ones."""
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(strings)], strings.combine_chunks()),
        _SEPARATOR,
    )
    return pa.concat_arrays([joined, pa.nulls(len(strings) - 1, pa.string())])


def _unpack_strings(running: pa.ChunkedArray) -> pa.Array:
    return pc.list_flatten(pc.split_pattern(running[:1], _SEPARATOR))


def _map_string_columns(
    table: pa.Table, func: Callable[[pa.ChunkedArray], pa.Array]
) -> pa.Table:
    return pa.table(
        [func(col) if col.type == pa.string() else col for col in table.columns],
        table.column_names,
    )


def serialize_blocks(
    table: pa.Table, shard: int, kind: int
) -> Iterator[pa.RecordBatch]:
    """Serialize a table of numbers and strings to ``BLOCK_SCHEMA`` rows. Strings must not be null or contain tabs."""
    encodings = {
        field.name: "BYTE_STREAM_SPLIT"
        for field in table.schema
        if field.type == pa.int64()
    }
    for chunk in iter_slices(table, _BLOCK_ROWS):
        sink = pa.BufferOutputStream()
        pq.write_table(
            _map_string_columns(chunk, _pack_strings),
            sink,
            column_encoding=encodings,
            **_PARQUET_OPTIONS
        )
        yield pa.record_batch(
            {"shard": [shard], "kind": [kind], "block": [sink.getvalue().to_pybytes()]}
        )


def deserialize_block(block: bytes | pa.Buffer) -> pa.Table:
    """Deserialize a Parquet block into an Arrow table."""
    return _map_string_columns(
        pq.ParquetFile(pa.BufferReader(block)).read(use_threads=False), _unpack_strings
    )


def iter_block_tables(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, pa.Table]]:
    """Yield ``(shard, kind, table)``, merging adjacent blocks of the same shard and kind into bounded-size tables."""
    rows = (
        row
        for batch in batches
        for row in zip(
            batch["shard"].to_pylist(), batch["kind"].to_pylist(), batch["block"]
        )
    )
    for (shard, kind), blocks in itertools.groupby(rows, lambda row: row[:2]):
        tables, n_rows = [], 0
        for *_, block in blocks:
            if n_rows >= _ROWS_PER_BATCH:
                yield shard, kind, pa.concat_tables(tables).combine_chunks()
                tables, n_rows = [], 0
            tables.append(deserialize_block(block.as_buffer()))
            n_rows += len(tables[-1])
        yield shard, kind, pa.concat_tables(tables).combine_chunks()


@dataclass(frozen=True)
class Exchange:
    """Shuffles rows to ``n_shards`` shards, using multiple hops above ``fan_out`` shards to keep blocks large."""

    n_shards: int
    fan_out: int = 512

    def _strides(self) -> list[int]:
        """Return the number of adjacent shards that share a block at each hop."""
        strides = [1]
        while strides[0] * self.fan_out < self.n_shards:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _split(
        self, table: pa.Table, shards: np.ndarray, kind: int, stride: int
    ) -> Iterator[pa.RecordBatch]:
        order = np.argsort(
            (shards // stride % self.fan_out).astype(np.uint16), kind="stable"
        )
        table = (
            table.append_column(_DESTINATION, pa.array(shards)) if stride > 1 else table
        ).take(order)
        decoded_schema = pa.schema(
            (field.name, getattr(field.type, "value_type", field.type))
            for field in table.schema
        )
        table, groups = table.cast(decoded_schema), shards[order] // stride
        boundaries = [
            *np.flatnonzero(np.diff(groups, prepend=-1)).tolist(),
            len(groups),
        ]
        for start, stop in zip(boundaries, boundaries[1:]):
            yield from serialize_blocks(table[start:stop], int(groups[start]), kind)

    def send(
        self, table: pa.Table, hashes: np.ndarray, kind: int
    ) -> Iterator[pa.RecordBatch]:
        """Assign rows to shards by unsigned hash and yield the blocks for the first hop. Runs on executors."""
        return self._split(
            table,
            (hashes % np.uint64(self.n_shards)).view(np.int64),
            kind,
            self._strides()[0],
        )

    def delivered(self, blocks: DataFrame) -> DataFrame:
        """Route blocks through the remaining hops until each holds rows for a single shard."""
        for stride in self._strides()[1:]:

            def route_blocks(
                batches: Iterator[pa.RecordBatch], stride: int = stride
            ) -> Iterator[pa.RecordBatch]:
                for _, kind, table in iter_block_tables(batches):
                    shards = table[_DESTINATION].to_numpy()
                    yield from self._split(
                        table.drop_columns(_DESTINATION), shards, kind, stride
                    )

            blocks = (
                blocks.hint("rebalance", "shard")
                .sortWithinPartitions("shard", "kind")
                .mapInArrow(route_blocks, BLOCK_SCHEMA)
            )
        return blocks

    def per_shard(
        self,
        blocks: DataFrame,
        func: Callable[[int, TaggedTables], Iterable[pa.RecordBatch]],
        schema: str,
    ) -> DataFrame:
        """Call ``func`` with each shard id and an iterator of its ``(kind, table)`` pairs, in ascending kind order."""

        def process_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for shard, entries in itertools.groupby(
                iter_block_tables(batches), lambda entry: entry[0]
            ):
                yield from func(shard, (entry[1:] for entry in entries))

        n_partitions = min(
            self.n_shards,
            4 * int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        )
        partitioned = blocks.repartitionById(
            n_partitions, pmod("shard", lit(n_partitions)).cast("int")
        )
        return partitioned.sortWithinPartitions("shard", "kind").mapInArrow(
            process_partition, schema
        )
