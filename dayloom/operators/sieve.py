"""A Bloom filter over join keys, used to avoid shuffling rows that have no match.

Each key sets a few bits in one 64-bit word. The words are stored in blocks in a small table, and both building and
probing the filter use only built-in expressions.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    collect_list,
    floor,
    get,
    lit,
    shiftright,
    shiftrightunsigned,
    sort_array,
    struct,
)

from dayloom.workspace import checkpoint

_BLOCK_WORDS = 64
_BLOCK_BITS = 64 * _BLOCK_WORDS
# The false positive rate is about 0.5% at the maximum bits per key and 40% at the minimum.
_MAX_BITS_PER_KEY = 16
_MIN_BITS_PER_KEY = 2
_MAX_HASH_FUNCTIONS = 4


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, key_hash: Column, max_bytes: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``probe_df`` into rows whose ``key_hash`` may occur in ``build_df`` and rows whose hash definitely doesn't.

    The filter is broadcast and capped at ``max_bytes``. If that is too small to be useful, all rows are returned as
    possible matches.
    """
    n_keys = max(build_df.count(), 1)
    n_blocks = min(
        math.ceil(n_keys * _MAX_BITS_PER_KEY / _BLOCK_BITS),
        8 * max_bytes // _BLOCK_BITS,
    )
    bits_per_key = n_blocks * _BLOCK_BITS // n_keys
    if bits_per_key < _MIN_BITS_PER_KEY:
        return probe_df, probe_df.limit(0)

    n_words = n_blocks * _BLOCK_WORDS
    n_hashes = min(bits_per_key // 2, _MAX_HASH_FUNCTIONS)
    word_idx = (shiftrightunsigned("key_hash", 6 * n_hashes) % n_words).cast("int")
    positions = (
        shiftright("key_hash", 6 * i).bitwiseAND(63).cast("int")
        for i in range(n_hashes)
    )
    mask = reduce(
        Column.bitwiseOR,
        (call_function("shiftleft", lit(1).cast("long"), pos) for pos in positions),
    )

    zero_words = build_df.sparkSession.range(n_words).withColumn("bits", lit(0))
    words = zero_words.union(
        build_df.select(key_hash.alias("key_hash")).select(word_idx, mask)
    )
    words = words.groupBy("id").agg(bit_or("bits").alias("bits"))
    blocks = words.groupBy(floor(col("id") / _BLOCK_WORDS).alias("sieve_page"))
    blocks = checkpoint(
        blocks.agg(
            sort_array(collect_list(struct("id", "bits")))["bits"].alias("sieve_words")
        )
    )

    join_condition = floor(word_idx / _BLOCK_WORDS) == col("sieve_page")
    probed = probe_df.withColumn("key_hash", key_hash).join(
        broadcast(blocks), join_condition
    )
    may_match = (
        bitwise_not(get("sieve_words", word_idx % _BLOCK_WORDS)).bitwiseAND(mask) == 0
    )
    return tuple(
        probed.filter(condition).drop("key_hash", *blocks.columns)
        for condition in (may_match, ~may_match)
    )
