"""An n-gram language model with Katz backoff (1987), trained on a full corpus and stored in sharded tables.

The probability of a seen n-gram is its Good-Turing discounted count divided by its context's total count. An unseen
n-gram gets the context's backoff weight times its probability with the first context word dropped, recursively down
to the unknown word. Each weight redistributes exactly the discounted mass, so every context's probabilities sum to 1.

N-grams are sharded by context, so a single task can normalise each context. Two exceptions prevent skew. *Frequent*
n-grams, at most ``MAX_FREQUENT`` per order, are broadcast, so rows that look them up can go to any shard. When used
as a context, a frequent n-gram is a hot key and is *spread*: its n-grams are distributed across all shards, and its
totals come from a separate aggregation. Nothing else is collected to the driver, and no n-gram is pruned.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from dayloom.llm.batches import HASH_MULTIPLIER, mix64, iter_text_slices
from dayloom.llm.blocks import (
    BLOCK_SCHEMA,
    Exchange,
    TaggedTables,
    deserialize_block,
    serialize_blocks,
    iter_block_tables,
)
from dayloom.llm.corpus import null_to_empty
from dayloom.llm.ngrams import (
    BOUNDARY,
    HashLookupTable,
    count_ngrams,
    hash_string_column,
    hash_ngrams,
    merge_ngram_counts,
    find_key_positions,
    drop_first_word,
    sum_by_key,
)
from dayloom.workspace import (
    broadcast,
    checkpoint,
    resolve_output_dir,
    clean_up_shuffle_files,
    create_small_dataframe,
)

MAX_FREQUENT = 100_000
SHARD_TEXT_BYTES = 12 * 2**20

_TEXT_BYTES = 6 * 2**20
_MIN_SHARDS = 8

# Block kinds, in the order a shard's task receives them. The first four are persisted with the model.
_NGRAMS, _CONTEXTS, _FREQUENT_NGRAMS, _SPREAD_CONTEXTS, _TOKENS, _SUMS = range(6)

_NGRAM_SCHEMA = pa.schema(
    {"context": "string", "word": "string", "log_p": "double", "word_count": "int64"}
)
_CONTEXT_SCHEMA = pa.schema({"context": "string", "log_backoff": "double"})
_SUMMARY_SCHEMA = (
    "order int, n_shards long, fan_out int, n_tokens long, n_distinct long"
)
_TEXT_KEY = ["id", "variant"]
_TEXT_SCORE_SCHEMA = (
    "id long, variant int, n_tokens long, n_known long, base_score double, score double"
)


@dataclass(frozen=True)
class KatzModel:
    """Metadata for a trained model: its path, order, sharding, and total and distinct training token counts."""

    path: str
    order: int
    exchange: Exchange
    n_tokens: int
    n_distinct: int


def good_turing_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Compute the discount ratio for each count, given the number of n-grams with that count.

    The last ratio also applies to all higher counts. The discount cutoff is lowered until all Katz ratios are between
    0 and 1. If no cutoff works, as in a tiny or highly repetitive corpus, small counts get an absolute discount of 0.5.
    """
    counts = np.arange(len(count_of_counts))
    discounts = np.ones(len(count_of_counts))
    mass = counts * count_of_counts
    with np.errstate(divide="ignore", invalid="ignore"):
        for cutoff in range(len(counts) - 2, 1, -1):
            correction = mass[cutoff + 1] / mass[1]
            ratios = (mass[2 : cutoff + 2] / mass[1 : cutoff + 1] - correction) / (
                1 - correction
            )
            if correction < 1 and ((ratios > 0) & (ratios < 1)).all():
                discounts[1 : cutoff + 1] = ratios
                return discounts
    discounts[1:-1] -= 0.5 / counts[1:-1]
    return discounts


def _normalise(
    total: np.ndarray, reserved: np.ndarray, lower_mass: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each context's denominator and log backoff weight.

    Contexts with no discounted counts reserve one pseudocount for backoff.
    """
    denominator = total + (reserved == 0)
    reserved = reserved + (reserved == 0)
    return denominator, np.log10(
        reserved / denominator / np.maximum(1 - lower_mass, np.finfo(float).eps)
    )


def _concat_tables(tables: list[pa.Table], schema: pa.Schema) -> pa.Table:
    return pa.concat_tables([schema.empty_table(), *tables]).combine_chunks()


def _read_model_blocks(
    spark: SparkSession, path: str, order: int, *kinds: int
) -> DataFrame:
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/{order}-grams")
    return blocks.where(col("kind").isin(*kinds)).select("shard", "kind", "block")


def _load_broadcast_tables(
    spark: SparkSession, path: str, order: int
) -> tuple[pa.Table, pa.Table]:
    """Collect the frequent n-grams and spread contexts of one order to the driver."""
    rows = (
        _read_model_blocks(
            spark, path, order, _FREQUENT_NGRAMS, _SPREAD_CONTEXTS
        ).collect()
        if order
        else []
    )
    return tuple(
        _concat_tables(
            [deserialize_block(row.block) for row in rows if row.kind == kind], schema
        )
        for kind, schema in (
            (_FREQUENT_NGRAMS, _NGRAM_SCHEMA),
            (_SPREAD_CONTEXTS, _CONTEXT_SCHEMA),
        )
    )


class _NgramLookup:
    """Task-local lookup for one order, combining the broadcast tables with the task's own shard."""

    def __init__(self, frequent_ngrams: pa.Table, spread_contexts: pa.Table) -> None:
        self._frequent = hash_ngrams(frequent_ngrams)[1]
        self._spread = hash_string_column(spread_contexts["context"])
        self._tables = {_NGRAMS: [frequent_ngrams], _CONTEXTS: [spread_contexts]}
        self._figures = None

    def add(self, kind: int, table: pa.Table) -> None:
        """Add a table of stored n-grams or contexts. All tables must be added before the first call to ``find``."""
        self._tables[kind].append(table)

    def route(self, ngrams: pa.Table, fallback_keys: np.ndarray) -> np.ndarray:
        """Return the shard key for each n-gram, seen or unseen. Broadcast n-grams use ``fallback_keys``."""
        context_keys, ngram_keys = hash_ngrams(ngrams)
        shard_keys = np.where(
            find_key_positions(self._spread, context_keys) < 0, context_keys, ngram_keys
        )
        return np.where(
            find_key_positions(self._frequent, ngram_keys) < 0,
            shard_keys,
            fallback_keys,
        )

    def find(self, ngrams: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each n-gram's seen flag, log probability (its context's log backoff if unseen) and word count."""
        if self._figures is None:
            stored_ngrams, weights = (
                pa.concat_tables(self._tables.pop(kind))
                for kind in (_NGRAMS, _CONTEXTS)
            )
            self._figures = (
                HashLookupTable(
                    hash_ngrams(stored_ngrams)[1],
                    stored_ngrams["log_p"],
                    stored_ngrams["word_count"],
                ),
                HashLookupTable(
                    hash_string_column(weights["context"]), weights["log_backoff"]
                ),
            )
        (by_ngram, by_context), (context_keys, ngram_keys) = self._figures, hash_ngrams(
            ngrams
        )
        is_seen, log_scores, word_count = by_ngram.find(ngram_keys)
        log_scores[~is_seen] = by_context.find(context_keys[~is_seen])[1]
        return is_seen, log_scores, word_count


def _count_sharded_ngrams(
    texts: DataFrame, path: str, order: int, exchange: Exchange
) -> tuple[DataFrame, pa.ChunkedArray]:
    """Count n-grams in the shards of their lower-order suffixes, add ``lower_p``, and route them to their own shards.

    Also returns the spread contexts: the frequent n-grams of the previous order and the start-of-text context.
    """
    spark = texts.sparkSession
    lower_tables = _load_broadcast_tables(spark, path, order - 1)
    frequent_ngrams = [
        " ".join(filter(None, (row["context"], row["word"])))
        for row in lower_tables[0].to_pylist()
    ]
    spread_contexts = pa.chunked_array(
        [sorted({*frequent_ngrams, " ".join(BOUNDARY * (order - 1))})]
    )
    get_broadcast = broadcast(
        spark, (lower_tables, hash_string_column(spread_contexts))
    )

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lower_lookup = _NgramLookup(*get_broadcast()[0])
        for chunk in (
            batch["text"][part]
            for batch in batches
            for part in iter_text_slices(batch["text"], _TEXT_BYTES)
        ):
            ngrams = count_ngrams(chunk, order)
            keys = hash_ngrams(ngrams)[1]
            shard_keys = (
                lower_lookup.route(drop_first_word(ngrams, order), keys)
                if order > 1
                else keys
            )
            yield from exchange.send(ngrams, shard_keys, _TOKENS)

    def merge_shard_counts(_: int, tables: TaggedTables) -> Iterator[pa.RecordBatch]:
        broadcast_tables, spread_keys = get_broadcast()
        lower_lookup = _NgramLookup(*broadcast_tables)
        counts = []
        for kind, table in tables:
            if kind == _TOKENS:
                counts = [merge_ngram_counts([*counts, table])]
            else:
                lower_lookup.add(kind, table)
        for ngrams in counts:
            lower_p = np.zeros(len(ngrams))
            word_count = ngrams["count"]
            if order > 1:
                _, log_p, word_count = lower_lookup.find(drop_first_word(ngrams, order))
                lower_p = 10**log_p
            contexts, keys = hash_ngrams(ngrams)
            ngrams = ngrams.append_column("lower_p", [lower_p]).append_column(
                "word_count", [np.asarray(word_count)]
            )
            yield from exchange.send(
                ngrams,
                np.where(find_key_positions(spread_keys, contexts) < 0, contexts, keys),
                _NGRAMS,
            )

    blocks = exchange.delivered(texts.mapInArrow(count_partition, BLOCK_SCHEMA))
    if order > 1:
        blocks = blocks.union(_read_model_blocks(spark, path, order - 1, _NGRAMS))
    return (
        checkpoint(exchange.per_shard(blocks, merge_shard_counts, BLOCK_SCHEMA)),
        spread_contexts,
    )


def _aggregate_context_totals(
    count_blocks: DataFrame, spread_keys: np.ndarray, n_bins: int
) -> np.ndarray:
    """Aggregate the number of n-grams, their counts and their ``lower_p`` by spread context and capped count.

    All other contexts are combined in the last context slot.
    """
    shape = (3, len(spread_keys) + 1, n_bins)

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape).reshape(3, -1)
        for *_, ngrams in iter_block_tables(batches):
            counts, spread_idx = ngrams["count"].to_numpy(), find_key_positions(
                spread_keys, hash_string_column(ngrams["context"])
            )
            cells = spread_idx % shape[1] * n_bins + np.minimum(counts, n_bins - 1)
            sums += [
                np.bincount(cells, values, sums.shape[1])
                for values in (None, counts, ngrams["lower_p"].to_numpy())
            ]
        cells = np.flatnonzero(sums[0])
        yield pa.record_batch(
            [cells, *sums[:, cells].copy()], ["cell", "n", "total", "lower_mass"]
        )

    unsharded = count_blocks.withColumn("shard", lit(0))
    sums = unsharded.mapInArrow(
        aggregate_partition, "cell long, n double, total double, lower_mass double"
    ).groupBy("cell")
    cells, *sums = (
        column.to_numpy()
        for column in sums.sum("n", "total", "lower_mass").toArrow().columns
    )
    totals = np.zeros(shape).reshape(3, -1)
    totals[:, cells] = sums
    return totals.reshape(shape)


def _fit_order(
    texts: DataFrame, path: str, order: int, exchange: Exchange, max_discounted: int
) -> tuple[int, int]:
    """Fit and write one order's table, returning the token and distinct n-gram counts. Lower orders must exist."""
    count_blocks, spread_contexts = _count_sharded_ngrams(texts, path, order, exchange)
    spread_keys = hash_string_column(spread_contexts)
    n_ngrams, totals, lower_mass = _aggregate_context_totals(
        count_blocks, spread_keys, max_discounted + 3
    )
    discounts = np.append(good_turing_discounts(n_ngrams.sum(axis=0)[:-1]), 1)
    spread_totals, spread_backoffs = _normalise(
        totals.sum(axis=1), totals @ (1 - discounts), lower_mass.sum(axis=1)
    )
    frequent_threshold = totals.sum() / min(4 * exchange.n_shards, MAX_FREQUENT)

    def normalise_shard(shard: int, tables: TaggedTables) -> Iterator[pa.RecordBatch]:
        ngrams = pa.concat_tables(table for _, table in tables).combine_chunks()
        contexts = ngrams["context"].chunk(0).dictionary_encode()
        context_idx = contexts.indices.to_numpy()
        counts = ngrams["count"].to_numpy()
        discounted = counts * discounts[np.minimum(counts, len(discounts) - 1)]
        sums = (
            np.bincount(context_idx, values)
            for values in (counts, counts - discounted, ngrams["lower_p"].to_numpy())
        )
        denominators, backoffs = _normalise(*sums)
        spread_idx = find_key_positions(
            spread_keys, hash_string_column(pa.chunked_array([contexts.dictionary]))
        )
        log_p = np.log10(
            discounted
            / np.where(spread_idx < 0, denominators, spread_totals[spread_idx])[
                context_idx
            ]
        )

        table = ngrams.append_column("log_p", [log_p]).select(_NGRAM_SCHEMA.names)
        # Sort by context and count so contexts and probabilities form runs that compress well.
        sort_idx = np.argsort(
            context_idx.astype(np.int64) * 256 + np.minimum(counts, 255)
        )
        yield from serialize_blocks(
            table.take(sort_idx[counts[sort_idx] <= frequent_threshold]), shard, _NGRAMS
        )
        yield from serialize_blocks(
            table.filter(counts > frequent_threshold), shard, _FREQUENT_NGRAMS
        )
        weights = pa.table([contexts.dictionary, backoffs], schema=_CONTEXT_SCHEMA)
        yield from serialize_blocks(weights.filter(spread_idx < 0), shard, _CONTEXTS)

    clean_up_shuffle_files(texts.sparkSession)
    spread_blocks = serialize_blocks(
        pa.table([spread_contexts, spread_backoffs[:-1]], schema=_CONTEXT_SCHEMA),
        0,
        _SPREAD_CONTEXTS,
    )
    blocks = exchange.per_shard(
        exchange.delivered(count_blocks), normalise_shard, BLOCK_SCHEMA
    )
    blocks = blocks.union(
        texts.sparkSession.createDataFrame(pa.Table.from_batches(spread_blocks))
    )
    blocks.write.partitionBy("kind").parquet(
        f"{path}/{order}-grams", compression="none"
    )
    return int(totals.sum()), int(n_ngrams.sum())


def fit_katz(
    docs: DataFrame,
    order: int = 2,
    out_dir: str | None = None,
    text_column: str = "text",
    max_discounted: int = 5,
    exchange: Exchange | None = None,
) -> KatzModel:
    """Train a Katz backoff model on all texts and write it to ``out_dir``, or to the shared directory by default.

    ``out_dir`` must not already contain a model. Texts are split on ASCII whitespace, A to Z are lowercased, and an
    end-of-text token is appended. Counts up to ``max_discounted`` are discounted. The default is one shard per
    ``SHARD_TEXT_BYTES`` of text; the shard count does not affect probabilities.

    Edge cases: null text is treated as empty and contributes only its end token. Duplicate rows are all counted. With
    an empty corpus, every token is unknown and has probability 1.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    spark = docs.sparkSession
    texts = docs.select(col(text_column).alias("text"))
    path = resolve_output_dir(spark, out_dir, "katz")
    if exchange is None:
        n_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
        exchange = Exchange(max(math.ceil(n_bytes / SHARD_TEXT_BYTES), _MIN_SHARDS))
    sizes = [
        _fit_order(texts, path, n, exchange, max_discounted)
        for n in range(1, order + 1)
    ]
    summary = create_small_dataframe(
        spark,
        [(order, exchange.n_shards, exchange.fan_out, *sizes[0])],
        _SUMMARY_SCHEMA,
    )
    summary.write.parquet(f"{path}/summary")
    clean_up_shuffle_files(spark)
    return KatzModel(path, order, exchange, *sizes[0])


def load_katz(spark: SparkSession, path: str) -> KatzModel:
    """Load a model saved by ``fit_katz``. The summary is written last, so a partially written model fails to load."""
    order, n_shards, fan_out, n_tokens, n_distinct = spark.read.parquet(
        f"{path}/summary"
    ).first()
    return KatzModel(path, order, Exchange(n_shards, fan_out), n_tokens, n_distinct)


def _blocks_to_rows(blocks: DataFrame, schema: pa.Schema) -> DataFrame:
    def deserialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            batch
            for *_, table in iter_block_tables(batches)
            for batch in table.to_batches()
        )

    return blocks.mapInArrow(deserialize_partition, from_arrow_schema(schema))


def read_ngram_table(spark: SparkSession, model: KatzModel, order: int) -> DataFrame:
    """Read the seen n-grams of one order: ``context``, ``word``, base-10 ``log_p`` and the unigram ``word_count``."""
    return _blocks_to_rows(
        _read_model_blocks(spark, model.path, order, _NGRAMS, _FREQUENT_NGRAMS),
        _NGRAM_SCHEMA,
    )


def read_backoff_table(spark: SparkSession, model: KatzModel, order: int) -> DataFrame:
    """Read ``context`` and base-10 ``log_backoff`` for one order. At order 1 this is the unknown word's log probability."""
    return _blocks_to_rows(
        _read_model_blocks(spark, model.path, order, _CONTEXTS, _SPREAD_CONTEXTS),
        _CONTEXT_SCHEMA,
    )


def _hash_text_keys(rows: pa.Table) -> np.ndarray:
    return mix64(
        rows["id"].to_numpy().view(np.uint64) * HASH_MULTIPLIER
        + rows["variant"].to_numpy().astype(np.uint64)
    )


def _score_with_backoff(
    routed: DataFrame, model: KatzModel, order: int, get_broadcast: Callable[[], dict]
) -> DataFrame:
    """Score tokens at one order, recursively backing off for unseen n-grams. Return partial sums per text.

    Partial sums from higher orders are shuffled by text key and reduced to one row per text.
    """
    exchange = model.exchange
    add_one_total = model.n_tokens + model.n_distinct + 1

    def score_shard(_: int, tables: TaggedTables) -> Iterator[pa.RecordBatch]:
        tables_by_order = get_broadcast()
        lookup = _NgramLookup(*tables_by_order[order])
        lower_lookup = _NgramLookup(*tables_by_order[order - 1])
        sums = []
        for kind, table in tables:
            if kind == _SUMS:
                sums = [sum_by_key([*sums, table], _TEXT_KEY)]
            elif kind == _TOKENS:
                is_seen, log_scores, word_count = lookup.find(table)
                counts = table["count"].to_numpy()
                n_resolved = counts * (is_seen | (order == 1))
                metrics = {
                    "n_tokens": n_resolved,
                    "n_known": counts * is_seen,
                    "base_score": n_resolved
                    * np.log10((word_count + 1) / add_one_total),
                    "score": counts * log_scores,
                }
                scores = sum_by_key(
                    [pa.table({key: table[key] for key in _TEXT_KEY} | metrics)],
                    _TEXT_KEY,
                )
                yield from (
                    exchange.send(scores, _hash_text_keys(scores), _SUMS)
                    if order > 1
                    else scores.to_batches()
                )
                if order > 1:
                    unseen = drop_first_word(table.filter(~is_seen), order)
                    yield from exchange.send(
                        unseen,
                        lower_lookup.route(unseen, _hash_text_keys(unseen)),
                        _TOKENS,
                    )
            else:
                lookup.add(kind, table)
        for scores in sums:
            yield from (
                exchange.send(scores, _hash_text_keys(scores), _SUMS)
                if order > 1
                else scores.to_batches()
            )

    blocks = exchange.delivered(routed).union(
        _read_model_blocks(routed.sparkSession, model.path, order, _NGRAMS, _CONTEXTS)
    )
    if order == 1:
        return exchange.per_shard(blocks, score_shard, _TEXT_SCORE_SCHEMA)
    return _score_with_backoff(
        exchange.per_shard(blocks, score_shard, BLOCK_SCHEMA),
        model,
        order - 1,
        get_broadcast,
    )


def score_texts(
    docs: DataFrame,
    model: KatzModel,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` and ``score``.

    ``score`` is the base-10 log probability of the whole text, with all out-of-vocabulary words mapped to one token.
    ``base_score`` is the same under an add-one smoothed unigram model, a baseline for the effect of word order.

    Edge cases: null text is treated as empty, so only its end token is scored. Rows with null or duplicate ids, and
    duplicate rows, are each scored on their own text. Other columns are ignored. Empty input returns an empty result.
    """
    spark = docs.sparkSession
    order = model.order
    exchange = model.exchange
    get_broadcast = broadcast(
        spark,
        {n: _load_broadcast_tables(spark, model.path, n) for n in range(order + 1)},
    )
    given_id = col(id_column).cast("long")
    text = null_to_empty(text_column)
    texts = docs.select(
        given_id, coalesce(given_id, xxhash64(text)), F.hash(given_id, text), text
    )
    texts = texts.toDF("given_id", *_TEXT_KEY, "text")

    def route_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lookup = _NgramLookup(*get_broadcast()[order])
        for rows in (
            batch[part]
            for batch in batches
            for part in iter_text_slices(batch["text"], _TEXT_BYTES)
        ):
            tokens = count_ngrams(rows["text"], order, per_text=True)
            for key in _TEXT_KEY:
                tokens = tokens.append_column(key, rows[key].take(tokens["text_no"]))
            yield from exchange.send(
                tokens.drop_columns("text_no"),
                lookup.route(tokens, _hash_text_keys(tokens)),
                _TOKENS,
            )

    partials = _score_with_backoff(
        texts.drop("given_id").mapInArrow(route_tokens, BLOCK_SCHEMA),
        model,
        order,
        get_broadcast,
    )
    rows = texts.drop("text").withColumn("n_rows", lit(1))
    metric_fields = [field for field in partials.schema if field.name not in _TEXT_KEY]
    # Rows with the same id and text contribute to the same sums, so divide by the row count.
    per_row_aggs = [
        (F.sum(field.name) / F.sum("n_rows")).cast(field.dataType).alias(field.name)
        for field in metric_fields
    ]
    scored = partials.unionByName(rows, allowMissingColumns=True).groupBy(*_TEXT_KEY)
    scored = scored.agg(
        F.max("given_id").alias("given_id"),
        F.sum("n_rows").alias("n_rows"),
        *per_row_aggs,
    )
    exploded = scored.withColumn("row_no", explode(sequence(lit(1), "n_rows")))
    return exploded.select(
        col("given_id").alias(id_column), *(field.name for field in metric_fields)
    )
