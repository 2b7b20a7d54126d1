"""Task-local Arrow tables of n-grams, with a space-separated ``context``, a ``word`` and numeric columns."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dayloom.llm.batches import (
    HASH_MULTIPLIER,
    hash_strings,
    tokenize_lowercase,
    lengths_to_offsets,
    ranges,
    mix64,
)

# Start- and end-of-text token. It is whitespace, so it can't collide with a word.
BOUNDARY = "\n"


def count_ngrams(texts: pa.Array, order: int, per_text: bool = False) -> pa.Table:
    """Count n-grams ending in a word or the end-of-text token. If ``per_text`` is set, also group by ``text_no``."""
    words, n_words = tokenize_lowercase(texts.cast(pa.string()))
    vocabulary = pa.concat_arrays([words.dictionary, pa.array([BOUNDARY])])
    starts = lengths_to_offsets(n_words + order) + order - 1
    token_ids = np.full(starts[-1], len(vocabulary) - 1, np.int32)
    token_ids[ranges(starts[:-1], n_words)] = words.indices.to_numpy()

    ends = ranges(starts[:-1], n_words + 1)
    keys = {f"back_{lag}": token_ids[ends - lag] for lag in reversed(range(order))}
    text_keys = (
        {"text_no": np.repeat(np.arange(len(texts), dtype=np.int32), n_words + 1)}
        if per_text
        else {}
    )
    counts = (
        pa.table(keys | text_keys)
        .group_by([*keys, *text_keys], use_threads=False)
        .aggregate([([], "count_all")])
    )
    counts = counts.sort_by("text_no") if per_text else counts
    *context_columns, word = (
        pa.DictionaryArray.from_arrays(counts[key].combine_chunks(), vocabulary)
        for key in keys
    )
    if len(context_columns) > 1:
        context_columns = [
            pc.binary_join_element_wise(
                *(col.dictionary_decode() for col in context_columns), " "
            )
        ]
    context = context_columns[0] if context_columns else _empty_contexts(len(word))
    value_columns = {
        "count": counts["count_all"],
        **{key: counts[key] for key in text_keys},
    }
    return pa.table({"context": context, "word": word, **value_columns})


def _empty_contexts(n_rows: int) -> pa.DictionaryArray:
    return pa.DictionaryArray.from_arrays(np.zeros(n_rows, np.int32), [""])


def drop_first_word(ngrams: pa.Table, order: int) -> pa.Table:
    """Remove the first word from n-grams of the given ``order``."""
    contexts = (
        _empty_contexts(len(ngrams))
        if order == 2
        else pc.replace_substring_regex(ngrams["context"], "^[^ ]* ", "")
    )
    return ngrams.set_column(
        ngrams.schema.get_field_index("context"), "context", contexts
    )


def hash_string_column(strings: pa.ChunkedArray) -> np.ndarray:
    """Return an unsigned 64-bit hash of each string in a plain or dictionary-encoded column."""
    strings = strings.combine_chunks()
    if pa.types.is_dictionary(strings.type):
        return hash_strings(strings.dictionary)[strings.indices.to_numpy()]
    return hash_strings(strings)


def hash_ngrams(ngrams: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the context hashes and the full n-gram hashes."""
    context_hashes = hash_string_column(ngrams["context"])
    return context_hashes, mix64(
        context_hashes * HASH_MULTIPLIER + hash_string_column(ngrams["word"])
    )


def find_key_positions(known_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``known_keys``, or -1 if it is missing."""
    return pc.index_in(pa.array(keys), pa.array(known_keys)).fill_null(-1).to_numpy()


class HashLookupTable:
    """Numeric columns sorted by hash key for vectorised lookups."""

    def __init__(self, keys: np.ndarray, *columns: pa.ChunkedArray) -> None:
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.uint64(0))
        self._columns = [np.append(column.to_numpy()[order], 0) for column in columns]

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return a mask of the keys found, followed by each column's values (0 for missing keys)."""
        order = np.argsort(keys)
        positions = np.empty(len(keys), np.int64)
        positions[order] = np.searchsorted(self._keys[:-1], keys[order])
        is_found = (self._keys[positions] == keys) & (positions < len(self._keys) - 1)
        return is_found, *(column[positions] * is_found for column in self._columns)


def merge_ngram_counts(tables: Sequence[pa.Table]) -> pa.Table:
    """Merge the tables into one row per n-gram, summing the counts."""
    ngrams = pa.concat_tables(tables).combine_chunks()
    keys = hash_ngrams(ngrams)[1]
    order = np.argsort(keys)
    starts = np.flatnonzero(np.append(True, np.diff(keys[order]) != 0))
    counts = np.add.reduceat(ngrams["count"].to_numpy()[order], starts)
    return (
        ngrams.drop_columns("count")
        .take(order[starts])
        .append_column("count", [counts])
    )


def sum_by_key(tables: Sequence[pa.Table], keys: Sequence[str]) -> pa.Table:
    """Concatenate tables with the same schema, group by ``keys`` and sum all other columns."""
    value_columns = [name for name in tables[0].column_names if name not in keys]
    sums = (
        pa.concat_tables(tables)
        .group_by(keys, use_threads=False)
        .aggregate([(name, "sum") for name in value_columns])
    )
    return sums.rename_columns({f"{name}_sum": name for name in value_columns}).select(
        tables[0].column_names
    )
