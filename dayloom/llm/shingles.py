"""Hashed word shingle sets, MinHash signatures and exact intersection sizes for one batch or tile of texts."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa

from dayloom.arrays import iter_slices
from dayloom.llm.batches import (
    HASH_MULTIPLIER,
    hash_strings,
    tokenize_lowercase,
    lengths_to_offsets,
    ranges,
    mix64,
    iter_text_slices,
)

_TEXT_BYTES = 4 * 2**20
_MATRIX_CELLS = 2**24
_SHINGLES_AT_ONCE = 2**19


def iter_shingle_sets(texts: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles of ``n_words`` words as sorted 64-bit hashes.

    A text with fewer words has a single shingle, and a text with no words has none.
    """
    for text_slice in iter_text_slices(texts, _TEXT_BYTES):
        words, counts = tokenize_lowercase(texts[text_slice])
        # Zero-pad each text so that a short text's only shingle does not extend into the next text.
        starts = lengths_to_offsets(counts + n_words)
        word_hashes = np.zeros(starts[-1] + n_words, np.uint64)
        word_hashes[ranges(starts[:-1], counts)] = hash_strings(words.dictionary)[
            words.indices.to_numpy()
        ]
        shingles = word_hashes[:-n_words]
        for offset in range(1, n_words):
            shingles = (
                shingles * HASH_MULTIPLIER + word_hashes[offset : offset - n_words]
            )
        shingles = mix64(shingles)
        for start, count in zip(
            starts.tolist(), np.maximum(counts - n_words + 1, counts > 0).tolist()
        ):
            sorted_hashes = np.sort(shingles[start : start + count])
            yield np.concatenate(
                [
                    sorted_hashes[:1],
                    sorted_hashes[1:][sorted_hashes[1:] != sorted_hashes[:-1]],
                ]
            )


def compute_minhash_signature(
    shingles: np.ndarray, multipliers: np.ndarray
) -> np.ndarray:
    """Return the low 16 bits of the minimum hash for each odd 32-bit multiplier. ``shingles`` must not be empty."""
    minima = [
        (multipliers[:, None] * chunk).min(axis=1)
        for chunk in iter_slices(shingles.astype(np.uint32), 2048)
    ]
    return np.minimum.reduce(minima).astype(np.uint16)


def count_pairwise_intersections(shingle_sets: Sequence[np.ndarray]) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes, processing one hash range at a time to bound memory."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    n_ranges = 1 + int(sizes.sum()) // min(
        _SHINGLES_AT_ONCE, 1 + _MATRIX_CELLS // len(shingle_sets)
    )
    boundaries = np.array(
        [2**64 * i // n_ranges for i in range(1, n_ranges)], np.uint64
    )
    result = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    for chunks in zip(
        *(
            np.split(shingles, shingles.searchsorted(boundaries))
            for shingles in shingle_sets
        )
    ):
        set_indices = np.repeat(
            np.arange(len(shingle_sets)), [len(chunk) for chunk in chunks]
        )
        _, shingle_indices, doc_freqs = np.unique(
            np.concatenate(chunks), return_inverse=True, return_counts=True
        )
        is_shared = doc_freqs > 1
        incidence = np.zeros((len(shingle_sets), is_shared.sum() + 1), np.float32)
        incidence[set_indices, (np.cumsum(is_shared) * is_shared)[shingle_indices]] = 1
        result += (incidence[:, 1:] @ incidence[:, 1:].T).astype(np.int64)
    np.fill_diagonal(result, sizes)
    return result
