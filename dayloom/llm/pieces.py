"""SentencePiece encoding and decoding using a Viterbi search vectorised over batches of words.

Texts are split at boundaries that no piece can span, and each distinct word in a batch is encoded once. Words of equal
length are processed together, one character per step: the hashes of all substrings ending at that position are looked
up in the sorted piece keys, and a vectorised argmax picks each word's best last piece, which is also its backpointer.

For a unigram model the best path maximises the sum of scores. BPE scores only define merge priority, so maximising
their sum would give the wrong segmentation. However, a sequence is the BPE result if and only if no merge would cross
the boundary between adjacent pieces (Berglund and van der Merwe, 2023), so the same search finds it when such
transitions score minus infinity. In both cases the ids match the SentencePiece library. No shuffle is required.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from dayloom.arrays import iter_slices
from dayloom.llm.batches import (
    HASH_MULTIPLIER,
    get_bytes_and_offsets,
    lengths_to_offsets,
    iter_text_slices,
)
from dayloom.llm.piece_model import SPACE_MARK, PieceModel
from dayloom.workspace import broadcast

_TEXT_BYTES = 3 * 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_WORDS_PER_BATCH = 8192
_SLOT_SHIFT = np.uint64(64 - 20)
_NO_PIECE = -1


def _to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


class Encoder:
    """Encodes Arrow text columns, with a fixed-size cache of merge checks for piece pairs."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self._sorted_keys = model.keys[model.by_key]
        self._longest = int(model.lengths[model.by_key].max())
        self._shifts = HASH_MULTIPLIER ** model.lengths.astype(np.uint64)
        self._scores = np.append(model.scores, -np.inf)
        self._has_key, self._verdicts = np.zeros((2, 2**20), bool)
        self._has_key[self._sorted_keys >> _SLOT_SHIFT] = True
        self._judged = np.full(2**20, -1)

    def _find(self, keys: np.ndarray) -> np.ndarray:
        """Look up the piece id for each key. A prefilter on the leading bits skips binary search for most misses."""
        pieces = np.full(keys.shape, _NO_PIECE, np.int32)
        is_candidate = self._has_key[(keys >> _SLOT_SHIFT).view(np.int64)]
        keys = keys[is_candidate]
        indices = np.searchsorted(self._sorted_keys[:-1], keys)
        pieces[is_candidate] = np.where(
            self._sorted_keys[indices] == keys, self.model.by_key[indices], _NO_PIECE
        )
        return pieces

    def _replay(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Replay each pair's BPE merges in priority order and return whether a cross-boundary merge applies first."""
        merges, keys = self.model.merges, self.model.keys
        crosses, pairs = np.zeros(len(left), bool), np.arange(len(left))
        left_step, right_step = np.zeros((2, len(left)), np.int64)
        while len(pairs):
            left_last = merges.last[left, left_step]
            right_first = merges.first[right, right_step]
            cross_score = self._scores[
                self._find(
                    keys[left_last] * self._shifts[right_first] + keys[right_first]
                )
            ]
            left_score = merges.scores[left, left_step]
            right_score = merges.scores[right, right_step]
            crosses[pairs] = (cross_score > left_score) & (cross_score >= right_score)
            is_active = ~crosses[pairs] & (
                np.maximum(left_score, right_score) > -np.inf
            )
            left_step, right_step = left_step + (
                left_score >= right_score
            ), right_step + (left_score < right_score)
            pairs, left, right, left_step, right_step = (
                array[is_active]
                for array in (pairs, left, right, left_step, right_step)
            )
        return crosses

    def _would_merge(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        n_pieces = len(self.model.keys)
        pairs = left.astype(np.int64) * n_pieces + right
        slots = (pairs.view(np.uint64) * HASH_MULTIPLIER >> _SLOT_SHIFT).view(np.int64)
        would_merge = self._verdicts[slots]
        is_miss = self._judged[slots] != pairs
        if is_miss.any():
            uncached_pairs, inverse = np.unique(pairs[is_miss], return_inverse=True)
            would_merge[is_miss] = self._replay(*np.divmod(uncached_pairs, n_pieces))[
                inverse
            ]
            self._judged[slots[is_miss]], self._verdicts[slots[is_miss]] = (
                pairs[is_miss],
                would_merge[is_miss],
            )
        return would_merge

    def _viterbi(self, code_points: np.ndarray) -> np.ndarray:
        """Given one column of code points per word, return the best-path piece ending at each position, if any."""
        length, n_words = code_points.shape
        word_indices = np.arange(n_words)
        keys = np.zeros((self._longest, n_words), np.uint64)
        best = np.zeros((length + 1, n_words))
        last = np.full((length + 1, n_words), self.model.unknown_id, np.int32)
        for end in range(1, length + 1):
            keys[:-1], keys[-1] = keys[1:], 0
            start = max(end - self._longest, 0)
            keys[start - end :] = (
                keys[start - end :] + (code_points[end - 1] + 1)
            ) * HASH_MULTIPLIER
            pieces = self._find(keys[start - end :])
            pieces[-1, pieces[-1] == _NO_PIECE] = self.model.unknown_id
            if self.model.merges:
                is_piece = pieces != _NO_PIECE
                matches = pieces[is_piece]
                pieces[is_piece] = np.where(
                    self._would_merge(last[start:end][is_piece], matches),
                    _NO_PIECE,
                    matches,
                )
            path_scores = best[start:end] + self._scores[pieces]
            best_index = path_scores.argmax(axis=0)
            best[end], last[end] = (
                path_scores[best_index, word_indices],
                pieces[best_index, word_indices],
            )

        path = np.full_like(last, _NO_PIECE)
        ends = np.full(n_words, length)
        while len(word_indices):
            path[ends, word_indices] = last[ends, word_indices]
            ends = ends - self.model.lengths[last[ends, word_indices]]
            word_indices = word_indices[ends > 0]
            ends = ends[ends > 0]
        return path[1:]

    def _encode_words(self, words: pa.Array) -> pa.LargeListArray:
        data, offsets = get_bytes_and_offsets(words)
        code_points = np.frombuffer(
            data.tobytes().decode().encode("utf-32-le"), np.uint32
        )
        is_char_start = data & 0xC0 != 0x80
        char_offsets = lengths_to_offsets(is_char_start)
        starts = char_offsets[offsets[:-1]]
        lengths = np.diff(char_offsets[offsets])

        piece_ending_at = np.empty(len(code_points), np.int32)
        for length in np.flatnonzero(np.bincount(lengths)):
            for batch_starts in iter_slices(
                starts[lengths == length], _WORDS_PER_BATCH
            ):
                positions = np.arange(length)[:, None] + batch_starts
                piece_ending_at[positions] = self._viterbi(code_points[positions])

        ids = piece_ending_at[char_offsets[1:] - 1]
        is_emitted = is_char_start & (ids != _NO_PIECE)
        if self.model.byte_ids is not None:
            is_unknown = ids == self.model.unknown_id
            ids[is_unknown] = self.model.byte_ids[data[is_unknown]]
            is_emitted |= is_unknown
        return pa.LargeListArray.from_arrays(
            lengths_to_offsets(is_emitted)[offsets], ids[is_emitted]
        )

    def _normalise(self, texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string()).fill_null("")
        if self.model.squeezes_spaces:
            texts = pc.utf8_rtrim(
                pc.utf8_ltrim(pc.replace_substring_regex(texts, "  +", " "), " "),
                f" {SPACE_MARK}",
            )
        texts = pc.replace_substring(texts, SPACE_MARK, " ")
        if self.model.adds_space:
            texts = pc.binary_join_element_wise(
                pc.if_else(pc.equal(texts, ""), "", " "), texts, ""
            )
        return texts

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the piece ids for each text. Empty text gives an empty list, and nulls are preserved."""
        data, offsets = get_bytes_and_offsets(self._normalise(texts))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self.model.joins.ravel()[
            data[:-1].astype(np.uint16) << 8 | data[1:]
        ]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)

        words = _to_binary_array(data, boundaries).dictionary_encode()
        encoded = self._encode_words(words.dictionary).take(words.indices)
        ids = encoded.flatten().to_numpy()
        starts = encoded.offsets.to_numpy()[np.searchsorted(boundaries, offsets)]
        if self.model.byte_ids is None:
            # Collapse consecutive unknown characters into a single piece.
            keep_mask = np.ones(len(ids) + 1, bool)
            keep_mask[1:-1] = (ids[1:] != self.model.unknown_id) | (
                ids[:-1] != self.model.unknown_id
            )
            keep_mask[starts] = True
            ids = ids[keep_mask[:-1]]
            starts = lengths_to_offsets(keep_mask)[starts]
        return pa.ListArray.from_arrays(starts, ids, mask=texts.is_null())


class Decoder:
    """Decodes Arrow columns of piece ids to text bytes."""

    def __init__(self, model: PieceModel) -> None:
        self.model = model
        self._surfaces = pa.array(model.surfaces, pa.large_binary())

    def decode(self, id_lists: pa.ListArray) -> pa.BinaryArray:
        """Decode each list of ids to bytes, preserving nulls."""
        ids = id_lists.flatten().fill_null(_NO_PIECE).to_numpy()
        ids = np.where(
            (ids >= 0) & (ids < len(self._surfaces)), ids, self.model.unknown_id
        )
        data, offsets = get_bytes_and_offsets(self._surfaces.take(ids))
        texts = _to_binary_array(
            data,
            offsets[
                lengths_to_offsets(id_lists.value_lengths().fill_null(0).to_numpy())
            ],
        ).cast(pa.binary())
        if self.model.adds_space:
            texts = pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, ""),
                texts,
            )
        return pc.if_else(id_lists.is_null(), None, texts)


def encode_texts(
    docs: DataFrame,
    model: PieceModel,
    text_column: str = "text",
    output: str = "token_ids",
    check: str | None = None,
) -> DataFrame:
    """Encode each full text and add its piece ids, excluding control pieces, as the ``output`` column.

    If ``check`` is set, the ids are decoded in the same UDF and a column of that name flags a successful round trip.
    Spark's default Arrow batch size suits short rows, so it is lowered on the session unless already configured.

    Edge cases: nulls are preserved and empty text gives no ids. Invalid UTF-8 is read as replacement characters.
    Other columns pass through unless an output column has the same name. Empty input gives an empty result.
    """
    spark = docs.sparkSession
    spark.conf.set(
        _BATCH_BYTES_SETTING,
        spark.conf.get(_BATCH_BYTES_SETTING, None) or 4 * _TEXT_BYTES,
    )
    broadcast_model = broadcast(spark, model)

    @arrow_udf("ids array<int>, came_back boolean")
    def encode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = Encoder(broadcast_model())
        decoder = Decoder(encoder.model)
        for texts in (
            batch[text_slice]
            for batch in batches
            for text_slice in iter_text_slices(batch, _TEXT_BYTES)
        ):
            ids = encoder.encode(texts)
            round_trip_ok = pa.nulls(len(texts), pa.bool_())
            if check:
                round_trip_ok = pc.equal(
                    decoder.decode(ids), texts.cast(pa.binary())
                ).fill_null(True)
            yield pa.StructArray.from_arrays([ids, round_trip_ok], ["ids", "came_back"])

    result = encode_batches(make_valid_utf8(text_column))
    return docs.withColumns(
        {output: result["ids"]} | ({check: result["came_back"]} if check else {})
    )


def decode_texts(
    df: DataFrame,
    model: PieceModel,
    ids_column: str = "token_ids",
    output: str = "text",
) -> DataFrame:
    """Decode each row's piece ids into the ``output`` column, replacing it if it exists.

    With byte fallback this is the inverse of ``encode_texts``, except that the space marker U+2581 decodes to a space.

    Edge cases: nulls are preserved. Control pieces produce no text, null or out-of-range ids map to the unknown piece,
    and byte pieces that form invalid UTF-8 become replacement characters.
    """
    broadcast_model = broadcast(df.sparkSession, model)

    @arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decoder = Decoder(broadcast_model())
        return (
            decoder.decode(id_lists)
            for batch in batches
            for id_lists in iter_slices(batch, 512)
        )

    return df.withColumn(
        output, make_valid_utf8(decode_batches(ids_column).cast("string"))
    )
