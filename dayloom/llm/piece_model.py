"""Parse a SentencePiece model file into the arrays used by the batched encoder."""

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache, reduce
from pathlib import Path

import numpy as np

from dayloom.llm.batches import HASH_MULTIPLIER

DEFAULT_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"

# Field numbers and enum values from the SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK, _UNKNOWN_SURFACE = 3, 24, 35, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_NORMAL, _UNKNOWN, _CONTROL, _BYTE = 1, 2, 3, 6
_UNIGRAM, _BPE = 1, 2

_UNKNOWN_PENALTY = 10.0


@dataclass(frozen=True)
class MergeHistory:
    """BPE merge steps for each piece: the first and last symbols before each merge, and the merge's score.

    A score of negative infinity means that the piece is complete.
    """

    first: np.ndarray
    last: np.ndarray
    scores: np.ndarray


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece vocabulary. ``surfaces``, ``keys``, ``lengths`` and ``scores`` are indexed by piece id.

    ``by_key`` lists the ids of matchable pieces, sorted by hash key. ``joins`` marks the byte pairs that can be
    adjacent within a piece or a UTF-8 character. ``merges`` is only set for BPE models.
    """

    surfaces: list[bytes]
    keys: np.ndarray
    lengths: np.ndarray
    scores: np.ndarray
    by_key: np.ndarray
    joins: np.ndarray
    merges: MergeHistory | None
    unknown_id: int
    byte_ids: np.ndarray | None
    adds_space: bool
    squeezes_spaces: bool


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and raw value of each field in a protobuf message."""
    position = 0

    def read_varint() -> int:
        nonlocal position
        value = shift = 0
        while True:
            byte, position = message[position], position + 1
            value, shift = value | (byte & 0x7F) << shift, shift + 7
            if byte < 0x80:
                return value

    while position < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            position += size
            yield field_number, message[position - size : position]


def polynomial_hash(text: str) -> int:
    """Compute a polynomial hash, so the hash of a concatenation can be derived from the hashes of its parts."""
    return reduce(
        lambda acc, char: (acc + ord(char) + 1) * int(HASH_MULTIPLIER) % 2**64, text, 0
    )


def _replay_merges(
    ids: dict[str, int], scores: np.ndarray, unknown_id: int
) -> tuple[MergeHistory, list[int]]:
    """Replay BPE on every piece. Return the merge history and the ids of unreachable pieces, which BPE never emits."""
    shape = (len(scores), max(map(len, ids)))
    unreachable_ids = []
    score_by_text = {text: float(scores[piece_id]) for text, piece_id in ids.items()}
    merges = MergeHistory(
        *np.full((2, *shape), unknown_id, np.int32), np.full(shape, -np.inf, np.float32)
    )
    for text, piece_id in ids.items():
        if not ids.keys() >= set(text):
            raise ValueError(
                f"the piece {text!r} has a character that is not a piece itself"
            )
        symbols = list(text)
        for step in range(len(text)):
            merges.first[piece_id, step], merges.last[piece_id, step] = (
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            pair_scores = [
                score_by_text.get(left + right, -np.inf)
                for left, right in zip(symbols, symbols[1:])
            ]
            if (best_score := max(pair_scores, default=-np.inf)) == -np.inf:
                break
            merge_idx, merges.scores[piece_id, step] = (
                pair_scores.index(best_score),
                best_score,
            )
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]
        if len(symbols) > 1:
            unreachable_ids.append(piece_id)
    return merges, unreachable_ids


def _build_join_table(surfaces: list[bytes]) -> np.ndarray:
    joins = np.zeros((256, 256), bool)
    joins[:, 0x80:0xC0] = True
    for pair in {pair for surface in surfaces for pair in zip(surface, surface[1:])}:
        joins[pair] = True
    return joins


@lru_cache(maxsize=4)
def parse_piece_model(content: bytes) -> PieceModel:
    """Parse a serialised unigram or BPE model. Raise ``ValueError`` for features that would encode incorrectly."""
    fields = list(_iter_protobuf_fields(content))
    trainer, normalizer = (
        dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
        for field_number in (_TRAINER, _NORMALIZER)
    )
    entries = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    ]
    texts = [entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries]
    kinds = [entry.get(_KIND, _NORMAL) for entry in entries]
    unsupported = {
        "a model type other than unigram or BPE": trainer.get(_MODEL_TYPE, _UNIGRAM)
        not in (_UNIGRAM, _BPE),
        "normalisation rules": normalizer.get(_CHARACTER_MAP),
        "unescaped or trailing spaces": trainer.get(_SPACE_AS_SUFFIX)
        or not normalizer.get(_ESCAPE_SPACES, 1),
        "user-defined or unused pieces": set(kinds)
        - {_NORMAL, _UNKNOWN, _CONTROL, _BYTE},
    }
    if detected := [feature for feature, is_used in unsupported.items() if is_used]:
        raise ValueError(
            f"the model has {' and '.join(detected)}, which the encoder doesn't support"
        )

    ids = {text: i for i, text in enumerate(texts) if kinds[i] == _NORMAL}
    unknown_id = kinds.index(_UNKNOWN)
    scores = np.array(
        [struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries]
    )
    scores[unknown_id] = scores[list(ids.values())].min() - _UNKNOWN_PENALTY
    merges, unreachable_ids = (
        _replay_merges(ids, scores, unknown_id)
        if trainer.get(_MODEL_TYPE) == _BPE
        else (None, [])
    )

    def decode_piece(text: str, kind: int) -> bytes:
        if kind == _BYTE:
            return bytes.fromhex(text[3:5])
        return {
            _CONTROL: b"",
            _UNKNOWN: trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
        }.get(kind, text.encode())

    # The unknown piece represents one out-of-vocabulary character. SPACE_MARK qualifies because it was replaced above.
    key_texts = [
        SPACE_MARK if kind == _UNKNOWN else text for text, kind in zip(texts, kinds)
    ]
    keys = np.array([polynomial_hash(text) for text in key_texts], np.uint64)
    matchable_ids = np.setdiff1d(list(ids.values()), unreachable_ids).astype(np.int32)
    has_byte_fallback = trainer.get(_BYTE_FALLBACK)
    return PieceModel(
        surfaces=[decode_piece(text, kind) for text, kind in zip(texts, kinds)],
        keys=keys,
        lengths=np.array([len(text) for text in key_texts]),
        scores=scores,
        by_key=matchable_ids[np.argsort(keys[matchable_ids])],
        joins=_build_join_table([text.encode() for text in ids]),
        merges=merges,
        unknown_id=unknown_id,
        byte_ids=(
            np.array([texts.index(f"<0x{byte:02X}>") for byte in range(256)], np.int32)
            if has_byte_fallback
            else None
        ),
        adds_space=bool(normalizer.get(_DUMMY_PREFIX, 1)),
        squeezes_spaces=bool(normalizer.get(_SQUEEZE_SPACES, 1)),
    )


def load_piece_model(path: str | None = None) -> PieceModel:
    """Load a model from a local file, defaulting to the 32,000-piece model in the ``TOKENIZER_DIR`` directory."""
    return parse_piece_model(
        Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL)).read_bytes()
    )
