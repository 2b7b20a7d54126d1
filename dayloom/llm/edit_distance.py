"""Banded bit-parallel edit distance (Myers, 1999; Hyyrö, 2003) as a built-in column expression."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    encode,
    getbit,
    least,
    length,
    lit,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    when,
)

MAX_EDITS = 30

_CHAR_BYTES = 4


def to_fixed_width(text: Column | str) -> Column:
    """Encode text as UTF-32 (four bytes per character) so any position can be indexed without a scan."""
    return encode(text, "UTF-32")


def count_characters(encoded: Column) -> Column:
    """Return the character count of a text encoded by ``to_fixed_width``."""
    return (length(encoded) / _CHAR_BYTES).cast("int")


def slice_characters(encoded: Column, start: Column, count: Column | int) -> Column:
    """Return ``count`` characters from the 0-based ``start`` of a text encoded by ``to_fixed_width``."""
    return substring(encoded, start * _CHAR_BYTES + 1, count * _CHAR_BYTES)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``func``. Otherwise even a plain binary column is copied on every use."""
    return transform(array(value), func)[0]


def _find_run_length(
    limit: Column, can_extend: Callable[[Column, Column], Column]
) -> Column:
    """Binary search for a run's length. ``can_extend(length, step)`` checks whether it continues for ``step`` more."""
    steps = transform(
        sequence(length(F.bin(limit)) - 1, lit(0)),
        lambda bit: call_function("shiftleft", lit(1), bit),
    )
    return aggregate(
        steps,
        lit(0),
        lambda acc, step: when(
            (acc + step <= limit) & can_extend(acc, step), acc + step
        ).otherwise(acc),
    )


def _banded_edit_distance(
    match_masks: Column, length_diff: Column, max_edits: int
) -> Column:
    """Slide a band of ``2 * max_edits + 1`` cells down the diagonal of the distance matrix, one column at a time.

    ``match_masks`` holds one bitmask per column, marking the band cells whose characters match. The state holds bit
    vectors of the +1 (``up``) and -1 (``down``) vertical deltas. The distance is tracked along the diagonal that ends
    in the matrix's bottom-right cell, ``length_diff`` rows below the main diagonal.
    """
    band_mask = 2 ** (2 * max_edits + 1) - 1
    top_padding_mask = 2**max_edits - 1

    def build_state(v_pos: Column, v_neg: Column, distance: Column) -> Column:
        fields = {"up": v_pos, "down": v_neg, "distance": distance}
        return struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def advance_band(state: Column, match_mask: Column) -> Column:
        v_pos, v_neg = state["up"], state["down"]

        def compute_next_state(diag_zero: Column) -> Column:
            h_pos = v_neg.bitwiseOR(diag_zero.bitwiseOR(v_pos).bitwiseXOR(band_mask))
            h_neg = diag_zero.bitwiseAND(v_pos)
            shifted = shiftright(diag_zero, 1)
            cost = 1 - getbit(diag_zero, length_diff + max_edits)
            next_v_pos = h_neg.bitwiseOR(shifted.bitwiseOR(h_pos).bitwiseXOR(band_mask))
            return build_state(
                next_v_pos, shifted.bitwiseAND(h_pos), state["distance"] + cost
            )

        diag_zero_expr = (
            (match_mask.bitwiseAND(v_pos) + v_pos)
            .bitwiseXOR(v_pos)
            .bitwiseOR(match_mask)
            .bitwiseOR(v_neg)
            .bitwiseAND(band_mask)
        )
        return when(state["distance"] > max_edits, state).otherwise(
            evaluate_once(diag_zero_expr, compute_next_state)
        )

    initial_state = build_state(
        lit(band_mask - top_padding_mask), lit(top_padding_mask), F.abs(length_diff)
    )
    return aggregate(match_masks, initial_state, advance_band)["distance"]


def within_edit_distance(left: Column, right: Column, max_edits: int) -> Column:
    """Return whether the Levenshtein distance between two texts is at most ``max_edits``. False if either is null.

    The common prefix and suffix are skipped, so near-duplicates are cheap to compare regardless of length.
    """
    if not 0 <= max_edits <= MAX_EDITS:
        raise ValueError(
            f"the band must fit one word: max_edits must be from 0 to {MAX_EDITS}"
        )

    def compute_distance(pair: Column) -> Column:
        a, b = pair["a"], pair["b"]
        n_a = count_characters(a)
        n_b = count_characters(b)

        def slices_match(
            start_a: Column, start_b: Column, count: Column | int
        ) -> Column:
            return slice_characters(a, start_a, count) == slice_characters(
                b, start_b, count
            )

        def build_match_mask(column: Column) -> Column:
            bits = range(2 * max_edits + 1)
            cells = (
                when(
                    slices_match(column + (bit - max_edits), column, 1), 2**bit
                ).otherwise(0)
                for bit in bits
            )
            return reduce(
                lambda acc, mask: acc.bitwiseOR(mask),
                (cell.cast("long") for cell in cells),
            )

        def compute_trimmed_distance(prefix_len: Column) -> Column:
            suffix_len = _find_run_length(
                least(n_a, n_b) - prefix_len,
                lambda n, step: slices_match(n_a - n - step, n_b - n - step, step),
            )
            columns = F.filter(
                sequence(prefix_len - 1, n_b - suffix_len - 1),
                lambda column: column >= prefix_len,
            )
            return _banded_edit_distance(
                transform(columns, build_match_mask), n_a - n_b, max_edits
            )

        return evaluate_once(
            _find_run_length(least(n_a, n_b), lambda n, step: slices_match(n, n, step)),
            compute_trimmed_distance,
        )

    pair = struct(to_fixed_width(left).alias("a"), to_fixed_width(right).alias("b"))
    passes_length_filter = F.abs(length(left) - length(right)) <= max_edits
    return when(
        passes_length_filter, evaluate_once(pair, compute_distance) <= max_edits
    ).otherwise(False)
