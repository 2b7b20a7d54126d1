"""Column expressions for converting numeric values and model scores to class labels."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_max,
    array_position,
    element_at,
    exp,
    format_string,
    greatest,
    lit,
    log,
    rint,
    when,
)

from dayloom.functions.values import sum_columns

MIN_PROBABILITY = 1e-15


def bucketize(value: Column, edges: Sequence[float]) -> Column:
    """Return the 1-based bucket index for ascending ``edges``, or null if the value is out of range.

    Buckets include their upper edge. The first bucket also includes its lower edge.
    """
    label = when(value < edges[0], lit(None).cast("int"))
    for bucket, upper in enumerate(edges[1:], start=1):
        label = label.when(value <= upper, bucket)
    return label


def round_to_multiple(value: Column, step: float) -> Column:
    """Round half to even to the nearest multiple of ``step``, which must divide 1 evenly."""
    steps_per_unit = round(1 / step)
    return rint(value * steps_per_unit) / steps_per_unit + 0.0


def step_label(value: Column, step: float = 0.5) -> Column:
    """Round to the nearest multiple of ``step`` and format as a string with as many decimal places as ``step``.

    ``step`` must divide 1 evenly. Ties round to the even multiple: with step 0.5, 6.25 gives "6.0" and 6.75 "7.0".
    """
    decimals = len(str(float(step)).partition(".")[2])
    return when(
        value.isNotNull(),
        format_string(f"%.{decimals}f", round_to_multiple(value, step)),
    )


def top_class(scores: Column) -> Column:
    """Return the 1-based argmax of ``scores``, choosing the first on ties."""
    return array_position(scores, array_max(scores)).cast("int")


def softmax(logits: Column, n_classes: int) -> list[Column]:
    """Convert an array of logits to one probability column per class."""
    weights = [exp(logits[i] - array_max(logits)) for i in range(n_classes)]
    total = sum_columns(weights)
    return [weight / total for weight in weights]


def cross_entropy(scores: Column, actual_class: Column) -> Column:
    """Return the cross-entropy loss in nats for a 1-based true class. Scores are clipped below to keep it finite."""
    return -log(greatest(element_at(scores, actual_class), lit(MIN_PROBABILITY)))
