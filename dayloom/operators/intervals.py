"""Exact per-axis counts of the points within each point's radius, computed without a self-join."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    percentile_approx,
    posexplode,
)

from dayloom.arrays import rebatch, to_matrix, unpack_binary
from dayloom.operators.ordering import running_totals
from dayloom.operators.skew import attach, spread_groups
from dayloom.workspace import checkpoint

SLICE_ROWS = 500_000

_SAMPLE_PER_SLICE = 256
_AXIS_KEYS = ["group", "axis"]
_SLICE_KEYS = [*_AXIS_KEYS, "slice_no"]
_SLICE_PAYLOAD_SCHEMA = "group long, axis long, slice_no long, block long"


def count_within_radius(
    queries: DataFrame, n_per_group: int, slice_rows: int = SLICE_ROWS
) -> DataFrame:
    """Count the queries (``n_balls``) with ``n_inside`` points strictly within their radius, by ``group`` and ``axis``.

    ``queries`` has a ``group`` and an integer-valued ``point`` and ``radius``. Each query counts its own point, and the
    same ``n_inside`` can appear in several rows. ``n_per_group``, the approximate group size, only determines the
    number of slices.

    Each axis is range-partitioned into slices. Each block of queries sends one payload of deduplicated centres and
    interval endpoints to each slice, which returns the number of centres below each position. A running total then
    adds the centres in the preceding slices.
    """
    boundaries = _estimate_slice_boundaries(
        queries,
        math.ceil(n_per_group / slice_rows),
        min(1.0, _SAMPLE_PER_SLICE / slice_rows),
    )

    def build_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in rebatch(batches, slice_rows):
            groups = np.asarray(block["group"])
            points = to_matrix(block["point"])
            radii = np.asarray(block["radius"])
            for group in np.unique(groups).tolist():
                indices = np.flatnonzero(groups == group)
                for axis, centres in enumerate(points[indices].T):
                    axis_key = {"group": group, "axis": axis}
                    payloads = _iter_slice_payloads(
                        centres,
                        radii[indices],
                        boundaries.get((group, axis), []),
                        block["ball"][0].as_py(),
                    )
                    yield pa.RecordBatch.from_pylist(
                        [axis_key | payload for payload in payloads]
                    )

    def rank_positions(payloads: pa.Table) -> pa.Table:
        positions = unpack_binary(payloads["marks"], float)
        counts = unpack_binary(payloads["counts"], np.int32)
        centre_idx = np.flatnonzero(counts)
        centre_idx = centre_idx[np.argsort(positions[centre_idx], kind="stable")]
        centres = positions[centre_idx]
        cum_counts = np.append(0, counts[centre_idx].cumsum(dtype=np.int64))
        ranks = [
            cum_counts[centres.searchsorted(np.frombuffer(blob.as_py()))].tobytes()
            for blob in payloads["marks"]
        ]
        return payloads.select([*_SLICE_KEYS, "block"]).append_column(
            "ranks", pa.array(ranks)
        )

    def count_neighbours(ranked: pa.Table, endpoints: pa.Table) -> pa.Table:
        pairs = zip(
            *(side.sort_by("slice_no").to_pylist() for side in (ranked, endpoints))
        )
        global_ranks = np.empty(
            len(unpack_binary(endpoints["ends"], np.int32)), np.int64
        )
        for rank_row, payload in pairs:
            endpoint_idx, position_idx = (
                np.frombuffer(payload[name], np.int32) for name in ("ends", "places")
            )
            global_ranks[endpoint_idx] = (
                np.frombuffer(rank_row["ranks"], np.int64)[position_idx]
                + rank_row["n_before"]
            )
        n_inside, n_queries = np.unique(
            np.diff(global_ranks.reshape(2, -1), axis=0), return_counts=True
        )
        axis_key = {
            name: pa.repeat(endpoints[name][0], len(n_inside)) for name in _AXIS_KEYS
        }
        return pa.table(axis_key | {"n_inside": n_inside, "n_balls": n_queries})

    numbered = queries.select(
        "group", "point", "radius", monotonically_increasing_id().alias("ball")
    )
    payload_fields = (
        "n_centres long, marks binary, counts binary, ends binary, places binary"
    )
    payloads = checkpoint(
        numbered.mapInArrow(
            build_payloads, f"{_SLICE_PAYLOAD_SCHEMA}, {payload_fields}"
        )
    )
    sizes = payloads.groupBy(*_SLICE_KEYS).agg(F.sum("n_centres").alias("n_centres"))
    totals = running_totals(
        sizes, _AXIS_KEYS, ["slice_no"], {"n_passed": col("n_centres")}, are_small=True
    )
    offsets = checkpoint(
        totals.select(
            *_SLICE_KEYS, (col("n_passed") - col("n_centres")).alias("n_before")
        )
    )
    n_tasks = offsets.count()
    slices = spread_groups(
        payloads.select(*_SLICE_KEYS, "block", "marks", "counts"), _SLICE_KEYS, n_tasks
    )
    ranked = attach(
        slices.applyInArrow(rank_positions, f"{_SLICE_PAYLOAD_SCHEMA}, ranks binary"),
        offsets,
        _SLICE_KEYS,
    )
    endpoints = payloads.select(
        *(col(name).alias(name) for name in (*_SLICE_KEYS, "block", "ends", "places"))
    )
    ranked, endpoints = (
        spread_groups(side, [*_AXIS_KEYS, "block"], n_tasks)
        for side in (ranked, endpoints)
    )
    return ranked.cogroup(endpoints).applyInArrow(
        count_neighbours, "group long, axis long, n_inside long, n_balls long"
    )


def _estimate_slice_boundaries(
    queries: DataFrame, n_slices: int, fraction: float
) -> dict[tuple[int, int], list[float]]:
    """Estimate slice boundaries per group and axis from a sample. Sampling does not affect the final counts."""
    if n_slices < 2:
        return {}
    centres = queries.sample(fraction, seed=0).select(
        "group", posexplode("point").alias("axis", "centre")
    )
    quantiles = [i / n_slices for i in range(1, n_slices)]
    bounds = centres.groupBy(*_AXIS_KEYS).agg(
        percentile_approx("centre", quantiles, 20 * n_slices).alias("borders")
    )
    return {
        (row["group"], row["axis"]): row["borders"]
        for row in bounds.toArrow().to_pylist()
    }


def _iter_slice_payloads(
    centres: np.ndarray, radii: np.ndarray, boundaries: list[float], block_id: int
) -> Iterator[dict]:
    """Yield one payload per non-empty slice.

    ``marks`` holds the distinct positions and ``counts`` the number of centres at each. ``ends`` identifies the
    interval endpoints in the slice, and ``places`` holds their indices in ``marks``.
    """
    n_endpoints = 2 * len(centres)
    positions = np.concatenate(
        [centres - (radii - 0.5), centres + (radii - 0.5), centres]
    )
    order = np.argsort(positions)
    for slice_no, indices in enumerate(
        np.split(order, positions[order].searchsorted(boundaries))
    ):
        if len(indices):
            is_new = np.diff(positions[indices], prepend=-np.inf) > 0
            is_endpoint = indices < n_endpoints
            position_idx = is_new.cumsum() - 1
            counts = np.bincount(
                position_idx[~is_endpoint], minlength=position_idx[-1] + 1
            )
            int_arrays = {
                "counts": counts,
                "ends": indices[is_endpoint],
                "places": position_idx[is_endpoint],
            }
            payload = {
                "slice_no": slice_no,
                "block": block_id,
                "n_centres": int(counts.sum()),
            }
            payload["marks"] = positions[indices[is_new]].tobytes()
            yield payload | {
                name: array.astype(np.int32).tobytes()
                for name, array in int_arrays.items()
            }
