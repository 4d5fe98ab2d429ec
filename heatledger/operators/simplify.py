"""Time series simplification with the Ramer-Douglas-Peucker algorithm, per device and day."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, inline

from heatledger.functions.sql_text import named_columns
from heatledger.schemas import DEVICE_DAY

BLOCK_POINTS = 128


def simplify_series(points: DataFrame, tolerance: int = 2) -> DataFrame:
    """Return the points needed to linearly interpolate each day to within ``tolerance`` degrees."""

    @arrow_udf("array<struct<epoch_s: bigint, temperature: int>>")
    def simplify_batch(daily_series: pa.Array) -> pa.Array:
        flat_points = daily_series.flatten()
        offsets = np.concatenate(
            [[0], np.cumsum(daily_series.value_lengths().to_numpy())]
        )
        seconds, temperatures = (
            column.to_numpy().astype(np.int64) for column in flat_points.flatten()
        )
        keep_mask = _compute_keep_mask(seconds, temperatures, offsets, tolerance)
        new_offsets = np.concatenate([[0], np.cumsum(keep_mask)])[offsets]
        return pa.ListArray.from_arrays(
            pa.array(new_offsets, pa.int32()), flat_points.filter(keep_mask)
        )

    return (
        points.groupBy(*DEVICE_DAY)
        .agg(
            *named_columns(day="sort_array(collect_list(struct(epoch_s, temperature)))")
        )
        .select("device_id", inline(simplify_batch("day")))
    )


def _compute_keep_mask(
    seconds: np.ndarray, temperatures: np.ndarray, offsets: np.ndarray, tolerance: int
) -> np.ndarray:
    """Return a mask of the points to keep in concatenated series delimited by ``offsets``.

    Each iteration processes all pending segments at once. A flapping sensor resolves only one point
    per iteration, so to avoid rescanning the whole day, a block of points is scanned only if its
    temperature range could contain the farthest point.
    """
    block_starts = np.arange(0, len(temperatures), BLOCK_POINTS)
    block_min = np.minimum.reduceat(temperatures, block_starts)
    block_max = np.maximum.reduceat(temperatures, block_starts)

    # Temperatures are scaled by the segment's duration so that interpolated values stay integers.
    def interpolate_scaled(segment, idx):
        start, end = left[segment], right[segment]
        to_end = seconds[end] - seconds[idx]
        from_start = seconds[idx] - seconds[start]
        return temperatures[start] * to_end + temperatures[end] * from_start

    def find_farthest(selected_ranges):
        range_ids, idx = _expand_ranges(first[selected_ranges], last[selected_ranges])
        segment = segment_ids[selected_ranges][range_ids]
        distance = np.abs(
            temperatures[idx] * duration[segment] - interpolate_scaled(segment, idx)
        )
        farthest = _argmax_per_group(distance, segment)
        return idx[farthest], distance[farthest]

    keep_mask = np.zeros(len(seconds), dtype=bool)
    left, right = offsets[:-1], offsets[1:] - 1
    keep_mask[left] = keep_mask[right] = True
    while (has_interior_points := right - left > 1).any():
        left, right = left[has_interior_points], right[has_interior_points]
        duration = seconds[right] - seconds[left]

        segment_ids, block_ids = _expand_ranges(
            (left + 1) // BLOCK_POINTS, (right - 1) // BLOCK_POINTS
        )
        first = np.maximum(block_starts[block_ids], left[segment_ids] + 1)
        last = (
            np.minimum(block_starts[block_ids] + BLOCK_POINTS, right[segment_ids]) - 1
        )
        endpoint_values = interpolate_scaled(segment_ids, first), interpolate_scaled(
            segment_ids, last
        )
        upper_bound = np.maximum(
            block_max[block_ids] * duration[segment_ids] - np.minimum(*endpoint_values),
            np.maximum(*endpoint_values) - block_min[block_ids] * duration[segment_ids],
        )

        idx, distance = find_farthest(_argmax_per_group(upper_bound, segment_ids))
        is_tie_candidate = (upper_bound == distance[segment_ids]) & (
            first <= idx[segment_ids]
        )
        idx, distance = find_farthest(
            (upper_bound > distance[segment_ids]) | is_tie_candidate
        )

        split_mask = distance > tolerance * duration
        keep_mask[idx[split_mask]] = True
        left, right = np.append(left[split_mask], idx[split_mask]), np.append(
            idx[split_mask], right[split_mask]
        )
    return keep_mask


def _expand_ranges(
    first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand inclusive integer ranges into parallel arrays of (range index, value)."""
    sizes = last - first + 1
    range_ids = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_ids,
        np.arange(len(range_ids)) + (last + 1 - np.cumsum(sizes))[range_ids],
    )


def _argmax_per_group(values: np.ndarray, group_ids: np.ndarray) -> np.ndarray:
    """Return the index of each group's first maximum. Ids must be sorted and consecutive from 0."""
    group_starts = np.searchsorted(group_ids, np.arange(group_ids[-1] + 1))
    max_indices = np.flatnonzero(
        values == np.maximum.reduceat(values, group_starts)[group_ids]
    )
    return max_indices[np.searchsorted(max_indices, group_starts)]
