"""Detection of slow, sustained temperature drift with a two-sided cumulative sum (CUSUM).

The sums span a device's full history and an alarm resets both, so a window function cannot compute
them, and a sequential scan would put the busiest device into a single task. However, both sums are
small integers, so the state space is bounded. A long series is split into chunks, and each chunk
computes in parallel a transition table with the final state for *every* initial state. Composing
these tables gives each chunk's actual initial state, after which all chunks are scanned in parallel.
Most devices fit into one chunk and need only the last step.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from heatledger.functions.sql_text import named_columns
from heatledger.operators.ranks import DEVICE_KEY, histogram, percentile, with_ranks
from heatledger.operators.skew import EARLIER_ROWS, over
from heatledger.schemas import DEVICE_DAY
from heatledger.sources.workspace import materialize

# Target points per chunk. Chunks hold whole days, so they can exceed this by up to one day's points.
CHUNK_POINTS = 50_000

_ALARM_LIST = pa.list_(pa.struct([("position", pa.int32()), ("excess", pa.int64())]))


@dataclass(frozen=True)
class Cusum:
    """Accumulates baseline deviations beyond ``slack`` degrees; alarms when a sum exceeds ``limit``.

    A state is the pair of sums, packed as ``up * (limit + 1) + down``.
    """

    slack: int = 5
    limit: int = 100

    def walk(self, offsets: list[int], state: int) -> tuple[list[tuple[int, int]], int]:
        """Return the alarms as (position, sum) and the final state. Downward sums are negative."""
        up, down = divmod(state, self.limit + 1)
        alarms = []
        for position, offset in enumerate(offsets):
            up = max(0, up + offset - self.slack)
            down = max(0, down - offset - self.slack)
            if up > self.limit or down > self.limit:
                alarms.append((position, up if up > self.limit else -down))
                up = down = 0
        return alarms, up * (self.limit + 1) + down

    def final_states(self, offsets: list[int]) -> np.ndarray:
        """Return the final state for every initial state, deduplicating states as they converge."""
        width = self.limit + 1
        states = state_index_by_start = np.arange(width * width)
        processed = 0
        while processed < len(offsets) and len(states) > 1:
            up, down = np.divmod(states, width)
            for offset in offsets[processed : processed + 32]:
                up = np.maximum(0, up + (offset - self.slack))
                down = np.maximum(0, down - (offset + self.slack))
                within_limit = np.maximum(up, down) <= self.limit
                up, down = up * within_limit, down * within_limit
            states, inverse_indices = np.unique(up * width + down, return_inverse=True)
            state_index_by_start, processed = (
                inverse_indices[state_index_by_start],
                processed + 32,
            )
        end_states = [
            self.walk(offsets[processed:], state)[1] for state in states.tolist()
        ]
        return np.array(end_states, dtype=np.int32)[state_index_by_start]


def detect_drift_alarms(
    points: DataFrame, cusum: Cusum = Cusum(), chunk_points: int = CHUNK_POINTS
) -> DataFrame:
    """Return one row per alarm, using the device's median temperature as the baseline."""

    @arrow_udf("array<int>")
    def compute_final_states(offsets: pa.Array) -> pa.Array:
        transition_tables = [
            cusum.final_states(chunk.values.to_numpy().tolist()) for chunk in offsets
        ]
        return pa.array(transition_tables, pa.list_(pa.int32()))

    @arrow_udf("array<struct<position: int, excess: bigint>>")
    def find_alarms(offsets: pa.Array, initial_states: pa.Array) -> pa.Array:
        chunk_alarms = [
            cusum.walk(chunk.values.to_numpy().tolist(), state)[0]
            for chunk, state in zip(offsets, initial_states.to_pylist())
        ]
        return pa.array(chunk_alarms, _ALARM_LIST)

    chunks = materialize(_build_chunks(points, chunk_points), "drift-chunks")
    initial_states_expr = """aggregate(
        links, array(struct(0L AS chunk, 0 AS start)),
        (known, link) -> array_append(known, struct(
            link.next_chunk AS chunk, link.finals[element_at(known, -1).start] AS start)))"""
    initial_states = (
        chunks.filter("next_chunk IS NOT NULL")
        .select(
            *DEVICE_KEY, "next_chunk", compute_final_states("offsets").alias("finals")
        )
        .groupBy(*DEVICE_KEY)
        .agg(
            *named_columns(links="sort_array(collect_list(struct(next_chunk, finals)))")
        )
        .selectExpr(*DEVICE_KEY, f"inline({initial_states_expr})")
    )
    return (
        chunks.join(initial_states, [*DEVICE_KEY, "chunk"], "left")
        .withColumn("alarms", find_alarms("offsets", expr("coalesce(start, 0)")))
        .selectExpr(
            *DEVICE_KEY,
            "baseline",
            "inline(transform(alarms, a -> struct(seconds[a.position] AS epoch_s, a.excess)))",
        )
        .selectExpr(
            *DEVICE_KEY,
            "epoch_s",
            "baseline",
            "if(excess > 0, 'up', 'down') AS direction",
            "abs(excess) AS excess",
        )
    )


def _build_chunks(points: DataFrame, chunk_points: int) -> DataFrame:
    """Return one row per device and chunk, with its ``seconds`` and ``offsets`` from the baseline."""
    baselines = (
        with_ranks(histogram(points, "temperature"), "temperature")
        .groupBy(*DEVICE_KEY)
        .agg(*named_columns(baseline=percentile("temperature", 50)))
    )
    preceding_points = (
        f"coalesce(sum(points) {over(DEVICE_KEY, 'reading_day', EARLIER_ROWS)}, 0)"
    )
    chunk_assignments = (
        points.groupBy(*DEVICE_DAY)
        .agg(*named_columns(points="count(*)"))
        .join(baselines, DEVICE_KEY)
        .selectExpr(
            *DEVICE_DAY, "baseline", f"{preceding_points} DIV {chunk_points} AS chunk"
        )
        .selectExpr(
            "*",
            f"nullif(lead(chunk) {over(DEVICE_KEY, 'reading_day')}, chunk) AS next_chunk",
        )
    )
    return (
        points.join(chunk_assignments, list(DEVICE_DAY))
        .selectExpr("*", "CAST(temperature AS BIGINT) - baseline AS off_by")
        .groupBy(*DEVICE_KEY, "chunk", "baseline")
        .agg(
            *named_columns(
                next_chunk="max(next_chunk)",
                series="sort_array(collect_list(struct(epoch_s, off_by)))",
            )
        )
        .selectExpr(
            "* EXCEPT (series)", "series.epoch_s AS seconds", "series.off_by AS offsets"
        )
    )
