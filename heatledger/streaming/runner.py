"""Helpers for starting named, checkpointed streaming queries."""

from __future__ import annotations

import logging
import zlib
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.streaming import StreamingQuery

from heatledger.functions.sql_text import named_columns
from heatledger.operators.decode import filter_accepted
from heatledger.operators.skew import num_partitions_for_count
from heatledger.sources.keyed_table import KeyedTable
from heatledger.sources.stores import open_quarantine, quarantine_rejected
from heatledger.sources.workspace import meanwhile, short_lived_tables, staged

DEFAULT_INTERVAL = "1 minute"

# Target bytes per task for a staged or shuffled batch. Decompressed data is up to 10x larger.
TASK_BYTES = 16 * 2**20

_SHUFFLE_TASKS = "spark.sql.shuffle.partitions"
_SHUFFLE_TASK_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

BatchWriter = Callable[[DataFrame], object]

log = logging.getLogger(__name__)


def start(
    stream: DataFrame,
    write: BatchWriter,
    name: str,
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``write`` on each micro-batch. Spark commits the batch only after ``write`` returns."""

    def process_batch(batch: DataFrame, _: int) -> None:
        # Batches are cached only briefly, so skip compression. Both settings are session-scoped.
        batch.sparkSession.conf.set(
            "spark.sql.inMemoryColumnarStorage.compressed", "false"
        )
        batch.sparkSession.conf.set("spark.sql.files.maxPartitionBytes", TASK_BYTES)
        with short_lived_tables(batch.sparkSession):
            write(batch)

    trigger = (
        {"availableNow": True} if interval is None else {"processingTime": interval}
    )
    return (
        stream.writeStream.queryName(f"{name}-{zlib.crc32(checkpoint.encode()):08x}")
        .option("checkpointLocation", checkpoint)
        .outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .start()
    )


@contextmanager
def staged_and_counted(
    batch: DataFrame, checkpoint: str
) -> Iterator[tuple[DataFrame, Mapping[str, int]]]:
    """Stage a decoded batch, collecting ``rejects`` and ``total`` row counts during the write."""
    observation = Observation()
    observed_df = batch.observe(
        observation, *named_columns(rejects="count(reason)", total="count(*)")
    )
    with staged(observed_df, checkpoint) as staged_df:
        yield staged_df, observation.get


def store_or_quarantine(
    decoded: DataFrame,
    counts: Mapping[str, int],
    write: BatchWriter,
    quarantine: KeyedTable,
) -> None:
    """Call ``write`` on a staged batch's accepted messages and quarantine the rejected ones."""
    rejected_count = counts["rejects"]
    total_count = counts["total"]
    with _scale_shuffle_partitions(decoded.sparkSession, total_count):
        if not rejected_count:
            write(filter_accepted(decoded))
            return
        log.info(
            "%d of %d messages go to %s", rejected_count, total_count, quarantine.path
        )
        with meanwhile(decoded.sparkSession, quarantine_rejected, decoded, quarantine):
            write(filter_accepted(decoded))


def start_with_quarantine(
    decoded: DataFrame,
    write: BatchWriter,
    name: str,
    table: str,
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Start a query like :func:`start`, routing rejected messages to ``<table>_quarantine``."""
    quarantine = open_quarantine(decoded.sparkSession, table)

    def route_batch(batch: DataFrame) -> None:
        with staged_and_counted(batch, checkpoint) as (staged_df, counts):
            store_or_quarantine(staged_df, counts, write, quarantine)

    return start(decoded, route_batch, name, checkpoint, interval)


@contextmanager
def _scale_shuffle_partitions(
    stream_session: SparkSession, rows: int
) -> Iterator[None]:
    """Temporarily increase the shuffle partition count for large batches to bound task size.

    AQE coalesces small partitions but never splits those of a window or aggregation.
    """
    conf = stream_session.conf
    original = conf.get(_SHUFFLE_TASKS)
    if conf.get(_SHUFFLE_TASK_BYTES, None) is None:
        conf.set(_SHUFFLE_TASK_BYTES, TASK_BYTES)
    conf.set(
        _SHUFFLE_TASKS,
        max(int(original), num_partitions_for_count(stream_session, rows)),
    )
    try:
        yield
    finally:
        conf.set(_SHUFFLE_TASKS, original)
