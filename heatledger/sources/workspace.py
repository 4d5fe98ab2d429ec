"""Intermediate results: cached, or written to the folder named in ``spark.checkpoint.dir``."""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark import InheritableThread
from pyspark.sql import DataFrame, SparkSession

from heatledger.sources.files import Folder
from heatledger.sources.tables import write_table

STAGED_FILE_ROWS = 250_000

_temp_paths: ContextVar[list[str]] = ContextVar("short_lived")


def work_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on storage that all executors share and that survives executor loss."""
    return f"{_shared_root(spark).rstrip('/')}/{purpose}-{uuid4().hex}"


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write an intermediate result to durable storage and read it back to truncate its lineage."""
    path = work_folder(rows.sparkSession, purpose)
    _temp_paths.get([]).append(path)
    return write_table(rows, path)


@contextmanager
def short_lived_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the temporary tables that :func:`materialize` created inside the block."""
    created_paths: list[str] = []
    token = _temp_paths.set(created_paths)
    try:
        yield
    finally:
        _temp_paths.reset(token)
        for path in created_paths:
            root, _, name = path.rpartition("/")
            Folder(spark, root).remove(name)


@contextmanager
def staged(rows: DataFrame, folder: str) -> Iterator[DataFrame]:
    """Stage rows as small, temporary Parquet files under ``folder`` for reuse across writes.

    Caching would store each task's entire decompressed input as a single block. Staged files are
    redistributed across tasks, and each write reads only the columns it needs.
    """
    spark = rows.sparkSession
    name = f"staged-{uuid4().hex}"
    path = f"{folder.rstrip('/')}/{name}"
    try:
        rows.write.option("maxRecordsPerFile", STAGED_FILE_ROWS).parquet(
            path, compression="zstd"
        )
        yield spark.read.schema(rows.schema).parquet(path)
    finally:
        Folder(spark, folder).remove(name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache rows for reuse across writes. Cached blocks are recomputed after executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def meanwhile(
    spark: SparkSession, write: Callable[..., object], *args: object
) -> Iterator[None]:
    """Run ``write`` in a background thread, joined on exit. The block must not depend on it."""
    errors: list[BaseException] = []

    def run_write() -> None:
        try:
            write(*args)
        except BaseException as exc:
            errors.append(exc)

    thread = InheritableThread(run_write, session=spark)
    thread.start()
    try:
        yield
    finally:
        thread.join()
    if errors:
        raise errors[0]


def _shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="heatledger-"))
    return sc.getCheckpointDir()
