"""Helpers for reading corpus tables and creating constant and intermediate tables."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit
from pyspark.sql.types import ArrayType, StructType

from heatledger.sources.tables import input_path
from heatledger.sources.workspace import materialize

ARROW_BATCH_BYTES = 2**23

_WRITE_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": str(ARROW_BATCH_BYTES),
}


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the following corpus tables from ``data_dir``.

    - ``documents``: doc_id, text, lang, source, n_chars
    - ``labels``: doc_id, quality, toxic, for a subset of the documents
    - ``embeddings``: vec_id, embedding
    - ``conversations``: conv_id, turn, role, text
    """
    return spark.read.parquet(input_path(data_dir, name))


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Materialize a DataFrame by writing it to the shared directory and reading it back.

    Upstream shuffle files are not needed after the write, so Spark is configured to delete them
    immediately rather than at a later garbage collection. Arrow batches are kept small because the
    JVM and the Python worker each hold several copies of a batch of texts.
    """
    conf = df.sparkSession.conf
    original_conf = {name: conf.get(name) for name in _WRITE_CONF}
    try:
        for name, value in _WRITE_CONF.items():
            conf.set(name, value)
        return materialize(df, purpose)
    finally:
        for name, value in original_conf.items():
            conf.set(name, value)


def constant_table(
    spark: SparkSession, rows: Iterable[Sequence], schema_ddl: str
) -> DataFrame:
    """Create a small literal DataFrame, such as model weights, that needs no Python workers."""
    schema = StructType.fromDDL(schema_ddl)
    rows_json = json.dumps([dict(zip(schema.names, row)) for row in rows])
    return spark.range(0, 1, 1, 1).select(
        inline(from_json(lit(rows_json), ArrayType(schema)))
    )


def top_n_per_key(df: DataFrame, key: str, order_by: str, n: int = 1) -> DataFrame:
    """Return the top ``n`` rows per key, numbered in a ``rank`` column.

    Spark applies the limit within each task before the shuffle, so hot keys do not cause skew.
    """
    rank_expr = f"row_number() OVER (PARTITION BY {key} ORDER BY {order_by})"
    return df.withColumn("rank", expr(rank_expr)).filter(f"rank <= {n}")
