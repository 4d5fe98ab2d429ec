"""Tests that intermediate table writes use bounded memory and restore the session config."""

import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import arrow_udf, col, get, length, lit, repeat

from heatledger.llm.tables import ARROW_BATCH_BYTES, stored

MAX_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_udf_receives_long_texts_untruncated_in_small_batches(spark):
    @arrow_udf("bigint")
    def count_batch_rows(texts: pa.Array) -> pa.Array:
        return pa.repeat(len(texts), len(texts))

    sizes = [ARROW_BATCH_BYTES // 4] * 12 + [2 * ARROW_BATCH_BYTES]
    size_col = get(lit(sizes), col("id").cast("int"))
    texts_df = spark.range(0, len(sizes), 1, 1).select(
        repeat(lit("x"), size_col).alias("text")
    )
    batch_stats_df = texts_df.select(
        length("text").alias("size"), count_batch_rows("text").alias("batch_rows")
    )
    rows = stored(batch_stats_df, "batches").collect()
    assert sorted(row.size for row in rows) == sizes
    assert max(row.batch_rows for row in rows) == 4


def test_failed_write_restores_session_config(spark):
    original_value = spark.conf.get(MAX_BATCH_BYTES_CONF)
    with pytest.raises(PySparkException, match="unwritable"):
        stored(
            spark.range(1).selectExpr("string(raise_error('unwritable')) AS text"),
            "failing",
        )
    assert spark.conf.get(MAX_BATCH_BYTES_CONF) == original_value
