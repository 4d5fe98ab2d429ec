"""SparkSession setup for running the jobs from the command line or a script."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession


def build_session(
    name: str = "heatledger",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session. The deployment sets cluster size, memory and checkpoint directory.

    Job results do not depend on these settings, including the session time zone.
    """
    builder = SparkSession.builder.appName(name).config(
        map={
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.session.timeZone": "UTC",
            "spark.sql.adaptive.enabled": "true",
            "spark.sql.adaptive.skewJoin.enabled": "true",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
            # Decoding costs far more than opening a file, so give small row groups their own tasks.
            "spark.sql.files.openCostInBytes": "512k",
            "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
            **(settings or {}),
        }
    )
    return (builder.master(master) if master else builder).getOrCreate()
