"""Long-term topic archive stored as JSON Lines files, partitioned by arrival day."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from heatledger.operators.rows import with_arrival_day
from heatledger.schemas import MESSAGES
from heatledger.sources.files import Folder
from heatledger.sources.tables import appending

# Spark's default timestamp format would truncate arrival times to milliseconds.
_FORMAT = {
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timeZone": "UTC",
    "lineSep": "\n",
}


@dataclass(frozen=True)
class Archive:
    """Stores messages verbatim so they can be replayed after broker retention expires."""

    path: str

    def forward(self, messages: DataFrame) -> None:
        """Append messages partitioned by arrival day, writing one file per task and day."""
        dated_df = with_arrival_day(messages)
        appending(dated_df).partitionBy("arrival_day").options(**_FORMAT).json(
            self.path
        )

    def forwarded(self, spark: SparkSession) -> DataFrame:
        """Read the archived messages with their ``arrival_day``, failing on malformed records."""
        Folder(spark, self.path).create()
        reader = spark.read.schema(f"{MESSAGES}, arrival_day date")
        return reader.options(mode="FAILFAST", **_FORMAT).json(self.path)
