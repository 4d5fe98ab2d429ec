"""Builders for small test DataFrames. All text, vectors and conversation turns are synthetic."""

from __future__ import annotations

from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "ba de fi go ku la me ni on pra que ri sto tu ver wé xo yü zen th".split()

# Column names that the operators use internally.
CLASHING_NAMES = (
    "block body cell code component count data draw each family kept node number own owner "
    "paragraph place rank rate row row_key score spans square start variant verdict word words"
).split()


def table(spark: SparkSession, rows: list[tuple], schema_ddl: str) -> DataFrame:
    """Build a multi-partition DataFrame with extra columns to expose column name collisions."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    records = [dict(zip(schema.names, row)) for row in rows]
    df = spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(3)
    extra_columns = [name for name in CLASHING_NAMES if name not in schema.names]
    return df.withColumns(dict.fromkeys(extra_columns, lit("x")))


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows."""
    return table(spark, list(rows), "doc_id bigint, text string")


def embeddings(spark: SparkSession, rows, element_type: str = "double") -> DataFrame:
    """Build a DataFrame from (vec_id, embedding) rows."""
    return table(spark, list(rows), f"vec_id bigint, embedding array<{element_type}>")


def words(rng: Random, count: int, syllables=SYLLABLES) -> list[str]:
    return ["".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(count)]


def random_sentence(rng: Random) -> str:
    return " ".join(words(rng, rng.randint(5, 14))).capitalize() + "."


def random_prose(rng: Random, n_lines: int = 3) -> str:
    return "\n".join(
        " ".join(random_sentence(rng) for _ in range(3)) for _ in range(n_lines)
    )


def mutate_words(rng: Random, original: list[str], n_changes: int) -> list[str]:
    """Return a copy of ``original`` with ``n_changes`` words replaced at random."""
    mutated = list(original)
    for index, word in zip(
        rng.sample(range(len(mutated)), n_changes), words(rng, n_changes)
    ):
        mutated[index] = word
    return mutated
