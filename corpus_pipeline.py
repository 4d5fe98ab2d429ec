"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the data directory, and processes
the full output of the previous stage. All stages except the last preserve their input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from heatledger.llm import mixing, pii, quality
from heatledger.llm.near_duplicates import drop_near_duplicates
from heatledger.llm.queries import (
    build_language_domain_model,
    pack_documents,
    build_quality_model,
)
from heatledger.llm.tables import read_corpus_table, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labelled data in ``sf_dir``.

    Rows are classified by text only. Null or blank text is treated as having no good-quality lines.
    """
    return quality.drop_low_quality(docs, build_quality_model(spark, sf_dir))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest ID per cluster.

    Rows with a null ID or no words never match other rows.
    """
    return drop_near_duplicates(docs)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact PII and recompute ``n_chars``. All rows are kept, and null text stays null."""
    redacted_df = pii.redact_personal_data(docs, pii.train_pii_model(docs))
    return redacted_df.withColumn("n_chars", length("text").cast("bigint"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents so that each language has an equal share of the original word count.

    Documents without ``lang`` are sampled by their text like any other. Documents with no words
    are dropped.
    """
    return mixing.resample(
        docs, mixing.fit_mixing_rates(docs, build_language_domain_model(docs))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign every chunk of every row to a sequence; duplicate rows never share a sequence.

    Null or empty text produces no chunks, and a null source never causes a conflict.
    """
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", redact),
    ("mixing", mix_languages),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each result to storage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
