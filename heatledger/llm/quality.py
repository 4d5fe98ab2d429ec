"""Document quality scoring with a conditional random field (CRF) over lines.

The CRF estimates the probability that each line is good from its own features and those of adjacent
lines. The length-weighted mean of these marginals is the document's share of good text, which Platt
scaling calibrates into the probability of a good label.

Labels are only available per document, and bad documents also contain good lines. A per-line model
is therefore first fitted to the document labels, weighted by line length. Lines that it scores low
in bad documents become the negative examples for training the CRF.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, broadcast

from heatledger.functions.sql_text import named_columns
from heatledger.llm import arrays
from heatledger.llm.learning import Weights, minimise, sigmoid
from heatledger.llm.line_crf import LineCrf, fit_line_crf
from heatledger.llm.line_features import LineFeatures, extract_line_features
from heatledger.llm.sampling import sample_distinct_rows
from heatledger.llm.tables import constant_table, stored
from heatledger.llm.words import CHUNK_BYTES

THRESHOLD = 0.3

_QUALITY_SCHEMA = "score double, good_share double, n_lines bigint, n_bad_lines bigint"


class QualityModel(NamedTuple):
    """The line CRF and the Platt scaling slope and intercept that map good share to score."""

    field: LineCrf
    curve: np.ndarray


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 5_000,
    max_lines: int = 100_000,
) -> QualityModel:
    """Train on a random sample of the documents whose ``quality`` in ``labels`` is 0 or 1.

    The sample has at most ``max_documents`` whole documents and ``max_lines`` lines, and only their
    features are collected. Null labels, conflicting labels and blank texts are ignored, and rows
    are deduplicated. With no training examples, every document scores 0.5.
    """
    lines, doc_labels = _sample_training_data(docs, labels, max_documents, max_lines)
    features = lines.features()
    if not len(doc_labels):
        return QualityModel(
            LineCrf(np.zeros(features.shape[1]), np.zeros((2, 2))), np.zeros(2)
        )

    doc_indices = arrays.counts_to_parent_indices(lines.counts)
    singleton_counts = np.ones_like(lines.lengths)
    sample_weights = (
        lines.lengths / np.bincount(doc_indices, lines.lengths)[doc_indices]
    )
    line_model = fit_line_crf(
        lines.traits, doc_labels[doc_indices], singleton_counts, sample_weights
    )
    line_probs = line_model.marginals(lines.traits, singleton_counts)
    min_probs = np.minimum.reduceat(
        line_probs, arrays.counts_to_offsets(lines.counts)[:-1]
    )
    is_good = doc_labels[doc_indices] | (
        (line_probs > 0.5) & (line_probs > min_probs[doc_indices])
    )
    crf = fit_line_crf(features, is_good, lines.counts)
    shares = _compute_good_shares(lines, crf.marginals(features, lines.counts))
    return QualityModel(crf, _fit_platt_scaling(shares, doc_labels))


def predict_quality(text: Column | str, model: QualityModel) -> Column:
    """Return a struct column of ``score``, ``good_share``, ``n_lines`` and ``n_bad_lines``.

    Null or blank text has no lines and a ``good_share`` of 0.
    """

    @arrow_udf(_QUALITY_SCHEMA)
    def score_texts(texts: pa.Array) -> pa.Array:
        chunks = [*arrays.chunk_slices(arrays.byte_lengths(texts), CHUNK_BYTES)] or [
            slice(0)
        ]
        return pa.concat_arrays(
            [
                _score_documents(extract_line_features(texts[chunk]), model)
                for chunk in chunks
            ]
        )

    return score_texts(text)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and quality metrics for every row, including duplicates and null ids."""
    scored = docs.select("doc_id", predict_quality("text", model).alias("verdict"))
    return scored.select("doc_id", "verdict.*")


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Keep the rows of ``docs`` that score at least ``threshold``. Requires no shuffle."""
    return docs.filter(predict_quality("text", model)["score"] >= threshold)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_documents: int, max_lines: int
) -> tuple[LineFeatures, np.ndarray]:
    @arrow_udf("traits array<float>, lengths array<bigint>")
    def extract_features(texts: pa.Array) -> pa.Array:
        chunks = [*arrays.chunk_slices(arrays.byte_lengths(texts), CHUNK_BYTES)] or [
            slice(0)
        ]
        features, lengths, counts = map(
            np.concatenate,
            zip(*(extract_line_features(texts[chunk]) for chunk in chunks)),
        )
        return arrays.struct_array(
            traits=arrays.list_array(features.ravel(), counts * features.shape[1]),
            lengths=arrays.list_array(lengths, counts),
        )

    consistent_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(*named_columns(quality="min(quality)", highest="max(quality)"))
        .filter("quality = highest")
    )
    texts = docs.selectExpr("doc_id", "xxhash64(doc_id, text) AS key", "text")
    line_count_sql = r"octet_length(text) - octet_length(replace(text, '\n', '')) + 1"
    doc_sizes = texts.selectExpr("doc_id", "key", f"{line_count_sql} AS n_lines").join(
        consistent_labels, "doc_id"
    )
    doc_sizes = stored(
        doc_sizes.select("key", "quality", "n_lines"), "labelled-sizes"
    ).dropna()
    selected, remaining_lines = [], max_lines
    for key, label, n_lines in sample_distinct_rows(
        doc_sizes, max_documents, "key"
    ).collect():
        if n_lines <= remaining_lines:
            selected.append((key, int(label)))
            remaining_lines -= n_lines
    sample_labels = broadcast(
        constant_table(docs.sparkSession, selected, "key bigint, quality bigint")
    )
    with_features = (
        texts.join(sample_labels, "key")
        .dropDuplicates(["key"])
        .withColumn("own", extract_features("text"))
    )
    sample = with_features.select("key", "quality", "own.*").toArrow().sort_by("key")

    lengths, counts = arrays.flatten_lists(sample["lengths"])
    n_features = extract_line_features(pa.array([], pa.string())).traits.shape[1]
    features = arrays.flatten_lists(sample["traits"])[0].reshape(-1, n_features)
    return (
        LineFeatures(features, lengths, counts[counts > 0]),
        sample["quality"].to_numpy()[counts > 0],
    )


def _compute_good_shares(lines: LineFeatures, marginals: np.ndarray) -> np.ndarray:
    doc_indices = arrays.counts_to_parent_indices(lines.counts)
    n_docs = len(lines.counts)
    good_lengths = np.bincount(doc_indices, marginals * lines.lengths, n_docs)
    return good_lengths / np.maximum(np.bincount(doc_indices, lines.lengths, n_docs), 1)


def _fit_platt_scaling(shares: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit Platt scaling. Label smoothing keeps the parameters finite for separable classes."""
    n_good = labels.sum()
    n_bad = len(labels) - labels.sum()
    targets = np.where(labels, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2))
    inputs = np.column_stack([shares - 0.5, np.ones_like(shares)])

    def compute_gradient(weights: Weights) -> Weights:
        return {"curve": (sigmoid(inputs @ weights["curve"]) - targets) @ inputs}

    return minimise(compute_gradient, {"curve": np.zeros(2)}, steps=400, rate=0.5)[
        "curve"
    ]


def _score_documents(lines: LineFeatures, model: QualityModel) -> pa.StructArray:
    marginals = model.field.marginals(lines.features(), lines.counts)
    shares, (slope, intercept) = _compute_good_shares(lines, marginals), model.curve
    bad_line_doc_indices = arrays.counts_to_parent_indices(lines.counts)[
        marginals < 0.5
    ]
    return arrays.struct_array(
        score=sigmoid(slope * (shares - 0.5) + intercept),
        good_share=shares,
        n_lines=lines.counts,
        n_bad_lines=np.bincount(bad_line_doc_indices, minlength=len(shares)),
    )
