"""Resample a corpus to target domain weights when documents can belong to multiple domains.

A naive Bayes classifier, trained on a labelled table, gives each document a posterior over the
domains. Projected gradient descent then fits a sampling rate for every document, so that each
domain's expected token count meets its target. Everything runs as native Spark expressions; each
gradient step is a single aggregation that returns one value per domain.
"""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    expr,
    get,
    least,
    lit,
    struct,
)

from heatledger.functions.sql_text import named_columns
from heatledger.llm.sampling import uniform
from heatledger.llm.tables import stored
from heatledger.operators.skew import broadcast_if_small

# Words are hashed into NUM_FEATURES features. Both limits bound the size of the broadcast model.
NUM_FEATURES = 2**16
MAX_DOMAINS = 128

_WORDS = r"split(replace(replace(replace(text, '\n', ' '), '\t', ' '), '\r', ' '), ' ')"
_FEATURE_INDEX = f"if(word != '', pmod(xxhash64(word), {NUM_FEATURES}), NULL)"
_CHECKPOINT_INTERVAL = 8

# A domain is off target if its error exceeds this fraction of the mixture's total tokens.
_OFF_TARGET_THRESHOLD = 1e-3

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class DomainModel:
    """A naive Bayes model: domains, log priors, and per-domain log likelihoods by ``feature``."""

    domains: Sequence[str | None]
    priors: Sequence[float]
    likelihoods: DataFrame


def train_domain_model(labelled: DataFrame, max_examples: int = 20_000) -> DomainModel:
    """Train on a random sample of about ``max_examples`` rows of ``text`` and ``domain``.

    The sample is stratified equally across domains and deduplicated. Rows with a null are ignored.
    If no rows remain, the model has the single domain None.
    """
    examples = labelled.selectExpr("text", "string(domain) AS domain").dropna()
    sizes = dict(
        sorted(examples.groupBy("domain").count().limit(MAX_DOMAINS + 1).collect())
    )
    if len(sizes) > MAX_DOMAINS:
        raise ValueError(f"at most {MAX_DOMAINS} domains can be mixed")
    sizes = sizes or {None: 1}
    domain_index = (
        array_position(lit(list(sizes)).cast("array<string>"), col("domain")) - 1
    )
    sample_fractions = lit(
        [max_examples / len(sizes) / size for size in sizes.values()]
    )
    counts = stored(
        examples.select("text", domain_index.alias("number"))
        .filter(
            expr(uniform("text")) < get(sample_fractions, col("number").cast("int"))
        )
        .distinct()
        .selectExpr("number", f"explode({_WORDS}) AS word")
        .filter("word != ''")
        .groupBy(*named_columns(feature=_FEATURE_INDEX))
        .agg(
            *named_columns(
                counts=_array_sql("count_if(number = {0})", range(len(sizes)))
            )
        ),
        "word-counts",
    )
    vocab_size, *totals = counts.selectExpr(
        "count(*)", *(f"ifnull(sum(counts[{d}]), 0)" for d in range(len(sizes)))
    ).first()
    smoothed = _array_sql(
        "ln((counts[{0}] + 1) / {1}D)",
        range(len(sizes)),
        [t + vocab_size for t in totals],
    )
    priors = [math.log(size / sum(sizes.values())) for size in sizes.values()]
    return DomainModel(
        list(sizes), priors, counts.selectExpr("feature", f"{smoothed} AS evidence")
    )


def compute_domain_posteriors(docs: DataFrame, model: DomainModel) -> DataFrame:
    """Compute ``n_rows``, ``n_tokens`` and ``posteriors`` per ``doc_id`` and text hash ``variant``.

    Tokens are words. Log likelihoods are divided by the square root of the token count, since words
    are not independent and plain naive Bayes is overconfident. Null or blank text gets the priors.
    """
    domains = range(len(model.domains))
    words = docs.selectExpr("doc_id", "xxhash64(text) AS variant", "text").selectExpr(
        "doc_id", "variant", f"posexplode_outer({_WORDS}) AS (place, word)"
    )
    logits = _array_sql(
        "{1}D + evidence[{0}] / n_rows / sqrt(greatest(n_tokens, 1))",
        domains,
        model.priors,
    )
    return (
        words.selectExpr("*", f"{_FEATURE_INDEX} AS feature")
        .join(broadcast(model.likelihoods), "feature", "left")
        .groupBy("doc_id", "variant")
        .agg(
            *named_columns(
                n_rows="count_if(ifnull(place, 0) = 0)",
                n_words="count(feature)",
                evidence=_array_sql("ifnull(sum(evidence[{0}]), 0)", domains),
            )
        )
        .selectExpr("*", "n_words DIV n_rows AS n_tokens")
        .selectExpr("*", f"{logits} AS logits")
        .selectExpr("*", "transform(logits, x -> exp(x - array_max(logits))) AS odds")
        .selectExpr(
            "doc_id",
            "variant",
            "n_rows",
            "n_tokens",
            "transform(odds, x -> x / aggregate(odds, 0D, (total, y) -> total + y)) AS posteriors",
        )
    )


def fit_mixing_rates(
    docs: DataFrame,
    model: DomainModel,
    weights: Mapping[str, float] | None = None,
    total_tokens: float | None = None,
    max_rate: float = math.inf,
    max_steps: int = 64,
    tolerance: float = 1e-4,
    seed: int = 0,
) -> DataFrame:
    """Return :func:`compute_domain_posteriors` plus a fitted ``rate`` and sampled ``n_copies``.

    ``weights`` are relative: uniform by default, and 0 for any domain missing from the mapping.
    ``total_tokens`` is the mixture size and defaults to the corpus token count. Rates are
    non-negative, with no upper bound unless ``max_rate`` is set. Infeasible targets are approximated
    by least squares. Fitting stops when no domain's expected tokens change by more than
    ``tolerance`` times the total, or after ``max_steps``. If the result is off target, a warning
    logs each domain's expected and target token counts.

    Duplicate rows count as one document, whose rate applies to each of them. A null id is treated
    like any other id. A document without words has rate 0.
    """
    shares = [
        1.0 if weights is None else weights.get(domain, 0.0) for domain in model.domains
    ]
    if min(shares) < 0 or not sum(shares):
        raise ValueError(
            f"weights must be positive for some of {model.domains}, never negative"
        )
    posteriors = stored(compute_domain_posteriors(docs, model), "posteriors")
    available = _expected_tokens(posteriors.withColumn("rate", lit(1.0)), len(shares))
    total = sum(available) if total_tokens is None else total_tokens
    targets = [total * share / sum(shares) for share in shares]

    rates = posteriors.withColumn(
        "rate", lit(min(total / max(sum(available), 1), max_rate))
    )
    previous = [math.inf] * len(shares)
    for step in range(1, max_steps + 1):
        expected = _expected_tokens(rates, len(shares))
        if (
            max(abs(curr - prev) for curr, prev in zip(expected, previous))
            <= tolerance * total
        ):
            break
        # Normalize each domain's error by its token mass so that a full step cannot overshoot.
        errors = [
            (e - t) / max(mass, 1) for e, t, mass in zip(expected, targets, available)
        ]
        gradient = " + ".join(
            f"posteriors[{d}] * {e:.12f}D" for d, e in enumerate(errors)
        )
        new_rate = least(
            expr(f"greatest(rate - ({gradient}), 0D)"), lit(float(max_rate))
        )
        rates, previous = rates.withColumn("rate", new_rate), expected
        if step % _CHECKPOINT_INTERVAL == 0:
            rates = stored(rates, "rates")
    else:
        expected = _expected_tokens(rates, len(shares))
    if (
        max(abs(e - t) for e, t in zip(expected, targets))
        > _OFF_TARGET_THRESHOLD * total
    ):
        details = (
            f"{d}: {e:.0f} of {t:.0f}"
            for d, e, t in zip(model.domains, expected, targets)
        )
        log.warning("the mixture misses its target tokens (%s)", ", ".join(details))
    return rates.withColumn("rate", expr("if(n_tokens > 0, rate, 0D)")).selectExpr(
        "*", f"floor(n_rows * rate + {uniform(f'doc_id, variant, {seed}')}) AS n_copies"
    )


def resample(docs: DataFrame, rates: DataFrame) -> DataFrame:
    """Replicate each row of ``docs`` according to ``n_copies`` from :func:`fit_mixing_rates`.

    Copies are split evenly, with rounding, across rows that have the same id and text.
    """
    copies = rates.selectExpr(
        "doc_id", "variant", "int(round(n_copies / n_rows)) AS each"
    )
    copies = broadcast_if_small(copies.filter("each > 0"))
    rows = docs.select(struct("*").alias("row"))
    condition = expr("row.doc_id <=> doc_id AND xxhash64(row.text) = variant")
    return (
        rows.join(copies, condition)
        .selectExpr("row", "explode(sequence(1, each))")
        .select("row.*")
    )


def _expected_tokens(rates: DataFrame, n_domains: int) -> list[float]:
    totals = _array_sql(
        "ifnull(sum(rate * n_rows * n_tokens * posteriors[{0}]), 0)", range(n_domains)
    )
    return rates.selectExpr(totals).first()[0]


def _array_sql(template: str, *arguments: Sequence) -> str:
    return f"array({', '.join(template.format(*values) for values in zip(*arguments))})"
