"""Tests that fitted sampling rates meet the target weights, including for multi-domain documents."""

from collections import Counter
from random import Random

import numpy as np
import pytest

from heatledger.llm.mixing import (
    compute_domain_posteriors,
    fit_mixing_rates,
    resample,
    train_domain_model,
)
from tests.llm.samples import SYLLABLES, documents, table, words
from tests.support import get_physical_plan, to_sorted_tuples

# Three synthetic languages with disjoint syllable sets.
DOMAINS = {"a": SYLLABLES[:3], "b": SYLLABLES[3:6], "c": SYLLABLES[6:9]}
LABELLED_SCHEMA = "text string, domain string"


def make_domain_text(rng, *domains, size=20):
    return " ".join(
        word for domain in domains for word in words(rng, size, DOMAINS[domain])
    )


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    rows = [(make_domain_text(rng, domain), domain) for domain in "abc" * 60]
    return train_domain_model(
        table(spark, [*rows, rows[0], (None, "d"), ("x", None)], LABELLED_SCHEMA)
    )


def expected_tokens(rates):
    return sum(np.array(r.posteriors) * r.rate * r.n_tokens * r.n_rows for r in rates)


def test_classifies_unseen_documents_without_python_udfs(spark, model):
    rng = Random(2)
    docs = documents(
        spark, enumerate(make_domain_text(rng, domain) for domain in "abc" * 30)
    )
    posteriors = compute_domain_posteriors(docs, model)
    assert model.domains == ["a", "b", "c"]
    assert all(row.posteriors[row.doc_id % 3] > 0.99 for row in posteriors.collect())
    assert not any(
        keyword in get_physical_plan(posteriors)
        for keyword in ("Python", "Arrow", "RDD")
    )


def test_rates_meet_targets_with_soft_domain_membership(spark, model):
    rng = Random(3)
    blends = ["a"] * 6 + ["ab", "ac", "bc", "abc", "b", "c"]
    docs = documents(
        spark,
        enumerate(make_domain_text(rng, *blend, size=4) for blend in blends * 150),
    )
    fitted = fit_mixing_rates(docs, model, {"a": 1, "b": 3, "c": 4}, total_tokens=8000)
    rates = fitted.collect()
    assert sum(max(row.posteriors) < 0.9 for row in rates) > 300
    assert all(0 <= row.rate <= 4 for row in rates)
    assert expected_tokens(rates) == pytest.approx([1000, 3000, 4000], abs=10)
    assert sum(row.n_copies * row.n_tokens for row in rates) == pytest.approx(
        8000, rel=0.05
    )

    mixture = resample(docs, fitted)
    assert mixture.columns == docs.columns
    copy_counts = Counter(row.doc_id for row in mixture.collect())
    assert copy_counts == Counter({row.doc_id: row.n_copies for row in rates})


def test_handles_edge_case_rows_and_infeasible_targets(spark, model):
    rng = Random(4)
    a, b, c = (make_domain_text(rng, domain) for domain in "abc")
    rows = [
        (1, None),
        (2, ""),
        (3, " \n"),
        (4, a),
        (4, a),
        (None, a),
        (5, b),
        (6, f"{c} " * 9000),
    ]
    docs = documents(spark, rows)
    weights = {"a": 120, "b": 1000, "elsewhere": 5}
    uncapped_rates = {
        row.doc_id: row.rate
        for row in fit_mixing_rates(docs, model, weights, 1120).collect()
    }
    assert uncapped_rates == pytest.approx(
        {1: 0, 2: 0, 3: 0, 4: 2, None: 2, 5: 50, 6: 0}, abs=0.01
    )
    fitted = fit_mixing_rates(docs, model, weights, total_tokens=1120, max_rate=4)
    capped_rates = {row.doc_id: row.rate for row in fitted.collect()}
    assert capped_rates == pytest.approx(
        {1: 0, 2: 0, 3: 0, 4: 2, None: 2, 5: 4, 6: 0}, abs=0.01
    )
    assert Counter(row.doc_id for row in resample(docs, fitted).collect()) == {
        4: 4,
        None: 2,
        5: 4,
    }
    with pytest.raises(ValueError, match="weights"):
        fit_mixing_rates(docs, model, {"elsewhere": 1})


def test_upsamples_rare_domains_to_target_or_logs_warning(spark, model, caplog):
    rng = Random(5)
    docs = documents(
        spark,
        enumerate(make_domain_text(rng, domain) for domain in "a" * 84 + "bbbbcc"),
    )
    assert expected_tokens(fit_mixing_rates(docs, model).collect()) == pytest.approx(
        [600] * 3, abs=1
    )
    assert "misses its target" not in caplog.text
    fit_mixing_rates(docs, model, max_rate=4)
    assert "a: 600 of 600, b: 320 of 600, c: 160 of 600" in caplog.text


def test_handles_empty_tables(spark, model):
    assert to_sorted_tuples(fit_mixing_rates(documents(spark, []), model)) == []
    untrained = train_domain_model(table(spark, [], LABELLED_SCHEMA))
    rates = fit_mixing_rates(documents(spark, [(1, "some words")]), untrained)
    assert to_sorted_tuples(rates.select("posteriors", "rate", "n_copies")) == [
        ([1.0], 1.0, 1)
    ]
