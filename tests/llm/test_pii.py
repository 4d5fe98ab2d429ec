"""Tests for PII patterns, the LSTM-CRF and its windowing. All addresses, numbers and keys are synthetic."""

import itertools
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heatledger.llm import lstm_crf
from heatledger.llm.pii import find_personal_data, redact_personal_data, train_pii_model
from heatledger.llm.pii_examples import inject_synthetic_values
from heatledger.llm.pii_patterns import Span, find_pattern_spans
from heatledger.llm.pii_tagger import CORE, predict_spans
from tests.llm import brute_force
from tests.llm.samples import documents, random_prose
from tests.support import assert_same_rows, get_physical_plan, to_sorted_tuples

FRAGMENTS = [
    *"a_@.+-( é1",
    "25",
    "256",
    "0007",
    "4111 1111 1111 1111",
    "1.2.3.4",
    "x@y.z",
    "+49 3",
]
SECRET = "9c1f04be77a3d25e6b80f1c4a9d3e7025b6c8d1f"


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(1)
    texts = [None, "", *(random_prose(rng) for _ in range(300))]
    return train_pii_model(documents(spark, enumerate(texts)))


@settings(deadline=None, database=None, max_examples=1500)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join))
def test_pattern_spans_match_brute_force(text):
    assert find_pattern_spans(text) == brute_force.pattern_spans(text)


def test_patterns_avoid_catastrophic_backtracking():
    assert (
        find_pattern_spans("a" * 10**6 + "@ " + "7" * 10**6 + ".1.1.1 +1" + "-" * 10**6)
        == []
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights = {
        k: v.astype(float) for k, v in lstm_crf.init_weights(5, 3, 2, 3, rng).items()
    }
    batch = rng.integers(5, size=(7, 4)), rng.integers(3, size=(7, 4))
    state = tuple(rng.normal(0, 0.3, (2, 2, 3, 4)))
    _, gradient, _ = lstm_crf.loss_and_gradient(weights, *batch, state)
    for name, value in weights.items():
        step = 1e-6 * rng.normal(size=value.shape)
        loss_plus, loss_minus = (
            lstm_crf.loss_and_gradient({**weights, name: value + s}, *batch, state)[0]
            for s in (step, -step)
        )
        assert loss_plus - loss_minus == pytest.approx(
            2 * (gradient[name] * step).sum(), rel=1e-4
        )


def test_viterbi_matches_exhaustive_search():
    rng = np.random.default_rng(2)
    emissions = rng.normal(size=(5, 3, 300))
    transitions = rng.normal(size=(3, 3))
    emissions[:, 0] += np.linspace(0, 7, 300)
    paths = np.array([*itertools.product(range(3), repeat=5)])
    transition_scores = transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
    path_scores = (
        emissions[np.arange(5), paths].sum(axis=1) + transition_scores[:, None]
    )
    assert (
        lstm_crf.viterbi_decode(emissions, transitions).T
        == paths[path_scores.argmax(axis=0)]
    ).all()


def test_detects_held_out_spans_without_flagging_clean_text(model):
    rng = Random(2)
    examples = [inject_synthetic_values(random_prose(rng), rng) for _ in range(150)]
    predicted_spans = predict_spans(model, [text for text, _ in examples])
    gold, predicted = (
        {
            (i, offset)
            for i, spans in enumerate(span_lists)
            for span in spans
            for offset in range(*span[1:])
        }
        for span_lists in ([spans for _, spans in examples], predicted_spans)
    )
    assert len(gold & predicted) > 0.95 * len(gold) and len(
        gold & predicted
    ) > 0.95 * len(predicted)
    clean_texts = [random_prose(rng, 20) for _ in range(100)]
    clean_texts.append(
        "On 2021-03-14 at 12:30, version 2.0 sold 1,250,000 copies (35%) for $4,500."
    )
    assert not any(predict_spans(model, clean_texts))


def test_spans_are_not_split_at_window_boundaries(model):
    filler = random_prose(Random(3), 9)
    starts = range(2 * CORE - 70, 2 * CORE + 30)
    actual = predict_spans(
        model, [f"{filler[: start - 1]} {SECRET} {filler[:99]}" for start in starts]
    )
    assert actual == [[("secret", start, start + len(SECRET))] for start in starts]


def test_handles_edge_case_rows_and_pii_at_end_of_long_text(spark, model):
    line = "😀 Write to jo@example.org or call (212) 555-0147 today."
    long_text = f"{random_prose(Random(4), 3000)}\n"
    rows = [
        (1, None),
        (2, ""),
        (3, line),
        (3, line),
        (None, line),
        (4, long_text + line),
    ]
    docs = documents(spark, rows)
    detections = find_personal_data(docs, model)
    for doc_id, spans in detections.collect():
        offset = len(long_text) * (doc_id == 4)
        expected_spans = [
            ("email", offset + 11, offset + 25, True),
            ("phone", offset + 34, offset + 48, False),
        ]
        assert spans == ([] if doc_id in (1, 2) else expected_spans)
    assert detections.count() == len(rows) and "Exchange" not in get_physical_plan(
        detections
    )

    redacted = redact_personal_data(docs, model)
    redacted_line = "😀 Write to [EMAIL] or call [PHONE] today."
    assert redacted.columns == docs.columns
    expected = [
        (doc_id, text and text.replace(line, redacted_line)) for doc_id, text in rows
    ]
    assert_same_rows(redacted.select("doc_id", "text"), expected)


def test_redaction_merges_overlapping_spans(spark, model):
    docs = documents(spark, [(1, "Ask root@10.0.0.1 now")])
    assert redact_personal_data(docs, model).first().text == "Ask [EMAIL] now"


def test_fully_redacts_short_spelled_out_and_partially_matched_values(spark):
    rng = Random(5)
    # Synthetic values. A regex pattern matches only a prefix of the last one.
    values = {"fe80::1": "ip", "jo at example dot org": "email", "10.0.0.1:8080": "ip"}
    labelled = []
    for value, kind in [*values.items()] * 400:
        prefix = f"{random_prose(rng, 1)} "
        text = f"{prefix}{value} {random_prose(rng, 1)}"
        labelled.append((text, [Span(kind, len(prefix), len(prefix) + len(value))]))
    corpus = documents(spark, enumerate(random_prose(rng) for _ in range(100)))
    model = train_pii_model(corpus, labelled, max_excerpts=400)
    context = random_prose(rng, 1)
    docs = documents(
        spark, enumerate(f"{context} {value} {context}" for value in values)
    )
    redacted = [row.text for row in sorted(redact_personal_data(docs, model).collect())]
    assert redacted == [
        f"{context} [{kind.upper()}] {context}" for kind in values.values()
    ]


def test_handles_empty_corpus(spark):
    docs = documents(spark, [])
    assert to_sorted_tuples(find_personal_data(docs, train_pii_model(docs))) == []
