"""Tests that line CRF inference is exact and that quality scores generalize to unseen documents."""

import itertools
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from heatledger.llm.line_crf import fit_line_crf, forward_backward
from heatledger.llm.line_features import extract_line_features
from heatledger.llm.quality import drop_low_quality, score_quality, train_quality_model
from tests.llm.samples import documents, random_prose, random_sentence, table, words
from tests.support import assert_same_rows, get_physical_plan, to_sorted_tuples

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_junk_line(rng: Random, num_words: int = 60) -> str:
    """Generate a synthetic line of low-quality text."""
    tokens = words(rng, num_words)
    all_caps = "!! ".join(tokens).upper()
    repeated_word = " ".join(tokens[:1] * num_words)
    return rng.choice(
        [" | ".join(tokens), "### ".join(tokens), all_caps, repeated_word]
    )


def generate_labelled_documents(rng: Random, num_good: int) -> list[tuple[str, int]]:
    """Generate (text, label) pairs for good and bad documents, each starting with a clean heading."""
    good_docs = [(random_prose(rng, rng.randint(1, 5)), 1) for _ in range(num_good)]
    bad_docs = [
        (f"{generate_junk_line(rng)}\n{generate_junk_line(rng)}", 0)
        for _ in range(num_good // 3)
    ]
    return [
        (f"{random_sentence(rng)}\n{body}", label)
        for body, label in good_docs + bad_docs
    ]


@pytest.fixture(scope="module")
def model(spark):
    texts, labels = zip(
        *generate_labelled_documents(Random(1), 240),
        (None, 1),
        ("", 0),
        ("contradicted", 1),
    )
    edge_case_labels = [
        (0, None),
        (None, 1),
        (1, labels[1]),
        (len(texts) - 1, 0),
        (9999, 0),
    ]
    docs_df = documents(spark, [*enumerate(texts), (0, texts[0])])
    return train_quality_model(
        docs_df, table(spark, [*enumerate(labels), *edge_case_labels], LABELS_SCHEMA)
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(1)
    line_counts = np.array([3, 0, 1, 6])
    scores = 3 * rng.normal(size=10)
    transitions = rng.normal(size=(2, 2))
    marginals = []
    transition_counts = np.zeros((2, 2))
    for doc_scores in np.split(scores, [3, 4]):
        paths = np.array([*itertools.product((0, 1), repeat=len(doc_scores))])
        weights = np.exp(
            paths @ doc_scores + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        marginals += list(weights @ paths / weights.sum())
        np.add.at(
            transition_counts,
            (paths[:, :-1], paths[:, 1:]),
            (weights / weights.sum())[:, None],
        )
    actual = forward_backward(scores, transitions, line_counts)
    assert actual[0] == pytest.approx(marginals) and actual[1] == pytest.approx(
        transition_counts
    )


def test_transitions_resolve_lines_with_ambiguous_features():
    labels = np.repeat([0, 1] * 20, 5)
    features = np.column_stack(
        [np.ones(200), (2 * labels - 1) * (np.arange(200) % 5 != 2)]
    )
    line_counts = np.full(40, 5)
    crf = fit_line_crf(features, labels, line_counts)
    assert (crf.marginals(features, line_counts).round() == labels).all()


def test_neighbour_features_do_not_cross_document_boundaries():
    lines = extract_line_features(pa.array(["One.\n\n TWO!! \n", None, "three"]))
    current, previous, following = np.split(lines.features(), 3, axis=1)
    assert lines.counts.tolist() == [2, 0, 1]
    assert (previous[1] == current[0]).all() and (following[0] == current[1]).all()
    assert not previous[[0, 2]].any() and not following[1:].any()


def test_classifies_held_out_documents_and_counts_bad_lines(spark, model):
    texts, labels = zip(*generate_labelled_documents(Random(2), 150))
    scores = score_quality(documents(spark, enumerate(texts)), model).collect()
    assert np.mean([(row.score >= 0.3) == labels[row.doc_id] for row in scores]) >= 0.99
    assert (
        np.mean([row.n_bad_lines == 2 * (1 - labels[row.doc_id]) for row in scores])
        >= 0.95
    )


def test_all_lines_of_long_document_are_weighted_by_length(spark, model):
    rng = Random(3)
    good_text = random_prose(rng, 2000)
    bad_text = "\n".join(generate_junk_line(rng) for _ in range(2000))
    (row,) = score_quality(
        documents(spark, [(1, f"{good_text}\n{bad_text}")]), model
    ).collect()
    assert row.n_lines == 4000
    assert row.good_share == pytest.approx(
        len(good_text) / len(good_text + bad_text), abs=0.03
    )


def test_edge_case_rows_are_scored_and_filtered_without_shuffle(spark, model):
    good_text = random_prose(Random(4))
    docs_df = documents(
        spark,
        [
            (1, None),
            (2, ""),
            (3, " \n"),
            (4, good_text),
            (4, good_text),
            (None, good_text),
        ],
    )
    assert all(0 <= row.score <= 1 for row in score_quality(docs_df, model).collect())
    filtered_df = drop_low_quality(docs_df, model)
    assert_same_rows(filtered_df, to_sorted_tuples(docs_df.filter("length(text) > 2")))
    assert "Exchange" not in get_physical_plan(filtered_df)


def test_training_handles_missing_and_single_class_labels(spark):
    docs_df = documents(spark, [(i, random_prose(Random(i))) for i in range(5)])
    untrained_model = train_quality_model(
        documents(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    assert {row.score for row in score_quality(docs_df, untrained_model).collect()} == {
        0.5
    }
    assert to_sorted_tuples(score_quality(documents(spark, []), untrained_model)) == []
    positive_only_model = train_quality_model(
        docs_df, table(spark, [(0, 1), (1, 1)], LABELS_SCHEMA), max_lines=4
    )
    assert drop_low_quality(docs_df, positive_only_model).count() == 5
