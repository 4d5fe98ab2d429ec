"""Tests that near-duplicate groups match a brute-force all-pairs comparison."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heatledger.llm import linkage, near_duplicates
from heatledger.llm.minhash import Banding, ParitySketches, shingle_sets, signatures
from heatledger.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.samples import documents, mutate_words, words
from tests.support import assert_same_rows, to_sorted_tuples

EDGE_CASE_TEXTS = st.lists(
    st.none() | st.text("aAbÉé\0  \t\n\x0b", max_size=40), max_size=6
)


@settings(deadline=None, database=None)
@given(EDGE_CASE_TEXTS)
def test_hashing_shingles_preserves_intersection_sizes(texts):
    hashed = [set(hashes) for hashes in shingle_sets(pa.array(texts, pa.string()), 5)]
    exact = [brute_force.shingles(text) for text in texts]
    assert [len(a & b) for a in hashed for b in hashed] == [
        len(a & b) for a in exact for b in exact
    ]


def test_sketches_give_lower_bound_on_symmetric_difference():
    rng = Random(1)
    original = words(rng, 400)
    texts = [" ".join(mutate_words(rng, original, n)[: 400 - 9 * n]) for n in range(40)]
    sketches = ParitySketches(signatures(pa.array(texts), 5, Banding()).field("sketch"))
    sets = [brute_force.shingles(text) for text in texts]
    a, b = np.triu_indices(len(texts))
    exact = np.array([len(sets[i] ^ sets[j]) for i, j in zip(a, b)])
    lower_bound = sketches.least_difference(a, b)
    assert (lower_bound <= exact).all() and lower_bound[
        exact < 60
    ].sum() > 0.85 * exact[exact < 60].sum()


def test_lsh_collision_rate_matches_banding_recall():
    rng = Random(2)
    banding = Banding(half_keys=3, rows=3)
    long_texts = [words(rng, 104) for _ in range(1500)]
    full, truncated = (
        signatures(pa.array([" ".join(text[:size]) for text in long_texts]), 5, banding)
        for size in (104, 79)
    )
    left_matches, right_matches = (
        (
            np.array(full.field(half).tolist())
            == np.array(truncated.field(half).tolist())
        ).any(axis=1)
        for half in ("left_keys", "right_keys")
    )
    assert (left_matches & right_matches).mean() == pytest.approx(
        banding.recall(0.75), abs=0.04
    )
    assert Banding().recall(0.75) > 0.9999


def test_groups_match_brute_force_on_edge_case_and_near_threshold_texts(spark):
    rng = Random(3)
    base = words(rng, 104)
    long_doc = words(rng, 150_000)
    chain = [words(rng, 200)]
    for _ in range(12):
        chain.append(mutate_words(rng, chain[-1], 4))
    texts = [
        *(None, None, "", " \n", " \n"),
        *("one two", "ONE\ttwo ", "two one", "É", "é", "a " * 9, "a " * 5),
        *map(" ".join, [base, base[:79], base[26:], long_doc, long_doc[999:], *chain]),
    ]
    texts_by_id = dict(zip(rng.sample(range(-50, 2**40), len(texts)), texts))
    rows = [*texts_by_id.items(), *list(texts_by_id.items())[4:14], (None, "one two")]
    expected = brute_force.near_duplicate_groups(texts_by_id)
    assert_same_rows(find_near_duplicate_groups(documents(spark, rows)), expected)
    assert sum(not is_canonical for *_, is_canonical in expected) == 16


def test_oversized_buckets_preserve_all_links(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_QUOTA", 2)
    monkeypatch.setattr(linkage, "LINKS_PER_TASK", 20)
    rng = Random(4)
    original = words(rng, 120)
    texts = [
        " ".join(mutate_words(rng, original, rng.randint(2, 6))) for _ in range(160)
    ]
    texts_by_id = dict(enumerate(texts + texts[:1] * 80))
    expected = brute_force.near_duplicate_groups(texts_by_id)
    actual = find_near_duplicate_groups(
        documents(spark, texts_by_id.items()), SimilarityConfig(block_rows=16)
    )
    assert_same_rows(actual, expected)
    assert 20 < sum(is_canonical for *_, is_canonical in expected) < 140


def test_deduplication_keeps_one_full_row_per_group(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (3, "x"),
        (3, "u v w x y z"),
        (4, None),
        (5, None),
    ]
    docs = documents(spark, [*rows, (None, "a b")])
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    expected = [(1, "a b"), (3, "u v w x y z"), (4, None), (5, None), (None, "a b")]
    assert_same_rows(deduplicated.select("doc_id", "text"), expected)


def test_empty_input_returns_no_groups(spark):
    assert to_sorted_tuples(find_near_duplicate_groups(documents(spark, []))) == []
