"""Tests that the run-length index finds longest matches and the job removes exactly the repeated bytes."""

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from heatledger.llm.anchors import AnchorHasher
from heatledger.llm.arrays import flatten_bytes
from heatledger.llm.repeated_passages import TaskSizes, remove_repeated_passages
from heatledger.llm.run_length_index import RunLengthIndex
from tests.llm import brute_force
from tests.llm.samples import documents, mutate_words, random_prose, words


def to_flat_bytes(texts):
    return flatten_bytes(pa.array(texts, pa.binary()))


def texts_strategy(alphabet: bytes):
    return st.lists(
        st.lists(st.sampled_from(alphabet), max_size=40).map(bytes), max_size=5
    )


@settings(deadline=None, database=None, max_examples=300)
@given(
    texts_strategy(b"aab\0\xff"),
    texts_strategy(b"aaabc\0"),
    st.sampled_from([3, 7, 50]),
)
def test_matching_statistics_returns_longest_matches(passages, patterns, max_length):
    index = RunLengthIndex(*to_flat_bytes(passages), max_length)
    lengths, passage_ids = index.matching_statistics(
        *to_flat_bytes(patterns + passages)
    )
    suffixes = [
        text[i : i + max_length]
        for text in patterns + passages
        for i in range(len(text))
    ]
    for suffix, length, passage_id in zip(suffixes, lengths, passage_ids, strict=True):
        assert length == 0 or suffix[:length] in passages[passage_id]
        assert length == len(suffix) or not any(
            suffix[: length + 1] in p for p in passages
        )


def test_duplicate_texts_add_at_most_two_index_runs():
    text = random_prose(Random(1), 5).encode()
    base_runs, runs_with_duplicates = (
        RunLengthIndex(*to_flat_bytes([text] * n), 50).run_count for n in (1, 100)
    )
    assert runs_with_duplicates <= base_runs + 2


@pytest.mark.parametrize("length", [16, 17, 50])
@pytest.mark.parametrize("attempt", [0, 1])
def test_equal_windows_have_equal_anchors(length, attempt):
    rng = Random(length)
    shared_bytes = bytes(rng.choices(b"ab", k=300))
    texts = [rng.randbytes(n) + shared_bytes[n:] + b"a" * (60 + n) for n in range(20)]
    data, bounds = to_flat_bytes(texts)
    starts, sizes, hashes = AnchorHasher(length, attempt).of(data, bounds)
    assert sizes.sum() == sum(len(text) - length + 1 for text in texts)
    anchor_by_window = {}
    for start, size, anchor in zip(starts, sizes, hashes):
        for offset in range(start, start + size):
            assert (
                anchor_by_window.setdefault(
                    data[offset : offset + length].tobytes(), anchor
                )
                == anchor
            )


def assert_matches_brute_force(spark, rows, *options):
    result_rows = remove_repeated_passages(
        documents(spark, rows), 50, *options
    ).collect()
    actual = [
        (r.doc_id, r.n_bytes, bytes(r.kept), [s[:2] for s in r.spans])
        for r in result_rows
    ]
    assert sorted(actual, key=repr) == sorted(
        brute_force.remove_repeated_spans(rows), key=repr
    )
    return result_rows


def test_handles_edge_case_rows_and_boundary_lengths(spark):
    rng = Random(2)
    text, other_text, long_text = (rng.randbytes(n).hex() for n in (150, 40, 100_000))
    rows = [
        *enumerate(
            [text, None, "", f"<{text[10:59]}>", f"<{text[100:150]}>", text[-30:]]
        ),
        (6, other_text + "|" + other_text),
        (7, text[-30:] + other_text[:30]),
        (8, "é" * 40),
        (9, "ũ" + "é" * 30 + "è"),
        (10, text[:50] + text[200:250]),
        (11, long_text),
        (12, long_text[65_500:65_560] + "!" + long_text[3:]),
        (13, "a" * 70_000),
        (14, "a" * 51),
        *[(15, text[::-1])] * 2,
        (15, text),
        (None, text),
        (-5, other_text[20:]),
    ]
    results_by_id = {row.doc_id: row for row in assert_matches_brute_force(spark, rows)}
    assert results_by_id[3].spans == [] and results_by_id[4].spans == [(1, 51, 0)]


def test_handles_skewed_passages_and_late_variants_with_small_tasks(spark):
    rng = Random(3)
    versions = [words(rng, 60)]
    for _ in range(90):
        versions.append(mutate_words(rng, rng.choice(versions), 1))
    texts = [" ".join(words(rng, 5) + version + words(rng, 5)) for version in versions]
    rows = list(zip(rng.sample(range(1000), 130), texts + texts[:1] * 39))
    assert_matches_brute_force(
        spark, rows, TaskSizes(anchored=4000, indexed=1500, streamed=3000)
    )


def test_anchor_hash_collisions_do_not_affect_result(spark, monkeypatch):
    original_of = AnchorHasher.of

    def hash_with_initial_collisions(self, data, bounds):
        starts, sizes, hashes = original_of(self, data, bounds)
        return starts, sizes, hashes if self.attempt > 1 else hashes & np.int64(6)

    monkeypatch.setattr(AnchorHasher, "of", hash_with_initial_collisions)
    rng = Random(4)
    texts = [random_prose(rng, 1) for _ in range(5)]
    assert_matches_brute_force(
        spark, list(enumerate(texts + [text[20:] for text in texts]))
    )


def test_handles_tables_without_repeated_passages(spark):
    assert_matches_brute_force(spark, [])
    assert_matches_brute_force(spark, [(1, random_prose(Random(5))), (2, "short")])
