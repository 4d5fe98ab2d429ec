"""Tests that best-fit packing places every token exactly once, subject to conflict constraints."""

from collections import Counter, defaultdict
from pathlib import Path
from random import Random

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from heatledger.llm import tokens
from heatledger.llm.packing import best_fit, pack_best_fit
from heatledger.llm.tokens import default_vocabulary, build_encoding, token_count
from tests.llm.samples import documents, random_prose, table
from tests.support import assert_same_rows, to_sorted_tuples

ITEMS_SCHEMA = "doc_id bigint, n_tokens int, source string, cluster bigint"
ATTRIBUTE_VALUES = st.none() | st.integers(0, 4)


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.integers(1, 10), ATTRIBUTE_VALUES, ATTRIBUTE_VALUES), max_size=40
    )
)
def test_assigns_each_item_to_fullest_compatible_bin(items):
    bins = []
    for item, placement in zip(items, best_fit(items, 10), strict=True):
        bins += [] if bins and not bins[-1] else [[]]
        candidates = [
            (-sum(other[0] for other in bin_items), bin_index)
            for bin_index, bin_items in enumerate(bins)
            if sum(other[0] for other in bin_items) + item[0] <= 10
            and not any(
                None is not item[i] == other[i] for other in bin_items for i in (1, 2)
            )
        ]
        neg_load, bin_index = min(candidates)
        assert placement == (bin_index, -neg_load)
        bins[bin_index].append(item)


def test_packs_every_token_once_without_conflicts(spark):
    rng = Random(1)
    sources = ["hot"] * 10 + [f"s{i}" for i in range(20)]
    rows = [(i, rng.randint(1, 130), rng.choice(sources), i % 400) for i in range(1500)]
    rows += [rows[0]] * 30
    rows += [(2000, 25_001, "s1", None), (None, 7, None, None), (2001, 7, None, None)]
    no_token_rows = [(3000, 0, "s1", 1), (3001, None, "s1", 1), (3002, -4, "s1", 1)]
    packed = pack_best_fit(
        table(spark, rows + no_token_rows, ITEMS_SCHEMA), 100, shard_pieces=500
    )
    chunks = packed.collect()

    expected = [
        (i, start, min(100, n - start))
        for i, n, *_ in rows
        for start in range(0, n, 100)
    ]
    assert Counter((c.doc_id, c.token_start, c.n_tokens) for c in chunks) == Counter(
        expected
    )
    sequences = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk.sequence_start):
        sequence = sequences[chunk.sequence_id]
        assert (
            chunk.sequence_start
            == sum(c.n_tokens for c in sequence)
            <= 100 - chunk.n_tokens
        )
        for column in ("source", "cluster"):
            assert chunk[column] is None or chunk[column] not in [
                c[column] for c in sequence
            ]
        sequence.append(chunk)
    assert sum(chunk.n_tokens for chunk in chunks) > 0.97 * 100 * len(sequences)
    assert_same_rows(
        pack_best_fit(table(spark, rows[::-1], ITEMS_SCHEMA), 100, 500), chunks
    )


def test_empty_input_returns_no_sequences(spark):
    assert to_sorted_tuples(pack_best_fit(table(spark, [], ITEMS_SCHEMA))) == []


def test_token_counts_match_tokenizer(spark):
    rng = Random(2)
    edge_cases = ["".join(rng.choices("ab 's\n\t  é7!😀", k=60)) for _ in range(200)]
    texts = [None, "", " ", "<|endoftext|>", random_prose(rng, 3000), *edge_cases]
    encoding = build_encoding(Path(default_vocabulary()).read_bytes())
    expected = [
        (i, len(encoding.encode_ordinary(text or ""))) for i, text in enumerate(texts)
    ]
    actual = documents(spark, enumerate(texts)).select("doc_id", token_count("text"))
    assert_same_rows(actual, expected)


def test_cache_misses_are_batched_and_eviction_preserves_counts(monkeypatch):
    monkeypatch.setattr(tokens, "_REMEMBERED_WORDS", 50)
    encoding = build_encoding(Path(default_vocabulary()).read_bytes())
    encode, calls = encoding.encode_ordinary, []
    monkeypatch.setattr(
        encoding, "encode_ordinary", lambda t: calls.append(t) or encode(t)
    )
    cache = tokens._TokenCountCache(encoding)

    def assert_counts_match(words):
        expected = [len(encode(word.decode(errors="replace"))) for word in words]
        assert cache.of(pa.array(words, pa.binary())).tolist() == expected

    inner_words = [
        f" {gap}é{i}'s".encode() for i in range(100) for gap in ("", " ", "\n")
    ]
    assert_counts_match([b"first", *inner_words, b" last\n"])
    assert len(calls) == 3
    # The invalid UTF-8 is deliberate, synthetic test data.
    assert_counts_match([*inner_words[::-1], b" \xff\xfe!"])
    assert_counts_match([])
