"""Tests that pruning candidates before the shuffle preserves each node's top-k neighbours."""

import numpy as np
import pytest

from heatledger.llm import neighbour_lists as lists

IDS = np.arange(600)
CANDIDATES = lists.NeighbourEntries(
    IDS % 3, IDS, (IDS / 600).astype(np.float32), np.ones(600, bool)
)
EXPECTED_NEIGHBOURS = [[597, 594], [598, 595], [599, 596]]


def split_candidates(n_batches):
    return [CANDIDATES.take(indices) for indices in np.array_split(IDS, n_batches)]


@pytest.mark.parametrize("parts", [1, 7, 1000])
def test_neighbour_lists_are_independent_of_input_batch_count(parts):
    (batch,) = lists.select_top_candidates(split_candidates(parts), 2)
    assert batch["ids"].to_pylist() == EXPECTED_NEIGHBOURS


def test_preserves_top_k_when_candidates_exceed_task_buffer(monkeypatch):
    monkeypatch.setattr(lists, "_OFFERS_AT_ONCE", 250)
    batches = [*lists.select_top_candidates(split_candidates(12), 2)]
    assert len(batches) == 3
    merged = lists.NeighbourEntries.joined([*map(lists.NeighbourEntries.of, batches)])
    assert merged.best(2).as_lists()["ids"].to_pylist() == EXPECTED_NEIGHBOURS


def test_empty_input_returns_no_neighbour_lists():
    assert [*lists.select_top_candidates([CANDIDATES.take(IDS < 0)], 2)] == []
