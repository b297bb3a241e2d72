"""Histograms for small nodes are built from their rows' nonzero feature slots."""

import numpy as np
import pytest

from riskloom.ml.tree_nodes import BINS, Level, BootstrapSample, NodeHistograms, Tree


def test_small_node_histograms_avoid_lookup_per_row_and_candidate(monkeypatch):
    monkeypatch.setattr(
        BootstrapSample, "_bins_in", lambda *_: pytest.fail("looked up")
    )
    rng = np.random.default_rng(4)
    bins = rng.integers(1, BINS, (50, 300), np.uint8) * (rng.random((50, 300)) < 0.1)
    sample = BootstrapSample(
        bins, rng.integers(0, 2, 300, np.uint8), rng.integers(1, 4, 300, np.uint8)
    )
    level = Level(np.array([4, 5, 7]), np.array([1, 99, 200]), rng.permutation(300))
    slots = Tree(0, 50, 30, 42).candidates(level.nodes)

    expected = np.zeros((2, *slots.shape, BINS))
    for node, row in zip(np.arange(3).repeat(level.sizes), level.members):
        for candidate_index, slot in enumerate(slots[node]):
            expected[
                sample.labels[row], node, candidate_index, bins[slot, row]
            ] += sample.weights[row]
    assert np.array_equal(NodeHistograms(sample).counts(level, slots), expected)
