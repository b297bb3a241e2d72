"""Histograms for large tree nodes are computed from slot-indexed blocks without unpacking rows."""

import numpy as np
import pyarrow as pa
import pytest

from riskloom.ml.binned_rows import Binning, iter_blocks
from riskloom.ml.block_index import BlockIndex, finalise_counts
from riskloom.ml.tree_nodes import BINS, ROOT, Tree


@pytest.mark.parametrize("size", [40, 3000])
def test_block_counts_and_splits_match_unpacked_rows(size, monkeypatch):
    monkeypatch.setattr("riskloom.ml.binned_rows.ROWS_PER_BLOCK", 700)
    rng = np.random.default_rng(3)
    binning = Binning([[-1.0, 0.0, 1.0]], 4, size)
    slots = [[1 + i % 2, int(rng.integers(3, size))][: i % 3] for i in range(1000)]
    rows = pa.table(
        {
            "label": rng.integers(0, 2, 1000),
            "numbers": rng.normal(size=(1000, 1)).tolist(),
            "slots": slots,
            "slot_values": [
                rng.choice([0, 0.3, 1, 1], len(row_slots)).tolist()
                for row_slots in slots
            ],
            "draws": rng.random((1000, 1)).tolist(),
        }
    )
    packed = pa.Table.from_batches(binning.pack(rows.to_batches(300))).combine_chunks()
    indexes = [BlockIndex(block, size) for block in iter_blocks(packed.to_batches())]
    assert [index.size for index in indexes] == [700, 300]

    for i, index in enumerate(indexes):
        sample, _ = binning.unpack(packed.slice(i, 1))
        node_mask = rng.random(index.size) < 0.5
        candidates = rng.permutation(size).tolist()
        counts = np.zeros((size, 2, BINS))
        expected = np.zeros((2, size, BINS))
        index.add_counts(counts, node_mask, sample.weights, candidates)
        for position, slot in enumerate(candidates):
            np.add.at(
                expected,
                (sample.labels, position, sample.bins[slot]),
                sample.weights * node_mask,
            )
            for threshold in (0, 2, 20):
                assert np.array_equal(
                    index.above(slot, threshold),
                    np.packbits(sample.bins[slot] > threshold),
                )
        assert np.array_equal(finalise_counts(counts), expected)


def test_merging_duplicate_rows_produces_the_same_tree():
    rng = np.random.default_rng(5)
    binning = Binning([[-1.0, 0.0, 1.0]], 2, 3)
    numeric_features = rng.normal(size=(6000, 1))
    slots = rng.integers(1, 3, (6000, 1))
    rows = pa.table(
        {
            "label": (
                numeric_features[:, 0] + slots[:, 0] > rng.normal(1.5, size=6000)
            ).astype(int),
            "numbers": numeric_features.tolist(),
            "slots": slots.tolist(),
            "slot_values": [[1.0]] * 6000,
            "draws": rng.choice(
                [0.1, 0.5, 1 - 2**-53], (6000, 1), p=[0.1, 0.1, 0.8]
            ).tolist(),
        }
    )
    unmerged, merged = (
        binning.unpack(
            pa.Table.from_batches(binning.pack(rows.to_batches(2500), merge_duplicates))
        )
        for merge_duplicates in (False, True)
    )
    assert len(merged[0].labels) < len(unmerged[0].labels) / 10
    assert merged[0].weights.sum() == unmerged[0].weights.sum()
    tree = Tree(0, 3, 30, 42)
    assert len(tree.grow(ROOT, *unmerged)) > 1
    assert tree.grow(ROOT, *merged) == tree.grow(ROOT, *unmerged)
