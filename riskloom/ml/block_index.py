"""Index a block's rows by feature slot, so that evaluating a split reads only the slots it needs.

Frequently set slots are stored as dense columns of bins. Sparse slots are stored as posting lists
of the rows that set them.
"""

import sys
from itertools import pairwise

import numpy as np
from pyspark import cloudpickle

from riskloom.ml.tree_nodes import BINS

INDEX_SCHEMA = "zeros long, ones long, common binary, columns binary, cells binary, postings binary"

# Row indices within a block must fit in a uint16.
ROWS_PER_BLOCK = 2**16
COMMON_SHARE = 1 / 8

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def build_index_columns(
    labels: np.ndarray, slots: np.ndarray, bins: np.ndarray
) -> dict:
    """Build the ``INDEX_SCHEMA`` columns for rows sorted by label. Posting lists omit bin 0."""
    is_nonzero = bins != 0
    num_slots = int(slots.max()) + 1
    row_ids = np.arange(len(labels), dtype=np.uint16).repeat(bins.shape[1])[
        is_nonzero.ravel()
    ]
    slots, bins = slots[is_nonzero], bins[is_nonzero]
    dense_slots = np.flatnonzero(np.bincount(slots) > COMMON_SHARE * len(labels))

    # Entries for all sparse slots go into one extra column, which is discarded.
    columns = np.zeros((len(dense_slots) + 1, len(labels)), np.uint8)
    column_offsets = np.full(num_slots, columns[:-1].size)
    column_offsets[dense_slots] = np.arange(len(dense_slots)) * len(labels)
    flat_indices = column_offsets.take(slots) + row_ids
    columns.ravel()[flat_indices] = bins

    sparse = np.flatnonzero(flat_indices >= columns[:-1].size)
    keys = (slots[sparse].astype(np.intp) * 2 + labels[row_ids[sparse]]) * BINS + bins[
        sparse
    ]
    key_order = keys.astype(np.min_scalar_type(2 * num_slots * BINS)).argsort(
        kind="stable"
    )
    key_counts = np.bincount(keys)
    num_positives = int(np.count_nonzero(labels))
    distinct_keys = np.flatnonzero(key_counts)
    return {
        "zeros": len(labels) - num_positives,
        "ones": num_positives,
        "common": dense_slots.astype(np.int64).tobytes(),
        "columns": columns[:-1].tobytes(),
        "cells": np.array(
            [distinct_keys, key_counts[distinct_keys]], np.int64
        ).tobytes(),
        "postings": row_ids[sparse[key_order]].tobytes(),
    }


class BlockIndex:
    """A stored block's dense columns, and its posting lists keyed by slot, label and bin."""

    def __init__(self, block: dict, vector_size: int):
        self.zeros = block["zeros"]
        self.size = block["zeros"] + block["ones"]
        columns = np.frombuffer(block["columns"], np.uint8).reshape(-1, self.size)
        self._columns = dict(
            zip(np.frombuffer(block["common"], np.int64).tolist(), columns)
        )
        keys, key_counts = np.frombuffer(block["cells"], np.int64).reshape(2, -1)
        row_ids = np.frombuffer(block["postings"], np.uint16).astype(np.intp)
        hist_indices = (keys % (2 * BINS)).astype(np.uint8).repeat(key_counts)
        self._sizes = np.bincount(keys // (2 * BINS), key_counts, vector_size).astype(
            np.intp
        )
        slices = [
            slice(*bounds) for bounds in pairwise([0, *self._sizes.cumsum().tolist()])
        ]
        self._rows = [row_ids[s] for s in slices]
        self._cells = [hist_indices[s] for s in slices]
        self._above: dict[tuple[int, int], np.ndarray] = {}

    def above(self, slot: int, threshold: int) -> np.ndarray:
        """Return a packed bitmap of the rows whose bin in ``slot`` exceeds ``threshold``."""
        if (slot, threshold) not in self._above:
            if slot in self._columns:
                mask = self._columns[slot] > threshold
            else:
                mask = np.zeros(self.size, bool)
                mask[self._rows[slot]] = self._cells[slot] & (BINS - 1) > threshold
            self._above[slot, threshold] = np.packbits(mask)
        return self._above[slot, threshold]

    def add_counts(
        self,
        counts: np.ndarray,
        row_mask: np.ndarray,
        weights: np.ndarray,
        slots: list[int],
    ) -> None:
        """Add the weights of rows selected by ``row_mask`` to ``counts``, by slot, label and bin.

        Bin 0 accumulates the label total; ``finalise_counts`` later subtracts the other bins.
        """
        selected = row_mask.nonzero()[0]
        row_weights = weights.take(selected).astype(float)
        num_negatives = selected.searchsorted(self.zeros)
        counts[:, :, 0] += (
            row_weights[:num_negatives].sum(),
            row_weights[num_negatives:].sum(),
        )
        for i, slot in enumerate(slots):
            if slot in self._columns:
                hist_indices = self._columns[slot].take(selected)
                hist_indices[num_negatives:] += BINS
                counts[i, :, 1:] += np.bincount(
                    hist_indices, row_weights, 2 * BINS
                ).reshape(2, BINS)[:, 1:]

        row_ids = np.concatenate([self._rows[slot] for slot in slots])
        hist_indices = np.concatenate([self._cells[slot] for slot in slots])
        matches = row_mask.take(row_ids).nonzero()[0]
        slot_positions = self._sizes.take(slots).cumsum().searchsorted(matches, "right")
        flat_indices = slot_positions * (2 * BINS) + hist_indices.take(matches)
        sparse_counts = np.bincount(
            flat_indices, weights.take(row_ids.take(matches)), counts.size
        )
        counts += sparse_counts.reshape(counts.shape)


def finalise_counts(counts: np.ndarray) -> np.ndarray:
    """Return the ``add_counts`` histogram indexed by label, slot and bin, with bin 0 corrected."""
    counts = counts.swapaxes(0, 1).copy()
    counts[..., 0] -= counts[..., 1:].sum(axis=2)
    return counts
