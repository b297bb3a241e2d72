"""In-memory decision tree training: histograms and splits for a bounded set of binned rows.

Nodes are numbered as in a heap: the root is 1, and the children of ``n`` are ``2n`` and ``2n + 1``.
"""

import math
import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from operator import iadd
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

BINS = 32
ROOT = 1
NO_SLOT = -1
NODES_AT_ONCE = 128
ROWS_PER_BATCH = 4000
ROWS_WORTH_A_TALLY = 500

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class Node(NamedTuple):
    """A node's weighted label counts and split. Rows with a ``slot`` bin above ``cut`` go right."""

    zeros: float
    ones: float
    slot: int = NO_SLOT
    cut: int = 0
    gain: float = -1.0
    right_size: float = 0.0


class Level(NamedTuple):
    """A batch of ``nodes``, their row counts, and their row indices (``members``) in node order."""

    nodes: np.ndarray
    sizes: np.ndarray
    members: np.ndarray

    @classmethod
    def of(cls, node: int, members: np.ndarray) -> "Level":
        """Create a level containing a single node."""
        return cls(np.array([node]), np.array([len(members)]), members)

    def emptied(self, mask: np.ndarray) -> "Level":
        """Return a copy in which the nodes selected by ``mask`` have no rows."""
        members = self.members[(~mask).repeat(self.sizes)]
        return Level(self.nodes, np.where(mask, 0, self.sizes), members)

    def each(self, mask: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield the ID and row indices of each node selected by ``mask``."""
        ends = self.sizes.cumsum()
        for i in np.flatnonzero(mask):
            yield int(self.nodes[i]), self.members[ends[i] - self.sizes[i] : ends[i]]


class BootstrapSample(NamedTuple):
    """One tree's training rows: ``bins`` indexed by slot and row, labels and bootstrap weights.

    ``counts`` also needs ``cells`` from ``histogram_indices``, as it reads only populated slots.
    """

    bins: np.ndarray
    labels: np.ndarray
    weights: np.ndarray
    cells: np.ndarray | None = None

    def counts(self, level: Level, slots: np.ndarray) -> np.ndarray:
        """Return weighted row counts by label, node, candidate slot and bin.

        Most rows fall in bin 0, so its count is derived by subtraction.
        """
        (n_nodes, n_slots), weights = slots.shape, self.weights.take(level.members)
        slot_ranks = np.zeros((n_nodes, 2, len(self.bins)), np.min_scalar_type(n_slots))
        slot_ranks[np.arange(n_nodes)[:, None], :, slots] = np.arange(1, n_slots + 1)[
            :, None
        ]
        node_idx = np.arange(n_nodes).repeat(level.sizes)
        cells = self.cells.take(level.members, axis=0)
        groups = self.labels.take(level.members) * np.intp(n_nodes) + node_idx

        ranks = slot_ranks.take(
            cells // BINS + (node_idx * slot_ranks[0].size)[:, None]
        )
        hits = np.flatnonzero(ranks != 0)
        rows = hits // cells.shape[1]
        pairs = groups.take(rows) * n_slots + ranks.take(hits) - 1
        hit_weights = weights.take(rows)
        counts = np.bincount(
            pairs * BINS + cells.take(hits) % BINS, hit_weights, 2 * slots.size * BINS
        )
        counts = counts.astype(float, copy=False)
        totals = np.bincount(groups, weights, 2 * n_nodes).repeat(n_slots)
        counts[::BINS] += totals - np.bincount(pairs, hit_weights, 2 * slots.size)
        return counts.reshape(2, n_nodes, n_slots, BINS)

    def children(self, level: Level, splits: list[Node]) -> list[Level]:
        """Partition the rows of non-leaf nodes into left and right child levels."""
        slots, thresholds = np.array([(split.slot, split.cut) for split in splits]).T
        is_right = self._bins_in(level, slots) > thresholds.astype(np.uint8).repeat(
            level.sizes
        )
        is_internal = slots != NO_SLOT
        starts = level.sizes.cumsum() - level.sizes
        child_levels = []
        for side, mask in enumerate((~is_right, is_right)):
            sizes = np.add.reduceat(mask, starts, dtype=np.intp)
            members = level.members.compress(mask & is_internal.repeat(level.sizes))
            child_levels.append(
                Level(2 * level.nodes[is_internal] + side, sizes[is_internal], members)
            )
        return child_levels

    def _bins_in(self, level: Level, slots: np.ndarray) -> np.ndarray:
        if len(slots) == 1:
            return self.bins[slots[0]].take(level.members)
        flat_indices = (slots * self.bins.shape[1]).repeat(level.sizes)
        flat_indices += level.members
        return self.bins.take(flat_indices)


class NodeHistograms:
    """Cached histograms of all slots for large pending nodes, to avoid rescanning at every level.

    Most splits send only a few rows to one child. Only that child is counted, and its sibling's
    histogram is derived by subtraction from the parent's. ``cells`` holds each row's flat indices
    into a histogram indexed by label, slot and bin.
    """

    def __init__(self, sample: BootstrapSample, cells: np.ndarray | None = None):
        if cells is None:
            slots = np.arange(len(sample.bins))
            cells = histogram_indices(sample.labels, slots, sample.bins.T, len(slots))
        self.sample = sample._replace(cells=cells)
        self.shape = (2, len(sample.bins), BINS)
        self.cells, self.known = cells, {}

    def counts(self, level: Level, slots: np.ndarray) -> np.ndarray:
        """Compute ``BootstrapSample.counts``, using cached histograms for large nodes."""
        is_large = level.sizes >= ROWS_WORTH_A_TALLY
        counts = self.sample.counts(level.emptied(is_large), slots)
        for i, (node, members) in zip(np.flatnonzero(is_large), level.each(is_large)):
            if node not in self.known:
                self.known[node] = self._tally(members)
            node_counts = self.known[node][:, slots[i]]
            totals = self.known[node].sum(axis=(1, 2)) / self.cells.shape[1]
            node_counts[..., 0] += totals[:, None] - node_counts.sum(axis=2)
            counts[:, i] = node_counts
        return counts

    def hand_down(self, level: Level, left: Level, right: Level) -> None:
        """Replace a level's cached histograms with those of its children."""
        parent_hists = {
            node: self.known.pop(node, None) for node in level.nodes.tolist()
        }
        has_large_child = np.maximum(left.sizes, right.sizes) >= ROWS_WORTH_A_TALLY
        for siblings in zip(left.each(has_large_child), right.each(has_large_child)):
            (smaller, members), (larger, _) = sorted(
                siblings, key=lambda child: len(child[1])
            )
            smaller_hist = self._tally(members)
            parent_hist = parent_hists[larger // 2]
            self.known[larger] = np.subtract(parent_hist, smaller_hist, out=parent_hist)
            if len(members) >= ROWS_WORTH_A_TALLY:
                self.known[smaller] = smaller_hist

    def _tally(self, members: np.ndarray) -> np.ndarray:
        batches = (
            members[i : i + ROWS_PER_BATCH]
            for i in range(0, len(members), ROWS_PER_BATCH)
        )
        return reduce(iadd, map(self._tally_part, batches)).reshape(self.shape)

    def _tally_part(self, members: np.ndarray) -> np.ndarray:
        weights = (
            self.sample.weights.take(members).astype(float).repeat(self.cells.shape[1])
        )
        return np.bincount(
            self.cells.take(members, axis=0).ravel(), weights, math.prod(self.shape)
        )


def histogram_indices(
    labels: np.ndarray, slots: np.ndarray, bins: np.ndarray, n_slots: int
) -> np.ndarray:
    """Return each row's flat indices into a (label, slot, bin) histogram of ``n_slots`` slots."""
    dtype = np.min_scalar_type(2 * n_slots * BINS)
    return (labels.astype(dtype)[:, None] * n_slots + slots.astype(dtype)) * BINS + bins


@dataclass(frozen=True)
class Tree:
    """Training logic for one tree. Results do not depend on where or when a node is split."""

    number: int
    vector_size: int
    max_depth: int
    seed: int

    def candidates(self, nodes: np.ndarray) -> np.ndarray:
        """Sample ``ceil(sqrt(vector_size))`` candidate feature slots for each node."""
        seed = _splitmix64(np.array([self.seed % 2**64], np.uint64))
        states = _splitmix64(seed + (self.number << 32) + nodes.astype(np.uint64))
        hashes = _splitmix64(
            states[:, None] + np.arange(self.vector_size, dtype=np.uint64)
        )
        n_candidates = math.ceil(self.vector_size**0.5)
        slots = hashes.argpartition(n_candidates - 1, axis=1)[:, :n_candidates]
        sort_order = np.take_along_axis(hashes, slots, axis=1).argsort(axis=1)
        return np.take_along_axis(slots, sort_order, axis=1)

    def best_splits(
        self, nodes: np.ndarray, slots: np.ndarray, counts: np.ndarray
    ) -> list[Node]:
        """Return the split that most reduces each node's Gini impurity, or a leaf if none does.

        Most candidates have all of their node's rows in bin 0, so their thresholds are skipped.
        """
        neg, pos = counts[:, :, 0].sum(axis=2)
        splittable = np.nonzero(
            counts[0, ..., 0] + counts[1, ..., 0] < (neg + pos)[:, None]
        )
        left_neg, left_pos = counts[:, *splittable].cumsum(axis=2)
        left_counts = left_neg + left_pos
        right_counts = left_counts[:, -1:] - left_counts
        gains = np.square(left_pos * left_neg[:, -1:] - left_neg * left_pos[:, -1:])
        gains /= np.maximum(left_counts * right_counts, 1)
        best_bins = np.arange(len(gains)), gains.argmax(axis=1)
        split_stats = np.zeros((3, *slots.shape))
        split_stats[:, *splittable] = (
            gains[best_bins],
            best_bins[1],
            right_counts[best_bins],
        )

        best_idx = np.arange(len(nodes)), split_stats[0].argmax(axis=1)
        gain, thresholds, right_sizes = split_stats[:, *best_idx]
        gain = 2 * gain / np.maximum(neg + pos, 1) ** 2
        node_fields = (
            neg,
            pos,
            slots[best_idx],
            thresholds.astype(int),
            gain,
            right_sizes,
        )
        internal_mask = (gain > 0) & (nodes < 2**self.max_depth)
        rows = zip(
            internal_mask.tolist(), zip(*(column.tolist() for column in node_fields))
        )
        return [
            Node(*row) if is_internal else Node(*row[:2]) for is_internal, row in rows
        ]

    def grow(
        self, root: int, sample: BootstrapSample, cells: np.ndarray | None = None
    ) -> dict[int, Node]:
        """Grow the subtree under ``root`` from all the rows that reach it.

        For sparse rows it is faster to pass ``cells`` from ``histogram_indices``, which may omit
        slots in bin 0.
        """
        histograms = NodeHistograms(sample, cells)
        nodes = {}
        pending = [Level.of(root, np.flatnonzero(sample.weights))]
        while pending:
            level = pending.pop()
            slots = self.candidates(level.nodes)
            splits = self.best_splits(
                level.nodes, slots, histograms.counts(level, slots)
            )
            nodes.update(zip(level.nodes.tolist(), splits))
            left, right = sample.children(level, splits)
            histograms.hand_down(level, left, right)
            if 2 * len(left.nodes) > NODES_AT_ONCE:
                pending += left, right
            elif len(left.nodes):
                pending.append(Level(*map(np.concatenate, zip(left, right))))
        return prune_tree(nodes)


def prune_tree(nodes: dict[int, Node]) -> dict[int, Node]:
    """Merge sibling leaves that predict the same label, from the bottom up, as Spark ML does."""
    pruned = dict(nodes)
    for node in sorted(nodes, reverse=True):
        left = pruned.get(2 * node)
        right = pruned.get(2 * node + 1)
        are_leaves = left and left.slot == right.slot == NO_SLOT
        if are_leaves and (left.ones > left.zeros) == (right.ones > right.zeros):
            pruned[node] = Node(pruned[node].zeros, pruned[node].ones)
            del pruned[2 * node], pruned[2 * node + 1]
    return pruned


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Return the SplitMix64 hash of each value."""
    values = values * 0x9E3779B97F4A7C15
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)
