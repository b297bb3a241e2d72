"""Vectorised batch scoring with trees stored as flat arrays of a few bytes per node."""

import sys
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from riskloom.ml.binned_rows import Binning
from riskloom.ml.tree_nodes import BINS, NO_SLOT

BIN_BATCH_BYTES = 4 * 2**20

# The right child is at left + 1. A leaf is its own left child, and no bin exceeds its threshold.
_NODE_DTYPE = np.dtype([("left", np.int32), ("slot_and_cut", np.uint32)])

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def make_probability_udf(
    nodes: DataFrame, binning: Binning
) -> Callable[[Column, Column], Column]:
    """Build a UDF mapping sparse vector indices and values to probabilities ``zero`` and ``one``.

    The trees are flattened on the executors and then broadcast, so each worker receives them once.
    """
    trees = _broadcast_trees(nodes)

    def predict_batch(indices: pa.Array, values: pa.Array) -> pa.Array:
        probs = np.empty((len(indices), 2))
        for row_slice, bins in _iter_binned_batches(binning, indices, values):
            probs[row_slice] = _predict_probabilities(trees.value, bins)
        return pa.StructArray.from_arrays([probs[:, 0], probs[:, 1]], ["zero", "one"])

    return arrow_udf(predict_batch, "zero double, one double")


def make_ablation_udf(
    nodes: DataFrame, binning: Binning, slot_ranges: Sequence[slice]
) -> Callable[[Column, Column], Column]:
    """Build a UDF returning P(label = 1) for a sparse vector as each slot range is set to 0."""
    trees = _broadcast_trees(nodes)
    baseline_bins = np.zeros(binning.vector_size, np.uint8)
    baseline_bins[: len(binning.edges)] = [
        np.searchsorted(edges, 0.0) for edges in binning.edges
    ]

    def score_ablations(indices: pa.Array, values: pa.Array) -> pa.Array:
        scores = np.empty((len(indices), len(slot_ranges)))
        for row_slice, bins in _iter_binned_batches(binning, indices, values):
            for i, slot_range in enumerate(slot_ranges):
                ablated_bins = bins.copy()
                ablated_bins[:, slot_range] = baseline_bins[slot_range]
                scores[row_slice, i] = _predict_probabilities(
                    trees.value, ablated_bins
                )[:, 1]
        offsets = np.arange(len(scores) + 1, dtype=np.int32) * len(slot_ranges)
        return pa.ListArray.from_arrays(offsets, scores.ravel())

    return arrow_udf(score_ablations, "array<double>")


def _broadcast_trees(nodes: DataFrame) -> Broadcast:
    flat_df = nodes.groupBy("tree").applyInArrow(
        _flatten_tree, "tree long, steps binary, votes binary"
    )
    return nodes.sparkSession.sparkContext.broadcast(
        [row[1:] for row in sorted(flat_df.collect())]
    )


def _iter_binned_batches(
    binning: Binning, indices: pa.Array, values: pa.Array
) -> Iterator[tuple[slice, np.ndarray]]:
    batch_size = max(1, BIN_BATCH_BYTES // binning.vector_size)
    for start in range(0, len(indices), batch_size):
        row_slice = slice(start, start + batch_size)
        yield row_slice, binning.bins_of(indices[row_slice], values[row_slice])


def _predict_probabilities(
    trees: list[tuple[bytes, bytes]], bins: np.ndarray
) -> np.ndarray:
    """Return both class probabilities for each row, averaged over the trees."""
    totals = np.zeros((len(bins), 2))
    for node_bytes, count_bytes in trees:
        leaves = _find_leaves(np.frombuffer(node_bytes, _NODE_DTYPE), bins)
        counts = (
            np.frombuffer(count_bytes, np.uint32).reshape(-1, 2).take(leaves, axis=0)
        )
        totals += counts / np.maximum(counts[:, :1] + 0.0 + counts[:, 1:], 1)
    return totals / (totals[:, :1] + totals[:, 1:])


def _flatten_tree(nodes: pa.Table) -> pa.Table:
    """Serialise one tree into flat arrays of nodes and leaf class counts.

    Nodes are numbered breadth-first from 0, so the k-th split has children 2k - 1 and 2k.
    """
    nodes = nodes.sort_by("node")
    slots = nodes["slot"].to_numpy()
    thresholds = nodes["cut"].to_numpy()
    flat_nodes = np.empty(len(nodes), _NODE_DTYPE)
    is_split = slots != NO_SLOT
    flat_nodes["left"] = np.where(
        is_split, 2 * is_split.cumsum() - 1, np.arange(len(nodes))
    )
    flat_nodes["slot_and_cut"] = pa.array(
        np.where(is_split, slots << 8 | thresholds, BINS), pa.uint32()
    )
    class_counts = (
        np.where(is_split, 0, nodes[name].to_numpy()) for name in ("zeros", "ones")
    )
    leaf_counts = np.column_stack(
        [pa.array(counts, pa.uint32()) for counts in class_counts]
    )
    packed = {"steps": [flat_nodes.tobytes()], "votes": [leaf_counts.tobytes()]}
    return pa.table({"tree": nodes["tree"][:1], **packed})


def _find_leaves(flat_nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Traverse the tree and return the leaf index for each row."""
    row_offsets = np.arange(0, bins.size, bins.shape[1])
    node_ids = np.zeros(len(bins), np.int32)
    while True:
        current = flat_nodes.take(node_ids)
        splits = current["slot_and_cut"].copy()
        next_ids = current["left"] + (
            bins.take(row_offsets + (splits >> 8)) > splits.astype(np.uint8)
        )
        if np.array_equal(next_ids, node_ids):
            return node_ids
        node_ids = next_ids
