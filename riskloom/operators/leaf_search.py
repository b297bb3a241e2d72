"""In-memory nearest-neighbour search for a bounded set of query points against one leaf."""

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

QUERIES_PER_BLOCK = 64

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def nearest_in_leaf(
    queries: pa.Table,
    leaf: pa.Table,
    k: int,
    squared_radii: np.ndarray | float = np.inf,
) -> pa.Array:
    """Return each query point's ``k`` nearest neighbours in the leaf, with squared distances.

    Excludes the point itself and neighbours beyond the query's entry in ``squared_radii``.
    """
    leaf = leaf.sort_by("position")
    query_numbers = _to_dimension_major(queries["numbers"])
    leaf_numbers = _to_dimension_major(leaf["numbers"])
    query_slots = _to_dimension_major(queries["slots"])
    leaf_slots = _to_dimension_major(leaf["slots"])
    query_positions = queries["position"].to_numpy()
    leaf_positions = leaf["position"].to_numpy()

    indices = np.empty((len(queries), k), np.int64)
    distances = np.empty((len(queries), k))
    for start in range(0, len(queries), QUERIES_PER_BLOCK):
        block = slice(start, start + QUERIES_PER_BLOCK)
        is_self = query_positions[block, None] == leaf_positions
        slot_mismatches = np.zeros(is_self.shape, np.int16)
        for query_values, leaf_values in zip(query_slots, leaf_slots):
            slot_mismatches += query_values[block, None] != leaf_values
        squared_distances = 2.0 * slot_mismatches
        for query_values, leaf_values in zip(query_numbers, leaf_numbers):
            squared_distances += np.square(query_values[block, None] - leaf_values)
        squared_distances[is_self] = np.inf
        indices[block] = np.argpartition(squared_distances, k - 1, axis=1)[:, :k]
        distances[block] = np.take_along_axis(squared_distances, indices[block], axis=1)

    in_radius = ~(distances > np.reshape(squared_radii, (-1, 1)))
    neighbours = pa.StructArray.from_arrays(
        [
            pa.array(distances[in_radius]),
            leaf["id"].combine_chunks().take(indices[in_radius]),
        ],
        names=["squared", "neighbour_id"],
    )
    offsets = np.append(0, in_radius.sum(axis=1).cumsum()).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, neighbours)


def _to_dimension_major(vectors: pa.ChunkedArray) -> np.ndarray:
    values = vectors.combine_chunks().flatten().to_numpy()
    return np.ascontiguousarray(values.reshape(len(vectors), -1).T)
