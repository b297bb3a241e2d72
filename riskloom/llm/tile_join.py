"""Set similarity join of two bounded tiles by grouped prefixes (Bouros, Ge and Mamoulis, 2012)."""

import numpy as np
import pyarrow as pa

from riskloom.llm.texts import list_offsets, offsets_to_segment_ids

SHINGLES_PER_MATMUL = 4096


def _intersection_sizes(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """Return the matrix of pairwise intersection sizes between the left and right sets."""
    values = [side.combine_chunks().flatten().to_numpy() for side in (left, right)]
    common = np.intersect1d(*values)

    def iter_incidence_blocks(side: pa.ChunkedArray, shingles: np.ndarray):
        order = np.flatnonzero(np.isin(shingles, common))
        order = order[shingles[order].argsort()]
        rows = offsets_to_segment_ids(list_offsets(side))[order]
        columns = common.searchsorted(shingles[order])
        for start in range(0, len(common), SHINGLES_PER_MATMUL):
            width = min(SHINGLES_PER_MATMUL, len(common) - start)
            batch = slice(*np.searchsorted(columns, [start, start + width]))
            matrix = np.zeros((len(side), width), np.float32)
            matrix[rows[batch], columns[batch] - start] = 1
            yield matrix

    overlaps = np.zeros((len(left), len(right)), np.int64)
    for left_block, right_block in zip(
        *map(iter_incidence_blocks, (left, right), values)
    ):
        overlaps += (left_block @ right_block.T).astype(np.int64)
    return overlaps


def _collapse_groups(tile: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """Return one row per group, and the index of each input row's group in that table."""
    _, first_indices, inverse = np.unique(
        tile["group"].to_numpy(), return_index=True, return_inverse=True
    )
    return tile.select(["size", "prefix"]).take(first_indices), inverse


def find_similar_members(
    left: pa.Table, right: pa.Table, threshold_pct: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index pairs with a Jaccard similarity of at least ``threshold_pct`` percent.

    Group pairs are pruned by a size filter and a prefix filter, which requires a common shingle.
    Full sets are compared only for members of the remaining group pairs.
    """
    (left_groups, left_inverse), (right_groups, right_inverse) = _collapse_groups(
        left
    ), _collapse_groups(right)
    sizes = left_groups["size"].to_numpy()[:, None], right_groups["size"].to_numpy()
    group_mask = 100 * np.minimum(*sizes) >= threshold_pct * np.maximum(*sizes)
    group_mask &= _intersection_sizes(left_groups["prefix"], right_groups["prefix"]) > 0

    candidates = group_mask[np.ix_(left_inverse, right_inverse)]
    candidates &= left["node"].to_numpy()[:, None] != right["node"].to_numpy()
    rows = np.flatnonzero(candidates.any(axis=1))
    columns = np.flatnonzero(candidates.any(axis=0))
    if not len(rows):
        return rows, columns
    intersection = _intersection_sizes(
        left["shared"].take(rows), right["shared"].take(columns)
    )
    union = (
        left["size"].to_numpy()[rows, None]
        + right["size"].to_numpy()[columns]
        - intersection
    )
    matches = np.nonzero(
        candidates[np.ix_(rows, columns)]
        & (100 * intersection >= threshold_pct * union)
    )
    return rows[matches[0]], columns[matches[1]]


def spanning_links(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one edge from each non-root node to the smallest node in its connected component."""
    nodes, endpoints = np.unique([src, dst], return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        endpoints = roots[endpoints]
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots][is_non_root]
