"""A compressed FM-index over a single shard, with vectorized multi-pattern search."""

import numpy as np

from riskloom.llm.suffix_sorting import sort_to_depth
from riskloom.llm.texts import lengths_to_offsets

LOW_BIT_MASKS = (np.uint64(1) << np.arange(64, dtype=np.uint64)) - np.uint64(1)


class WaveletTree:
    """A wavelet tree that stores a sequence within two bits per symbol of its entropy.

    The sequence must contain at least two distinct symbols. Each node splits its symbol range in
    half by frequency, so frequent symbols have short paths. A node's id is the first symbol in its
    right subtree; 0 marks a leaf.
    """

    def __init__(self, symbols: np.ndarray):
        self.smaller = cum_counts = lengths_to_offsets(np.bincount(symbols))
        self.children = np.zeros(2 * len(cum_counts), np.int32)
        self.starts = np.zeros(len(cum_counts), np.int64)

        low, high, slots = np.array([[0], [len(cum_counts) - 1], [0]])
        levels, bit_offset = [], 0
        while len(low):
            counts = cum_counts[high] - cum_counts[low]
            nodes = np.searchsorted(cum_counts, cum_counts[low] + counts // 2).clip(
                low + 1, high - 1
            )
            self.children[slots], self.starts[nodes] = (
                nodes,
                bit_offset + lengths_to_offsets(counts)[:-1],
            )
            is_right = symbols >= np.repeat(nodes.astype(symbols.dtype), counts)
            levels.append(is_right)
            bit_offset += len(is_right)

            low = np.append(low, nodes)
            high = np.append(nodes, high)
            is_internal = high - low > 1
            symbols = np.append(symbols.compress(~is_right), symbols.compress(is_right))
            symbols = symbols[
                np.repeat(is_internal, cum_counts[high] - cum_counts[low])
            ]
            low = low[is_internal]
            high = high[is_internal]
            slots = np.append(2 * nodes, 2 * nodes + 1)[is_internal]

        packed = np.packbits(np.concatenate(levels), bitorder="little")
        self.bits = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self.ones_by_word = lengths_to_offsets(np.bitwise_count(self.bits)).astype(
            np.int32
        )
        self.ones_by_node = self._ones_before(self.starts)

    def _ones_before(self, positions: np.ndarray) -> np.ndarray:
        word_indices = positions >> 6
        partial_counts = np.bitwise_count(
            self.bits[word_indices] & LOW_BIT_MASKS[positions & 63]
        )
        return self.ones_by_word[word_indices] + partial_counts

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before each position in its column of ``positions``."""
        ranks = np.empty_like(positions)
        pending = np.arange(len(symbols))
        nodes = np.full(len(symbols), self.children[0])
        while len(pending):
            ones = self._ones_before(self.starts.take(nodes) + positions)
            ones -= self.ones_by_node.take(nodes)
            is_right = symbols >= nodes
            positions = np.where(is_right, ones, positions - ones)
            nodes = self.children.take(2 * nodes + is_right)
            if len(at_leaf := np.flatnonzero(nodes == 0)):
                ranks[:, pending[at_leaf]] = positions[:, at_leaf]
                internal = np.flatnonzero(nodes)
                pending = pending[internal]
                symbols = symbols[internal]
                nodes = nodes[internal]
                positions = positions.take(internal, axis=1)
        return ranks


class FMIndex:
    """An FM-index over 0-terminated passages, for patterns of up to ``max_length`` symbols.

    Only the Burrows-Wheeler transform is stored, not the text or its suffix array.
    """

    def __init__(self, symbols: np.ndarray, max_length: int):
        self.longest = max_length
        self.transform = WaveletTree(symbols[sort_to_depth(symbols, max_length) - 1])

    def matching_statistics(
        self, stream: np.ndarray, ends: np.ndarray, occurrences: int = 1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the length and first BWT row of the longest match at each exclusive end offset.

        Uses backward search. A match is a substring of ``stream``, no longer than ``self.longest``,
        that appears in the index at least ``occurrences`` times. Matches of the same length are
        equal if and only if their rows are equal.
        """
        cum_counts = self.transform.smaller
        stream = np.append(0, np.where(stream < len(cum_counts) - 1, stream, 0))
        lengths, rows = np.zeros((2, len(ends)), np.int64)
        active = np.arange(len(ends))
        bounds = np.repeat([[0], [cum_counts[-1]]], len(ends), axis=1)
        for match_length in range(self.longest):
            symbols = stream[ends[active] - match_length]
            bounds = cum_counts[symbols] + self.transform.rank(symbols, bounds)
            extended = np.flatnonzero(
                (bounds[1] - bounds[0] >= occurrences) & (symbols > 0)
            )
            active = active[extended]
            bounds = bounds.take(extended, axis=1)
            lengths[active], rows[active] = match_length + 1, bounds[0]
        return lengths, rows
