"""Suffix array and longest common prefix (LCP) array construction for a single shard.

A suffix's rank is 1 plus the number of suffixes known to be smaller, so tied suffixes have the same
rank. Rank arrays end with a sentinel 0 for the empty suffix.
"""

import math

import numpy as np

from riskloom.llm.texts import lengths_to_offsets, ranges, run_starts

KEY_BITS = 63


def _break_ties(
    ranks: np.ndarray, tied: np.ndarray, keys: np.ndarray, bits: int
) -> np.ndarray:
    """Refine ``ranks`` in place by ``bits``-bit sort keys and return the suffixes still tied.

    ``tied`` must contain complete groups of equally ranked suffixes.
    """
    keys = ranks[tied] << bits | keys
    order = np.argsort(keys)
    tied, keys = tied[order], keys[order]
    runs = run_starts(keys)
    run_lengths = np.diff(runs, append=len(keys))
    old_ranks = keys[runs] >> bits
    group_starts = run_starts(old_ranks)
    rank_offsets = runs - np.repeat(
        runs[group_starts], np.diff(group_starts, append=len(runs))
    )
    ranks[tied] = np.repeat(old_ranks + rank_offsets, run_lengths)
    return tied[np.repeat(run_lengths > 1, run_lengths)]


def _refine_ranks(ranks: np.ndarray, depth: float = math.inf) -> None:
    """Refine single-symbol ranks in place until they cover at least ``depth`` symbols.

    This generalises prefix doubling: each pass multiplies the sorted prefix length.
    """
    bits = len(ranks).bit_length()
    ranks_per_key = KEY_BITS // bits - 1
    tied = np.flatnonzero(np.bincount(ranks)[ranks] > 1)
    prefix_len = 1
    while len(tied) and prefix_len < depth:
        keys = 0
        for step in range(1, ranks_per_key + 1):
            keys = keys << bits | ranks.take(tied + step * prefix_len, mode="clip")
        tied = _break_ties(ranks, tied, keys, ranks_per_key * bits)
        prefix_len = prefix_len * (ranks_per_key + 1)


def sort_to_depth(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the suffix positions sorted by at least their first ``depth`` symbols."""
    ranks = np.append(lengths_to_offsets(np.bincount(symbols))[symbols] + 1, 0)
    _refine_ranks(ranks, depth)
    return np.argsort(ranks[:-1])


def _pack_symbols(symbols: np.ndarray, max_bits: int) -> tuple[np.ndarray, int, int]:
    """Pack the leading symbols of each suffix, including the empty one, into ``max_bits`` bits.

    Returns the packed keys, the number of symbols per key and the number of bits per symbol.
    """
    bits = (int(symbols.max()) + 1).bit_length()
    width = max_bits // bits
    padded = np.pad(symbols.astype(np.int64) + 1, (0, width))
    packed = np.zeros(len(symbols) + 1, np.int64)
    for offset in range(width):
        packed <<= bits
        packed |= padded[offset : offset + len(packed)]
    return packed, width, bits


def _sort_directly(
    symbols: np.ndarray, starts: np.ndarray, prefix_lens: np.ndarray
) -> np.ndarray:
    """Sort the suffixes at ``starts``, comparing their first ``prefix_lens`` symbols directly.

    Each prefix must overlap the next selected suffix. Tied suffixes are then the same distance from
    their next selected suffixes, whose order breaks the tie.
    """
    ranks = np.append(np.ones(len(starts), np.int64), 0)
    packed, width, bits = _pack_symbols(symbols, KEY_BITS - len(ranks).bit_length())
    tied, depth = np.arange(len(starts)), 0
    while len(tied):
        keys = packed.take(starts[tied] + depth, mode="clip")
        tied = _break_ties(ranks, tied, keys, width * bits)
        depth = depth + width
        tied = tied[prefix_lens[tied] > depth]
    _refine_ranks(ranks)
    sorted_starts = np.empty_like(starts)
    sorted_starts[ranks[:-1] - 1] = starts
    return sorted_starts


def two_stage_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a non-empty sequence over a small alphabet (Itoh and Tanaka, 1999).

    Only S-type suffixes (those smaller than their successors) are sorted directly; they fill the
    tails of their first symbols' buckets. Induced sorting then scans the buckets and places each
    L-type suffix at the head of its bucket on reaching that suffix's successor.
    """
    symbols, size = symbols.astype(np.uint16), len(symbols)
    runs = run_starts(symbols)
    run_lengths = np.diff(runs, append=size)
    is_s_run = np.append(symbols[runs[1:]] > symbols[runs[:-1]], False)
    is_s_type = np.repeat(is_s_run, run_lengths)

    s_suffixes = np.flatnonzero(is_s_type)
    s_run_ends = np.repeat((runs + run_lengths)[is_s_run], run_lengths[is_s_run])
    prefix_lens = np.append(s_run_ends, size)[1:] + 1 - s_suffixes
    buckets = lengths_to_offsets(np.bincount(symbols))
    s_counts = np.bincount(symbols[s_suffixes], minlength=len(buckets) - 1)
    suffix_array = np.empty(size, np.int64)
    suffix_array[ranges(buckets[1:] - s_counts, s_counts)] = _sort_directly(
        symbols, s_suffixes, prefix_lens
    )

    heads = buckets[:-1].copy()

    def induce(successors: np.ndarray) -> None:
        l_suffixes = successors[(successors > 0) & ~is_s_type[successors - 1]] - 1
        first_symbols = symbols[l_suffixes]
        counts = np.bincount(first_symbols, minlength=len(heads))
        suffix_array[ranges(heads, counts)] = l_suffixes[
            np.argsort(first_symbols, kind="stable")
        ]
        heads[:] += counts

    induce(np.array([size]))
    for symbol in np.flatnonzero(np.diff(buckets)):
        cursor, bucket_end = buckets[symbol : symbol + 2]
        while cursor < bucket_end:
            filled_end = heads[symbol] if cursor < heads[symbol] else bucket_end
            induce(suffix_array[cursor:filled_end])
            cursor = filled_end
    return suffix_array


def build_lcp_array(symbols: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return the longest common prefix length of each suffix array entry and the previous entry.

    If an adjacent pair is another adjacent pair with their common first symbol dropped, its LCP is
    one less, so only the remaining (irreducible) pairs are compared.
    """
    size = len(symbols)
    packed, width, bits = _pack_symbols(symbols, KEY_BITS)
    previous = np.empty(size, np.int64)
    previous[suffix_array] = np.append(size, suffix_array[:-1])
    is_reducible = (np.diff(previous) == 1) & (
        symbols[:-1] == symbols.take(previous[:-1], mode="clip")
    )
    irreducible = np.flatnonzero(np.append(True, ~is_reducible))

    ends = irreducible.copy()
    prev_ends = previous[irreducible]
    pending = np.arange(len(irreducible))
    thresholds = 1 << bits * np.arange(width)
    while len(pending):
        diff_bits = packed[ends[pending]] ^ packed[prev_ends]
        ends[pending] += width - np.searchsorted(thresholds, diff_bits, side="right")
        is_equal = diff_bits == 0
        pending = pending[is_equal]
        prev_ends = prev_ends[is_equal] + width
    return (np.repeat(ends, np.diff(irreducible, append=size)) - np.arange(size))[
        suffix_array
    ]
