"""Score text windows by comparing their compressed sizes under two zstandard dictionaries.

Each word is first encoded as two fixed-width codes, one for the word and one for its stem. On raw
text, matching a toxic word saves only a byte or two, which is lost in the noise of accidental
substring matches. A code either matches in full or not at all.
"""

import heapq
import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard

from riskloom.llm.texts import Words, lengths_to_offsets, ranges, run_starts

STEM_BYTES = 5
MAX_CODES_PER_WORD = 2

# Training: a code's minimum likelihood ratio between classes, and the target codes per example.
MIN_CONTRAST = 32
CODES_PER_EXAMPLE = 4


def encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated word and stem codes, and the offset of each text."""
    words = Words(texts)
    codes = np.column_stack([words.hashes(), ~words.hashes(STEM_BYTES)])
    return codes.ravel().view(np.int64), MAX_CODES_PER_WORD * words.offsets


def train_dictionary(
    codes: np.ndarray,
    example_ids: np.ndarray,
    is_target: np.ndarray,
    is_other: np.ndarray,
    max_codes: int,
) -> np.ndarray:
    """Select up to ``max_codes`` codes that compress the target class but not the other class.

    ``codes[i]`` occurs in example ``example_ids[i]``. As in zstandard's COVER trainer, selection
    greedily takes the code that covers the most examples still needing coverage, so duplicate
    examples add only a few codes. Unlike COVER, a code must also be rarer in the other class than
    chance would explain.
    """
    if not is_target.any() or not is_other.any():
        return codes[:0]
    num_examples = is_target.sum() + is_other.sum()
    prior_odds = is_target.sum() / is_other.sum()
    min_support = math.log(num_examples) / math.log(num_examples / is_target.sum())

    order = np.argsort(codes, kind="stable")
    starts, heap = run_starts(codes[order]), []
    for code, rows in zip(
        codes[order[starts]].tolist(), np.split(example_ids[order], starts)[1:]
    ):
        covered = rows[is_target[rows]]
        if len(covered) >= max(
            min_support, MIN_CONTRAST * prior_odds * (is_other[rows].sum() + 0.5)
        ):
            heap.append((-len(covered), code, covered))
    heapq.heapify(heap)

    codes_needed = np.full(len(is_target), CODES_PER_EXAMPLE)
    selected = []
    while heap and len(selected) < max_codes:
        negated_gain, code, covered = heapq.heappop(heap)
        covered = covered[codes_needed[covered] > 0]
        if len(covered) == -negated_gain:
            selected.append(code)
            codes_needed[covered] -= 1
        elif len(covered):
            heapq.heappush(heap, (-len(covered), code, covered))
    return np.array(selected, np.int64)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_GREEDY,
        min_match=6,
        hash_log=15,
        chain_log=15,
        search_log=3,
    )
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


@dataclass(frozen=True)
class DictionaryPair:
    """The toxic and ordinary dictionary contents, and the window size used for scoring."""

    toxic: bytes
    ordinary: bytes
    window_words: int

    def savings(self, texts: pa.Array) -> np.ndarray:
        """Return each text's maximum per-window byte savings (ordinary size minus toxic size).

        Windows overlap by an eighth and cover the whole text. An empty text has one empty window.
        """
        codes, offsets = encode_words(texts)
        window_size = MAX_CODES_PER_WORD * self.window_words
        stride = MAX_CODES_PER_WORD * (self.window_words - self.window_words // 8)
        last_starts = np.maximum(np.diff(offsets) - window_size, 0)
        counts = -(-last_starts // stride) + 1
        relative_starts = stride * ranges(np.zeros_like(counts), counts)
        starts = offsets[:-1].repeat(counts) + np.minimum(
            relative_starts, last_starts.repeat(counts)
        )
        ends = np.minimum(starts + window_size, offsets[1:].repeat(counts))

        toxic = _build_compressor(self.toxic)
        ordinary = _build_compressor(self.ordinary)
        windows = (
            codes[start:end].tobytes()
            for start, end in zip(starts.tolist(), ends.tolist())
        )
        bytes_saved = (
            len(ordinary.compress(data)) - len(toxic.compress(data)) for data in windows
        )
        return np.maximum.reduceat(
            np.fromiter(bytes_saved, np.int64), lengths_to_offsets(counts)[:-1]
        )
