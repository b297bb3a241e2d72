"""Many texts as one flat array of words or bytes, for vectorised work inside a task."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 2**20
ROW_OVERHEAD_BYTES = 64

# The odd multipliers of the SplitMix64 generator.
GOLDEN = 0x9E3779B97F4A7C15
FIRST_MIXER = 0xBF58476D1CE4E5B9
SECOND_MIXER = 0x94D049BB133111EB


def iter_chunk_slices(values: pa.Array, size: int) -> Iterator[slice]:
    """Runs of texts or lists whose lengths, besides the first, add up to ``size`` at most."""
    measure = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    lengths = measure(values).fill_null(0).to_numpy().astype(np.int64)
    cuts = np.flatnonzero(np.diff(np.cumsum(lengths + ROW_OVERHEAD_BYTES) // size)) + 1
    return (
        slice(start, end) for start, end in pairwise([0, *cuts.tolist(), len(values)])
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where consecutive pieces of these lengths start, and where the last one ends."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """For each element, the number of the piece that holds it."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The positions of all these ranges, one range after another."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """The positions at which any of the keys differs from its previous value."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(changed)


def distinct_by_segment(
    values: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values of each piece, as its number and the value. Sorts the pieces in place."""
    for start, end in pairwise(offsets):
        values[start:end].sort()
    owners = offsets_to_segment_ids(offsets)
    distinct = run_starts(owners, values)
    return owners[distinct], values[distinct]


def as_lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """The values, cut into lists at the offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def list_offsets(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Where each list starts among the flattened values. A null list is empty."""
    return lengths_to_offsets(pc.list_value_length(lists).fill_null(0).to_numpy())


def hash_ngrams(values: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of every ``length`` consecutive values, in a logarithmic number of passes."""
    if len(values) < length:
        return np.empty(0, np.uint64)
    hashes, covered = values, 1
    for bit in f"{length:b}"[1:]:
        longer = hashes[:-covered] * np.uint64(pow(GOLDEN, covered, 2**64))
        longer += hashes[covered:]
        hashes, covered = longer, 2 * covered
        if bit == "1":
            hashes = hashes[:-1] * np.uint64(GOLDEN) + values[covered:]
            covered = covered + 1
    mixed = hashes * np.uint64(FIRST_MIXER)
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(SECOND_MIXER)
    return mixed


class Bytes:
    """The UTF-8 bytes of texts. ``offsets`` tells where each text starts; null is empty."""

    sql_type = "binary"

    def __init__(self, texts: pa.Array):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        self.values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]

    def hashes(self) -> np.ndarray:
        """A number for each byte that is the same in every task."""
        return self.values.astype(np.uint64)

    def joined(self, positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Byte strings made of the bytes at these positions, cut at the offsets."""
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(self.values[positions])]
        return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Words:
    """The words of texts, between ASCII white space, as places in ``vocabulary``. Null has none."""

    sql_type = "string"

    def __init__(self, texts: pa.Array):
        lists = pc.ascii_split_whitespace(texts.fill_null(""))
        pieces = lists.flatten()
        is_word = pc.binary_length(pieces).to_numpy() > 0
        encoded = pieces.dictionary_encode()
        self.vocabulary = encoded.dictionary
        self.values = encoded.indices.to_numpy()[is_word]
        self.offsets = lengths_to_offsets(is_word)[list_offsets(lists)]

    def hashes(self, leading_bytes: int | None = None) -> np.ndarray:
        """A 64-bit hash of each word, or of its leading bytes, that is the same in every task."""
        spellings = self.vocabulary.cast(pa.large_binary())
        if leading_bytes:
            spellings = pc.binary_slice(spellings, 0, leading_bytes)
        hashed = map(xxhash.xxh3_64_intdigest, spellings.to_numpy(zero_copy_only=False))
        return np.fromiter(hashed, np.uint64, len(spellings))[self.values]

    def joined(self, positions: np.ndarray, offsets: np.ndarray) -> pa.Array:
        """Texts made of the words at these positions with single spaces, cut at the offsets."""
        words = self.vocabulary.take(self.values[positions])
        return pc.binary_join(as_lists(offsets, words), pa.scalar(" ", words.type))
