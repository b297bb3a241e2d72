"""Bin encoded rows and pack them into blocks that are cheap to scan repeatedly."""

import math
import sys
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

from riskloom.ml.block_index import INDEX_SCHEMA, ROWS_PER_BLOCK, build_index_columns
from riskloom.ml.tree_nodes import BINS, BootstrapSample, histogram_indices

ROWS_SCHEMA = "records binary, weights binary"
BLOCK_SCHEMA = f"{ROWS_SCHEMA}, {INDEX_SCHEMA}"
UNPACK_BATCH_ROWS = 1000

# Indicators use one bin for 0 and one for 1. The rest hold fractional values from synthetic rows.
INDICATOR_EDGES = np.linspace(0, np.nextafter(1, 0), BINS - 1)

# The number of times a row appears in a bootstrap sample is Poisson-distributed with mean 1.
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(18)])

# Cap the rows merged into one record so that their summed weights always fit in a uint8.
_MAX_MERGED_ROWS = 255 // len(_POISSON_CDF)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def quantile_edges(values: Iterable[float]) -> list[float]:
    """Return bin edges midway between distinct values, with bins as even in size as ties allow."""
    distinct, counts = np.unique(np.fromiter(values, float), return_counts=True)
    bin_ends = bin_ids = np.arange(BINS - 1)
    if len(distinct) > BINS:
        ideal_ends = np.searchsorted(
            counts.cumsum(), (bin_ids + 1) * counts.sum() / BINS
        )
        bin_ends = (
            np.minimum(
                np.maximum.accumulate(ideal_ends - bin_ids), len(distinct) - BINS
            )
            + bin_ids
        )
    bin_ends = bin_ends[bin_ends < len(distinct) - 1]
    return ((distinct[bin_ends] + distinct[bin_ends + 1]) / 2).tolist()


def iter_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[dict]:
    """Yield each stored block as a dict keyed by column name, without copying binary data."""
    for batch in batches:
        for values in zip(*map(_to_python_values, batch.columns)):
            yield dict(zip(batch.schema.names, values))


def _to_python_values(column: pa.Array) -> list:
    if pa.types.is_integer(column.type):
        return column.to_pylist()
    column = column.cast(pa.large_binary())
    _, offset_buffer, data = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, column.offset + len(column) + 1)[
        column.offset :
    ]
    return [
        memoryview(data or b"")[start:end] for start, end in pairwise(offsets.tolist())
    ]


def _merge_duplicate_rows(
    labels: np.ndarray, slots: np.ndarray, bins: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge duplicate rows and sum their weights, preserving all weighted counts.

    Synthetic rows interpolated between close neighbours usually fall into the same bins. The hash
    is only a sort key to make duplicates adjacent; rows are then compared in full.
    """
    row_bytes = np.hstack([labels[:, None], slots.view(np.uint8), bins])
    words = np.pad(row_bytes, ((0, 0), (0, -row_bytes.shape[1] % 8))).view(np.uint64)
    hash_multipliers = np.full(words.shape[1], 0x9E3779B97F4A7C15, np.uint64).cumprod()
    order = ((words ^ (words >> 32)) @ hash_multipliers).argsort()
    words = words.take(order, axis=0)
    positions = np.arange(len(order))
    is_group_start = np.append(True, (words[1:] != words[:-1]).any(axis=1))
    rank_in_group = positions - np.maximum.accumulate(positions * is_group_start)
    starts = np.flatnonzero(rank_in_group % _MAX_MERGED_ROWS == 0)
    merged_weights = np.add.reduceat(
        weights.take(order, axis=0), starts, dtype=np.uint8
    )
    input_order = order[starts].argsort()
    deduped = (
        column.take(order[starts[input_order]], axis=0)
        for column in (labels, slots, bins)
    )
    return *deduped, merged_weights.take(input_order, axis=0)


@dataclass(frozen=True)
class Binning:
    """Bin ``edges`` for each numeric feature, and the maximum number of indicators set per row."""

    edges: list[list[float]]
    most_indicators: int
    vector_size: int

    def pack(
        self, batches: Iterable[pa.RecordBatch], merge_duplicates: bool = False
    ) -> Iterator[pa.RecordBatch]:
        """Bin batches of encoded rows and pack them into blocks.

        Reads ``label``, ``numbers``, ``slots``, ``slot_values`` and uniform random ``draws``.
        ``records`` holds each row's ``histogram_indices``, and ``weights`` is indexed by tree and
        row. With ``merge_duplicates``, rows in a batch that are identical after binning share one
        record.
        """
        pending, capacity = [], ROWS_PER_BLOCK
        for binned in map(self._binned, filter(len, batches)):
            columns = _merge_duplicate_rows(*binned) if merge_duplicates else binned
            while len(columns[0]):
                pending.append(tuple(column[:capacity] for column in columns))
                columns = [column[capacity:] for column in columns]
                capacity -= len(pending[-1][0])
                if not capacity:
                    yield self._block(pending)
                    pending, capacity = [], ROWS_PER_BLOCK
        if pending:
            yield self._block(pending)

    def _binned(self, batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
        """Return labels, slots, bins and weights. Slots are padded with ``vector_size``."""
        numeric_values, indicator_slots, indicator_values, draws = (
            batch[name].flatten().to_numpy()
            for name in ("numbers", "slots", "slot_values", "draws")
        )
        num_numeric = len(self.edges)
        bins = np.zeros((len(batch), num_numeric + self.most_indicators), np.uint8)
        slots = np.full(
            bins.shape, self.vector_size, np.min_scalar_type(self.vector_size)
        )
        for slot, edges in enumerate(self.edges):
            slots[:, slot], bins[:, slot] = slot, np.searchsorted(
                edges, numeric_values[slot::num_numeric]
            )
        is_used = (
            np.arange(self.most_indicators)
            < batch["slots"].value_lengths().to_numpy()[:, None]
        )
        slots[:, num_numeric:][is_used] = indicator_slots
        bins[:, num_numeric:][is_used] = np.searchsorted(
            INDICATOR_EDGES, indicator_values
        )
        weights = np.zeros(len(draws), np.uint8)
        for cumulative_prob in _POISSON_CDF[_POISSON_CDF < draws.max()]:
            weights += draws > cumulative_prob
        labels = batch["label"].to_numpy().astype(np.uint8)
        return labels, slots, bins, weights.reshape(len(batch), -1)

    def _block(self, chunks: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        columns = list(map(np.concatenate, zip(*chunks)))
        label_order = columns[0].argsort(kind="stable")
        labels, slots, bins, weights = (
            column.take(label_order, axis=0) for column in columns
        )
        width = max(1, np.count_nonzero(slots.min(axis=0) < self.vector_size))
        slots = slots[:, :width].copy()
        bins = bins[:, :width].copy()
        records = histogram_indices(labels, slots, bins, self.vector_size + 1)
        block = {"records": records.tobytes(), "weights": weights.T.copy().tobytes()}
        return pa.RecordBatch.from_pylist(
            [block | build_index_columns(labels, slots, bins)]
        )

    def bins_of(self, indices: pa.Array, values: pa.Array) -> np.ndarray:
        """Convert sparse vectors to a dense bin matrix indexed by row and slot."""
        slots = indices.flatten().to_numpy()
        values = values.flatten().to_numpy()
        entry_bins = np.searchsorted(INDICATOR_EDGES, values)
        bins = np.zeros((len(indices), self.vector_size), np.uint8)
        for slot, edges in enumerate(self.edges):
            positions = np.flatnonzero(slots == slot)
            entry_bins[positions] = np.searchsorted(edges, values[positions])
            bins[:, slot] = np.searchsorted(edges, 0.0)
        bins[np.arange(len(bins)).repeat(indices.value_lengths().to_numpy()), slots] = (
            entry_bins
        )
        return bins

    def unpack(self, chunks: pa.Table) -> tuple[BootstrapSample, np.ndarray]:
        """Decode one tree's ``records`` and ``weights`` into a sample and its histogram indices."""
        label_stride = (self.vector_size + 1) * BINS
        dtype = np.min_scalar_type(2 * label_stride)
        weights = [
            np.frombuffer(chunk.as_buffer(), np.uint8) for chunk in chunks["weights"]
        ]
        records = [
            np.frombuffer(chunk.as_buffer(), dtype).reshape(len(chunk_weights), -1)
            for chunk, chunk_weights in zip(chunks["records"], weights)
        ]
        labels = np.concatenate([chunk[:, 0] for chunk in records]) // label_stride
        padding = (labels + 1) * label_stride - BINS
        hist_indices = padding[:, None].repeat(
            max(chunk.shape[1] for chunk in records), axis=1
        )
        start = 0
        for chunk in records:
            hist_indices[start : start + len(chunk), : chunk.shape[1]] = chunk
            start += len(chunk)

        bins = np.zeros((self.vector_size + 1, len(hist_indices)), np.uint8)
        for start in range(0, len(hist_indices), UNPACK_BATCH_ROWS):
            row_slice = slice(start, start + UNPACK_BATCH_ROWS)
            chunk = hist_indices[row_slice] - labels[row_slice, None] * label_stride
            flat_indices = (chunk // BINS).astype(np.intp) * len(hist_indices)
            flat_indices += np.arange(start, start + len(chunk))[:, None]
            bins.ravel()[flat_indices.ravel()] = chunk.ravel().astype(np.uint8) & (
                BINS - 1
            )
        return (
            BootstrapSample(bins, labels.astype(np.uint8), np.concatenate(weights)),
            hist_indices,
        )
