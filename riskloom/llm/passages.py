"""Content-based sharding, so that repeats of a given length can be detected within each shard.

A window's anchor is its minimizer (the n-gram with the lowest hash), so identical windows have the
same anchor regardless of position. Consecutive windows with the same anchor form a passage. Only
passages whose anchor occurs more than once can contain a repeat; these are extracted and
deduplicated before the shuffle. A shard contains all passages for a set of anchors, and therefore
every occurrence of its windows.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    flatten,
    inline,
    lit,
    struct,
    xxhash64,
)

from riskloom.llm.execution import Columns, map_chunks, map_partitions, store
from riskloom.llm.texts import (
    Bytes,
    Words,
    as_lists,
    iter_chunk_slices,
    hash_ngrams,
    list_offsets,
    lengths_to_offsets,
    offsets_to_segment_ids,
    ranges,
    run_starts,
)
from riskloom.operators.lookups import drop_matching, keep_matching
from riskloom.scratch import new_intermediate_path, short_lived_intermediates

# Key that identifies and orders texts: the id (nulls last), plus a hash in case of duplicate ids.
TEXT_KEY = ["text_id", "text_hash"]
POSITION_SCHEMA = "text_id long, text_hash long, start int"
MAX_ID = 2**63 - 1

POSITION_MASK = np.uint64(2**32 - 1)
PIECES_PER_RESPLIT = 6


class Passages(NamedTuple):
    """Runs of windows in a chunk of texts. ``periodic`` marks runs in which the anchor repeats."""

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    periodic: np.ndarray


@dataclass(frozen=True)
class Sharding:
    """Sharding settings for windows of ``length`` words or bytes. Only ``length`` affects results.

    To limit skew, an anchor with more than ``crowd`` distinct passages is split using
    progressively longer anchors.
    """

    units: type[Words] | type[Bytes]
    length: int
    anchor_length: int
    shard_bytes: int
    crowd: int = 2000

    def __post_init__(self):
        if self.length < 2 or not 0 < self.anchor_length <= self.length:
            raise ValueError("a window has to hold two units at least, and its anchor")

    def finer(self) -> "Sharding":
        """Return a copy with longer anchors, so that fewer distinct windows share an anchor."""
        slack = (self.length - self.anchor_length) // PIECES_PER_RESPLIT
        return replace(self, anchor_length=self.length - slack)

    def cut(self, units: Words | Bytes) -> Passages:
        """Group all windows of the given texts into passages of bounded length."""
        ngrams_per_window = self.length - self.anchor_length + 1
        ngrams = hash_ngrams(units.hashes(), self.anchor_length)
        minimizers = (ngrams & ~POSITION_MASK) | np.arange(len(ngrams), dtype=np.uint64)
        covered = 1
        while covered < ngrams_per_window:
            step = min(covered, ngrams_per_window - covered)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            covered = covered + step

        counts = np.maximum(np.diff(units.offsets) - self.length + 1, 0)
        window_offsets = lengths_to_offsets(counts)
        anchor_positions = (
            minimizers[ranges(units.offsets[:-1], counts)] & POSITION_MASK
        ).view(np.int64)
        anchors = ngrams[anchor_positions].view(np.int64)
        text_indices = offsets_to_segment_ids(window_offsets)

        runs = run_starts(text_indices, anchors)
        passages_per_run = -(-np.diff(runs, append=len(anchors)) // ngrams_per_window)
        first_windows = np.repeat(runs, passages_per_run) + ngrams_per_window * ranges(
            np.zeros_like(passages_per_run), passages_per_run
        )
        window_counts = np.diff(first_windows, append=len(anchors))
        periodic = (
            anchor_positions[first_windows]
            != anchor_positions[first_windows + window_counts - 1]
        )
        starts = first_windows - window_offsets[text_indices[first_windows]]
        return Passages(
            text_indices[first_windows],
            starts,
            window_counts,
            anchors[first_windows],
            periodic,
        )

    def content(
        self, units: Words | Bytes, starts: np.ndarray, window_counts: np.ndarray
    ) -> pa.Array:
        """Return each passage's text, given its start offset in the chunk and its window count."""
        lengths = window_counts + self.length - 1
        return units.joined(ranges(starts, lengths), lengths_to_offsets(lengths))


class Shard(NamedTuple):
    """Concatenated passages, each terminated by 0, with words or bytes encoded as integers from 1.

    ``windows`` holds the window start offsets, with identical windows in corpus order.
    ``copies`` holds the number of identical passages that each window represents.
    """

    symbols: np.ndarray
    windows: np.ndarray
    copies: np.ndarray


def remove_repeats(
    docs: DataFrame, sharding: Sharding, is_repeated: Callable[[Shard], np.ndarray]
) -> DataFrame:
    """Return doc_id, n_units, n_removed, the removed ``spans`` and the ``kept`` text for each row.

    ``is_repeated`` classifies the windows in the first occurrence of each distinct passage.
    Windows in later occurrences are always repeats.
    """
    spark = docs.sparkSession
    texts = docs.select(
        "doc_id",
        coalesce(col("doc_id").cast("long"), lit(MAX_ID)).alias("text_id"),
        xxhash64("text").alias("text_hash"),
        "text",
    )
    boundaries_path = new_intermediate_path(spark)
    with short_lived_intermediates(spark):
        candidates = _find_candidate_passages(texts.drop("doc_id"), sharding)
        distinct = _distinct_passages(
            texts.drop("doc_id").join(candidates, TEXT_KEY), sharding
        )
        non_repeated = map_partitions(
            distinct.repartition("anchor").sortWithinPartitions(
                "anchor", *TEXT_KEY, "start"
            ),
            partial(_find_non_repeated_runs, sharding, is_repeated),
            f"{POSITION_SCHEMA}, windows int",
        )
        runs = (
            candidates.select(*TEXT_KEY, inline("passages"))
            .drop("anchor")
            .unionByName(non_repeated)
        )
        endpoints = array("start", col("start") + col("windows"))
        boundaries = runs.groupBy(*TEXT_KEY).agg(
            flatten(collect_list(endpoints)).alias("ends")
        )
        boundaries = store(boundaries, boundaries_path)

    return map_chunks(
        texts.join(boundaries, TEXT_KEY, "left").select("doc_id", "text", "ends"),
        partial(_remove_spans, sharding),
        "doc_id long, n_units long, n_removed long, spans array<struct<start: long, end: long>>,"
        f" kept {sharding.units.sql_type}",
    )


def _find_candidate_passages(texts: DataFrame, sharding: Sharding) -> DataFrame:
    """Collect each text's passages whose anchor occurs more than once, omitting texts with none."""

    def locate_passages(chunk: pa.RecordBatch) -> Columns:
        chunk_passages = sharding.cut(sharding.units(chunk["text"]))
        return (
            *(chunk[name].take(chunk_passages.text) for name in TEXT_KEY),
            *chunk_passages[1:],
        )

    schema = f"{POSITION_SCHEMA}, windows int, anchor long, periodic boolean"
    passages = store(
        map_chunks(texts, locate_passages, schema, sharding.shard_bytes // 2)
    )
    occurrences = count("*") + count_if("periodic")
    repeated_anchors = (
        passages.groupBy("anchor")
        .agg(occurrences.alias("n"))
        .filter("n > 1")
        .select("anchor")
    )
    return store(
        keep_matching(passages, ["anchor"], store(repeated_anchors))
        .groupBy(*TEXT_KEY)
        .agg(collect_set(struct("start", "windows", "anchor")).alias("passages"))
    )


def _distinct_passages(suspects: DataFrame, sharding: Sharding) -> DataFrame:
    """Deduplicate passages, keeping their first position and count, and split skewed anchors."""
    schema = (
        f"{POSITION_SCHEMA}, anchor long, copies long, text {sharding.units.sql_type}"
    )
    passages = map_chunks(suspects, partial(_extract_passages, sharding), schema)
    unskewed_parts = []
    while True:
        first_position = F.min(struct(*TEXT_KEY, "start")).alias("first")
        distinct = store(
            passages.groupBy("anchor", "text")
            .agg(first_position, F.sum("copies").alias("copies"))
            .select("first.*", "anchor", "copies", "text")
        )
        anchor_counts = distinct.groupBy("anchor").count()
        skewed_anchors = store(
            anchor_counts.filter(col("count") > sharding.crowd).select("anchor")
        )
        if sharding.anchor_length == sharding.length or skewed_anchors.isEmpty():
            return reduce(DataFrame.unionByName, unskewed_parts, distinct)
        unskewed_parts.append(drop_matching(distinct, ["anchor"], skewed_anchors))
        sharding = sharding.finer()
        skewed_passages = keep_matching(distinct, ["anchor"], skewed_anchors)
        passages = map_chunks(
            skewed_passages, partial(_resplit_passages, sharding), schema
        )


def _extract_passages(sharding: Sharding, chunk: pa.RecordBatch) -> Columns:
    units = sharding.units(chunk["text"])
    text_indices = offsets_to_segment_ids(list_offsets(chunk["passages"]))
    starts, window_counts, anchors = (
        field.to_numpy() for field in chunk["passages"].flatten().flatten()
    )
    content = sharding.content(
        units, units.offsets[text_indices] + starts, window_counts
    )
    keys = (chunk[name].take(text_indices) for name in TEXT_KEY)
    return *keys, starts, anchors, np.ones(len(starts), np.int64), content


def _resplit_passages(sharding: Sharding, chunk: pa.RecordBatch) -> Columns:
    units = sharding.units(chunk["text"])
    passages = sharding.cut(units)
    content = sharding.content(
        units, units.offsets[passages.text] + passages.start, passages.windows
    )
    *keys, starts, copies = (
        chunk.select([*TEXT_KEY, "start", "copies"]).take(passages.text).columns
    )
    return *keys, starts.to_numpy() + passages.start, passages.anchor, copies, content


def _iter_shards(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch passages sorted by anchor into shards, keeping each anchor's passages together."""
    buffer = None
    for batch in batches:
        buffer = batch if buffer is None else pa.concat_batches([buffer, batch])
        anchors, offset = buffer["anchor"].to_numpy(), 0
        for chunk_slice in iter_chunk_slices(buffer["text"], size):
            if (
                chunk_slice.start
                and (end := np.searchsorted(anchors, anchors[chunk_slice.start]))
                > offset
            ):
                yield buffer[offset:end]
                offset = end
        buffer = buffer[offset:]
    if buffer is not None and len(buffer):
        yield buffer


def _find_non_repeated_runs(
    sharding: Sharding,
    is_repeated: Callable[[Shard], np.ndarray],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    """Yield the runs of candidate windows that are not repeats."""
    for passages in _iter_shards(batches, sharding.shard_bytes):
        units = sharding.units(passages["text"])
        counts = np.diff(units.offsets) - sharding.length + 1
        passage_indices, local_offsets = offsets_to_segment_ids(
            lengths_to_offsets(counts)
        ), ranges(np.zeros_like(counts), counts)
        window_starts = units.offsets[passage_indices] + passage_indices + local_offsets
        symbols = np.insert(units.values.astype(np.int32) + 1, units.offsets[1:], 0)
        repeated = is_repeated(
            Shard(
                symbols, window_starts, passages["copies"].to_numpy()[passage_indices]
            )
        )

        runs = run_starts(passage_indices, repeated)
        lengths, runs = (
            np.diff(runs, append=len(passage_indices))[~repeated[runs]],
            runs[~repeated[runs]],
        )
        *keys, starts = (
            passages[name].take(passage_indices[runs]) for name in (*TEXT_KEY, "start")
        )
        yield *keys, starts.to_numpy() + local_offsets[runs], lengths


def _remove_spans(sharding: Sharding, chunk: pa.RecordBatch) -> Columns:
    units = sharding.units(chunk["text"])
    text_starts = units.offsets[offsets_to_segment_ids(list_offsets(chunk["ends"]))]
    endpoints = text_starts + chunk["ends"].flatten().to_numpy()
    # Non-repeated runs lie within candidate runs, so endpoints with odd counts delimit the repeats.
    endpoints, counts = np.unique(endpoints, return_counts=True)
    starts, stops = endpoints[counts % 2 == 1].reshape(-1, 2).T
    stops = stops + sharding.length - 1
    text_indices = np.searchsorted(units.offsets, starts, side="right") - 1

    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > stops[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    starts = starts[is_boundary[:-1]]
    text_indices = text_indices[is_boundary[:-1]]
    stops = stops[is_boundary[1:]]
    span_offsets = np.searchsorted(text_indices, np.arange(len(chunk) + 1))
    cumulative_removed = lengths_to_offsets(stops - starts)[span_offsets]
    spans = pa.StructArray.from_arrays(
        [starts - units.offsets[text_indices], stops - units.offsets[text_indices]],
        ["start", "end"],
    )

    retained_starts = np.append(0, stops)
    retained_indices = ranges(
        retained_starts, np.append(starts, units.offsets[-1]) - retained_starts
    )
    return (
        chunk["doc_id"],
        np.diff(units.offsets),
        np.diff(cumulative_removed),
        as_lists(span_offsets, spans),
        units.joined(retained_indices, units.offsets - cumulative_removed),
    )
