"""Word shingle sets for distinct texts, each sorted by ascending document frequency in the corpus.

Shingles are represented by 64-bit hashes. Each shard counts its distinct shingles and shuffles the
counts to buckets as arrays rather than rows, then receives the totals for shingles that occur in at
least two texts. A shingle is therefore shuffled once per shard, however many texts contain it.
"""

import math
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, zeroifnull

from riskloom.llm.execution import Columns, map_partitions, store
from riskloom.llm.texts import (
    Words,
    as_lists,
    distinct_by_segment,
    hash_ngrams,
    list_offsets,
    lengths_to_offsets,
    ranges,
    run_starts,
)
from riskloom.operators.skew import get_shuffle_partitions

COUNTS_SCHEMA = "shard long, shingles array<long>, counts array<int>"
MAX_FREQUENCY = 2**31 - 1


def distinct_shingles(texts: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as parallel arrays of text indices and hashes.

    A non-empty text with fewer than ``length`` words is padded to produce one shingle.
    """
    words = Words(pc.ascii_lower(texts))
    counts = np.diff(words.offsets)
    padding = np.where(counts > 0, np.maximum(length - counts, 0), 0)
    hashes = np.insert(words.hashes(), np.repeat(words.offsets[1:], padding), 0)
    starts = lengths_to_offsets(counts + padding)[:-1]
    counts = np.maximum(counts + padding - length + 1, 0)
    shingles = hash_ngrams(hashes, length)[ranges(starts, counts)].view(np.int64)
    return distinct_by_segment(shingles, lengths_to_offsets(counts))


def build_ordered_sets(texts: DataFrame, length: int, shard_bytes: int) -> DataFrame:
    """Return the set ``size`` and the ``shared`` shingles, rarest first, for each ``node``.

    ``texts`` is a materialised table of node, text and bytes, with nodes numbered in row order.
    Shingles unique to one text would sort first, but are omitted as only their count is needed.
    """
    num_rows, total_bytes = texts.agg(count("*"), zeroifnull(F.sum("bytes"))).first()
    num_shards = max(1, math.ceil(total_bytes / shard_bytes))
    num_buckets = max(num_shards, get_shuffle_partitions(texts.sparkSession))
    texts = texts.selectExpr(
        f"node div {max(1, num_rows // num_shards)} AS shard", "node", "text"
    )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            shard_ids = batch["shard"].to_numpy()
            for start, end in pairwise([*run_starts(shard_ids), len(batch)]):
                yield _count_by_bucket(
                    shard_ids[start], batch["text"][start:end], length, num_buckets
                )

    counts = map_partitions(texts, count_shingles, f"bucket long, {COUNTS_SCHEMA}")
    totals = store(
        counts.groupBy("bucket").applyInArrow(_sum_bucket_counts, COUNTS_SCHEMA)
    )
    return (
        texts.groupBy("shard")
        .cogroup(totals.groupBy("shard"))
        .applyInArrow(
            lambda shard_texts, shard_totals: _sort_shingles_by_frequency(
                shard_texts, shard_totals, length
            ),
            "node long, size long, shared array<long>",
        )
    )


def _count_by_bucket(
    shard_id: int, texts: pa.Array, length: int, num_buckets: int
) -> Columns:
    shingles, counts = np.unique(
        distinct_shingles(texts, length)[1], return_counts=True
    )
    bucket_ids = (shingles >> 32) * num_buckets >> 32
    bucket_starts = run_starts(bucket_ids)
    offsets = np.append(bucket_starts, len(bucket_ids))
    shard_ids = np.full(len(bucket_starts), shard_id)
    return (
        bucket_ids[bucket_starts],
        shard_ids,
        as_lists(offsets, shingles),
        as_lists(offsets, counts),
    )


def _flatten_counts(counts: pa.Table) -> Iterator[np.ndarray]:
    return (
        counts[name].combine_chunks().flatten().to_numpy()
        for name in ("shingles", "counts")
    )


def _sum_bucket_counts(bucket: pa.Table) -> pa.Table:
    shingles, counts = _flatten_counts(bucket)
    _, shingle_ids = np.unique(shingles, return_inverse=True)
    totals = (
        np.bincount(shingle_ids, counts)
        .clip(max=MAX_FREQUENCY)
        .astype(np.int32)[shingle_ids]
    )
    is_shared = totals > 1
    offsets = lengths_to_offsets(is_shared)[list_offsets(bucket["shingles"])]
    columns = {
        "shard": bucket["shard"],
        "shingles": as_lists(offsets, shingles[is_shared]),
        "counts": as_lists(offsets, totals[is_shared]),
    }
    return pa.table(columns).filter(np.diff(offsets) > 0)


def _sort_shingles_by_frequency(
    texts: pa.Table, totals: pa.Table, length: int
) -> pa.Table:
    text_indices, shingles = distinct_shingles(texts["text"].combine_chunks(), length)
    shared_shingles, counts = _flatten_counts(totals)
    shared_shingles = shared_shingles[np.lexsort((shared_shingles, counts))]
    ranks = pc.index_in(shingles, pa.array(shared_shingles)).fill_null(-1).to_numpy()
    shared_text_indices, ranks = np.divmod(
        np.sort((text_indices * 2**32 + ranks)[ranks >= 0]), 2**32
    )
    offsets = lengths_to_offsets(np.bincount(shared_text_indices, minlength=len(texts)))
    sizes = np.bincount(text_indices, minlength=len(texts))
    columns = [texts["node"], sizes, as_lists(offsets, shared_shingles[ranks])]
    return pa.table(columns, ["node", "size", "shared"])
