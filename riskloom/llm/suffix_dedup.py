"""Byte-level removal of all copies of long duplicate substrings, using a suffix array per shard."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from riskloom.llm.passages import Shard, Sharding, remove_repeats
from riskloom.llm.suffix_sorting import build_lcp_array, two_stage_suffix_array
from riskloom.llm.texts import Bytes


def _seen_elsewhere(window: int, shard: Shard) -> np.ndarray:
    """Return a mask of the windows that occur more than once.

    Identical windows form contiguous suffix array runs with an LCP of at least ``window`` bytes.
    """
    suffix_array = two_stage_suffix_array(shard.symbols)
    run_ids = np.empty_like(suffix_array)
    run_ids[suffix_array] = np.cumsum(
        build_lcp_array(shard.symbols, suffix_array) < window
    )
    run_ids = run_ids[shard.windows]
    return np.bincount(run_ids, shard.copies)[run_ids] > 1


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = 400,
    shard_bytes: int = 2**17,
    crowd: int = Sharding.crowd,
) -> DataFrame:
    """Remove every substring of ``window`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including the first. They may overlap, but never cross document
    boundaries. Returns, for each row, doc_id, n_bytes, n_removed, the maximal removed ``spans`` of
    byte positions, and the ``kept`` bytes, which may start or end inside a multi-byte character.
    Texts are never truncated.

    Null texts are treated as empty. Ids may be null and are only passed through. Identical rows
    count as duplicates of each other. ``shard_bytes`` and ``crowd`` limit the size of each suffix
    array and do not affect the result.
    """
    sharding = Sharding(Bytes, window, max(1, 4 * window // 25), shard_bytes, crowd)
    deduplicated_df = remove_repeats(docs, sharding, partial(_seen_elsewhere, window))
    return deduplicated_df.withColumnRenamed("n_units", "n_bytes")
