"""Word-level substring deduplication that keeps first occurrences, using an FM-index per shard."""

from functools import partial

import numpy as np
from pyspark.sql import DataFrame

from riskloom.llm.fm_index import FMIndex
from riskloom.llm.passages import Shard, Sharding, remove_repeats
from riskloom.llm.texts import Words


def _seen_earlier(window: int, shard: Shard) -> np.ndarray:
    """Return a mask of the windows that duplicate an earlier window in the shard.

    Passages are queried against their own index, so a duplicate needs at least two occurrences.
    """
    index = FMIndex(shard.symbols, window)
    lengths, rows = index.matching_statistics(
        shard.symbols, shard.windows + window, occurrences=2
    )
    is_duplicate = lengths >= window
    matches = np.flatnonzero(is_duplicate)
    _, first_indices = np.unique(rows[matches], return_index=True)
    is_duplicate[matches[first_indices]] = False
    return is_duplicate


def remove_repeated_words(
    docs: DataFrame,
    window: int = 20,
    shard_bytes: int = 2**20,
    crowd: int = Sharding.crowd,
) -> DataFrame:
    """Remove every sequence of ``window`` words that also starts earlier in the corpus.

    Occurrences are ordered by ``doc_id``, then by position in the text. Returns, for each row,
    doc_id, n_words, n_removed, the removed ``spans`` of word positions, and the ``kept`` words
    joined by single spaces. Words are compared exactly, and texts are never truncated.

    Null and empty texts have no words. Null ids sort last, and different texts with the same id are
    ordered by hash. Rows with the same id and text count as one document and get the same result.
    ``shard_bytes`` and ``crowd`` limit the size of each index and do not affect the result.
    """
    sharding = Sharding(Words, window, max(1, 2 * window // 5), shard_bytes, crowd)
    deduplicated_df = remove_repeats(docs, sharding, partial(_seen_earlier, window))
    return deduplicated_df.withColumnRenamed("n_units", "n_words")
