"""Join a large, skewed table to lookup tables of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, isnotnull, lit, pmod, xxhash64

from riskloom.operators.sizes import measured_bytes
from riskloom.operators.skew import (
    BUCKET_COLUMN,
    estimate_size_bytes,
    find_skewed_groups,
)

BROADCAST_SETTING = "spark.riskloom.maxBroadcastBytes"
DEFAULT_BROADCAST_BYTES = 16 * 2**20

# A lookup's in-memory size may be this multiple of the broadcast limit. Very small lookups are
# not measured, as the check would cost a Spark job.
MEMORY_EXPANSION_FACTOR = 8
UNMEASURED_SHARE = 1 / 32

BYTES_PER_BLOOM_WORD = 16


def broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum stored size, in bytes, of a lookup that may be broadcast."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(lookup_df: DataFrame) -> bool:
    """Check whether a table is small enough to broadcast, both as stored and in memory."""
    stored_bytes = estimate_size_bytes(lookup_df)
    limit = broadcast_limit(lookup_df.sparkSession)
    if stored_bytes > limit:
        return False
    is_tiny = stored_bytes <= UNMEASURED_SHARE * limit
    return is_tiny or measured_bytes(lookup_df) <= MEMORY_EXPANSION_FACTOR * limit


def join_lookups(df: DataFrame, keys: Sequence[str], *lookups: DataFrame) -> DataFrame:
    """Left-join lookups that have at most one row per join key.

    Lookups that pass ``fits_broadcast`` are broadcast, and the rest use ``join_salted``.
    """
    keys = list(keys)
    small_lookups, large_lookups = [], []
    for lookup_df in lookups:
        (small_lookups if fits_broadcast(lookup_df) else large_lookups).append(
            lookup_df
        )
    joined_df = join_salted(df, keys, *large_lookups) if large_lookups else df
    for lookup_df in small_lookups:
        joined_df = joined_df.join(broadcast(lookup_df), keys, "left")
    return joined_df


def mark_matching(
    df: DataFrame, keys: Sequence[str], lookup_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add a column flagging rows whose key is in ``lookup_df``, which must have unique keys."""
    flags_df = lookup_df.select(*keys, lit(True).alias(flag_col))
    return join_lookups(df, keys, flags_df).withColumn(flag_col, isnotnull(flag_col))


def keep_matching(
    df: DataFrame, keys: Sequence[str], lookup_df: DataFrame
) -> DataFrame:
    """Return rows whose key is in ``lookup_df`` (semi join). Lookup keys must be unique."""
    return (
        mark_matching(df, keys, lookup_df, "_matches")
        .filter("_matches")
        .drop("_matches")
    )


def drop_matching(
    df: DataFrame, keys: Sequence[str], lookup_df: DataFrame
) -> DataFrame:
    """Return rows whose key is not in ``lookup_df`` (anti join). Lookup keys must be unique."""
    return (
        mark_matching(df, keys, lookup_df, "_matches")
        .filter("NOT _matches")
        .drop("_matches")
    )


def split_by_bloom_filter(
    df: DataFrame, keys: Sequence[str], lookup_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``lookup_df`` and the rest.

    The lookup keys populate a Bloom filter sized to the broadcast limit. There are no false
    negatives for any number of keys: a saturated filter only produces more false positives.
    """
    n_words = broadcast_limit(df.sparkSession) // BYTES_PER_BLOOM_WORD
    if n_words < 1:
        return df, df.limit(0)
    hash_cols = {"_hash": xxhash64(*keys), "_word": pmod(xxhash64(*keys), lit(n_words))}
    mask = " | ".join(
        f"shiftleft(1L, int(shiftright(_hash, {bit}) & 63))" for bit in (46, 52, 58)
    )
    bloom_df = (
        lookup_df.withColumns(hash_cols)
        .groupBy("_word")
        .agg(expr(f"bit_or({mask}) AS _set"))
    )
    probed_df = df.withColumns(hash_cols).join(broadcast(bloom_df), "_word", "left")
    may_match = expr(f"(({mask}) & ~coalesce(_set, 0L)) = 0")
    return probed_df.filter(may_match).select(df.columns), probed_df.filter(
        ~may_match
    ).select(df.columns)


def join_salted(df: DataFrame, keys: list[str], *lookups: DataFrame) -> DataFrame:
    """Left-join lookups that have at most one row per join key, shuffling ``df`` only once.

    Each hot key is salted across many tasks, and only its lookup row is replicated. Adaptive query
    execution cannot be relied on here, since it does not split a skewed join whose other side was
    just aggregated or deduplicated. A merge hint prevents the planner from broadcasting a lookup
    based on its stored size.
    """
    hot_keys = find_skewed_groups(df, keys)
    if hot_keys:
        df = hot_keys.scatter(df)
        keys = [*keys, BUCKET_COLUMN]
    for lookup_df in lookups:
        needs_merge_hint = estimate_size_bytes(lookup_df) <= broadcast_limit(
            df.sparkSession
        )
        replicated_df = hot_keys.replicate(lookup_df) if hot_keys else lookup_df
        df = df.join(
            replicated_df.hint("merge") if needs_merge_hint else replicated_df,
            keys,
            "left",
        )
    return df.drop(BUCKET_COLUMN)
