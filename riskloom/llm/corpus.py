"""Read corpus tables and build folds and samples for model training."""

from collections import defaultdict
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    crc32,
    create_map,
    lit,
    pmod,
    xxhash64,
)

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")

SAMPLE_HASH_RANGE = 2**62


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``embeddings`` from ``<name>.parquet``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether ``doc_id``, as a string, hashes to ``fold`` by CRC-32. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def balanced_sample(df: DataFrame, key: str, sample_size: int) -> DataFrame:
    """Sample up to ``sample_size`` rows with distinct keys, with an equal quota per ``label``.

    Each label keeps at least one row. Rows with the smallest key hashes (returned as ``draw``)
    are selected, so the sample does not depend on how the table is partitioned.
    """
    df = df.dropna(subset=["label", key])
    df = df.withColumn("draw", pmod(xxhash64(key), lit(SAMPLE_HASH_RANGE)))
    # Count distinct keys rather than rows, since most of a label's rows may be duplicates.
    key_counts = dict(df.groupBy("label").agg(approx_count_distinct("draw")).collect())
    if not key_counts:
        return df
    quota = max(1, sample_size // len(key_counts))

    def filter_by_cutoff(cutoffs: dict) -> DataFrame:
        cutoff_by_label = create_map(*map(lit, chain.from_iterable(cutoffs.items())))
        return df.filter(col("draw") <= cutoff_by_label[col("label")])

    oversample_size = 4 * quota + 32
    cutoffs = {
        label: SAMPLE_HASH_RANGE * min(oversample_size, count) // count
        for label, count in key_counts.items()
    }
    hashes_by_label = defaultdict(list)
    for label, key_hash in (
        filter_by_cutoff(cutoffs).select("label", "draw").distinct().collect()
    ):
        hashes_by_label[label].append(key_hash)
    cutoffs |= {
        label: sorted(hashes)[:quota][-1] for label, hashes in hashes_by_label.items()
    }
    return filter_by_cutoff(cutoffs).dropDuplicates(["label", "draw"])
