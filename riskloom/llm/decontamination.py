"""Detect benchmark contamination in documents using SimHash, in pure Spark SQL.

Each text is scanned with sliding windows short enough to fit inside the contiguous part of an item
that any leak must preserve. Their 64-bit fingerprints are split into blocks and looked up in a
multi-probe index of the item windows, which holds each block and all its single-bit flips. Two
fingerprints within the Hamming radius differ by at most one bit in some block, so no such pair is
missed. Each candidate is then verified exactly using weighted word shingles.
"""

import math
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_repeat,
    avg,
    bit_count,
    broadcast,
    ceil,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    floor,
    greatest,
    inline,
    lit,
    log1p,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    regexp_extract_all,
    reverse,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.llm.arrays import bind_once, sequence_from_one
from riskloom.llm.execution import store
from riskloom.llm.simhash import block_keys, multiprobe_block_keys, window_fingerprints
from riskloom.operators.lookups import join_lookups

# Odd sizes avoid ties in SimHash bit votes. Each item uses the largest that fits all its leaks.
WINDOW_SIZES = (1, 3, 5, 7, 11, 15, 23, 31, 47, 63)
MAX_COMMON_WORD_LENGTH = 3
# Floating-point error in weight sums must not drop a passage that is exactly at the threshold.
ROUNDING_TOLERANCE = 1e-12


@dataclass(frozen=True)
class LeakSettings:
    """Thresholds and search parameters for leak detection.

    ``similarity`` is the fraction of an item's shingle weight that a passage must contain. Items
    longer than ``section_words`` are split into equal sections, and a match on any is a leak. An
    index larger than ``index_rows`` is searched in shards, to keep broadcasts within that size.
    """

    shingle_words: int = 5
    similarity: float = 0.75
    section_words: int = 256
    radius: int = 9
    stride: int = 3
    index_rows: int = 2_000_000

    def __post_init__(self):
        if not 0 < self.stride < self.shingle_words:
            raise ValueError("the stride has to be positive and shorter than a shingle")

    @property
    def blocks(self) -> int:
        """Number of blocks needed so that, within the radius, some block differs by at most a bit."""
        return max(2, self.radius // 2 + 1)


def tokenize_words(text: Column) -> Column:
    """Extract lowercase alphanumeric tokens, so that matching ignores case and punctuation."""
    return regexp_extract_all(lower(text), lit(r"[\p{L}\p{N}]+"), 0)


def hash_word_features(words: Column) -> Column:
    """Hash every word but the last. Short words are common, so they are hashed with the next."""

    def hash_word(word: Column, index: Column) -> Column:
        is_short = octet_length(word) <= MAX_COMMON_WORD_LENGTH
        return xxhash64(word, when(is_short, words[index + 1]))

    return transform(F.slice(words, 1, greatest(F.size(words) - 1, lit(0))), hash_word)


def _shingles(words: Column, length: int) -> Column:
    starts = sequence_from_one(F.size(words) - length + 1)
    shingles = transform(
        starts, lambda start: array_join(F.slice(words, start, length), " ")
    )
    return array_distinct(shingles)


def _split_sections(words: Column, max_words: int) -> Column:
    num_sections = ceil(F.size(words) / max_words).cast("int")

    def section_end(index: Column) -> Column:
        return floor(index.cast("long") * F.size(words) / num_sections).cast("int")

    def slice_section(index: Column) -> Column:
        return F.slice(
            words,
            section_end(index - 1) + 1,
            section_end(index) - section_end(index - 1),
        )

    return transform(sequence_from_one(num_sections), slice_section)


def _with_features(words: Column) -> Column:
    def build_struct(words: Column) -> Column:
        return struct(words.alias("words"), hash_word_features(words).alias("features"))

    return inline(transform(array(words), build_struct))


def _weight_item_shingles(
    items: DataFrame, count: int, settings: LeakSettings
) -> DataFrame:
    """Weight each item's shingles by IDF, so that wording shared between items counts less."""
    item_shingles = _shingles(col("words"), settings.shingle_words)
    shingles = items.select("item", "item_id", explode(item_shingles).alias("shingle"))
    weights = shingles.groupBy("shingle").agg(
        log1p(count / F.count("*")).alias("weight")
    )
    return (
        join_lookups(shingles, ["shingle"], store(weights))
        .groupBy("item", "item_id", "weight")
        .agg(collect_list("shingle").alias("shingles"))
        .groupBy("item", "item_id")
        .agg(sort_array(collect_list(struct("weight", "shingles"))).alias("by_weight"))
    )


def _min_shingles_for_share(share: float) -> Column:
    """Count the shingles needed to reach ``share`` of an item's weight, highest weight first."""

    def repeat_weight(group: Column) -> Column:
        return array_repeat(group["weight"], F.size(group["shingles"]))

    def accumulate(acc: Column, weight: Column) -> Column:
        count = acc["count"] + (acc["missing"] > 0).cast("int")
        return struct((acc["missing"] - weight).alias("missing"), count.alias("count"))

    weights = reverse(flatten(transform("by_weight", repeat_weight)))
    total = aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)
    initial = struct(
        (total * (share - ROUNDING_TOLERANCE)).alias("missing"), lit(0).alias("count")
    )
    return greatest(aggregate(weights, initial, accumulate)["count"], lit(1))


def _window_size(settings: LeakSettings) -> Column:
    """Return the largest window size that fits, at every offset, in a contiguous run of any leak.

    Each break removes the shingles that span it. The number of shingles a leak can lose therefore
    bounds its number of runs, and the longest run holds at least an equal share of the rest.
    """
    overlap = settings.shingle_words - 1
    min_shingles = _min_shingles_for_share(settings.similarity)
    max_runs = floor((F.size("words") - overlap - min_shingles) / overlap) + 1
    max_size = ceil(min_shingles / max_runs) + overlap - settings.stride
    sizes = array(*map(lit, WINDOW_SIZES))
    return bind_once(
        max_size, lambda limit: array_max(F.filter(sizes, lambda size: size <= limit))
    )


def _item_windows(items: DataFrame, sizes: list[int]) -> DataFrame:
    item_features = items.select(
        "item",
        "features",
        F.size("words").alias("item_words"),
        col("size").alias("own_size"),
    )
    return (
        window_fingerprints(item_features, sizes, stride=1)
        .filter(col("size") == col("own_size"))
        .select(
            "item", "item_words", "size", "fingerprint", col("start").alias("offset")
        )
    )


def _find_candidate_passages(
    docs: DataFrame, windows: DataFrame, sizes: list[int], settings: LeakSettings
):
    """Return the item-sized passage around each window within the radius of an item window."""
    size = col("size")
    fingerprint = col("fingerprint")
    index_entries = windows.select(
        explode(multiprobe_block_keys(fingerprint, size, settings.blocks)).alias("key"),
        fingerprint,
    )
    # One array of fingerprints per key is much faster to scan than one row per fingerprint.
    index = index_entries.groupBy("key").agg(
        collect_set(fingerprint).alias("fingerprints")
    )
    # A fingerprint is indexed under dozens of keys, so join its items to the hits separately.
    item_lookup = windows.withColumnRenamed("fingerprint", "item_fingerprint")
    tokenized = _with_features(tokenize_words(col("text")))
    texts = docs.select("doc_id", xxhash64("text").alias("text_hash"), tokenized)
    probes = window_fingerprints(texts, sizes, settings.stride).withColumn(
        "key", explode(block_keys(fingerprint, size, settings.blocks))
    )
    hamming_distance = bit_count(fingerprint.bitwiseXOR(col("item_fingerprint")))
    hits = (
        probes.join(broadcast(index), "key")
        .withColumn("item_fingerprint", explode("fingerprints"))
        .filter(hamming_distance <= settings.radius)
        .join(broadcast(item_lookup), ["size", "item_fingerprint"])
    )

    aligned_start = col("start") - col("offset")
    margin = settings.shingle_words
    passage_start = greatest(aligned_start - margin, lit(0))
    passage = F.slice("words", passage_start + 1, col("item_words") + 2 * margin)
    key_columns = ["doc_id", "text_hash", "item", aligned_start.alias("start")]
    return (
        hits.select(
            *key_columns, hamming_distance.alias("distance"), passage.alias("passage")
        )
        .groupBy("doc_id", "text_hash", "item", "start", "passage")
        .agg(avg("distance").alias("distance"))
    )


def _weighted_containment(found: Column) -> Column:
    def sum_weights(count) -> Column:
        weights = transform(
            "by_weight", lambda group: group["weight"] * count(group["shingles"])
        )
        return aggregate(weights, lit(0.0), lambda acc, weight: acc + weight)

    return sum_weights(
        lambda shingles: F.size(array_intersect(shingles, found))
    ) / sum_weights(F.size)


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, settings: LeakSettings = LeakSettings()
) -> DataFrame:
    """Return one row per text and leaked item: doc_id, text_hash, item_id, similarity and start.

    ``start`` is a word offset. Exact, truncated and edited copies (word substitutions, insertions
    or deletions) are found anywhere in a text of any length, provided the surrounding item-sized
    passage meets the similarity threshold. Null and empty texts, and items shorter than a shingle,
    never match. Duplicate rows count once and null ids are preserved. Ties in similarity are broken
    by fingerprint distance, then by earliest position.
    """
    sections = bind_once(
        tokenize_words(col("text")),
        lambda words: _split_sections(words, settings.section_words),
    )
    items = store(
        benchmark.select("item_id", "text")
        .distinct()
        .select("item_id", explode(sections).alias("section"))
        .select("item_id", _with_features(col("section")))
        .filter(F.size("words") >= settings.shingle_words)
        .withColumn("item", monotonically_increasing_id())
    )
    item_weights = store(_weight_item_shingles(items, items.count(), settings))
    weighted_items = join_lookups(items, ["item"], item_weights.drop("item_id"))
    items = store(
        weighted_items.select(
            "item", "words", "features", _window_size(settings).alias("size")
        )
    )
    window_count, sizes = items.agg(
        F.sum(F.size("features") - col("size") + 1), collect_set("size")
    ).first()
    sizes = sorted(sizes) or [WINDOW_SIZES[0]]

    windows = store(_item_windows(items, sizes))
    num_shards = math.ceil(
        (window_count or 1) * (64 + settings.blocks) / settings.index_rows
    )
    shard_id = pmod(xxhash64("item", "offset"), lit(num_shards))
    shard_results = (
        _find_candidate_passages(docs, windows.filter(shard_id == n), sizes, settings)
        for n in range(num_shards)
    )
    # Materialize one shard at a time. A single query would hold all their indexes at once.
    candidates = reduce(DataFrame.unionByName, map(store, shard_results))

    similarity = bind_once(
        _shingles(col("passage"), settings.shingle_words), _weighted_containment
    )
    best_match = F.min(struct((-similarity).alias("negated"), "distance", "start"))
    return (
        join_lookups(candidates, ["item"], item_weights)
        .groupBy("doc_id", "text_hash", "item_id")
        .agg(best_match.alias("best"))
        .selectExpr(
            "doc_id",
            "text_hash",
            "item_id",
            "-best.negated AS similarity",
            "best.start",
        )
        .withColumn("start", greatest("start", lit(0)))
        .filter(col("similarity") >= settings.similarity - ROUNDING_TOLERANCE)
    )
