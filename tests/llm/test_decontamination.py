"""Tests that decontamination detects injected benchmark items without flagging clean texts."""

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import arrays_overlap, broadcast, col, lit

from riskloom.llm import decontamination
from riskloom.llm.decontamination import LeakSettings, find_leaks
from riskloom.llm.simhash import block_keys, multiprobe_block_keys, window_fingerprints
from riskloom.operators.sizes import measured_bytes
from riskloom.session import create_small_dataframe
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    with_conflicting_columns,
)
from tests.support import index_by_key, physical_plan, collect_rows


def benchmark(spark, rows):
    return with_conflicting_columns(
        create_small_dataframe(spark, rows, "item_id long, text string")
    )


def to_signed_int64(bits: int) -> int:
    return (bits + 2**63) % 2**64 - 2**63


def brute_force_containment(
    texts: list[str], items: list[str]
) -> dict[tuple[int, int], float]:
    """Return the IDF-weighted containment of each item in each text, for pairs that meet the threshold."""

    def get_shingles(text: str) -> set[tuple]:
        words = text.split()
        return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}

    shingles_by_item = [get_shingles(item) for item in items]
    item_frequencies = Counter(
        shingle for item_shingles in shingles_by_item for shingle in item_shingles
    )

    def sum_idf_weights(shingles: set[tuple]) -> float:
        return math.fsum(
            math.log1p(len(items) / item_frequencies[shingle]) for shingle in shingles
        )

    return {
        (doc_id, item_id): containment
        for doc_id, doc_shingles in enumerate(map(get_shingles, texts))
        for item_id, item_shingles in enumerate(shingles_by_item)
        if round(
            containment := sum_idf_weights(item_shingles & doc_shingles)
            / sum_idf_weights(item_shingles),
            12,
        )
        >= 0.75
    }


def assert_leaks_match_brute_force(spark, texts: list[str], items: list[str]):
    leaks = find_leaks(
        documents(spark, enumerate(texts)), benchmark(spark, enumerate(items))
    )
    actual = {
        key: row["similarity"]
        for key, row in index_by_key(leaks, "doc_id", "item_id").items()
    }
    expected = brute_force_containment(texts, items)
    assert len(actual) == len(expected) > 0
    assert actual == pytest.approx(expected)


def test_fingerprint_is_bitwise_majority_of_features(spark):
    rng = random.Random(12)
    window_sizes = [1, 5, 11, 23, 63]
    features = [to_signed_int64(rng.getrandbits(64)) for _ in range(70)]
    df = create_small_dataframe(
        spark, [(features,), ([],), (None,)], "features array<long>"
    )

    def compute_simhash(window: list[int]) -> int:
        bit_counts = (
            sum(feature >> bit & 1 for feature in window) for bit in range(64)
        )
        return to_signed_int64(
            sum(
                1 << bit
                for bit, count in enumerate(bit_counts)
                if 2 * count > len(window)
            )
        )

    windows = [
        (start, size) for size in window_sizes for start in range(0, 71 - size, 3)
    ]
    expected = [
        (start, size, compute_simhash(features[start : start + size]))
        for start, size in windows
    ]
    assert sorted(
        map(tuple, window_fingerprints(df, window_sizes, 3).collect())
    ) == sorted(expected)


@pytest.mark.parametrize("radius", [0, 6, 9])
def test_fingerprints_within_hamming_radius_share_a_block_key(spark, radius):
    rng = random.Random(13)
    blocks = LeakSettings(radius=radius).blocks
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), radius)) for _ in range(5000)
    ]
    pairs = [
        (to_signed_int64(bits := rng.getrandbits(64)), to_signed_int64(bits ^ mask))
        for mask in flip_masks
    ]
    keys = block_keys(col("a"), lit(7), blocks), multiprobe_block_keys(
        col("b"), lit(7), blocks
    )
    assert (
        create_small_dataframe(spark, pairs, "a long, b long")
        .filter(~arrays_overlap(*keys))
        .isEmpty()
    )


@pytest.mark.parametrize("settings", [LeakSettings(), LeakSettings(index_rows=12_000)])
def test_detects_copies_of_any_length_at_any_offset(spark, settings):
    rng = random.Random(14)
    items = [random_text(rng, length) for length in (5, 6, 9, 14, 20, 33, 59, 200)]
    expected_offsets = {
        (10 * item_id + offset, item_id): offset
        for item_id in range(len(items))
        for offset in range(4)
    }
    rows = [
        *(
            (doc_id, f"{random_text(rng, n, 'bb')} {items[item_id]}")
            for (doc_id, item_id), n in expected_offsets.items()
        ),
        (
            100,
            f"{random_text(rng, 30_000, 'bb')} {items[4]} {random_text(rng, 50)} {items[4]}",
        ),
        *[(None, items[5].upper().replace(" ", ",\n"))] * 2,
        *enumerate(
            [*EDGE_CASE_TEXTS, items[6][:150], " ".join(reversed(items[6].split()))],
            200,
        ),
        *((doc_id, random_text(rng, 300)) for doc_id in range(300, 340)),
    ]
    expected_offsets |= {(100, 4): 30_000, (None, 5): 0}
    benchmark_rows = [*enumerate(items), (3, items[3]), *enumerate(EDGE_CASE_TEXTS, 50)]
    leaks = find_leaks(
        documents(spark, rows), benchmark(spark, benchmark_rows), settings
    )
    actual = index_by_key(leaks, "doc_id", "item_id")
    assert {key: row["start"] for key, row in actual.items()} == expected_offsets
    assert {row["similarity"] for row in actual.values()} == {1}


def test_large_benchmark_is_broadcast_in_batches(spark, monkeypatch):
    plans, original_store = [], decontamination.store

    def store_spy(df):
        plans.append(physical_plan(df))
        return original_store(df)

    monkeypatch.setattr(decontamination, "store", store_spy)
    rows = [(1, random_text(random.Random(28), 12))]
    leaks = find_leaks(
        documents(spark, rows), benchmark(spark, rows), LeakSettings(index_rows=150)
    )
    broadcast_join_counts = [plan.count("BroadcastHashJoin [key") for plan in plans]
    assert (leaks.count(), max(broadcast_join_counts), sum(broadcast_join_counts)) == (
        1,
        1,
        3,
    )


def test_index_deduplicates_fingerprints_across_items(spark, monkeypatch):
    broadcast_dfs = []
    original_broadcast = broadcast
    monkeypatch.setattr(
        F, "broadcast", lambda df: broadcast_dfs.append(df) or original_broadcast(df)
    )
    text = random_text(random.Random(31), 40)
    leaks = find_leaks(
        documents(spark, [(1, text)]), benchmark(spark, enumerate([text] * 50))
    )
    assert index_by_key(leaks, "item_id").keys() == set(range(50))
    assert max(map(measured_bytes, broadcast_dfs)) < 200_000


def test_detects_lightly_edited_but_not_heavily_edited_copies(spark):
    rng = random.Random(15)
    items = [random_text(rng, rng.randrange(30, 60)) for _ in range(100)]
    texts = [
        apply_random_edits(rng, item, num_edits)
        for num_edits in (1, 10)
        for item in items
    ]
    docs = documents(
        spark,
        enumerate(
            f"{random_text(rng, 40)} {text} {random_text(rng, 9)}" for text in texts
        ),
    )
    leaks_by_doc = index_by_key(
        find_leaks(docs, benchmark(spark, enumerate(items))), "doc_id"
    )
    assert all(
        doc_id == row["item_id"] and row["similarity"] < 1
        for doc_id, row in leaks_by_doc.items()
    )
    assert len(leaks_by_doc) >= 90


def test_detects_truncated_items_standalone_and_within_longer_texts(spark):
    rng = random.Random(29)
    items = [random_text(rng, length) for length in (*range(8, 70), 120, 250)]
    texts = []
    for words in map(str.split, items):
        for num_words in (
            round(fraction * len(words)) for fraction in (0.7, 0.78, 0.8, 0.85, 0.9)
        ):
            for fragment in map(" ".join, (words[:num_words], words[-num_words:])):
                prefix = random_text(rng, rng.randrange(30), "bb")
                suffix = random_text(rng, 20, "bb")
                texts += [fragment, f"{prefix} {fragment} {suffix}"]
    assert_leaks_match_brute_force(spark, texts, items)


def test_detects_items_fragmented_by_edits(spark):
    rng = random.Random(30)
    items = [random_text(rng, length) for length in range(20, 120, 2)]
    texts = []
    for item in items * 6:
        words = item.split()
        for _ in range(len(words) // 20):
            i = rng.randrange(len(words))
            words[i : i + 1] = rng.choice([[], ["other"], ["added", words[i]]])
        texts.append(f"{random_text(rng, rng.randrange(4), 'bb')} {' '.join(words)}")
    assert_leaks_match_brute_force(spark, texts, items)


def test_detects_short_fragment_with_most_of_the_idf_weight(spark):
    rng = random.Random(31)
    shared_prefix = random_text(rng, 28)
    questions = [random_text(rng, 30, "bb") for _ in range(100)]
    items = [f"{shared_prefix} {question}" for question in questions]
    assert_leaks_match_brute_force(spark, questions[:20], items)


def test_detects_section_of_very_long_item(spark):
    item = random_text(random.Random(25), 8000, "bb")
    docs = documents(spark, enumerate([item, item[-4000:], item[:500]]))
    assert index_by_key(
        find_leaks(docs, benchmark(spark, [(1, item)])), "doc_id"
    ).keys() == {0, 1}


def test_downweights_shingles_shared_across_items(spark):
    rng = random.Random(16)
    shared_prefix = random_text(rng, 40)
    items = benchmark(
        spark,
        [
            (item_id, f"{shared_prefix} {random_text(rng, 4, 'bb')}")
            for item_id in (1, None)
        ],
    )
    leaks_by_item = index_by_key(
        find_leaks(documents(spark, [(7, shared_prefix)]), items), "item_id"
    )
    shared_weight = 36 * math.log(2)
    unique_weight = 4 * math.log(3)
    expected = pytest.approx(shared_weight / (shared_weight + unique_weight))
    assert (
        leaks_by_item[None]["similarity"] == leaks_by_item[1]["similarity"] == expected
    )


@pytest.mark.parametrize(
    ("texts", "items"), [([], ["a b c d e f"]), (["a b c d e f"], [])]
)
def test_empty_corpus_or_benchmark_has_no_leaks(spark, texts, items):
    docs = documents(spark, enumerate(texts))
    assert collect_rows(find_leaks(docs, benchmark(spark, enumerate(items)))) == []
