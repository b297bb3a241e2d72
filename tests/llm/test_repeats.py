"""Tests that word- and byte-level passage deduplication match a brute-force sliding-window scan."""

import random
from collections import Counter
from itertools import groupby

import pytest

from riskloom.llm import passages
from riskloom.llm.substring_dedup import remove_repeated_words
from riskloom.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    random_text,
    split_words,
)
from tests.support import assert_same_rows, index_by_key


def make_repetitive_rows() -> list[tuple]:
    rng = random.Random(1)
    passage = random_text(rng, 90, "cc")
    original = random_text(rng, 300)
    long_text = random_text(rng, 40_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *(
            f"{random_text(rng, 30)}\n{passage}  {random_text(rng, 30)}"
            for _ in range(25)
        ),
        *(apply_random_edits(rng, original, rng.randrange(4)) for _ in range(12)),
        *("ha " * count for count in (19, 21, 700)),
        "z" * 401,
        f"{random_text(rng, 7)} " * 30,
        f"{long_text} {long_text[5000:5600]}",
        original.upper(),
        original.replace(" ", "\t "),
    ]
    duplicate_text = random_text(rng, 100)
    edge_case_rows = [
        (None, original),
        (None, random_text(rng, 25)),
        (3, random_text(rng, 30)),
        *[(-7, duplicate_text)] * 2,
    ]
    return [*zip(rng.sample(range(4, 999), len(texts)), texts), *edge_case_rows]


def remove_windows(
    units, starts: list[int], window: int
) -> tuple[int, list[dict], list]:
    removed_indices = {i for start in starts for i in range(start, start + window)}
    runs = (
        list(run)
        for is_removed, run in groupby(range(len(units)), removed_indices.__contains__)
        if is_removed
    )
    spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
    return (
        len(removed_indices),
        spans,
        [unit for i, unit in enumerate(units) if i not in removed_indices],
    )


def without_earlier_words(rows: list[tuple], window: int) -> list[dict]:
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        words, starts = split_words(text), []
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            starts += [start] * (ngram in seen)
            seen.add(ngram)
        num_removed, spans, remaining_words = remove_windows(words, starts, window)
        results[doc_id, text] = (
            doc_id,
            len(words),
            num_removed,
            spans,
            " ".join(remaining_words),
        )
    columns = "doc_id", "n_words", "n_removed", "spans", "kept"
    return [dict(zip(columns, results[row])) for row in rows]


def without_repeated_bytes(rows: list[tuple], window: int) -> list[dict]:
    texts = [(text or "").encode() for _, text in rows]
    window_hashes = [
        [hash(t[i : i + window]) for i in range(len(t) - window + 1)] for t in texts
    ]
    counts = Counter(
        window_hash for doc_hashes in window_hashes for window_hash in doc_hashes
    )
    results = []
    for (doc_id, _), text, doc_hashes in zip(rows, texts, window_hashes):
        starts = [
            start
            for start, window_hash in enumerate(doc_hashes)
            if counts[window_hash] > 1
        ]
        num_removed, spans, remaining_bytes = remove_windows(text, starts, window)
        results.append((doc_id, len(text), num_removed, spans, bytes(remaining_bytes)))
    return [
        dict(zip(("doc_id", "n_bytes", "n_removed", "spans", "kept"), row))
        for row in results
    ]


OPERATORS = [
    (remove_repeated_words, without_earlier_words, 20),
    (remove_repeated_bytes, without_repeated_bytes, 400),
]


@pytest.mark.parametrize(("remove", "brute_force", "window"), OPERATORS)
def test_deduplication_matches_brute_force(spark, remove, brute_force, window):
    rows = make_repetitive_rows()
    assert_same_rows(remove(documents(spark, rows)), brute_force(rows, window))


@pytest.mark.parametrize(("remove", "brute_force", "window"), OPERATORS)
def test_splitting_skewed_anchors_preserves_results(
    spark, like_a_cluster, monkeypatch, remove, brute_force, window
):
    anchor_counts = []
    original_distinct_passages = passages._distinct_passages

    def distinct_passages_spy(*args):
        distinct_df = original_distinct_passages(*args)
        anchor_counts.extend(
            row["count"] for row in distinct_df.groupBy("anchor").count().collect()
        )
        return distinct_df

    monkeypatch.setattr(passages, "_distinct_passages", distinct_passages_spy)
    rows = make_repetitive_rows()
    actual_df = remove(documents(spark, rows), shard_bytes=20_000, crowd=4)
    assert_same_rows(actual_df, brute_force(rows, window))
    assert max(anchor_counts) <= 4


def test_removes_only_repeats_of_at_least_window_length(spark):
    docs = documents(
        spark, [(1, "a b c d"), (2, "x a b y b c d"), (3, "q q q q"), (4, "é1é1")]
    )
    word_results = index_by_key(remove_repeated_words(docs, window=3), "doc_id")
    assert [word_results[doc_id]["kept"] for doc_id in (1, 2, 3)] == [
        "a b c d",
        "x a b y",
        "q",
    ]
    byte_results = index_by_key(remove_repeated_bytes(docs, window=5), "doc_id")
    assert [byte_results[doc_id]["kept"].decode() for doc_id in (1, 2, 3, 4)] == [
        "a",
        "x a b y",
        "",
        "é1é1",
    ]


@pytest.mark.parametrize("remove", [remove_repeated_words, remove_repeated_bytes])
@pytest.mark.parametrize("texts", [[], [None]])
def test_removes_nothing_from_empty_or_null_input(spark, remove, texts):
    actual_rows = remove(documents(spark, enumerate(texts))).collect()
    assert [row.n_removed for row in actual_rows] == [0] * len(texts)
