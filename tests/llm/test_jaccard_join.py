"""Tests that the similarity join finds the same pairs and components as an all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from riskloom.llm import jaccard_join
from riskloom.llm.components import connected_components
from riskloom.llm.jaccard_join import (
    JoinSettings,
    count_links,
    find_duplicate_components,
    find_similar_pairs,
)
from riskloom.session import create_small_dataframe
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    apply_random_edits,
    random_text,
    split_words,
    words,
)
from tests.support import assert_same_rows

SMALL_TASKS = JoinSettings(shard_bytes=20_000, tile_rows=4)


def make_near_duplicate_rows() -> list[tuple]:
    rng = random.Random(2)
    original = random_text(rng, 100)
    chain_words = words(rng, 300)
    threshold_words = words(rng, 9)
    long_text = random_text(rng, 30_000)
    boilerplate = random_text(rng, 60)
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *["ONE", "two words", "Two\nWORDS", "É", "é"],
        *[original, long_text, apply_random_edits(rng, long_text, 99)],
        *(apply_random_edits(rng, original, rng.randrange(6)) for _ in range(40)),
        *(" ".join(chain_words[start : start + 80]) for start in range(0, 200, 9)),
        *(" ".join(threshold_words[:length]) for length in (5, 6, 7, 8)),
        *(f"{boilerplate} {random_text(rng, rng.randrange(8, 16))}" for _ in range(50)),
    ]
    edge_case_rows = [
        (None, original),
        (None, random_text(rng, 9)),
        (1, "two words"),
        (1, "alone"),
        (1, "alone"),
    ]
    return [*zip(rng.sample(range(2, 999), len(texts)), texts), *edge_case_rows]


def shingles(text: str | None) -> set[tuple]:
    tokens = split_words(ascii_lower(text))
    return {
        tuple(tokens[i : i + 5])
        for i in range(max(len(tokens) - 4, min(len(tokens), 1)))
    }


def brute_force_similar_pairs(texts: list[str | None]) -> list[tuple[int, int]]:
    pairs = combinations(enumerate(map(shingles, texts)), 2)
    return [
        (i, j)
        for (i, a), (j, b) in pairs
        if a and 175 * len(a & b) >= 75 * (len(a) + len(b))
    ]


def brute_force_components(rows: list[tuple]) -> list[dict]:
    components = [{node} for node in range(len(rows))]
    for i, j in brute_force_similar_pairs([text for _, text in rows]):
        for node in (merged := components[i] | components[j]):
            components[node] = merged
    component_ids = [
        min({rows[node][0] for node in component} - {None}, default=None)
        for component in components
    ]
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles(text)),
            "component_id": component_id,
        }
        for (doc_id, text), component_id in zip(rows, component_ids)
    ]


def test_components_match_brute_force(spark):
    rows = make_near_duplicate_rows()
    actual_df = find_duplicate_components(documents(spark, rows)).drop(
        "digest", "is_first"
    )
    assert_same_rows(actual_df, brute_force_components(rows))


def test_components_match_brute_force_with_small_tiles_and_repeated_leader_selection(
    spark, like_a_cluster, monkeypatch
):
    monkeypatch.setattr(jaccard_join, "TILES_WORTH_AN_ELECTION", 4)
    rows = make_near_duplicate_rows()
    actual_df = find_duplicate_components(documents(spark, rows), SMALL_TASKS).drop(
        "digest", "is_first"
    )
    assert_same_rows(actual_df, brute_force_components(rows))


def test_returns_each_similar_pair_of_distinct_texts_once(spark):
    texts = sorted({text or "" for _, text in make_near_duplicate_rows()})
    pairs_df = find_similar_pairs(documents(spark, enumerate(texts * 2)), SMALL_TASKS)
    assert sorted(
        map(tuple, pairs_df.select("doc_id", "other_id").collect())
    ) == brute_force_similar_pairs(texts)


@pytest.mark.parametrize(
    "rows", [make_near_duplicate_rows(), []], ids=["odd rows", "no rows"]
)
def test_link_counts_match_brute_force(spark, rows):
    link_counts = Counter(
        i
        for pair in brute_force_similar_pairs([text for _, text in rows])
        for i in pair
    )
    expected = [
        {"doc_id": doc_id, "n_links": link_counts[i]}
        for i, (doc_id, _) in enumerate(rows)
    ]
    assert_same_rows(
        count_links(documents(spark, rows), SMALL_TASKS).drop("digest"), expected
    )


@pytest.fixture
def tile_pair_counts(monkeypatch):
    """Record the number of tile pairs compared by each join."""
    counts = []
    original_tile_pairs = jaccard_join._tile_pairs

    def tile_pairs_spy(*args):
        pairs_df = original_tile_pairs(*args)
        counts.append(pairs_df.count())
        return pairs_df

    monkeypatch.setattr(jaccard_join, "_tile_pairs", tile_pairs_spy)
    return counts


def test_large_near_duplicate_cluster_avoids_full_self_join(spark, tile_pair_counts):
    rng = random.Random(3)
    original = random_text(rng, 120)
    docs = documents(
        spark, ((doc_id, apply_random_edits(rng, original, 1)) for doc_id in range(600))
    )
    assert {
        row.component_id
        for row in find_duplicate_components(docs, SMALL_TASKS).collect()
    } == {0}
    assert tile_pair_counts[0] < 600


def test_texts_that_only_share_a_template_are_not_compared(spark, tile_pair_counts):
    rng = random.Random(26)
    template = random_text(rng, 100)
    # Every pair has a Jaccard similarity of 96 / 130, just below the threshold.
    docs = documents(
        spark,
        (
            (doc_id, f"{template} page{doc_id} {random_text(rng, 16)}")
            for doc_id in range(600)
        ),
    )
    assert (
        find_duplicate_components(docs, SMALL_TASKS)
        .filter("component_id = doc_id")
        .count()
        == 600
    )
    assert tile_pair_counts == [0]


def test_templated_pairs_match_brute_force_at_threshold_boundary(spark):
    template = random_text(random.Random(27), 100)
    texts = [
        " ".join([template, *(f"{i}.{n}" for n in range(i // 2))]) for i in range(1, 70)
    ]
    pairs_df = find_similar_pairs(
        documents(spark, enumerate(texts)), JoinSettings(tile_rows=1)
    )
    assert sorted(
        map(tuple, pairs_df.select("doc_id", "other_id").collect())
    ) == brute_force_similar_pairs(texts)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_empty_or_null_input_has_no_links(spark, texts):
    rows = list(enumerate(texts))
    actual_df = find_duplicate_components(documents(spark, rows)).drop(
        "digest", "is_first"
    )
    assert_same_rows(actual_df, brute_force_components(rows))


def test_path_and_star_graphs_form_two_components(spark):
    path = random.Random(4).sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((199, leaf) for leaf in range(100, 200))]
    roots = dict(
        connected_components(
            create_small_dataframe(spark, edges, "a long, b long")
        ).collect()
    )
    assert roots == dict.fromkeys(range(60), 0) | dict.fromkeys(range(100, 200), 100)
