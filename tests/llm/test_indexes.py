"""Tests that task-local data structures match their textbook definitions."""

from itertools import product
from os.path import commonprefix

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.fm_index import FMIndex, WaveletTree
from riskloom.llm.kd_tree import LAST_ID, LOWEST_SCORE, KDTree, inner_products
from riskloom.llm.suffix_sorting import build_lcp_array, two_stage_suffix_array
from riskloom.llm.texts import Bytes, Words, iter_chunk_slices
from riskloom.llm.tile_join import spanning_links
from riskloom.llm.token_automaton import TokenAutomaton
from riskloom.llm.word_classes import aggregate_class_bigrams, cluster_by_exchange
from tests.llm.made_up import EDGE_CASE_TEXTS, split_words

hypothesis_settings = settings(
    max_examples=150, deadline=None, derandomize=True, database=None
)
sequences = st.lists(st.sampled_from([0, 1, 1, 1, 2, 2, 256]), min_size=1, max_size=40)


@hypothesis_settings
@given(sequences, st.integers(1, 6), sequences)
def test_suffix_and_lcp_arrays_match_brute_force(pattern, num_repeats, tail):
    text = pattern * num_repeats + tail[1:]
    suffix_array = two_stage_suffix_array(np.array(text))
    assert suffix_array.tolist() == sorted(
        range(len(text)), key=lambda start: text[start:]
    )
    expected_lcp = [
        len(commonprefix([text[a:], text[b:]]))
        for a, b in zip(suffix_array, suffix_array[1:])
    ]
    assert build_lcp_array(np.array(text), suffix_array).tolist() == [0, *expected_lcp]


@hypothesis_settings
@given(sequences, sequences, st.integers(1, 2))
def test_fm_index_matching_statistics_match_brute_force(
    indexed_symbols, query_symbols, min_occurrences
):
    text = [1, *indexed_symbols * 2, 0]
    query = [*query_symbols, 999, *indexed_symbols]
    max_length = 7

    def is_match(pattern: list[int]) -> bool:
        occurrences = sum(
            text[i : i + len(pattern)] == pattern for i in range(len(text))
        )
        return 0 not in pattern and occurrences >= min_occurrences

    ends = np.arange(len(query) + 1)
    index = FMIndex(np.array(text), max_length)
    lengths, _ = index.matching_statistics(np.array(query), ends, min_occurrences)
    for end, length in zip(ends, lengths):
        candidates = (
            query[start:end] for start in range(max(0, end - max_length), end + 1)
        )
        assert length == max(map(len, filter(is_match, candidates)))


def test_wavelet_tree_size_is_close_to_entropy():
    symbols = np.unique(
        np.random.default_rng(1).zipf(1.5, 50_000), return_inverse=True
    )[1]
    probabilities = np.bincount(symbols) / len(symbols)
    bits_per_symbol = 8 * WaveletTree(symbols).bits.nbytes / len(symbols)
    assert (
        bits_per_symbol
        < -(probabilities * np.log2(probabilities)).sum() + 2
        < np.log2(len(probabilities))
    )


@hypothesis_settings
@given(st.randoms(use_true_random=False))
def test_token_automaton_matches_rank_ordered_bpe_merges(rng):
    vocab = [bytes([byte]) for byte in range(256)]
    merges = []
    candidate_ids = list(b"ab")
    for _ in range(12):
        left = rng.choice(candidate_ids)
        right = rng.choice(candidate_ids)
        if vocab[left] + vocab[right] not in vocab:
            merges.append((left, right, len(vocab)))
            candidate_ids.append(len(vocab))
            vocab.append(vocab[left] + vocab[right])
    automaton = TokenAutomaton(vocab, merges)
    for word in [*map(bytes, product(b"ab", repeat=6)), vocab[-1] * 3, b"a" * 23]:
        tokens = list(word)
        for left, right, merged in merges:
            for i in range(len(tokens)):
                if tokens[i : i + 2] == [left, right]:
                    tokens[i : i + 2] = [merged]
        assert automaton.path(word) == tokens


def test_exchange_clustering_reaches_local_optimum_and_recovers_true_classes():
    true_classes = np.append(0, np.random.default_rng(2).integers(1, 4, 24))
    rng, word_ids = np.random.default_rng(3), [0]
    while len(word_ids) < 4000:
        word_ids.append(
            rng.choice(
                np.flatnonzero(true_classes == (true_classes[word_ids[-1]] + 1) % 4)
            )
        )
    bigrams = np.zeros((25, 25))
    np.add.at(bigrams, (word_ids, np.roll(word_ids, -1)), 1)
    bigrams[5, 5] = 3

    def log_likelihood(classes: np.ndarray) -> float:
        class_bigrams = aggregate_class_bigrams(bigrams, classes, 4)
        nonzero_counts = class_bigrams[class_bigrams > 0]
        class_totals = class_bigrams.sum(axis=1).clip(1)
        return nonzero_counts @ np.log(nonzero_counts) - 2 * class_totals @ np.log(
            class_totals
        )

    assignments = cluster_by_exchange(bigrams, 4, sweeps=20)
    assert len(set(zip(true_classes, assignments))) == len(set(assignments)) == 4
    for word, new_class in product(range(1, 25), range(1, 4)):
        assert log_likelihood(
            np.where(np.arange(25) == word, new_class, assignments)
        ) <= log_likelihood(assignments)


def search_all(
    points: np.ndarray, floor: int = LOWEST_SCORE
) -> tuple[np.ndarray, float]:
    ids = np.arange(len(points))
    tree = KDTree(ids, points, leaf_rows=8)
    scores = np.full((50, 3), floor)
    neighbor_ids = np.full((50, 3), LAST_ID)
    return neighbor_ids, tree.improve(
        ids[:50], points[:50], scores, neighbor_ids
    ) / 50 / len(tree.leaves)


def test_kd_tree_visits_few_leaves_in_low_dimensions_and_prunes_below_kth_score():
    points = np.random.default_rng(4).integers(-300, 300, (4000, 3))
    scores = np.where(
        np.eye(50, len(points), dtype=bool), -(10**9), points[:50] @ points.T
    )
    neighbor_ids, visited_fraction = search_all(points)
    assert (neighbor_ids == np.argsort(-scores, axis=1, kind="stable")[:, :3]).all()
    assert visited_fraction < 0.05
    assert search_all(points, floor=10**6)[1] == 0


def test_kd_tree_prunes_leaves_when_vectors_are_identical():
    neighbor_ids, visited_fraction = search_all(np.ones((4000, 3), np.int64))
    assert neighbor_ids[[0, 49]].tolist() == [[1, 2, 3], [0, 1, 2]]
    assert visited_fraction < 0.05


def test_inner_products_are_exact_within_and_beyond_float_precision():
    rng = np.random.default_rng(5)
    for bits in range(1, 31):
        queries, points = rng.integers(-(2**bits), 2**bits, (2, 9, 7))
        expected = queries.astype(object) @ points.T.astype(object)
        assert inner_products(queries, points).tolist() == expected.tolist()


def test_spanning_links_form_star_graphs():
    nodes, roots = spanning_links(
        np.array([9, 8, 7, 20, 5]), np.array([8, 7, 3, 30, 5])
    )
    assert dict(zip(nodes, roots)) == {7: 3, 8: 3, 9: 3, 30: 20}


def test_sliced_arrow_array_splits_into_words_and_bytes():
    texts = pa.array(["left out", *EDGE_CASE_TEXTS])[1:]
    for units, expected in [
        (Words(texts), [" ".join(split_words(text)) for text in EDGE_CASE_TEXTS]),
        (Bytes(texts), [(text or "").encode() for text in EDGE_CASE_TEXTS]),
    ]:
        assert (
            units.joined(np.arange(len(units.values)), units.offsets).to_pylist()
            == expected
        )


def test_chunks_are_bounded_and_cover_all_texts():
    texts = pa.array(["x" * length for length in (10, 5000, 0, 400, 400, 400, 400)])
    chunks = [
        texts[chunk_slice].to_pylist() for chunk_slice in iter_chunk_slices(texts, 1000)
    ]
    assert sum(chunks, []) == texts.to_pylist()
    assert all(len("".join(chunk[1:])) <= 1000 for chunk in chunks)
