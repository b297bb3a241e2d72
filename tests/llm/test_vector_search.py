"""Vector search returns the same results as a brute-force ranking of all inner products."""

import math
import random

import pytest

from riskloom.llm.kd_tree import MAX_SCORE
from riskloom.llm.vector_search import SearchLayout, quantise, top_inner_products
from riskloom.session import create_small_dataframe
from tests.llm.made_up import with_conflicting_columns
from tests.support import assert_same_rows

INVALID_VECTORS = [None, [1.0, None], [math.nan], [0.5, -math.inf]]


def vectors(spark, rows):
    df = create_small_dataframe(spark, rows, "vec_id long, embedding array<double>")
    return quantise(with_conflicting_columns(df))


def brute_force_top_five(rows: list[tuple]) -> list[dict]:
    quantised = {
        vec_id: [math.floor(256 * x) for x in vector] for vec_id, vector in rows
    }
    results = []
    for query_id, query in quantised.items():
        candidate_ids = quantised.keys() - {query_id}
        scores = {
            vec_id: sum(a * b for a, b in zip(query, quantised[vec_id]))
            for vec_id in candidate_ids
        }
        for rank, vec_id in enumerate(
            sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))[:5], 1
        ):
            results.append(
                {
                    "query_id": query_id,
                    "rank": rank,
                    "vec_id": vec_id,
                    "score": scores[vec_id],
                }
            )
    return results


@pytest.mark.parametrize(
    "layout", [SearchLayout(), SearchLayout(40, 70, 4), SearchLayout(90, 30, 2)]
)
def test_top_five_matches_brute_force_with_ties_and_edge_case_vectors(spark, layout):
    rng = random.Random(5)
    valid_vectors = [[rng.gauss(0, 1) for _ in range(6)] for _ in range(120)]
    valid_vectors += [valid_vectors[0]] * 60
    valid_vectors += [
        [],
        [0.0] * 6,
        [-0.001],
        [9e6, 1 / 256],
        [9e6, 2 / 256],
        [1.0] * 9,
    ]
    valid_vectors += [[0, 0, 1e12]]
    rows = list(zip(rng.sample(range(-50, 500), len(valid_vectors)), valid_vectors))
    df = vectors(
        spark,
        [*rows, *rows[:9], *enumerate(INVALID_VECTORS, 600), (None, valid_vectors[1])],
    )
    assert_same_rows(
        top_inner_products(df, df, layout=layout), brute_force_top_five(rows)
    )


@pytest.mark.parametrize("count", [0, 1, 4])
def test_returns_all_other_vectors_when_fewer_than_five_candidates(spark, count):
    rows = [(vec_id, [vec_id - 1.5]) for vec_id in range(count)]
    df = vectors(spark, rows)
    assert_same_rows(
        top_inner_products(df, df, layout=SearchLayout(2, 2)),
        brute_force_top_five(rows),
    )


def test_clamps_scores_that_overflow_int64(spark):
    df = vectors(spark, [(0, [1e30]), (1, [-1e30]), (2, [1e12]), (3, [0.0])])
    results = top_inner_products(df.filter("vec_id = 0"), df).orderBy("rank").collect()
    assert [row[2:] for row in results] == [(2, MAX_SCORE), (3, 0), (1, -MAX_SCORE)]
