"""Tests for nearest-neighbour search against brute-force pairwise distances."""

import re

import numpy as np
import pytest
from riskloom.operators import neighbours
from riskloom.operators.neighbours import TreeShape, nearest_neighbours
from riskloom.session import create_small_dataframe
from tests.support import index_by_key, physical_plan, collect_rows

POINTS_SCHEMA = "id long, numbers array<double>, slots array<int>"
TINY_TREE = TreeShape(
    leaf_points=16, fan_out=4, visitors_per_task=32, boxes_per_level=1
)


def random_points(count: int, copies: int = 0) -> list[tuple]:
    """Generate points with heavy-tailed numeric features and one-hot indices that can exceed 64.

    Appends ``copies`` duplicates of the first point.
    """
    rng = np.random.default_rng(4)
    category_indices = ([0, 1], [2, 66, 3], [4, 5, 6])
    points = [
        (
            rng.standard_t(2, 3).tolist(),
            [int(rng.choice(indices)) for indices in category_indices],
        )
        for _ in range(count)
    ]
    return [(i, *point) for i, point in enumerate(points + points[:1] * copies)]


def points_to_vectors(points: list[tuple]) -> dict:
    return {
        i: np.append(numeric, np.isin(range(70), indices))
        for i, numeric, indices in points
    }


def compute_neighbour_recall(results: list[dict], vectors: dict, k: int = 5) -> float:
    """Return recall against a brute-force search.

    Also asserts that each id lists ``k`` other points with correct distances, nearest first.
    """
    k = min(k, len(vectors) - 1)
    by_id_and_rank = index_by_key(results, "id", "place")
    assert len(index_by_key(results, "id", "neighbour_id")) == k * len(vectors)
    all_vectors = np.array(list(vectors.values()))
    hits = 0
    for query_id, query_vector in vectors.items():
        rows = [by_id_and_rank[query_id, rank] for rank in range(1, k + 1)]
        distances = [row["distance"] for row in rows]
        assert all(row["neighbour_id"] != query_id for row in rows)
        assert distances == sorted(distances)
        expected = [
            np.linalg.norm(query_vector - vectors[row["neighbour_id"]]) for row in rows
        ]
        assert distances == pytest.approx(expected)
        kth_distance = np.sort(np.linalg.norm(all_vectors - query_vector, axis=1))[k]
        hits += sum(distance <= kth_distance + 1e-9 for distance in distances)
    return hits / len(results)


def test_deep_tree_search_is_exact_with_many_duplicate_points(spark, like_a_cluster):
    points = random_points(600, copies=300)
    results = collect_rows(
        nearest_neighbours(
            create_small_dataframe(spark, points, POINTS_SCHEMA), shape=TINY_TREE
        )
    )
    assert compute_neighbour_recall(results, points_to_vectors(points)) == 1
    assert {row["position"] for row in results} == set(range(len(points)))


@pytest.mark.parametrize("recall", [0.6, 0.93])
def test_approximate_search_meets_target_recall(spark, recall):
    points = random_points(600)
    df = create_small_dataframe(spark, points, POINTS_SCHEMA)
    results = collect_rows(nearest_neighbours(df, recall=recall, shape=TINY_TREE))
    assert recall <= compute_neighbour_recall(results, points_to_vectors(points)) < 1


def test_tie_breaking_is_independent_of_partitioning(spark):
    points = [
        (i, np.rint(numeric).tolist(), indices)
        for i, numeric, indices in random_points(300)
    ]
    coalesced_df = create_small_dataframe(spark, points, POINTS_SCHEMA).coalesce(1)
    shuffled_df = create_small_dataframe(
        spark, points[::-1], POINTS_SCHEMA
    ).repartition(7)
    first, second = (
        nearest_neighbours(df, shape=TINY_TREE) for df in (coalesced_df, shuffled_df)
    )
    assert index_by_key(first, "id", "place") == index_by_key(second, "id", "place")


@pytest.fixture
def visits(monkeypatch):
    """Capture each search's DataFrame of visits to leaves other than the query point's own."""
    captured = []
    search = neighbours._search_visited_leaves
    monkeypatch.setattr(
        neighbours,
        "_search_visited_leaves",
        lambda *args: captured.append(args[0]) or search(*args),
    )
    return captured


def test_search_prunes_most_leaves(spark, visits):
    points = random_points(12_800)
    shape = TreeShape(leaf_points=64)
    nearest_neighbours(
        create_small_dataframe(spark, points, POINTS_SCHEMA), shape=shape
    )
    assert visits[0].count() / len(points) < 0.1 * len(points) / shape.leaf_points


def test_approximate_search_limits_leaf_visits_per_point(spark, visits):
    shape = TreeShape(leaf_points=64)
    nearest_neighbours(
        create_small_dataframe(spark, random_points(12_800), POINTS_SCHEMA),
        recall=0.9,
        shape=shape,
    )
    [visits_df] = visits
    visit_counts = collect_rows(
        visits_df.filter("NOT exact").groupBy("position").count()
    )
    assert max(row["count"] for row in visit_counts) == shape.boxes_per_level


def test_leaf_search_returns_only_points_within_query_radius(spark, monkeypatch):
    calls = []
    search = neighbours._search_visited_leaves

    def search_spy(visits_df, *args):
        calls.append((visits_df, search(visits_df, *args)))
        return calls[-1][1]

    monkeypatch.setattr(neighbours, "_search_visited_leaves", search_spy)
    points = random_points(200)
    results = collect_rows(
        nearest_neighbours(
            create_small_dataframe(spark, points, POINTS_SCHEMA), shape=TreeShape(16)
        )
    )
    assert compute_neighbour_recall(results, points_to_vectors(points)) == 1
    [(visits_df, candidates_df)] = calls
    radii = {row.position: row.radius for row in visits_df.collect()}
    candidates = candidates_df.selectExpr("position", "inline(found)").collect()
    assert {row.squared <= radii[row.position] for row in candidates} == {True}


def test_hot_bounding_box_is_salted(spark, like_a_cluster, monkeypatch):
    plans, materialise = [], neighbours.materialise

    def materialise_spy(df):
        plans.append(physical_plan(df))
        return materialise(df)

    monkeypatch.setattr(neighbours, "materialise", materialise_spy)
    nearest_neighbours(
        create_small_dataframe(spark, random_points(200), POINTS_SCHEMA),
        shape=TreeShape(16),
    )
    assert any(
        re.search(r"hashpartitioning\(inside#\w+, _slice", plan) for plan in plans
    )


def test_bounding_box_distance_is_computed_once(spark, monkeypatch):
    plans, materialise = [], neighbours.materialise

    def materialise_spy(df):
        plans.append(physical_plan(df))
        return materialise(df)

    monkeypatch.setattr(neighbours, "materialise", materialise_spy)
    nearest_neighbours(
        create_small_dataframe(spark, random_points(200), POINTS_SCHEMA),
        5,
        0.5,
        TreeShape(16),
    )
    assert max(plan.count("greatest((low0") for plan in plans) == 1


@pytest.mark.parametrize("count", [0, 1, 2, 5])
def test_small_input_returns_all_other_points_as_neighbours(spark, count):
    points = random_points(count)
    results = collect_rows(
        nearest_neighbours(create_small_dataframe(spark, points, POINTS_SCHEMA))
    )
    assert len(results) == count * (count - 1)
    assert (
        not results or compute_neighbour_recall(results, points_to_vectors(points)) == 1
    )
