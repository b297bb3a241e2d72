"""Tests for dataset splitting, feature encoding and oversampling."""

import math
from collections import Counter

import numpy as np
import pytest

from riskloom.ml.encoding import Encoding, FeatureEncoder, Inputs
from riskloom.ml.oversampling import Examples
from riskloom.ml.splits import with_fold, with_split
from riskloom.session import create_small_dataframe
from tests.support import index_by_key, collect_rows

INPUTS = Inputs(("x", "constant"), ("kind",))
SCHEMA = "id long, label int, x long, constant int, kind string"


def make_labelled_df(spark, honest: int, fraud: int):
    rows = [(i, int(i < fraud), i**3, 5, "abc"[i % 3]) for i in range(honest + fraud)]
    return create_small_dataframe(spark, rows, SCHEMA)


def assert_test_split_ratio(splits: list[str]) -> None:
    assert set(splits) <= {"train", "test"}
    assert abs(splits.count("test") - len(splits) / 5) <= 2 * math.sqrt(len(splits))


def test_split_depends_on_seed_but_not_partitioning(spark):
    df = spark.range(1000)
    baseline = index_by_key(with_split(df, "id"), "id")
    assert baseline == index_by_key(with_split(df.repartition(7), "id"), "id")
    assert baseline != index_by_key(with_split(df, "id", seed=1), "id")


def test_folds_are_balanced_and_stratified(spark, like_a_cluster):
    rows = collect_rows(with_fold(make_labelled_df(spark, 100, 7), "id", "label", 3))
    for labels in ({0}, {1}, {0, 1}):
        sizes = Counter(row["fold"] for row in rows if row["label"] in labels)
        assert sizes.keys() == {0, 1, 2}
        assert max(sizes.values()) - min(sizes.values()) <= 1


def test_saved_encoding_handles_missing_and_unseen_values(spark, tmp_path):
    train_rows = [(1, 0, 1, 5, "B"), (2, 0, 2, 5, "A"), (3, 0, 3, 5, "B")]
    FeatureEncoder(INPUTS).fit(create_small_dataframe(spark, train_rows, SCHEMA)).save(
        str(tmp_path / "saved")
    )
    df = create_small_dataframe(
        spark, [*train_rows, (4, 0, None, 7, "Z"), (5, 0, 2, None, None)], SCHEMA
    )
    encoded = (
        Encoding.load(str(tmp_path / "saved")).transform(df).orderBy("id").collect()
    )
    z_score = math.sqrt(1.5)
    expected = [
        [-z_score, 0, 0, 1],
        [0, 0, 1, 0],
        [z_score, 0, 0, 1],
        [0, 2, 0, 0],
        [0, 0, 0, 0],
    ]
    assert np.allclose([row.features.toArray() for row in encoded], expected)


def test_scaling_handles_values_too_large_to_square_exactly(spark):
    rows = [(i, 0, sign * 9 * 10**18, 5, "A") for i, sign in enumerate([1, -1, 1, -1])]
    scaling, _ = (
        FeatureEncoder(INPUTS).fit(create_small_dataframe(spark, rows, SCHEMA)).scalings
    )
    assert (scaling.mean, scaling.scale) == pytest.approx((0, 9e18))


def test_oversampling_is_independent_of_partitioning(spark):
    labelled_df = make_labelled_df(spark, honest=6, fraud=20)
    first, second = (
        index_by_key(Examples(df, "label", INPUTS).synthetic(), "sample_no")
        for df in (labelled_df.coalesce(1), labelled_df.repartition(5))
    )
    assert first == second
    assert [row["label"] for row in first.values()] == [0] * 14


def test_undersized_minority_class_is_logged_and_not_oversampled(spark, caplog):
    assert (
        Examples(make_labelled_df(spark, 20, 5), "label", INPUTS).synthetic().isEmpty()
    )
    assert "the rare class has 5 rows" in caplog.text


def test_partial_oversampling_stops_at_target_ratio(spark):
    examples = Examples(make_labelled_df(spark, 40, 8), "label", INPUTS)
    assert [examples.balanced_class_sizes(r) for r in (0, 0.5, 1)] == [
        (40, 8),
        (40, 20),
        (40, 40),
    ]
