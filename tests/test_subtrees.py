"""Forests trained by subtree behave like Spark ML forests, however the work is partitioned."""

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector
from riskloom.ml.binned_rows import quantile_edges
from riskloom.ml.encoding import Inputs
from riskloom.ml.forest import (
    ForestSettings,
    importance_by_input,
    score,
    score_with_ablation,
    train_forest,
)
from riskloom.ml.oversampling import Examples
from riskloom.ml.tree_nodes import BINS, NO_SLOT, ROOT, BootstrapSample, Tree
from riskloom.session import create_small_dataframe
from tests.support import index_by_key, physical_plan

INPUTS = Inputs(("amount", "noise"), ("kind",))


def payments(spark, num_rows: int):
    return spark.range(num_rows).selectExpr(
        "id",
        "id % 20 AS amount",
        "pmod(hash(id), 1000) AS noise",
        "string(id % 3) AS kind",
        "int(amount >= 18 AND kind = '1') AS label",
    )


def test_large_dataset_trains_on_all_rows_without_spark_ml_trainer(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        RandomForestClassifier, "fit", lambda *_: pytest.fail("rows times nodes")
    )
    examples = Examples(payments(spark, 105_000), "label", INPUTS)
    train_forest(examples).save(str(tmp_path / "model"))
    model = PipelineModel.load(str(tmp_path / "model"))
    assert (model.stages[1].getNumTrees, model.stages[1].getMaxDepth()) == (10, 30)
    assert score(model, payments(spark, 600)).filter("prediction != label").isEmpty()
    importances = importance_by_input(model)
    assert importances["amount"] > importances["kind"] > importances["noise"]

    [nodes_path] = tmp_path.glob("model/stages/1_*/data")
    roots_df = (
        spark.read.parquet(str(nodes_path))
        .filter("nodeData.id = 0")
        .select("nodeData.impurityStats")
    )
    bootstrap_sizes = {tuple(row[0]) for row in roots_df.collect()}
    assert len(bootstrap_sizes) == 10
    assert all(
        sizes == pytest.approx(examples.balanced_class_sizes(), rel=0.02)
        for sizes in bootstrap_sizes
    )


def test_tree_matches_spark_ml_when_all_features_are_candidates(spark, monkeypatch):
    monkeypatch.setattr(
        Tree, "candidates", lambda _, nodes: np.tile(range(4), (len(nodes), 1))
    )
    monkeypatch.setattr("riskloom.ml.tree_nodes.NODES_AT_ONCE", 4)
    rng = np.random.default_rng(1)
    bins = rng.integers(0, 12, (4, 5000), np.uint8)
    labels = (bins.sum(axis=0) + rng.normal(0, 4, 5000) > 22).astype(np.uint8)
    weights = rng.integers(1, 4, 5000, np.uint8)
    nodes = Tree(0, 4, 5, 42).grow(ROOT, BootstrapSample(bins, labels, weights))

    columns = bins.T.astype(float).tolist(), labels.tolist(), weights.tolist()
    train_df = create_small_dataframe(
        spark, zip(*columns), "bins array<double>, label int, weight int"
    )
    train_df = train_df.withColumn("features", array_to_vector("bins"))
    spark_tree = DecisionTreeClassifier(maxDepth=5, weightCol="weight").fit(train_df)
    assert len(nodes) == spark_tree.numNodes
    for row in spark_tree.transform(train_df).collect():
        node_id = ROOT
        while (node := nodes[node_id]).slot != NO_SLOT:
            node_id = 2 * node_id + (row.bins[node.slot] > node.cut)
        assert node.ones / (node.zeros + node.ones) == pytest.approx(row.probability[1])


def make_noisy_payments(spark, num_rows: int):
    noisy_label_expr = "label ^ int(pmod(hash(id, 1), 9) = 0) AS label"
    return payments(spark, num_rows).selectExpr("id", *INPUTS.names, noisy_label_expr)


def test_node_table_scores_match_spark_ml_without_loading_native_model(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("riskloom.ml.forest.FEWEST_ROWS_FOR_SUBTREES", 0)
    edge_cases = [(-1, None, None, None, 0), (-2, 10**9, -5, "unseen", 0)]
    edge_cases = create_small_dataframe(
        spark, edge_cases, "id long, amount long, noise int, kind string, label int"
    )
    test_df = payments(spark, 500).union(edge_cases)
    train_df = make_noisy_payments(spark, 1500)
    with monkeypatch.context() as patch:
        patch.setattr(
            RandomForestClassificationModel, "load", lambda *_: pytest.fail("built")
        )
        model = train_forest(
            Examples(train_df, "label", INPUTS), ForestSettings(oversampling=0)
        )
        model.save(str(tmp_path / "model"))
        model = PipelineModel.load(str(tmp_path / "model"))
        actual = index_by_key(score(model, test_df), "id")

    native_model = PipelineModel([model.stages[0], model.stages[1].as_spark_model()])
    assert actual == index_by_key(score(native_model, test_df), "id")
    assert len({row["score"] for row in actual.values()}) > 10
    assert importance_by_input(model) == pytest.approx(
        importance_by_input(native_model)
    )
    assert all(
        r.probability[1] == actual[r.id]["score"]
        for r in model.transform(test_df).collect()
    )


def test_ablation_encodes_each_row_once(spark, monkeypatch):
    monkeypatch.setattr("riskloom.ml.forest.FEWEST_ROWS_FOR_SUBTREES", 0)
    examples = Examples(make_noisy_payments(spark, 1500), "label", INPUTS)
    test_df = payments(spark, 200)
    model = train_forest(examples, ForestSettings(oversampling=0))
    scored_df = score_with_ablation(model, test_df, ["id"])
    plan = physical_plan(scored_df)
    assert plan.count("ArrowEvalPython") == 1
    assert plan.rindex("Generate") < plan.index("ArrowEvalPython")

    native_model = PipelineModel([model.stages[0], model.stages[1].as_spark_model()])
    actual = index_by_key(scored_df, "id", "withheld")
    assert len(actual) == 200 * 4
    assert actual == index_by_key(
        score_with_ablation(native_model, test_df, ["id"]), "id", "withheld"
    )


def test_large_nodes_skip_per_row_counting_without_changing_splits(monkeypatch):
    rng = np.random.default_rng(2)
    bins = rng.integers(1, BINS, (30, 8000), np.uint8) * (rng.random((30, 8000)) < 0.1)
    labels = (bins[:5].sum(axis=0) + rng.normal(0, 8, 8000) > 15).astype(np.uint8)
    tree = Tree(0, 30, 30, 42)
    sample = BootstrapSample(bins, labels, rng.integers(0, 4, 8000, np.uint8))
    node_sizes = []
    original_counts = BootstrapSample.counts

    def counts_spy(self, level, slots):
        node_sizes.extend(level.sizes)
        return original_counts(self, level, slots)

    monkeypatch.setattr(BootstrapSample, "counts", counts_spy)
    nodes = tree.grow(ROOT, sample)
    assert max(node_sizes) < 500
    monkeypatch.setattr("riskloom.ml.tree_nodes.ROWS_WORTH_A_TALLY", 10**6)
    assert nodes == tree.grow(ROOT, sample)


def test_candidate_features_are_sampled_uniformly_per_node():
    slots = Tree(3, 90, 30, -7).candidates(np.arange(1, 9001))
    assert {len(set(node_slots)) for node_slots in slots.tolist()} == {10}
    assert np.bincount(slots.ravel()).tolist() == pytest.approx([1000] * 90, rel=0.15)


def test_quantile_edges_are_midpoints_and_ties_do_not_reduce_bin_count():
    assert quantile_edges([]) == quantile_edges([3, 3]) == []
    assert quantile_edges([4, 1, 2, 2]) == [1.5, 3]
    assert quantile_edges(range(10 * BINS)) == [10 * i - 0.5 for i in range(1, BINS)]
    for tied_value in (0, 99):
        assert (
            len(set(quantile_edges([tied_value] * 9000 + list(range(100))))) == BINS - 1
        )
