"""Oversampling and feature importance experiments for the random forest fraud model."""

from dataclasses import replace
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from riskloom.ml import metrics
from riskloom.ml.forest import (
    ForestSettings,
    importance_by_input,
    score_with_ablation,
    train_forest,
)
from riskloom.ml.oversampling import class_sizes
from riskloom.ml.splits import get_test_split
from riskloom.plans.features import MODEL_INPUTS, feature_rows
from riskloom.plans.training import Holdout
from riskloom.registry import job
from riskloom.scratch import materialise
from riskloom.session import map_concurrently, create_small_dataframe
from riskloom.sources.results import ResultFolder
from riskloom.sources.tables import Tables

IMPORTANCE_SCHEMA = (
    "input string, kind string, importance double, roc_auc_drop double, place int"
)


@job
def oversampling_comparison(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Compare ``plain`` and ``oversampled`` random forests using the same split and encoding.

    Returns each variant's training row counts and fraud-class metrics, all null if there are too
    few rows to train a model. Writes the full ``classification_report`` for both variants.
    """
    holdout = Holdout(feature_rows(Tables(spark, data_dir)))
    variants = {"plain": replace(settings, oversampling=0.0), "oversampled": settings}
    variant_metrics = map_concurrently(
        spark, lambda item: _evaluate_variant(holdout, *item), variants.items()
    )
    combined_metrics = materialise(
        reduce(DataFrame.union, variant_metrics).filter(
            lit(holdout.examples.can_be_balanced)
        )
    )
    report = metrics.classification_report(combined_metrics, ["variant"])
    ResultFolder(spark, work_dir).write_table("classification_report", report)

    non_fraud_count, fraud_count = class_sizes(holdout.rows, "fraudster")
    row_counts = create_small_dataframe(
        spark,
        [(variant, non_fraud_count + fraud_count, fraud_count) for variant in variants],
        "variant string, feature_rows long, fraud_rows long",
    )
    return row_counts.join(
        combined_metrics.drop("average_precision"), "variant", "left"
    )


def _evaluate_variant(
    holdout: Holdout, variant: str, settings: ForestSettings
) -> DataFrame:
    scored = holdout.test_scores(train_forest(holdout.examples, settings))
    training_sample = holdout.examples.at_most(settings.rows_per_class, settings.seed)
    non_fraud_count, fraud_count = training_sample.balanced_class_sizes(
        settings.oversampling
    )
    return metrics.detection_summary(
        scored.withColumnRenamed("fraudster", "label")
    ).selectExpr(
        f"'{variant}' AS variant",
        f"{non_fraud_count + fraud_count}L AS fit_rows",
        f"{fraud_count}L AS fit_fraud_rows",
        "*",
    )


@job
def input_importance(
    spark: SparkSession, data_dir: str, settings: ForestSettings = ForestSettings()
) -> DataFrame:
    """Rank the input features by their importance in the trained random forest.

    ``importance`` is the feature's share of the total impurity decrease. It is biased towards
    high-cardinality features, so ``roc_auc_drop`` also reports the test ROC AUC lost when the
    feature is ablated. Features that are low on both can be dropped. Both are null if no model
    could be trained.
    """
    holdout = Holdout(feature_rows(Tables(spark, data_dir)))
    importances, auc_drops = {}, {}
    if model := train_forest(holdout.examples, settings):
        importances = importance_by_input(model)
        auc_drops = _compute_roc_auc_drops(model, get_test_split(holdout.rows))
    ranked_features = sorted(importances, key=importances.get, reverse=True)
    ranks = {name: rank for rank, name in enumerate(ranked_features, 1)}

    def build_row(name: str) -> tuple:
        feature_type = "numeric" if name in MODEL_INPUTS.numeric else "categorical"
        return (
            name,
            feature_type,
            importances.get(name),
            auc_drops.get(name),
            ranks.get(name),
        )

    return create_small_dataframe(
        spark, map(build_row, MODEL_INPUTS.names), IMPORTANCE_SCHEMA
    ).orderBy("place")


def _compute_roc_auc_drops(
    model: PipelineModel, test_df: DataFrame
) -> dict[str, float]:
    """Return the drop from the baseline test ROC AUC when each feature is ablated in turn."""
    scored = score_with_ablation(
        model, test_df.withColumnRenamed("fraudster", "label"), ["label"]
    )
    summary = metrics.detection_summary(scored, ["withheld"])
    auc_by_feature = dict(summary.select("withheld", "roc_auc").collect())
    baseline_auc = auc_by_feature.pop("", None)
    return (
        {}
        if baseline_auc is None
        else {name: baseline_auc - auc for name, auc in auc_by_feature.items()}
    )
