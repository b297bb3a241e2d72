"""Evaluate the fraud classification performance of the models in the score log."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, sort_array, struct

from riskloom.functions.numbers import sum_where
from riskloom.functions.payments import is_flagged, is_probability
from riskloom.functions.times import first_day_of
from riskloom.ml import metrics
from riskloom.plans.enrichment import with_fraud_label
from riskloom.registry import job
from riskloom.sources.tables import Tables

MODEL_KEY = ["model_name"]
RECALL_TARGETS = (50, 80, 90, 95)


def _read_labelled_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    valid_scores = tables.scores.filter(is_probability())
    return with_fraud_label(valid_scores, tables).withColumnRenamed(
        "fraudster", "label"
    )


def _read_labelled_scores(
    spark: SparkSession, data_dir: str, *extra_cols: str
) -> DataFrame:
    """Read deduplicated valid scores for each model and transaction, with their ``label``."""
    score_log = _read_labelled_score_log(spark, data_dir)
    return score_log.select(
        *MODEL_KEY, "transaction_id", "score", "label", *extra_cols
    ).distinct()


def _compute_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.confusion_counts(_read_labelled_scores(spark, data_dir), MODEL_KEY)


def _compute_threshold_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.threshold_counts(_read_labelled_scores(spark, data_dir), MODEL_KEY)


@job
def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's transactions by actual and predicted class."""
    return metrics.confusion_matrix(_compute_outcome_counts(spark, data_dir), MODEL_KEY)


@job
def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's per-class precision, recall and F1, with averages and accuracy."""
    return metrics.classification_report(
        _compute_outcome_counts(spark, data_dir), MODEL_KEY
    )


@job
def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full ROC curves, for scores and for hard predictions."""
    return metrics.roc_curve(_compute_threshold_counts(spark, data_dir), MODEL_KEY)


@job
def precision_recall_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full precision-recall curves, for scores and for hard predictions."""
    return metrics.precision_recall_curve(
        _compute_threshold_counts(spark, data_dir), MODEL_KEY
    )


@job
def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each logged model's exact area under the ROC curve, by score and by hard prediction."""
    return metrics.curve_areas(
        _compute_threshold_counts(spark, data_dir), MODEL_KEY
    ).selectExpr(
        *MODEL_KEY,
        "tp + fn AS positives",
        "tn + fp AS negatives",
        "roc_auc",
        "hard_roc_auc",
    )


@job
def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's exact average precision, for scores and for hard predictions."""
    return metrics.curve_areas(
        _compute_threshold_counts(spark, data_dir), MODEL_KEY
    ).selectExpr(
        *MODEL_KEY,
        "tp + fn AS positives",
        "average_precision",
        "hard_average_precision",
    )


@job
def roc_curve_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each model's ROC curve at 101 points for plotting, and include its AUC."""
    return metrics.sketched_roc_curve(_read_labelled_scores(spark, data_dir), MODEL_KEY)


@job
def threshold_for_recall(
    spark: SparkSession, data_dir: str, target_percents: Sequence[int] = RECALL_TARGETS
) -> DataFrame:
    """Find the threshold at which each model reaches each target recall, and report its cost."""
    counts = metrics.threshold_counts(
        _read_labelled_scores(spark, data_dir), MODEL_KEY, [metrics.BY_SCORE]
    )
    return metrics.thresholds_for_recall(counts, target_percents, MODEL_KEY)


@job
def monthly_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's monthly precision, recall and ROC AUC to monitor model drift."""
    group_cols = [*MODEL_KEY, "month_start"]
    scores = _read_labelled_scores(spark, data_dir, "scored_at")
    scores_with_month = scores.withColumn(
        "month_start", first_day_of("month", "scored_at")
    )
    return metrics.detection_summary(scores_with_month, group_cols).selectExpr(
        *group_cols,
        "tn + fp + fn + tp AS scored",
        "tp + fn AS positives",
        "tp + fp AS flagged",
        "precision",
        "recall",
        "roc_auc",
    )


@job
def compare_logged_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count agreements and disagreements for each pair of models on transactions both scored.

    Transactions are first aggregated by their array of predictions, with one entry per model.
    Model pairs are generated from these few distinct arrays, avoiding a self-join of the log.
    """
    prediction = struct("model_name", is_flagged().alias("flagged"))
    pattern_counts = (
        _read_labelled_score_log(spark, data_dir)
        .groupBy("transaction_id", "user_id", "label")
        .agg(sort_array(collect_set(prediction)).alias("calls"))
        .groupBy("calls", "label")
        .count()
    )
    model_pairs = pattern_counts.selectExpr(
        "*", "posexplode(calls) AS (at, a)"
    ).selectExpr("*", "explode(slice(calls, at + 2, size(calls))) AS b")
    flagged_by_a = col("a.flagged")
    flagged_by_b = col("b.flagged")
    return model_pairs.groupBy(
        col("a.model_name").alias("model_a"),
        col("b.model_name").alias("model_b"),
        col("label").alias("fraudster"),
    ).agg(
        F.sum("count").alias("shared"),
        sum_where(flagged_by_a & flagged_by_b, "count").alias("both_flag"),
        sum_where(flagged_by_a & ~flagged_by_b, "count").alias("only_a"),
        sum_where(~flagged_by_a & flagged_by_b, "count").alias("only_b"),
        sum_where(~flagged_by_a & ~flagged_by_b, "count").alias("neither"),
    )
