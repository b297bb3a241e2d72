"""Exact binary classification metrics that scale to any number of rows and groups.

``scored_df`` always has a ``label`` of 0 or 1 and a non-null ``score``, and ``by`` lists the
grouping columns, such as model or month. Every metric derives from one of two aggregates:
``confusion_counts`` at the flagging threshold, or ``threshold_counts`` at every threshold.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from riskloom.functions.payments import is_flagged
from riskloom.operators.running import ROW_COUNT, Aggregate, with_running_aggregates
from riskloom.scratch import materialise

BY_SCORE, BY_PREDICTION = "score", "prediction"

SKETCH_QUANTILES = 1000
SKETCH_ACCURACY = 10_000


def confusion_counts(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the ``tn``, ``fp``, ``fn`` and ``tp`` counts, one row per group."""
    return (
        scored_df.withColumn("flagged", is_flagged())
        .groupBy(*by)
        .agg(
            F.expr("count_if(label = 0 AND NOT flagged) AS tn"),
            F.expr("count_if(label = 0 AND flagged) AS fp"),
            F.expr("count_if(label = 1 AND NOT flagged) AS fn"),
            F.expr("count_if(label = 1 AND flagged) AS tp"),
        )
    )


def confusion_matrix(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Unpivot each group's four counts to ``actual``, ``predicted`` and ``n``, including zeros."""
    stack_sql = (
        "stack(4, 0, 0, tn, 0, 1, fp, 1, 0, fn, 1, 1, tp) AS (actual, predicted, n)"
    )
    return confusion_df.selectExpr(*by, stack_sql)


def _class_metrics_sql(tp_col: str, fp_col: str, fn_col: str) -> str:
    """Build a SQL struct of a class's precision, recall, f1 and support. Undefined ratios are 0."""
    return f"""struct(
        coalesce(try_divide({tp_col}, {tp_col} + {fp_col}), 0D) AS precision,
        coalesce(try_divide({tp_col}, {tp_col} + {fn_col}), 0D) AS recall,
        coalesce(try_divide(2 * {tp_col}, 2 * {tp_col} + {fp_col} + {fn_col}), 0D) AS f1,
        {tp_col} + {fn_col} AS support)"""


def classification_report(confusion_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return five rows per group: classes 0 and 1, accuracy, and macro and weighted averages."""
    class_metrics_df = confusion_df.selectExpr(
        "*",
        "tn + fp + fn + tp AS total",
        f"{_class_metrics_sql('tn', 'fn', 'fp')} AS honest",
        f"{_class_metrics_sql('tp', 'fp', 'fn')} AS fraud",
    )

    def format_metrics(template: str) -> str:
        return ", ".join(
            template.format(metric) for metric in ("precision", "recall", "f1")
        )

    weighted_avg_sql = (
        "try_divide(honest.{0} * honest.support + fraud.{0} * fraud.support, total)"
    )
    return class_metrics_df.selectExpr(
        *by,
        f"""stack(5,
            '0', {format_metrics("honest.{0}")}, honest.support,
            '1', {format_metrics("fraud.{0}")}, fraud.support,
            'accuracy', NULL, NULL, try_divide(tn + tp, total), total,
            'macro avg', {format_metrics("(honest.{0} + fraud.{0}) / 2")}, total,
            'weighted avg', {format_metrics(weighted_avg_sql)}, total
        ) AS (entry, precision, recall, f1, support)""",
    )


def threshold_counts(
    scored_df: DataFrame,
    by: Sequence[str] = (),
    bases: Sequence[str] = (BY_SCORE, BY_PREDICTION),
) -> DataFrame:
    """Return cumulative counts for each group, ``basis`` and distinct ``threshold``.

    ``point_no`` starts at 1 for the highest threshold. The ``score`` basis ranks rows by score,
    and ``prediction`` by the predicted label (0 or 1). ``tp`` and ``fp`` count the rows at or
    above the threshold, ``new_tp`` and ``new_fp`` count those exactly at it, and ``positives``
    and ``negatives`` are the group totals.
    """
    basis_exprs = {BY_SCORE: col("score"), BY_PREDICTION: is_flagged().cast("double")}
    keys = [*by, "basis"]
    per_threshold_df = materialise(
        scored_df.select(
            *by, "label", *(basis_exprs[basis].alias(basis) for basis in bases)
        )
        .unpivot([*by, "label"], list(bases), "basis", "threshold")
        .groupBy(*keys, "threshold")
        .agg(
            F.expr("count_if(label = 1) AS new_tp"),
            F.expr("count_if(label = 0) AS new_fp"),
        )
    )
    tp_sum = Aggregate("sum", "new_tp")
    fp_sum = Aggregate("sum", "new_fp")
    return with_running_aggregates(
        per_threshold_df,
        keys,
        [-col("threshold")],
        earlier={"points_above": ROW_COUNT, "tp_above": tp_sum, "fp_above": fp_sum},
        overall={"positives": tp_sum, "negatives": fp_sum},
    ).selectExpr(
        *keys,
        "points_above + 1 AS point_no",
        "threshold",
        "new_tp",
        "new_fp",
        "tp_above + new_tp AS tp",
        "fp_above + new_fp AS fp",
        "positives",
        "negatives",
    )


def roc_curve(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute every ROC curve point from ``threshold_counts``. Point 0 is the origin."""
    return _with_origin(counts_df, by).selectExpr(
        *by,
        "basis",
        "point_no",
        "threshold",
        "fp",
        "tp",
        "try_divide(fp, negatives) AS false_positive_rate",
        "try_divide(tp, positives) AS true_positive_rate",
    )


def precision_recall_curve(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute every precision-recall curve point. Point 0 has precision 1 and recall 0."""
    return _with_origin(counts_df, by).selectExpr(
        *by,
        "basis",
        "point_no",
        "threshold",
        "IF(point_no = 0, 1D, tp / (tp + fp)) AS precision",
        "IF(point_no = 0, 0D, try_divide(tp, positives)) AS recall",
    )


def curve_areas(counts_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``roc_auc`` and ``average_precision`` for each group from ``threshold_counts``.

    ROC AUC gives ties half credit. Average precision is the sum of each recall increment times
    precision, without interpolation. The ``hard_`` columns hold the same metrics for the predicted
    labels. Confusion counts are included, and a metric is null if a class it needs is missing.
    """
    roc_term = "try_divide(new_fp * (tp - new_tp / 2), double(positives) * negatives)"
    precision_term = "try_divide(new_tp, positives) * tp / (tp + fp)"

    def build_area_sql(basis: str, term: str) -> str:
        total = f"sum({term}) FILTER (WHERE basis = '{basis}')"
        return f"IF({total} > 1, 1D, {total})"

    def build_count_sql(count_col: str, condition: str) -> str:
        return f"coalesce(sum({count_col}) FILTER (WHERE basis = '{BY_SCORE}' AND {condition}), 0)"

    metric_exprs = {
        "tn": build_count_sql("new_fp", "NOT flagged"),
        "fp": build_count_sql("new_fp", "flagged"),
        "fn": build_count_sql("new_tp", "NOT flagged"),
        "tp": build_count_sql("new_tp", "flagged"),
        "roc_auc": build_area_sql(BY_SCORE, roc_term),
        "hard_roc_auc": build_area_sql(BY_PREDICTION, roc_term),
        "average_precision": build_area_sql(BY_SCORE, precision_term),
        "hard_average_precision": build_area_sql(BY_PREDICTION, precision_term),
    }
    return (
        counts_df.withColumn("flagged", is_flagged("threshold"))
        .groupBy(*by)
        .agg(*(F.expr(expr).alias(name) for name, expr in metric_exprs.items()))
    )


def detection_summary(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return per-group confusion counts, class 1 precision, recall and F1, and both curve areas."""
    areas_df = curve_areas(threshold_counts(scored_df, by, [BY_SCORE]), by)
    metric_cols = ("ratios.precision", "ratios.recall", "ratios.f1")
    return areas_df.withColumn(
        "ratios", F.expr(_class_metrics_sql("tp", "fp", "fn"))
    ).select(*by, "tn", "fp", "fn", "tp", *metric_cols, "roc_auc", "average_precision")


def thresholds_for_recall(
    counts_df: DataFrame, target_percents: Sequence[int], by: Sequence[str] = ()
) -> DataFrame:
    """Return the highest score threshold that reaches each recall target."""
    if not all(0 < percent <= 100 for percent in target_percents):
        raise ValueError("a recall target must lie above 0 and at most at 100 percent")
    return (
        counts_df.filter(col("basis") == BY_SCORE)
        .withColumn("target_percent", explode(lit(sorted(set(target_percents)))))
        .filter("100 * tp >= target_percent * positives")
        .filter("100 * (tp - new_tp) < target_percent * positives")
        .selectExpr(
            *by,
            "target_percent",
            "threshold",
            "tp",
            "fp",
            "tp / (tp + fp) AS precision",
            "tp / positives AS recall",
        )
    )


def sketched_roc_curve(scored_df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Approximate the ROC curve at each integer ``fpr_percent``, along with its AUC.

    A single pass builds a 1,000-quantile sketch of each class's scores, without sorting or
    shuffling the rows. The exact curve of those quantiles has an error below 0.001 on either axis.
    Only groups with both classes are returned.
    """
    midpoints = ", ".join(
        f"{(i + 0.5) / SKETCH_QUANTILES}D" for i in range(SKETCH_QUANTILES)
    )
    sketch_df = (
        scored_df.groupBy(*by, "label")
        .agg(
            F.expr(
                f"percentile_approx(score, array({midpoints}), {SKETCH_ACCURACY}) AS quantiles"
            )
        )
        .selectExpr(*by, "label", "explode(quantiles) AS score")
    )
    counts_df = threshold_counts(sketch_df, by, [BY_SCORE]).filter(
        "positives > 0 AND negatives > 0"
    )
    curves_df = counts_df.groupBy(*by).agg(
        F.expr(
            "sum(new_fp * (tp - new_tp / 2)) / max(positives * negatives) AS roc_auc"
        ),
        F.expr(
            "collect_list(struct(100 * fp / negatives AS x, tp / positives AS y)) AS points"
        ),
    )
    max_tpr_sql = "array_max(transform(points, p -> IF(p.x <= fpr_percent, p.y, 0D)))"
    return (
        curves_df.filter("roc_auc IS NOT NULL")
        .withColumn("fpr_percent", F.expr("explode(sequence(0, 100))"))
        .selectExpr(
            *by, "fpr_percent", f"{max_tpr_sql} AS true_positive_rate", "roc_auc"
        )
    )


def evaluation_tables(
    scored_df: DataFrame, by: Sequence[str] = ()
) -> dict[str, DataFrame]:
    """Build all evaluation tables, keyed by name, from a single pass over the scored rows."""
    counts_df = materialise(threshold_counts(scored_df, by))
    summary_df = curve_areas(counts_df, by)
    return {
        "summary": summary_df.selectExpr(
            "*", "try_divide(tn + tp, tn + fp + fn + tp) AS accuracy"
        ),
        "confusion_matrix": confusion_matrix(summary_df, by),
        "classification_report": classification_report(summary_df, by),
        "roc_curve": roc_curve(counts_df, by),
        "precision_recall_curve": precision_recall_curve(counts_df, by),
    }


def _with_origin(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    origin_flag_sql = (
        "explode(IF(point_no = 1, array(true, false), array(false))) AS origin"
    )
    return counts_df.selectExpr("*", origin_flag_sql).selectExpr(
        *by,
        "basis",
        "positives",
        "negatives",
        "IF(origin, NULL, threshold) AS threshold",
        *(f"IF(origin, 0L, {name}) AS {name}" for name in ("point_no", "fp", "tp")),
    )
