"""Walk-forward retraining: each quarter's model uses only data available at the quarter's start."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.times import first_day_of
from riskloom.ml import metrics
from riskloom.ml.forest import (
    MAX_CONCURRENT_FORESTS,
    ForestSettings,
    score,
    train_forest,
)
from riskloom.ml.oversampling import APPROXIMATE_RECALL, Examples, class_sizes
from riskloom.plans.features import MODEL_INPUTS, feature_rows
from riskloom.plans.reviews import with_reviewed_label
from riskloom.plans.training import MODEL
from riskloom.registry import job
from riskloom.scratch import materialise, resolve_work_folder
from riskloom.session import map_concurrently, create_small_dataframe
from riskloom.sources.results import ResultFolder
from riskloom.sources.tables import Tables

REPORT = "report"
REPORT_SCHEMA = (
    "quarter_start date, train_rows long, train_fraud_rows long, relabelled_rows long,"
    " test_rows long, test_fraud_rows long, tp long, fp long, roc_auc double"
)


@job
def quarterly_retraining(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
    forests_at_once: int = MAX_CONCURRENT_FORESTS,
) -> DataFrame:
    """Retrain for each quarter on earlier transactions and verdicts, and evaluate on that quarter.

    Each quarter's model and report row are written to their own folder. Quarters are independent,
    so they are trained concurrently, and a restart reruns only the unfinished ones.
    """
    tables = Tables(spark, data_dir)
    work_folder = resolve_work_folder(spark, work_dir)
    features = feature_rows(tables, keep=["transaction_date"]).select(
        "id",
        "fraudster",
        first_day_of("quarter", "transaction_date").alias("quarter_start"),
        *MODEL_INPUTS.names,
    )
    reviewed_ids = tables.reviews.selectExpr(
        "transaction_id AS id", "true AS reviewed"
    ).distinct()
    dataset = materialise(
        features.join(reviewed_ids, "id", "left").fillna({"reviewed": False})
    )

    def run_quarter(start: date) -> str:
        results = ResultFolder(spark, f"{work_folder}/quarter-{start}", resume=True)
        if not results.is_done(REPORT):
            report = _train_and_test(dataset, tables.reviews, start, settings, results)
            results.write_table(
                REPORT, create_small_dataframe(spark, [report], REPORT_SCHEMA)
            )
        return results.path_of(REPORT)

    quarters = sorted(
        row[0] for row in dataset.select("quarter_start").distinct().collect()
    )
    # The last quarter has the largest training set, so start it first to avoid a straggler.
    report_paths = map_concurrently(
        spark, run_quarter, quarters[::-1], forests_at_once
    )[::-1]
    return spark.read.schema(REPORT_SCHEMA).parquet(*report_paths)


def _train_and_test(
    dataset: DataFrame,
    reviews: DataFrame,
    start: date,
    settings: ForestSettings,
    results: ResultFolder,
) -> tuple:
    prior_reviews = reviews.filter(f"reviewed_at < TIMESTAMP_NTZ '{start}'")
    history = dataset.filter(f"quarter_start < DATE '{start}'")
    reviewed = materialise(
        with_reviewed_label(history.filter("reviewed"), prior_reviews)
    )
    train_df = reviewed.unionByName(
        history.filter("NOT reviewed").selectExpr("*", "fraudster AS label")
    )
    test_df = dataset.filter(f"quarter_start = DATE '{start}'").withColumnRenamed(
        "fraudster", "label"
    )

    examples = Examples(train_df, "label", MODEL_INPUTS, APPROXIMATE_RECALL)
    model = train_forest(examples, settings)
    test_metrics = (None, None, None)
    if model:
        results.publish(MODEL, model.save)
        summary = metrics.detection_summary(score(model, test_df))
        test_metrics = summary.select("tp", "fp", "roc_auc").first()

    train_counts = examples.class_sizes
    test_counts = class_sizes(test_df, "label")
    relabelled_count = reviewed.filter("label != fraudster").count()
    return (
        start,
        sum(train_counts),
        train_counts[1],
        relabelled_count,
        sum(test_counts),
        test_counts[1],
        *test_metrics,
    )
