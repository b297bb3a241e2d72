"""End-to-end analysis pipeline: statistics, profiles, features, training and evaluation."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.ml.forest import ForestSettings, score
from riskloom.ml.splits import TEST, get_test_split, with_split
from riskloom.plans.features import FeatureSettings, feature_rows, count_missing_values
from riskloom.plans.loading import UNRECOGNISED, load_files, load_log
from riskloom.plans.profiles import amount_histogram, category_shares
from riskloom.plans.training import saved_model, write_evaluation
from riskloom.plans.user_activity import (
    STATISTICS_CSV,
    STATISTICS_SCHEMA,
    compute_amount_statistics,
)
from riskloom.registry import job
from riskloom.scratch import materialise, resolve_work_folder
from riskloom.session import create_small_dataframe, run_concurrently
from riskloom.sources.declared import TABLE_SPECS, TRANSACTIONS, USERS
from riskloom.sources.results import ResultFolder
from riskloom.sources.tables import Tables
from riskloom.sources.verdicts import LOADED

RUN_SUMMARY = "run_summary"

_COUNT_COLUMNS = (
    "stats_rows",
    "amount_total",
    "feature_rows",
    "fraud_rows",
    "test_rows",
)
_CONFUSION_MATRIX_COLUMNS = ("tn", "fp", "fn", "tp")
_METRIC_COLUMNS = ("accuracy", "roc_auc", "average_precision", "hard_average_precision")
_SUMMARY_TYPES = dict.fromkeys(
    _COUNT_COLUMNS + _CONFUSION_MATRIX_COLUMNS, "long"
) | dict.fromkeys(_METRIC_COLUMNS, "double")


def analyse(
    tables: Tables,
    results: ResultFolder,
    features: FeatureSettings = FeatureSettings(),
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Write all analysis outputs and return a single-row summary.

    The summary is computed from the written outputs, and evaluation uses the reloaded model. If
    there are too few rows to train a model, the confusion matrix and metric columns are null.
    """

    def build_summary() -> DataFrame:
        stats_summary, model_summary, _ = run_concurrently(
            tables.spark,
            lambda: _export_statistics(tables, results),
            lambda: _build_model(tables, results, features, forest),
            lambda: _write_profiles(tables, results),
        )
        summary = stats_summary | model_summary
        schema = ", ".join(
            f"{name} {data_type}" for name, data_type in _SUMMARY_TYPES.items()
        )
        return create_small_dataframe(
            tables.spark, [tuple(map(summary.get, _SUMMARY_TYPES))], schema
        )

    return results.stage(RUN_SUMMARY, build_summary)


@job
def full_analysis_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    features: FeatureSettings = FeatureSettings(),
    forest: ForestSettings = ForestSettings(),
    resume: bool = False,
) -> DataFrame:
    """Analyse the stored tables, write to a result folder, and return a single-row run summary.

    ``average_precision`` uses hard predictions; the written ``summary`` has both variants.
    """
    results = ResultFolder(spark, work_dir, resume)
    summary = analyse(Tables(spark, data_dir), results, features, forest)
    return summary.selectExpr(
        "stats_rows",
        "feature_rows",
        "fraud_rows",
        "test_rows",
        *_CONFUSION_MATRIX_COLUMNS,
        "accuracy",
        "roc_auc",
        "hard_average_precision AS average_precision",
    )


@job
def files_to_model_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    features: FeatureSettings = FeatureSettings(),
    forest: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Load landing files into a warehouse, analyse it, and return a single-row summary of both.

    A rerun with the same ``work_dir`` loads only new files and skips completed stages. Each load
    that ingests new files gets its own result folder.
    """
    work_folder = resolve_work_folder(spark, work_dir)
    warehouse_dir = f"{work_folder}/warehouse"
    landing_dir = Tables(spark, data_dir).landing_folder(
        TABLE_SPECS, keep_in=work_folder
    )
    load_report = load_files(spark, landing_dir, warehouse_dir).filter(
        f"status != '{UNRECOGNISED}'"
    )
    load_counts = load_report.selectExpr(
        f"count_if(status = '{LOADED}') AS loaded_files",
        f"count_if(status != '{LOADED}') AS rejected_files",
        f"sum(IF(table_name = '{TRANSACTIONS}', rows_loaded, 0)) AS transaction_rows",
        f"sum(IF(table_name = '{USERS}', rows_loaded, 0)) AS user_rows",
    ).first()

    result_dir = f"{work_folder}/results-{load_log(spark, warehouse_dir).version}"
    summary = analyse(
        Tables(spark, warehouse_dir),
        ResultFolder(spark, result_dir, resume=True),
        features,
        forest,
    )
    count_exprs = (
        f"{count or 0}L AS {name}" for name, count in load_counts.asDict().items()
    )
    return summary.selectExpr(*count_exprs, *_COUNT_COLUMNS, "roc_auc")


def _export_statistics(tables: Tables, results: ResultFolder) -> dict:
    if not results.is_done(STATISTICS_CSV):
        statistics = materialise(compute_amount_statistics(tables.transactions, tables))
        results.write_csv(STATISTICS_CSV, statistics.orderBy("user_id"))
    exported = results.read_csv(STATISTICS_CSV, STATISTICS_SCHEMA)
    total_exprs = (
        "count(*) AS stats_rows",
        "coalesce(sum(amount_sum), 0) AS amount_total",
    )
    return exported.selectExpr(*total_exprs).first().asDict()


def _write_profiles(tables: Tables, results: ResultFolder) -> None:
    results.stage(
        "category_shares", lambda: category_shares(tables.spark, tables.location)
    )
    results.stage(
        "amount_histogram", lambda: amount_histogram(tables.spark, tables.location)
    )


def _build_model(
    tables: Tables,
    results: ResultFolder,
    features: FeatureSettings,
    forest: ForestSettings,
) -> dict:
    results.stage("null_profile", lambda: count_missing_values(tables, features))
    dataset = results.stage(
        "feature_rows", lambda: with_split(feature_rows(tables, features), "id")
    )
    row_counts = dataset.selectExpr(
        "count(*) AS feature_rows",
        "count_if(fraudster = 1) AS fraud_rows",
        f"count_if(split = '{TEST}') AS test_rows",
    )
    summary = row_counts.first().asDict()

    model = saved_model(dataset, results, forest, features)
    if model:
        scored = score(model, get_test_split(dataset)).select(
            "id", "fraudster", "score", "prediction"
        )
        scored = results.write_table("test_scores", scored)
        summary |= write_evaluation(scored, "fraudster", results).first().asDict()
    return summary
