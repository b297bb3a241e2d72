"""Measure feature drift between the model's training data and the event feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr

from riskloom.ml.encoding import Inputs
from riskloom.operators.running import Aggregate, with_running_aggregates
from riskloom.plans.features import (
    MODEL_INPUTS,
    FeatureSettings,
    deduplicate_events,
    event_features,
    feature_rows,
)
from riskloom.registry import job
from riskloom.scratch import materialise
from riskloom.session import create_small_dataframe
from riskloom.sources.tables import Tables


@job
def input_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each model input's distribution between the stored feature rows and feed events.

    Needs no labels, so it detects drift before they arrive. ``missing`` counts events where the
    input is null, and ``unseen`` counts those with a new category or a value outside the stored
    range. ``distance``, from 0 to 1, is the exact Kolmogorov-Smirnov distance for numeric inputs
    and the total variation distance for categorical ones.
    """
    # These metrics are invariant to scaling the amounts.
    tables = Tables(spark, data_dir)
    unscaled = FeatureSettings(amount_factor=1)
    events = event_features(deduplicate_events(tables), tables, unscaled)
    return compute_input_drift(feature_rows(tables, unscaled), events, MODEL_INPUTS)


def compute_input_drift(
    baseline: DataFrame, incoming: DataFrame, inputs: Inputs
) -> DataFrame:
    """Compute the drift report for two DataFrames. Numeric ``inputs`` must be integers."""
    counts = materialise(_value_counts(baseline, incoming, inputs))
    non_null_counts = {
        side: Aggregate("sum", f"IF(is_null, 0, {side})")
        for side in ("stored", "incoming")
    }
    cumulative = with_running_aggregates(
        counts,
        ["input"],
        ["number", "category"],
        earlier={f"{side}_below": agg for side, agg in non_null_counts.items()},
        overall={f"{side}_all": agg for side, agg in non_null_counts.items()},
    )

    def build_proportion_diff(template: str) -> str:
        proportions = (
            f"try_divide({template.format(side)}, {side}_all)"
            for side in non_null_counts
        )
        return f"abs({' - '.join(proportions)})"

    is_unseen = "stored = 0 AND (number IS NULL OR stored_below IN (0, stored_all))"
    metrics = cumulative.groupBy("input").agg(
        expr("sum(stored) AS stored_rows"),
        expr("sum(incoming) AS events"),
        expr("sum(incoming) FILTER (WHERE is_null) AS missing"),
        expr(f"sum(incoming) FILTER (WHERE NOT is_null AND {is_unseen}) AS unseen"),
        coalesce(
            expr(
                f"max({build_proportion_diff('{0}_below + {0}')}) FILTER (WHERE number IS NOT NULL)"
            ),
            expr(
                f"sum({build_proportion_diff('{0}')}) FILTER (WHERE category IS NOT NULL) / 2"
            ),
        ).alias("distance"),
    )
    input_types = dict.fromkeys(inputs.names, "categorical") | dict.fromkeys(
        inputs.numeric, "numeric"
    )
    inputs_df = create_small_dataframe(
        baseline.sparkSession, input_types.items(), "input string, kind string"
    )
    report = inputs_df.join(metrics, "input", "left")
    return report.fillna(0, ["stored_rows", "events", "missing", "unseen"])


def _value_counts(
    baseline: DataFrame, incoming: DataFrame, inputs: Inputs
) -> DataFrame:
    def build_input_struct(name: str) -> str:
        number, category = (name, "NULL") if name in inputs.numeric else ("NULL", name)
        value_fields = f"bigint({number}) AS number, string({category}) AS category"
        return f"struct('{name}' AS input, {value_fields})"

    unpivot_expr = f"inline(array({', '.join(map(build_input_struct, inputs.names))}))"
    return (
        baseline.selectExpr("true AS is_stored", unpivot_expr)
        .union(incoming.selectExpr("false", unpivot_expr))
        .groupBy("input", "number", "category")
        .agg(
            expr("count_if(is_stored) AS stored"),
            expr("count_if(NOT is_stored) AS incoming"),
        )
        .withColumn("is_null", expr("number IS NULL AND category IS NULL"))
    )
