"""Train the fraud random forest on class-balanced examples and score rows with it."""

import logging
import math
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, lit, posexplode_outer

from riskloom.functions.payments import is_flagged
from riskloom.ml.encoding import one_hot_values
from riskloom.ml.flat_trees import make_ablation_udf
from riskloom.ml.forest_model import TableForest
from riskloom.ml.oversampling import MIN_MINORITY_ROWS, Examples, once
from riskloom.ml.splits import SEED
from riskloom.ml.subtrees import cut_back, fit_by_subtrees

log = logging.getLogger(__name__)

MAX_TREE_DEPTH = 30
MAX_CONCURRENT_FORESTS = 4
ROWS_PER_SMALL_TASK = 10_000
ROWS_PER_FULL_TASK = 250_000
MAX_SMALL_TASKS = 8
FEWEST_ROWS_FOR_SUBTREES = 200_000


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters.

    Training always uses bootstrap samples, Gini impurity and sqrt(n) features per split.

    ``oversampling`` is the target ratio of minority to majority rows; 0 disables it. Training uses
    all labelled rows by default. Unpruned trees grow with the row count, so if they exceed memory,
    set ``rows_per_class`` to cap the majority class; the minority is sampled at the same rate.
    Scoring and evaluation always use all rows.
    """

    trees: int = 10
    max_depth: int = MAX_TREE_DEPTH
    oversampling: float = 1.0
    rows_per_class: int | None = None
    seed: int = SEED

    def covers(self, other: "ForestSettings") -> bool:
        """Return whether ``other`` is identical or differs only by fewer or shallower trees."""
        resized = replace(self, trees=other.trees, max_depth=other.max_depth)
        return (
            resized == other
            and self.trees >= other.trees
            and self.max_depth >= other.max_depth
        )

    def classifier(self) -> RandomForestClassifier:
        """Build the Spark ML estimator, which reads ``features`` and ``label``."""
        return RandomForestClassifier(
            numTrees=self.trees,
            maxDepth=self.max_depth,
            seed=self.seed,
            impurity="gini",
            featureSubsetStrategy="sqrt",
            bootstrap=True,
            cacheNodeIds=True,
            rawPredictionCol="",
            predictionCol="",
        )


def train_forest(
    examples: Examples,
    settings: ForestSettings = ForestSettings(),
    other_settings: Sequence[ForestSettings] = (),
) -> PipelineModel | None:
    """Return a fitted pipeline of encoding and forest, or None if a class has too few rows.

    Oversampling applies only to training and is not part of the model. Spark ML's training time
    scales with rows times nodes, so with ``FEWEST_ROWS_FOR_SUBTREES`` rows or more the forest is
    fitted by subtrees, using all rows and the same rules but different random draws. Such a forest
    reuses the trees of the largest forest in ``other_settings`` that covers it, which does not
    affect scores.
    """
    examples = examples.at_most(settings.rows_per_class, settings.seed)
    if not examples.can_be_balanced:
        log.warning(
            "no model: the classes have %d and %d training rows, and each needs %d",
            *examples.class_sizes,
            MIN_MINORITY_ROWS,
        )
        return None
    row_count = sum(examples.balanced_class_sizes(settings.oversampling))
    if row_count >= FEWEST_ROWS_FOR_SUBTREES:
        candidates = (
            other for other in (settings, *other_settings) if other.covers(settings)
        )
        largest = max(candidates, key=lambda other: (other.trees, other.max_depth))
        forest = cut_back(
            _grown(examples, largest, row_count), settings.trees, settings.max_depth
        )
    else:
        train_df, key_columns = _prepare_training_rows(examples, settings)
        features_df = examples.encoding.vectors(
            train_df, [*key_columns, "label"], col("slot_values")
        )
        forest = settings.classifier().fit(
            repartition_deterministically(features_df, key_columns, row_count)
        )
    return PipelineModel([examples.encoding, forest])


def _prepare_training_rows(
    examples: Examples, settings: ForestSettings
) -> tuple[DataFrame, list[str]]:
    """Return the encoded training rows and their unique key columns."""
    if examples.shortfall(settings.oversampling):
        return examples.balanced(settings.oversampling, settings.seed), [
            "id",
            "sample_no",
        ]
    return examples.real, ["id"]


@once
def _grown(examples: Examples, settings: ForestSettings, row_count: int) -> TableForest:
    train_df, key_columns = _prepare_training_rows(examples, settings)
    return fit_by_subtrees(
        settings.classifier(), examples.encoding, train_df, key_columns, row_count
    )


def repartition_deterministically(
    df: DataFrame, key_columns: Sequence[str], row_count: int
) -> DataFrame:
    """Repartition evenly and sort, so the layout depends only on the keys and the row count.

    Spark draws bootstrap samples by row position. A deterministic layout makes the forest
    reproducible and keeps the samples stable when a lost partition is recomputed.
    """
    num_partitions = max(
        min(MAX_SMALL_TASKS, math.ceil(row_count / ROWS_PER_SMALL_TASK)),
        math.ceil(row_count / ROWS_PER_FULL_TASK),
    )
    return df.repartition(num_partitions, *key_columns).sortWithinPartitions(
        *key_columns
    )


def score(model: PipelineModel | None, df: DataFrame) -> DataFrame:
    """Add the fraud probability ``score`` and the ``prediction``; both are null without a model."""
    if model is None:
        scored_df = df.withColumn("score", lit(None).cast("double"))
    elif isinstance(model.stages[-1], TableForest):
        encoding, forest = model.stages
        probs = forest.probabilities(*encoding.entries(one_hot_values()))
        scored_df = encoding.encode(df).select(*df.columns, probs["one"].alias("score"))
    else:
        fraud_probability = vector_to_array("probability")[1].alias("score")
        scored_df = model.transform(df).select(*df.columns, fraud_probability)
    return scored_df.withColumn("prediction", is_flagged().cast("int"))


def score_with_ablation(
    model: PipelineModel, df: DataFrame, keep_columns: Sequence[str]
) -> DataFrame:
    """Score every row once per ablated input, plus once with no ablation as a baseline.

    Returns ``keep_columns``, ``withheld`` (the ablated input, or "" for the baseline) and
    ``score``. With a ``TableForest``, each row is encoded and binned only once for all variants.
    """
    encoding, forest = model.stages
    slot_ranges = {"": slice(0), **encoding.slots_by_input}
    input_names = lit(list(slot_ranges))
    if isinstance(forest, TableForest):
        ablation_udf = make_ablation_udf(
            forest.nodes, forest.binning, list(slot_ranges.values())
        )
        scores = ablation_udf(*encoding.entries(one_hot_values())).alias("scores")
        scored_df = encoding.encode(df).select(*keep_columns, scores)
        # A non-outer explode adds an inferred filter, which would make Spark score every row again.
        scored_df = scored_df.select(
            *keep_columns, posexplode_outer("scores").alias("_at", "score")
        )
        return scored_df.select(
            *keep_columns, input_names[col("_at")].alias("withheld"), "score"
        )
    ablated_columns = {
        n: expr(f"IF(withheld = '{n}', NULL, {n})") for n in encoding.slots_by_input
    }
    variants_df = df.withColumn("withheld", explode(input_names)).withColumns(
        ablated_columns
    )
    return score(model, variants_df).select(*keep_columns, "withheld", "score")


def importance_by_input(model: PipelineModel) -> dict[str, float]:
    """Return the impurity-based feature importance of each input, summed over its slots."""
    encoding, forest = model.stages
    importances = forest.featureImportances.toArray()
    return {
        name: float(importances[slots].sum())
        for name, slots in encoding.slots_by_input.items()
    }
