"""User-level fraud models that score activity profiles to complement transaction-level scoring."""

from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from riskloom.functions.payments import is_flagged
from riskloom.ml.forest import ForestSettings, repartition_deterministically, score
from riskloom.ml.oversampling import class_sizes
from riskloom.ml.splits import get_train_split, with_fold, with_split
from riskloom.plans.strikes import count_strikes
from riskloom.plans.user_activity import user_activity_profile
from riskloom.registry import job
from riskloom.scratch import checkpoint, materialise
from riskloom.session import map_concurrently
from riskloom.sources.results import ResultFolder
from riskloom.sources.tables import Tables

PROFILE_INPUTS = (
    "transactions",
    "active_days",
    "per_day",
    "amount_mean",
    "days_since_last",
)

# With only five noisy features, prefer many shallow trees to a few deep ones.
PROFILE_FOREST = ForestSettings(trees=50, max_depth=6)
MIN_LEAF_FRACTION = 0.01


def train_profile_model(profiles: DataFrame) -> PipelineModel | None:
    """Train a class-balanced random forest on activity profiles. Return None if a class is absent."""
    legitimate_count, fraud_count = class_sizes(profiles, "fraudster")
    if not legitimate_count or not fraud_count:
        return None
    assembler = VectorAssembler(inputCols=list(PROFILE_INPUTS), outputCol="features")
    repartitioned = repartition_deterministically(
        profiles, ["user_id"], legitimate_count + fraud_count
    )
    train_df = assembler.transform(repartitioned).selectExpr(
        "features",
        "fraudster AS label",
        f"IF(fraudster = 1, {legitimate_count / fraud_count!r}D, 1D) AS weight",
    )
    classifier = PROFILE_FOREST.classifier().setMinWeightFractionPerNode(
        MIN_LEAF_FRACTION
    )
    forest = classifier.setWeightCol("weight").fit(checkpoint(train_df))
    return PipelineModel([assembler, forest])


@job
def user_profile_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a fraud classifier on the activity profiles of 80% of users, and score all users."""
    profiles = materialise(
        with_split(user_activity_profile(spark, data_dir), "user_id")
    )
    model = train_profile_model(get_train_split(profiles))
    return score(model, profiles).select(
        "user_id", "fraudster", "split", "score", "prediction"
    )


@job
def confirm_locks_by_profile(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, folds: int = 3
) -> DataFrame:
    """Score each flagged user's activity profile to decide whether to lock their account.

    Scores are out-of-fold, so a user's own label cannot leak into their lock decision.
    Writes ``users_to_lock``.
    """
    strikes = materialise(count_strikes(Tables(spark, data_dir).scores))
    profiles = materialise(user_activity_profile(spark, data_dir))
    profiles_with_fold = materialise(with_fold(profiles, "user_id", "fraudster", folds))
    flagged_profiles = profiles_with_fold.join(strikes, "user_id", "left_semi")

    def score_fold(fold: int) -> DataFrame:
        model = train_profile_model(profiles_with_fold.filter(col("fold") != fold))
        scored = score(model, flagged_profiles.filter(col("fold") == fold))
        return scored.selectExpr("user_id", "score AS profile_score")

    profile_scores = reduce(
        DataFrame.union, map_concurrently(spark, score_fold, range(folds))
    )
    decisions = materialise(
        strikes.join(profile_scores, "user_id", "left").withColumn(
            "lock_user", coalesce(is_flagged("profile_score"), lit(False))
        )
    )
    ResultFolder(spark, work_dir).write_table(
        "users_to_lock", decisions.filter("lock_user")
    )
    return decisions
