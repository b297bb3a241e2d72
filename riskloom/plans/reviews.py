"""Manual review: queue flagged transactions for agents and apply their verdicts to the labels."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
)

from riskloom.functions.payments import (
    FRAUD,
    GENUINE,
    normalise_verdict,
    is_flagged,
    is_probability,
)
from riskloom.operators.lookups import fits_broadcast, split_by_bloom_filter
from riskloom.operators.picking import last_per_key
from riskloom.plans.enrichment import get_fraudster_labels, with_fraud_label
from riskloom.plans.strikes import flags
from riskloom.registry import job
from riskloom.scratch import materialise, resolve_work_folder
from riskloom.sources.declared import FRAUDSTERS
from riskloom.sources.stored import StoredTable
from riskloom.sources.tables import Tables

REVIEW_ORDER = ["reviewed_at", "review_id"]
LABELS_SCHEMA = (
    "id string, fraudster int, label int, review_id bigint, reviewed_at timestamp_ntz"
)


def filter_decisive_reviews(reviews: DataFrame) -> DataFrame:
    """Filter batch or streaming reviews to those whose ``verdict`` is ``fraud`` or ``genuine``."""
    normalised = reviews.select(
        "transaction_id", *REVIEW_ORDER, normalise_verdict().alias("verdict")
    )
    return normalised.filter("verdict IS NOT NULL")


def get_latest_decisive_reviews(reviews: DataFrame) -> DataFrame:
    """Return each transaction's latest decisive review, ignoring any later undecided reviews."""
    return last_per_key(
        filter_decisive_reviews(reviews), ["transaction_id"], REVIEW_ORDER
    )


def reviewed_label() -> Column:
    """Derive the label from ``verdict``, falling back to the fraudster list when it is null."""
    return coalesce((col("verdict") == FRAUD).cast("int"), "fraudster")


def with_reviewed_label(rows: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``label`` to transactions with an ``id`` and a ``fraudster`` column.

    Few transactions have a verdict. If the verdicts are too large to broadcast, only the rows that
    pass a Bloom filter of reviewed IDs are shuffled for the join.
    """
    verdicts = materialise(
        get_latest_decisive_reviews(reviews).selectExpr(
            "transaction_id AS id", "verdict"
        )
    )
    if fits_broadcast(verdicts):
        joined = rows.join(broadcast(verdicts), "id", "left")
    else:
        candidates, unreviewed = split_by_bloom_filter(
            materialise(rows), ["id"], verdicts
        )
        joined = candidates.join(verdicts.hint("merge"), "id", "left")
        joined = joined.unionByName(unreviewed, allowMissingColumns=True)
    return joined.withColumn("label", reviewed_label()).drop("verdict")


@job
def review_queue(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Overwrite the stored queue with flagged transactions awaiting a verdict, and return it."""
    tables = Tables(spark, data_dir)
    review_status = tables.reviews.groupBy("transaction_id").agg(
        count_distinct("review_id").alias("undecided_reviews"),
        bool_or(normalise_verdict().isNotNull()).alias("decided"),
    )
    details = tables.transactions.selectExpr(
        "id AS transaction_id", "amount_usd", "created_date"
    )
    pending = materialise(
        flags(tables.scores)
        .join(review_status, "transaction_id", "left")
        .filter("decided IS NOT TRUE")
    )
    # The semi join broadcasts a small queue, so the outer join need not shuffle all transactions.
    details = details.join(pending, "transaction_id", "left_semi")
    queue = pending.join(details, "transaction_id", "left").selectExpr(
        "user_id",
        "transaction_id",
        "top_score",
        "flagged_at",
        "coalesce(undecided_reviews, 0) AS undecided_reviews",
        "amount_usd",
        "created_date",
    )
    queue_table = StoredTable(
        spark, f"{resolve_work_folder(spark, work_dir)}/review_queue", queue.schema
    )
    queue_table.replace(queue)
    return queue_table.read()


@job
def merge_review_verdicts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Merge review verdicts into the stored transaction labels and return the updated labels.

    Labels are initialised from the fraudster list. Reviews may be merged in any batches and any
    order, since the latest one takes precedence.
    """
    tables = Tables(spark, data_dir)
    labels = StoredTable(
        spark,
        f"{resolve_work_folder(spark, work_dir)}/labels",
        LABELS_SCHEMA,
        ["id"],
        REVIEW_ORDER,
    )
    if not labels.exists():
        initial_labels = with_fraud_label(tables.transactions, tables)
        labels.replace(
            initial_labels.selectExpr("id", "fraudster", "fraudster AS label")
        )
    verdicts = get_latest_decisive_reviews(tables.reviews).withColumnRenamed(
        "transaction_id", "id"
    )
    reviewed = labels.read().select("id", "fraudster").join(verdicts, "id")
    labels.merge(reviewed.withColumn("label", reviewed_label()))
    return labels.read().drop("reviewed_at")


@job
def extend_fraudster_list(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append users with confirmed fraud to the stored fraudster list. Users are never removed.

    Returns each listed user once; ``added`` marks those who are not on the list in ``data_dir``.
    """
    tables = Tables(spark, data_dir)
    original_fraudsters = get_fraudster_labels(tables)
    fraudsters = tables.stored_copy(FRAUDSTERS, resolve_work_folder(spark, work_dir))
    transaction_users = tables.transactions.selectExpr(
        "id AS transaction_id", "user_id"
    )
    confirmed = materialise(
        get_latest_decisive_reviews(tables.reviews)
        .filter(col("verdict") == FRAUD)
        .join(transaction_users, "transaction_id")
        .groupBy("user_id")
        .agg(
            count("*").alias("confirmed"),
            F.min("reviewed_at").alias("first_confirmed_at"),
        )
    )

    def read_fraudster_ids() -> DataFrame:
        return fraudsters.read().select("user_id").dropna().distinct()

    fraudsters.append(confirmed.join(read_fraudster_ids(), "user_id", "left_anti"))
    return (
        read_fraudster_ids()
        .join(original_fraudsters, "user_id", "left")
        .join(confirmed, "user_id", "left")
        .selectExpr(
            "user_id",
            "fraudster IS NULL AS added",
            "coalesce(confirmed, 0) AS confirmed_transactions",
            "first_confirmed_at",
        )
    )


@job
def review_outcomes_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each model's confirmed, cleared and undecided flags, and the fraud it missed."""
    tables = Tables(spark, data_dir)
    predictions = (
        tables.scores.filter(is_probability())
        .select("model_name", "transaction_id", is_flagged().alias("is_flagged"))
        .distinct()
    )
    flagged = col("is_flagged")
    verdict = col("verdict")
    return (
        predictions.join(
            get_latest_decisive_reviews(tables.reviews), "transaction_id", "left"
        )
        .groupBy("model_name")
        .agg(
            count_if(flagged).alias("flagged"),
            count_if(flagged & (verdict == FRAUD)).alias("confirmed"),
            count_if(flagged & (verdict == GENUINE)).alias("cleared"),
            count_if(flagged & verdict.isNull()).alias("undecided"),
            count_if(~flagged & (verdict == FRAUD)).alias("missed"),
        )
        .withColumn("confirm_rate", expr("try_divide(confirmed, confirmed + cleared)"))
    )
