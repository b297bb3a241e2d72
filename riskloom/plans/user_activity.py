"""Per-user activity metrics: amount statistics, decline rates, history and velocity features."""

from collections.abc import Mapping
from datetime import timedelta
from types import MappingProxyType

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    percentile_approx,
    try_divide,
)

from riskloom.functions.numbers import sum_where
from riskloom.functions.payments import is_declined
from riskloom.functions.times import seconds_between, whole_days_between
from riskloom.operators.lookups import join_lookups, keep_matching
from riskloom.operators.picking import first_per_key
from riskloom.operators.running import ROW_COUNT, Aggregate, with_running_aggregates
from riskloom.operators.summaries import compute_exact_summary
from riskloom.operators.trailing import compute_trailing_totals
from riskloom.plans.enrichment import with_user_fraud_label, exclude_fraudsters
from riskloom.registry import job
from riskloom.scratch import materialise
from riskloom.sources.results import ResultFolder
from riskloom.sources.tables import Tables

STATISTICS_CSV = "user_amount_stats"
STATISTICS_SCHEMA = (
    "user_id string, amount_sum bigint, amount_mean double, amount_standard_deviation double,"
    " amount_median double"
)
VELOCITY_SPANS = MappingProxyType(
    {"1h": timedelta(hours=1), "24h": timedelta(hours=24), "7d": timedelta(days=7)}
)

# The approximate median has a relative rank error of at most 1 / accuracy.
MEDIAN_SKETCH_ACCURACY = 1000


def compute_amount_statistics(transactions: DataFrame, tables: Tables) -> DataFrame:
    """Compute the sum, mean, sample stddev and exact median of ``amount_usd`` per non-fraudster."""
    user_stats = compute_exact_summary(
        transactions, ["user_id"], "amount_usd", "amount"
    )
    return exclude_fraudsters(user_stats.drop("amount_count"), tables)


@job
def user_amount_stats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Compute the sum, mean, standard deviation and exact median of each non-fraudster's amounts.

    Includes transactions in every state. Also exports the result as CSV, sorted by ``user_id``.
    """
    tables = Tables(spark, data_dir)
    statistics = materialise(compute_amount_statistics(tables.transactions, tables))
    ResultFolder(spark, work_dir).write_csv(
        STATISTICS_CSV, statistics.orderBy("user_id")
    )
    return statistics


@job
def user_amount_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each non-fraudster's median amount in a single pass with a bounded-size sketch."""
    tables = Tables(spark, data_dir)
    median = percentile_approx("amount_usd", 0.5, MEDIAN_SKETCH_ACCURACY).cast("double")
    user_stats = tables.transactions.groupBy("user_id").agg(
        count("*").alias("transactions"), median.alias("amount_median")
    )
    return exclude_fraudsters(user_stats, tables)


@job
def incoming_amount_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``z_score`` and ``median_ratio`` of each event's amount against its user's history.

    Both are null for fraudsters and for users without stored transactions.
    """
    tables = Tables(spark, data_dir)
    events = materialise(
        tables.feed.select("event_id", "user_id", "amount_usd").distinct()
    )
    amounts = tables.transactions.select("user_id", "amount_usd")
    history = keep_matching(amounts, ["user_id"], events.select("user_id").distinct())
    baselines = materialise(compute_amount_statistics(materialise(history), tables))
    return join_lookups(events, ["user_id"], baselines).selectExpr(
        *events.columns,
        "try_divide(amount_usd - amount_mean, amount_standard_deviation) AS z_score",
        "try_divide(amount_usd, amount_median) AS median_ratio",
    )


@job
def user_decline_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count, total amount and rate of declined transactions for each user."""
    tables = Tables(spark, data_dir)
    user_stats = tables.transactions.groupBy("user_id").agg(
        count("*").alias("transactions"),
        count_if(is_declined()).alias("declined"),
        sum_where(is_declined(), "amount_usd").alias("declined_amount"),
    )
    return with_user_fraud_label(user_stats, tables).selectExpr(
        "user_id",
        "fraudster",
        "transactions",
        "declined",
        "declined_amount",
        "declined / transactions AS decline_rate",
    )


@job
def days_to_first_transaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's first transaction and how many whole days after sign-up it occurred."""
    tables = Tables(spark, data_dir)
    transactions = tables.transactions.selectExpr(
        "user_id", "id AS transaction_id", "created_date AS transaction_date"
    )
    first_transactions = first_per_key(
        transactions, ["user_id"], ["transaction_date", "transaction_id"]
    )
    accounts = with_user_fraud_label(
        tables.users.selectExpr("id AS user_id", "created_date"), tables
    )
    return accounts.join(first_transactions, "user_id", "left").select(
        "user_id",
        "fraudster",
        "transaction_id",
        "transaction_date",
        whole_days_between(col("created_date"), col("transaction_date")).alias(
            "diff_in_days"
        ),
    )


@job
def user_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each transaction, compute count, amount, frequency and recency of its user's prior ones.

    No later rows are used, so the features do not leak future data into training. Timestamp ties
    are broken by ``id``.
    """
    transactions = Tables(spark, data_dir).transactions.select(
        "id", "user_id", "created_date", "amount_usd", is_declined().alias("declined")
    )
    history = with_running_aggregates(
        transactions,
        ["user_id"],
        ["created_date", "id"],
        {
            "past_count": ROW_COUNT,
            "past_declined": Aggregate("sum", "int(declined)"),
            "past_amount_sum": Aggregate("sum", "amount_usd"),
            "first_at": Aggregate("min", "created_date"),
            "previous_at": Aggregate("max", "created_date"),
        },
    )

    def seconds_since(timestamp_col: str) -> Column:
        return seconds_between(col(timestamp_col), col("created_date")).cast("double")

    return history.select(
        "id",
        "user_id",
        "past_count",
        "past_declined",
        "past_amount_sum",
        try_divide("past_amount_sum", "past_count").alias("past_amount_mean"),
        seconds_since("previous_at").alias("seconds_since_previous"),
        try_divide(seconds_since("first_at"), "past_count").alias("mean_gap_seconds"),
    )


@job
def user_velocity_features(
    spark: SparkSession, data_dir: str, spans: Mapping[str, timedelta] = VELOCITY_SPANS
) -> DataFrame:
    """For each transaction, compute its user's transaction count and amount over trailing windows.

    The default windows are the preceding hour, day and week.
    """
    transactions = Tables(spark, data_dir).transactions
    return compute_trailing_totals(
        transactions, "id", "user_id", "created_date", "amount_usd", spans
    )


@job
def user_activity_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user with their transaction count, frequency, mean amount and recency.

    Recency is relative to the latest transaction across all users, not the current date.
    """
    tables = Tables(spark, data_dir)
    user_stats = tables.transactions.groupBy("user_id").agg(
        count("*").alias("transactions"),
        count_distinct(col("created_date").cast("date")).alias("active_days"),
        avg("amount_usd").alias("amount_mean"),
        F.min("created_date").alias("first_at"),
        F.max("created_date").alias("last_at"),
    )
    latest_timestamp = tables.transactions.select(F.max("created_date")).scalar()
    return (
        with_user_fraud_label(user_stats, tables)
        .withColumn("latest", latest_timestamp)
        .select(
            "user_id",
            "fraudster",
            "transactions",
            "active_days",
            expr(
                "transactions / (datediff(date(last_at), date(first_at)) + 1) AS per_day"
            ),
            "amount_mean",
            whole_days_between(col("last_at"), col("latest")).alias("days_since_last"),
        )
    )
