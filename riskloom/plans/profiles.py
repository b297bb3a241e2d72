"""Fraud and non-fraud activity profiles by category, amount, calendar feature and country."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    least,
    try_divide,
    xxhash64,
)

from riskloom.functions.numbers import sum_where
from riskloom.functions.times import CALENDAR_FEATURES, calendar_features
from riskloom.operators.reshaping import unpivot_as_strings
from riskloom.operators.running import ROW_COUNT, Aggregate, with_running_aggregates
from riskloom.operators.summaries import summarise_large_groups
from riskloom.plans.enrichment import (
    clean_transactions,
    clean_users,
    uppercase_columns,
    with_country_name,
    with_fraud_label,
)
from riskloom.registry import job
from riskloom.scratch import materialise
from riskloom.session import run_concurrently
from riskloom.sources.results import ResultFolder
from riskloom.sources.tables import Tables

# Attributes whose value distributions are compared between the classes.
USER_ATTRIBUTES = (
    "has_email",
    "user_country",
    "terms_version",
    "state",
    "kyc",
    "failed_sign_in_attempts",
)
TRANSACTION_ATTRIBUTES = (
    "state",
    "merchant_country",
    "merchant_category",
    "entry_method",
    "source",
    "currency",
    "is_crypto",
)

# Categorical columns used to group fraud rates and user counts. None requires a lookup join.
CATEGORIES = (
    "currency",
    "state",
    "type",
    "source",
    "entry_method",
    "merchant_category",
)

# 2^14 HyperLogLog buckets give distinct counts a standard error of about 0.8%.
SKETCH_BUCKET_BITS = 14


def category_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each value's count, ``percent`` and rank (``place``) by entity, attribute and class."""
    users = clean_users(spark, data_dir).selectExpr(
        "*",
        "'user' AS entity",
        "int(is_fraudster) AS fraud_class",
        "country_name AS user_country",
    )
    transactions = (
        clean_transactions(spark, data_dir)
        .withColumn("merchant_country", col("country_name"))
        .selectExpr("*", "'transaction' AS entity", "fraudster AS fraud_class")
    )
    id_cols = ["entity", "fraud_class"]
    group_cols = ["entity", "attribute", "fraud_class"]
    counts = materialise(
        unpivot_as_strings(users, id_cols, USER_ATTRIBUTES)
        .unionByName(unpivot_as_strings(transactions, id_cols, TRANSACTION_ATTRIBUTES))
        .groupBy(*group_cols, "value")
        .agg(count("*").alias("n"))
    )
    ranked = with_running_aggregates(
        counts,
        group_cols,
        [-col("n"), "value"],
        {"ahead": ROW_COUNT},
        {"total": Aggregate("sum", "n")},
    )
    return ranked.selectExpr(
        *group_cols, "value", "n", "100 * n / total AS percent", "ahead + 1 AS place"
    )


@job
def class_profile(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Return each category value's share of fraud and non-fraud users and transactions.

    Users are labelled by their account flag, and transactions by the fraudster list. Also writes
    ``amount_histogram``.
    """
    results = ResultFolder(spark, work_dir)
    shares, _ = run_concurrently(
        spark,
        lambda: category_shares(spark, data_dir),
        lambda: results.write_table(
            "amount_histogram", amount_histogram(spark, data_dir)
        ),
    )
    return shares


@job
def amount_histogram(
    spark: SparkSession, data_dir: str, low: int = 500, high: int = 1500, bins: int = 99
) -> DataFrame:
    """Compute a density histogram of amounts from ``low`` to ``high`` for each class.

    Bins are half-open, ``[start, end)``, except that the last includes ``high``. Empty bins are kept.
    """
    if low >= high or bins < 1:
        raise ValueError("a histogram needs low below high and at least one bin")
    tables = Tables(spark, data_dir)
    in_range = tables.transactions.filter(col("amount_usd").between(low, high))
    bin_expr = f"int(least((amount_usd - {low}) * {bins} div {high - low} + 1, {bins}))"
    observed = with_fraud_label(in_range, tables).selectExpr(
        "fraudster", f"{bin_expr} AS bin", "1L AS n"
    )
    all_bins = spark.range(0, 2 * bins, 1, 1).selectExpr(
        f"int(id div {bins}) AS fraudster", f"int(id % {bins} + 1) AS bin", "0L AS n"
    )
    counts = (
        observed.unionByName(all_bins)
        .groupBy("fraudster", "bin")
        .agg(F.sum("n").alias("n"))
    )
    bin_width = (high - low) / bins
    class_total = F.sum("n").over(Window.partitionBy("fraudster"))
    return counts.select(
        "fraudster",
        "bin",
        (low + (col("bin") - 1) * bin_width).alias("bin_start"),
        (low + col("bin") * bin_width).alias("bin_end"),
        "n",
        try_divide(col("n") / bin_width, class_total).alias("density"),
    )


@job
def class_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute count, sum, mean, standard deviation and exact median of amounts by class and type."""
    tables = Tables(spark, data_dir)
    labelled = uppercase_columns(
        with_fraud_label(tables.transactions, tables), ["type"]
    )
    summary = summarise_large_groups(
        labelled, ["fraudster", "type"], "amount_usd", "amount"
    )
    return summary.withColumnRenamed("amount_count", "transactions")


@job
def fraud_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate of each category value and its ``lift`` over the overall rate."""
    tables = Tables(spark, data_dir)
    labelled = uppercase_columns(
        with_fraud_label(tables.transactions, tables), CATEGORIES
    ).selectExpr(
        "*", "IF(fraudster = 1, user_id, NULL) AS fraud_user", "'' AS whole_table"
    )
    rates = materialise(
        unpivot_as_strings(
            labelled, ["fraudster", "fraud_user"], [*CATEGORIES, "whole_table"]
        )
        .groupBy("attribute", "value")
        .agg(
            count("*").alias("transactions"),
            F.sum("fraudster").alias("fraud_transactions"),
            count_distinct("fraud_user").alias("fraud_users"),
            avg("fraudster").alias("fraud_rate"),
        )
    )
    overall_rate = (
        rates.filter("attribute = 'whole_table'").select("fraud_rate").scalar()
    )
    return rates.filter("attribute != 'whole_table'").withColumn(
        "lift", try_divide("fraud_rate", overall_rate)
    )


@job
def fraud_rate_by_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraud rate by month, day, day of week, weekend and quarter, across all years."""
    tables = Tables(spark, data_dir)
    daily_counts = (
        with_fraud_label(tables.transactions, tables)
        .groupBy(col("created_date").cast("date").alias("date"))
        .agg(count("*").alias("n"), F.sum("fraudster").alias("fraud"))
    )
    return (
        daily_counts.withColumns(calendar_features("date"))
        .unpivot(["n", "fraud"], list(CALENDAR_FEATURES), "feature", "value")
        .groupBy("feature", "value")
        .agg(
            F.sum("n").alias("transactions"), F.sum("fraud").alias("fraud_transactions")
        )
        .withColumn("fraud_rate", expr("fraud_transactions / transactions"))
    )


@job
def fraud_rate_by_country_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fraud by user and merchant country, for transactions where both are known."""
    tables = Tables(spark, data_dir)
    user_countries = tables.users.selectExpr("id AS user_id", "country")
    enriched = with_fraud_label(tables.transactions, tables, user_countries)
    enriched = with_country_name(enriched, tables, "country", "user_country")
    enriched = with_country_name(
        enriched, tables, "merchant_country", "merchant_country"
    )
    country_cols = ["user_country", "merchant_country"]
    return (
        enriched.dropna(subset=country_cols)
        .groupBy(*country_cols)
        .agg(
            count("*").alias("transactions"),
            F.sum("fraudster").alias("fraud_transactions"),
            sum_where(col("fraudster") == 1, "amount_usd").alias("fraud_amount"),
            avg("fraudster").alias("fraud_rate"),
        )
    )


@job
def users_by_category_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per category value and class with HyperLogLog sketches."""
    tables = Tables(spark, data_dir)
    labelled = uppercase_columns(
        with_fraud_label(tables.transactions, tables), CATEGORIES
    )
    hashed = labelled.withColumn("user", xxhash64("user_id"))
    approx_user_count = hll_sketch_estimate(hll_sketch_agg("user", SKETCH_BUCKET_BITS))
    return (
        unpivot_as_strings(hashed, ["fraudster", "user"], CATEGORIES)
        .groupBy("attribute", "value", "fraudster")
        .agg(
            count("*").alias("transactions"),
            least(approx_user_count, count("*")).alias("distinct_users"),
        )
    )
