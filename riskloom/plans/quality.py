"""Data quality reports for the stored tables, whose foreign keys are not enforced."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, expr, isnull, lit, upper

from riskloom.functions.numbers import sum_where
from riskloom.plans.enrichment import build_country_lookup, get_fraudster_labels
from riskloom.plans.features import build_joined_features
from riskloom.registry import job
from riskloom.sources.tables import Tables

# Reasons a transaction gets no feature row, in priority order, and the column to check for null.
DROP_REASON_COLUMNS = {
    "unknown_user": "account_id",
    "unknown_currency": "is_crypto",
    "merchant_country": "merchant_country",
    "user_country": "user_country",
    "phone_country": "phone_country",
    "birth_year": "age",
    "kyc": "kyc",
    "failed_sign_in_attempts": "failed_sign_in_attempts",
}


@job
def unmatched_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the unmatched rows and distinct unmatched values for each foreign key."""
    tables = Tables(spark, data_dir)
    accounts = tables.users.select("id")
    currencies = tables.currencies.select("ccy")
    countries = build_country_lookup(tables).select("code")
    relationships = {
        "transaction_user": (tables.transactions.select("user_id"), accounts),
        "fraudster_user": (tables.fraudsters.select("user_id"), accounts),
        "transaction_currency": (tables.transactions.select("currency"), currencies),
        "merchant_country": (
            tables.transactions.select(upper("merchant_country")),
            countries,
        ),
        "user_country": (tables.users.select(upper("country")), countries),
    }
    return reduce(
        DataFrame.unionByName,
        (
            _check_referential_integrity(name, *keys)
            for name, keys in relationships.items()
        ),
    )


def _check_referential_integrity(
    name: str, foreign_keys: DataFrame, parent_keys: DataFrame
) -> DataFrame:
    """Count null and unmatched foreign keys, aggregating before the join to avoid key skew."""
    key_counts = foreign_keys.toDF("value").groupBy("value").count()
    joined = key_counts.join(
        parent_keys.toDF("partner"), expr("value = partner"), "left"
    )
    is_unmatched = expr("value IS NOT NULL AND partner IS NULL")
    return joined.select(
        lit(name).alias("link"),
        sum_where(lit(True), "count").alias("total_rows"),
        sum_where(isnull("value"), "count").alias("null_rows"),
        sum_where(is_unmatched, "count").alias("unmatched_rows"),
        count_if(is_unmatched).alias("unmatched_values"),
    )


@job
def dropped_rows_by_cause(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by class and drop reason, reporting those the model can use as ``kept``."""
    tables = Tables(spark, data_dir)
    when_clauses = " ".join(
        f"WHEN {column} IS NULL THEN '{cause}'"
        for cause, column in DROP_REASON_COLUMNS.items()
    )
    class_total = F.sum("transactions").over(Window.partitionBy("fraudster"))
    return (
        build_joined_features(tables.transactions, tables)
        .groupBy(
            "fraudster", expr(f"CASE {when_clauses} ELSE 'kept' END").alias("cause")
        )
        .agg(count("*").alias("transactions"))
        .withColumn("percent", 100 * col("transactions") / class_total)
    )


@job
def label_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return users whose account flag conflicts with the fraudster list, with transaction totals.

    ``kind`` is ``listed_only``, ``flagged_only``, or ``no_account`` for a listed user without one.
    """
    tables = Tables(spark, data_dir)
    kind_expr = """CASE WHEN is_fraudster IS NULL THEN 'no_account'
                   WHEN fraudster IS NOT NULL AND NOT is_fraudster THEN 'listed_only'
                   WHEN fraudster IS NULL AND is_fraudster THEN 'flagged_only' END AS kind"""
    mismatches = (
        tables.users.selectExpr("id AS user_id", "is_fraudster")
        .join(get_fraudster_labels(tables), "user_id", "full")
        .selectExpr("user_id", kind_expr)
        .filter("kind IS NOT NULL")
    )
    totals = tables.transactions.groupBy("user_id").agg(
        count("*").alias("transactions"), F.sum("amount_usd").alias("amount_sum")
    )
    return mismatches.join(totals, "user_id", "left").fillna(
        0, ["transactions", "amount_sum"]
    )
