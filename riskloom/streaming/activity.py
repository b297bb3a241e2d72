"""Running per-user and hourly aggregates, updated whenever a late transaction arrives."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, stddev_samp, when

from riskloom.functions.payments import is_declined
from riskloom.functions.times import start_of_hour
from riskloom.plans.enrichment import with_fraud_label, exclude_fraudsters
from riskloom.registry import job
from riskloom.scratch import resolve_work_folder
from riskloom.sources.declared import TRANSACTIONS
from riskloom.sources.stored import StoredTable
from riskloom.sources.tables import FEED, Tables
from riskloom.streaming.runner import Pace, deduplicate_stream, run_stream

USER_TOTALS_SCHEMA = (
    "user_id string, transactions bigint, amount_sum bigint, amount_mean double,"
    " amount_standard_deviation double, last_transaction_at timestamp_ntz"
)
HOURLY_SCHEMA = "hour_start timestamp_ntz, fraudster int, events bigint, declined bigint, amount_sum bigint"


@job
def stream_user_amount_stats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain transaction statistics for each user, excluding fraudsters.

    Tracks the count, the latest timestamp, and the sum, mean and standard deviation of amounts.
    The state is a few numbers per user, and each batch upserts only the users that changed.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_work_folder(spark, work_dir)
    totals_table = StoredTable(
        spark, f"{folder}/user_totals", USER_TOTALS_SCHEMA, ["user_id"]
    )
    user_stats = (
        tables.stream(TRANSACTIONS, **pace.source_options)
        .groupBy("user_id")
        .agg(
            count("*").alias("transactions"),
            F.sum("amount_usd").alias("amount_sum"),
            stddev_samp("amount_usd").alias("amount_standard_deviation"),
            F.max("created_date").alias("last_transaction_at"),
        )
        .withColumn("amount_mean", expr("amount_sum / transactions"))
    )

    def write_batch(updates: DataFrame, batch_label: str) -> None:
        totals_table.merge(exclude_fraudsters(updates, tables), label=batch_label)

    run_stream(user_stats, write_batch, "user_totals", folder, pace, mode="update")
    return totals_table.read()


@job
def stream_hourly_activity(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain the feed's event, decline and amount totals by creation hour and fraud label."""
    tables = Tables(spark, data_dir)
    folder = resolve_work_folder(spark, work_dir)
    group_keys = ["hour_start", "fraudster"]
    measures = ["events", "declined", "amount_sum"]
    hourly_table = StoredTable(spark, f"{folder}/hourly_activity", HOURLY_SCHEMA)
    events = (
        tables.stream(FEED, **pace.source_options)
        .dropna(subset=["created_date", "user_id"])
        .select(
            "event_id",
            "user_id",
            start_of_hour(col("created_date")).alias("hour_start"),
            lit(1).alias("events"),
            when(is_declined(), 1).otherwise(0).alias("declined"),
            coalesce("amount_usd", lit(0)).alias("amount_sum"),
        )
    )

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        # With two rows per hour, the table stays small regardless of event volume.
        combined = hourly_table.read().unionByName(
            with_fraud_label(batch, tables).select(*group_keys, *measures)
        )
        hourly_table.replace(
            combined.groupBy(*group_keys).agg(*(F.sum(m).alias(m) for m in measures)),
            batch_label,
        )

    run_stream(
        deduplicate_stream(events, ["event_id"]),
        write_batch,
        "hourly_activity",
        folder,
        pace,
    )
    return hourly_table.read()
