"""Streaming jobs that track users reaching the strike limit and the review status of each flag."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, inline, lit, struct

from riskloom.plans.reviews import REVIEW_ORDER, filter_decisive_reviews
from riskloom.plans.strikes import (
    FLAG_KEY,
    STRIKE_LIMIT,
    collect_earliest_flags,
    filter_flagged_scores,
)
from riskloom.registry import job
from riskloom.scratch import materialise, resolve_work_folder
from riskloom.sources.stored import StoredTable
from riskloom.sources.tables import REVIEWS, SCORES, Tables
from riskloom.streaming.runner import Pace, deduplicate_stream, run_stream

STRIKE_STATE_SCHEMA = (
    "user_id string, strikes bigint,"
    " earliest array<struct<flagged_at: timestamp_ntz, transaction_id: string>>"
)
BLOCK_LIST_SCHEMA = (
    "user_id string, strikes bigint, blocked_at timestamp_ntz, transaction_id string"
)
FLAG_STATUS_SCHEMA = (
    "user_id string, transaction_id string, flagged_at timestamp_ntz, status string,"
    " review_id bigint, reviewed_at timestamp_ntz"
)


@job
def stream_user_strikes(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: Pace = Pace(),
    limit: int = STRIKE_LIMIT,
) -> DataFrame:
    """Maintain the block list: users with at least ``limit`` flags and the flag that blocked each.

    A late-arriving score may predate the known flags. Correcting for that only requires each
    user's count and earliest ``limit`` flags, so the state per user stays bounded.
    """
    folder = resolve_work_folder(spark, work_dir)
    state_table = StoredTable(
        spark, f"{folder}/strike_tallies", STRIKE_STATE_SCHEMA, ["user_id"]
    )
    block_list_table = StoredTable(
        spark, f"{folder}/block_list", BLOCK_LIST_SCHEMA, ["user_id"]
    )

    flagged_scores = filter_flagged_scores(
        Tables(spark, data_dir).stream(SCORES, **pace.source_options)
    )
    flag_events = flagged_scores.selectExpr(
        *FLAG_KEY, "scored_at AS flagged_at", "0L AS strikes"
    )
    new_strikes = deduplicate_stream(flag_events, FLAG_KEY).withColumn(
        "strikes", lit(1)
    )

    def write_batch(batch: DataFrame, batch_label: str) -> None:
        batch_users = materialise(batch.select("user_id").distinct())
        strike_state = state_table.read().join(batch_users, "user_id", "left_semi")
        if not state_table.has(batch_label):
            strike_state = materialise(_update_strike_state(strike_state, batch, limit))
            state_table.merge(strike_state, label=batch_label)
        blocked_users = strike_state.filter(col("strikes") >= limit).select(
            "user_id", "strikes", inline(F.slice("earliest", limit, 1))
        )
        block_list_table.merge(
            blocked_users.withColumnRenamed("flagged_at", "blocked_at"),
            label=batch_label,
        )

    run_stream(
        flag_events.unionByName(new_strikes), write_batch, "block_list", folder, pace
    )
    return block_list_table.read()


def _update_strike_state(
    strike_state: DataFrame, flag_events: DataFrame, limit: int
) -> DataFrame:
    stored_flags = strike_state.selectExpr(
        "*", "posexplode(earliest) AS (at, flag)"
    ).selectExpr("user_id", "flag.*", "IF(at = 0, strikes, 0) AS strikes")
    flags = materialise(
        flag_events.unionByName(stored_flags)
        .groupBy(*FLAG_KEY)
        .agg(F.min("flagged_at").alias("flagged_at"), F.sum("strikes").alias("strikes"))
    )
    strike_counts = flags.groupBy("user_id").agg(F.sum("strikes").alias("strikes"))
    return strike_counts.join(collect_earliest_flags(flags, limit), "user_id")


@job
def stream_flags_with_reviews(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Maintain each flag's ``status``: ``open``, or its latest verdict (``fraud`` or ``genuine``).

    A review may arrive any time before or after its flag, and a stream-stream outer join cannot
    wait indefinitely. Instead, both streams are unioned and aggregated per transaction. The state
    holds the latest verdict and at most one flagged score for each model.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_work_folder(spark, work_dir)
    status_table = StoredTable(
        spark, f"{folder}/flag_statuses", FLAG_STATUS_SCHEMA, FLAG_KEY
    )
    flags = filter_flagged_scores(tables.stream(SCORES, **pace.source_options)).select(
        "transaction_id", struct("user_id", "scored_at").alias("flag")
    )
    reviews = filter_decisive_reviews(
        tables.stream(REVIEWS, **pace.source_options)
    ).select("transaction_id", struct(*REVIEW_ORDER, "verdict").alias("review"))
    transaction_state = (
        flags.unionByName(reviews, allowMissingColumns=True)
        .groupBy("transaction_id")
        .agg(collect_set("flag").alias("flags"), F.max("review").alias("review"))
    )

    def write_batch(updates: DataFrame, batch_label: str) -> None:
        exploded_flags = updates.selectExpr(
            "*", "explode(array_distinct(flags.user_id)) AS user_id"
        )
        flag_statuses = exploded_flags.selectExpr(
            *FLAG_KEY,
            "array_min(filter(flags, flag -> flag.user_id = user_id).scored_at) AS flagged_at",
            "coalesce(review.verdict, 'open') AS status",
            "review.review_id",
            "review.reviewed_at",
        )
        status_table.merge(flag_statuses, label=batch_label)

    run_stream(
        transaction_state, write_batch, "flag_statuses", folder, pace, mode="update"
    )
    return status_table.read()
