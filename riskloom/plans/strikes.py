"""Strike policy: each flagged transaction is a strike, and users are blocked at the strike limit."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    inline,
    lit,
    sort_array,
    struct,
    upper,
    when,
)

from riskloom.functions.numbers import ratio_or_zero
from riskloom.functions.payments import LOCKED, is_declined, is_flagged, is_probability
from riskloom.operators.lookups import join_lookups
from riskloom.operators.picking import top_n_per_key
from riskloom.plans.enrichment import with_user_fraud_label
from riskloom.registry import job
from riskloom.scratch import materialise, resolve_work_folder
from riskloom.sources.declared import TABLE_SPECS, USERS
from riskloom.sources.stored import StoredTable
from riskloom.sources.tables import Tables

STRIKE_LIMIT = 3
FLAG_KEY = ["user_id", "transaction_id"]


def filter_flagged_scores(scores: DataFrame) -> DataFrame:
    """Filter a batch or streaming score log to valid scores that flag a transaction as fraud."""
    return scores.filter(is_probability() & is_flagged())


def flags(scores: DataFrame) -> DataFrame:
    """Return flagged transactions, deduplicated across models and repeated scores."""
    return (
        filter_flagged_scores(scores)
        .groupBy(*FLAG_KEY)
        .agg(F.max("score").alias("top_score"), F.min("scored_at").alias("flagged_at"))
    )


def count_strikes(scores: DataFrame) -> DataFrame:
    """Count ``strikes`` for each user with at least one flagged transaction."""
    return flags(scores).groupBy("user_id").agg(count("*").alias("strikes"))


def collect_earliest_flags(user_flags: DataFrame, max_flags: int) -> DataFrame:
    """Collect up to ``max_flags`` of each user's first flags in the time-ordered array ``earliest``."""
    if max_flags < 1:
        raise ValueError("the strike limit must be at least 1")
    order_cols = ["flagged_at", "transaction_id"]
    earliest_flags = top_n_per_key(user_flags, ["user_id"], order_cols, max_flags)
    sorted_flags = sort_array(collect_list(struct(*order_cols)))
    return earliest_flags.groupBy("user_id").agg(sorted_flags.alias("earliest"))


def lock_accounts(
    users: StoredTable, strikes: DataFrame, limit: int, label: str = ""
) -> DataFrame:
    """Lock accounts that reached the limit. Return all with ``strikes``, adding ``newly_locked``."""
    flagged_users = materialise(
        users.read()
        .join(strikes.withColumnRenamed("user_id", "id"), "id")
        .withColumn(
            "newly_locked", (col("strikes") >= limit) & (upper("state") != LOCKED)
        )
    )
    users.merge(
        flagged_users.filter("newly_locked").withColumn("state", lit(LOCKED)),
        label=label,
    )
    return flagged_users


@job
def user_strikes(
    spark: SparkSession, data_dir: str, limit: int = STRIKE_LIMIT
) -> DataFrame:
    """Return each flagged user's strike count, and whether and when they reached the limit."""
    user_flags = materialise(flags(Tables(spark, data_dir).scores).drop("top_score"))
    strike_counts = user_flags.groupBy("user_id").agg(count("*").alias("strikes"))
    return strike_counts.join(
        collect_earliest_flags(user_flags, limit), "user_id"
    ).selectExpr(
        "user_id",
        "strikes",
        "earliest[0].flagged_at AS first_flag_at",
        f"strikes >= {limit} AS blocked",
        f"get(earliest, {limit - 1}).flagged_at AS blocked_at",
    )


@job
def lock_flagged_users(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    limit: int = STRIKE_LIMIT,
) -> DataFrame:
    """Lock the accounts that reached the strike limit, in the stored users table of ``work_dir``.

    Returns that table, with each account's ``strikes`` and whether this run locked it.
    """
    tables = Tables(spark, data_dir)
    users = tables.stored_copy(USERS, resolve_work_folder(spark, work_dir))
    flagged_users = lock_accounts(users, count_strikes(tables.scores), limit)
    return (
        users.read()
        .select(*TABLE_SPECS[USERS].stored_names)
        .join(flagged_users.select("id", "strikes", "newly_locked"), "id", "left")
        .fillna({"strikes": 0, "newly_locked": False})
    )


@job
def transactions_after_block(
    spark: SparkSession, data_dir: str, limit: int = STRIKE_LIMIT
) -> DataFrame:
    """Count and sum each user's transactions that a block at the strike limit would have prevented.

    The totals represent avoided losses for fraudsters and lost business for legitimate users.
    Declined transactions are excluded.
    """
    tables = Tables(spark, data_dir)
    blocked_users = materialise(
        user_strikes(spark, data_dir, limit)
        .filter("blocked")
        .select("user_id", "blocked_at")
    )
    post_block_totals = (
        join_lookups(
            tables.transactions.filter(~is_declined()), ["user_id"], blocked_users
        )
        .filter("created_date > blocked_at")
        .groupBy("user_id")
        .agg(count("*").alias("transactions"), F.sum("amount_usd").alias("amount_sum"))
    )
    block_impact = with_user_fraud_label(blocked_users, tables).join(
        post_block_totals, "user_id", "left"
    )
    return block_impact.fillna(0, ["transactions", "amount_sum"])


@job
def strike_limit_comparison(
    spark: SparkSession, data_dir: str, limits: Sequence[int] = (1, 2, 3, 4, 5)
) -> DataFrame:
    """Count fraudsters blocked and missed, and legitimate users blocked, for each strike limit."""
    tables = Tables(spark, data_dir)
    strike_counts = (
        tables.scores.filter(is_probability())
        .groupBy("user_id")
        .agg(count_distinct(when(is_flagged(), col("transaction_id"))).alias("strikes"))
    )
    outcome_structs = ", ".join(
        f"""struct({limit:d} AS strike_limit,
                   count_if(fraudster = 1 AND strikes >= {limit}) AS fraudsters_blocked,
                   count_if(fraudster = 0 AND strikes >= {limit}) AS honest_blocked,
                   count_if(fraudster = 1 AND strikes < {limit}) AS fraudsters_missed)"""
        for limit in limits
    )
    true_positives = col("fraudsters_blocked")
    return (
        with_user_fraud_label(strike_counts, tables)
        .selectExpr(f"array({outcome_structs}) AS effects")
        .select(inline("effects"))
        .withColumn(
            "precision",
            ratio_or_zero(true_positives, true_positives + col("honest_blocked")),
        )
        .withColumn(
            "recall",
            ratio_or_zero(true_positives, true_positives + col("fraudsters_missed")),
        )
    )
