"""End-to-end pipeline that scores the event feed and locks accounts based on model predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from riskloom.ml.forest import ForestSettings
from riskloom.operators.lookups import join_lookups
from riskloom.plans.features import feature_rows
from riskloom.plans.maintenance import merge_feed
from riskloom.plans.strikes import STRIKE_LIMIT, lock_accounts
from riskloom.plans.training import saved_model, score_events
from riskloom.registry import job
from riskloom.scratch import materialise, resolve_work_folder
from riskloom.sources.declared import USERS
from riskloom.sources.results import ResultFolder
from riskloom.sources.tables import Tables


@job
def feed_to_locks_run(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    settings: ForestSettings = ForestSettings(),
    limit: int = STRIKE_LIMIT,
) -> DataFrame:
    """Merge and score the feed, queue flagged transactions for review and lock repeat offenders.

    Returns each transaction inserted or updated by an event, with the score of its latest version,
    its user's ``strikes`` and the resulting account state. ``work_dir`` stores the model, the
    ``warehouse``, and a directory with ``scores`` and ``to_review`` for each feed fingerprint. A
    restart therefore skips completed stages, and a run with new events reuses the model and
    recomputes all strikes.
    """
    tables = Tables(spark, data_dir)
    output_dir = resolve_work_folder(spark, work_dir)
    model = saved_model(
        feature_rows(tables), ResultFolder(spark, output_dir, resume=True), settings
    )
    fingerprint = _fingerprint_feed(tables.feed)
    warehouse_dir = f"{output_dir}/warehouse"
    results = ResultFolder(spark, f"{output_dir}/{fingerprint}", resume=True)

    def score_latest_versions() -> DataFrame:
        merged = merge_feed(tables, warehouse_dir, fingerprint).read()
        latest = materialise(
            merged.filter("event_id IS NOT NULL").select(*tables.feed.columns)
        )
        scored = score_events(model, latest, tables)
        flagged_expr = "prediction <=> 1 AS flagged"
        return scored.selectExpr("id", "event_id", "user_id", "score", flagged_expr)

    scores = results.stage("scores", score_latest_versions)
    to_review = results.stage(
        "to_review", lambda: scores.filter("flagged").drop("flagged")
    )
    strikes = materialise(to_review.groupBy("user_id").agg(count("*").alias("strikes")))
    users = tables.stored_copy(USERS, warehouse_dir)
    lock_batch_id = f"{fingerprint}-limit-{limit}"
    if not users.has(lock_batch_id):
        lock_accounts(users, strikes, limit, lock_batch_id)

    user_states = materialise(
        users.read().selectExpr("id AS user_id", "state AS user_state")
    )
    enriched = join_lookups(scores, ["user_id"], strikes, user_states).fillna(
        {"strikes": 0}
    )
    return enriched.select(*scores.columns, "strikes", "user_state")


def _fingerprint_feed(feed: DataFrame) -> str:
    """Return an order-independent fingerprint that changes when events are added."""
    row_count, checksum = feed.selectExpr(
        "count(*)", "sum(decimal(hash(event_id)))"
    ).first()
    return f"feed-{row_count}-{int(checksum or 0) % 2**32:08x}"
