"""Streaming jobs that compute feature rows and fraud scores from the feed."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.ml.forest import ForestSettings
from riskloom.plans.features import (
    FEATURE_SCHEMA,
    filter_complete_rows,
    feature_rows,
    build_joined_features,
)
from riskloom.plans.training import saved_model, score_events
from riskloom.registry import job
from riskloom.scratch import materialise, resolve_work_folder
from riskloom.sources.results import ResultFolder
from riskloom.sources.stored import StoredTable
from riskloom.sources.tables import FEED, Tables
from riskloom.streaming.runner import Pace, deduplicate_stream, run_stream

SCORES_SCHEMA = (
    "event_id bigint, id string, user_id string, score double, prediction int"
)


def _stream_distinct_events(tables: Tables, pace: Pace) -> DataFrame:
    return deduplicate_stream(tables.stream(FEED, **pace.source_options), ["event_id"])


@job
def stream_feature_rows(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Append a labelled feature row to the training data for each complete event."""
    tables = Tables(spark, data_dir)
    folder = resolve_work_folder(spark, work_dir)
    features_table = StoredTable(
        spark, f"{folder}/event_features", f"event_id bigint, {FEATURE_SCHEMA}"
    )

    def write_batch(events: DataFrame, batch_label: str) -> None:
        features_table.append(
            filter_complete_rows(
                build_joined_features(events, tables, keep=["event_id"])
            ),
            batch_label,
        )

    run_stream(
        _stream_distinct_events(tables, pace),
        write_batch,
        "event_features",
        folder,
        pace,
    )
    return features_table.read()


@job
def stream_score_transactions(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    pace: Pace = Pace(),
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Score each event as it arrives, and copy flagged events to ``events_to_review``.

    Uses the model saved in ``work_dir``, so scores are consistent across restarts. If no model
    exists yet, one is first trained on the stored tables.
    """
    tables = Tables(spark, data_dir)
    folder = resolve_work_folder(spark, work_dir)
    model = saved_model(
        feature_rows(tables), ResultFolder(spark, folder, resume=True), settings
    )
    scores_table = StoredTable(spark, f"{folder}/event_scores", SCORES_SCHEMA)
    review_queue_table = StoredTable(spark, f"{folder}/events_to_review", SCORES_SCHEMA)

    def write_batch(events: DataFrame, batch_label: str) -> None:
        scored_events = materialise(score_events(model, events, tables))
        scores_table.append(scored_events, batch_label)
        review_queue_table.append(scored_events.filter("prediction = 1"), batch_label)

    run_stream(
        _stream_distinct_events(tables, pace), write_batch, "event_scores", folder, pace
    )
    return scores_table.read()
