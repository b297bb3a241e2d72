"""Trained models detect fraud in held-out data, and training runs report consistent results."""

from datetime import date, datetime

import pytest

from riskloom.definitions import load_sql_definition
from riskloom.ml.encoding import Inputs
from riskloom.ml.forest import ForestSettings, score, train_forest
from riskloom.ml.oversampling import Examples
from riskloom.plans import experiments, retraining, runs, user_models
from tests import made_up
from tests.support import (
    index_by_key,
    run_reference_query,
    pairwise_roc_auc,
    query,
    collect_rows,
)

READING_JOBS = [experiments.input_importance, user_models.user_profile_model]


@pytest.fixture(scope="module")
def output(tmp_path_factory):
    return tmp_path_factory.mktemp("models")


@pytest.fixture(scope="module")
def features(sample_dir):
    return index_by_key(run_reference_query(sample_dir, "feature_table"), "id")


@pytest.fixture(scope="module")
def fraudsters(sample_dir):
    return {row["user_id"] for row in run_reference_query(sample_dir, "listed_users")}


def held_out(rows: list[dict]) -> list[dict]:
    return [row for row in rows if row["split"] == "test"]


def read_parquet_rows(spark, path) -> list[dict]:
    return collect_rows(spark.read.parquet(str(path)))


def make_numbered_examples(spark, genuine_count: int, fraud_count: int) -> Examples:
    df = spark.range(genuine_count + fraud_count).selectExpr(
        "id", f"int(id < {fraud_count}) AS label"
    )
    return Examples(df, "label", Inputs((), ()))


def test_default_settings_keep_millions_of_rows_and_still_require_oversampling(spark):
    settings = ForestSettings()
    examples = make_numbered_examples(spark, 6_000_000, 1_100_000)
    sampled = examples.at_most(settings.rows_per_class, settings.seed)
    assert sampled.class_sizes == (6_000_000, 1_100_000)
    assert [sampled.shortfall(ratio) for ratio in (0, 0.25, 1)] == [
        0,
        400_000,
        4_900_000,
    ]


@pytest.mark.parametrize(("fraud", "kept"), [(20_000, 2000), (3000, 1000), (40, 40)])
def test_row_limit_downsamples_classes_at_same_rate_down_to_minimum(
    spark, caplog, fraud, kept
):
    sampled = make_numbered_examples(spark, 100_000, fraud).at_most(
        10_000, ForestSettings.seed
    )
    assert sampled.class_sizes == (10_000, kept)
    assert ("changes the class ratio" in caplog.text) == (kept != fraud // 10)


def test_quarters_with_enough_fraudsters_meet_auc_threshold(spark, large_sample_dir):
    reports = collect_rows(retraining.quarterly_retraining(spark, large_sample_dir))
    fraudster_quarters = query(
        large_sample_dir,
        f"""SELECT DISTINCT t.user_id, date_trunc('quarter', created_date)::DATE AS start
            FROM ({load_sql_definition("feature_table")}) JOIN bank_transactions t USING (id)
            WHERE fraudster = 1""",
    )

    def has_enough_fraudsters(start: date) -> bool:
        prior_fraudsters = {
            row["user_id"] for row in fraudster_quarters if row["start"] < start
        }
        return (
            min(
                len(prior_fraudsters),
                sum(row["start"] == start for row in fraudster_quarters),
            )
            >= 30
        )

    auc_scores = [
        row["roc_auc"] for row in reports if has_enough_fraudsters(row["quarter_start"])
    ]
    assert len(auc_scores) >= 5 and min(auc_scores) >= 0.7


def test_retraining_uses_only_prior_reviews_and_skips_completed_quarters(
    spark, tmp_path, monkeypatch
):
    timestamps = [made_up.DST_GAP_TIMESTAMP.replace(month=month) for month in (3, 4, 7)]
    timestamps.append(datetime.min)
    hours_until_april = 21 * 24 - 2.5
    data_dir = made_up.write_tables(
        tmp_path / "data",
        bank_transactions=[
            made_up.transaction(i, created_date=t) for i, t in enumerate(timestamps)
        ],
        reviews=[made_up.review(1, 0, "fraud", hour=hours_until_april)],
        users=[made_up.user(1)],
        currency_details=made_up.CURRENCIES,
        countries=made_up.COUNTRIES,
    )
    retraining.quarterly_retraining(spark, data_dir, str(tmp_path / "work"))
    monkeypatch.setattr(
        retraining, "train_forest", lambda *_: pytest.fail("trained again")
    )
    rows = collect_rows(
        retraining.quarterly_retraining(spark, data_dir, str(tmp_path / "work"))
    )
    relabelled_counts = {row["quarter_start"]: row["relabelled_rows"] for row in rows}
    assert relabelled_counts.pop(date.min) == 0
    assert relabelled_counts == {
        date(2018, 1, 1): 0,
        date(2018, 4, 1): 0,
        date(2018, 7, 1): 1,
    }


def test_only_reviewed_rows_are_relabelled_for_each_quarter(
    spark, tmp_path, monkeypatch
):
    timestamps = [
        made_up.DST_GAP_TIMESTAMP.replace(month=month) for month in (3, 3, 3, 7)
    ]
    data_dir = made_up.write_tables(
        tmp_path,
        bank_transactions=[
            made_up.transaction(i, created_date=t) for i, t in enumerate(timestamps)
        ],
        reviews=[
            made_up.review(1, 0, "genuine", hour=1),
            made_up.review(2, 0, "fraud", hour=2),
        ],
        users=[made_up.user(1)],
        currency_details=made_up.CURRENCIES,
        countries=made_up.COUNTRIES,
    )
    joined_row_counts = []
    original_relabel = retraining.with_reviewed_label

    def relabel_spy(df, reviews_df):
        joined_row_counts.append(df.count())
        return original_relabel(df, reviews_df)

    monkeypatch.setattr(retraining, "with_reviewed_label", relabel_spy)
    reports = index_by_key(
        retraining.quarterly_retraining(spark, data_dir), "quarter_start"
    )
    last_report = reports[date(2018, 7, 1)]
    assert (
        last_report["train_rows"],
        last_report["train_fraud_rows"],
        last_report["relabelled_rows"],
    ) == (3, 1, 1)
    assert sorted(joined_row_counts) == [0, 1]


def test_user_profile_model_detects_fraudsters(spark, large_sample_dir):
    rows = collect_rows(user_models.user_profile_model(spark, large_sample_dir))
    assert len(rows) == len(
        run_reference_query(large_sample_dir, "user_activity_profile")
    )
    assert all(row["prediction"] == (row["score"] > 0.5) for row in rows)
    assert pairwise_roc_auc(held_out(rows)) >= 0.8
