"""Tests that verdicts relabel reviewed transactions without shuffling the unreviewed majority."""

import pytest

from riskloom.operators.lookups import BROADCAST_SETTING
from riskloom.plans.reviews import with_reviewed_label
from tests.support import configured, count_shuffled_rows


@pytest.mark.parametrize("limit", ["2048", "1000000"])
def test_unreviewed_transactions_are_labelled_without_shuffle(spark, limit):
    transactions_df = spark.range(50_000).selectExpr(
        "string(id) AS id", "int(id % 2) AS fraudster"
    )
    reviews_df = spark.range(300).selectExpr(
        "id AS review_id",
        "string(id) AS transaction_id",
        "IF(id % 3 = 0, 'fraud', 'genuine') AS verdict",
        "TIMESTAMP_NTZ '2019-01-01 00:00:00' AS reviewed_at",
    )
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", BROADCAST_SETTING: limit}
    spark.sparkContext.addJobTag(tag := f"relabel-{limit}")
    with configured(spark, settings):
        labels = (
            with_reviewed_label(transactions_df, reviews_df)
            .selectExpr("int(id)", "label")
            .collect()
        )
    spark.sparkContext.removeJobTag(tag)
    assert 0 < count_shuffled_rows(spark, tag) < 5000
    assert sorted(labels) == [
        (i, i % 3 == 0 if i < 300 else i % 2) for i in range(50_000)
    ]
