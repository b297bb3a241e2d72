"""Tests for the join strategies, shuffles and pushdown that keep physical plans cheap at scale."""

import re

import pytest

from riskloom.operators.lookups import BROADCAST_SETTING
from riskloom.plans import maintenance, profiles, user_activity
from riskloom.plans.features import feature_rows
from riskloom.sources.tables import Tables
from tests.support import CLUSTER_LIKE_CONF, configured, physical_plan


def find_transaction_scans(plan: str) -> list[str]:
    return re.findall("FileScan.*bank_transactions.*", plan)


def test_features_use_broadcast_joins_for_small_lookups(spark, sample_dir):
    plan = physical_plan(feature_rows(Tables(spark, sample_dir)))
    assert plan.count("BroadcastHashJoin") == 5
    assert not re.search("SortMergeJoin|NestedLoop|Cartesian|Python", plan)


def test_large_user_and_fraudster_lookups_share_one_salted_shuffle(
    spark, large_sample_dir
):
    with configured(spark, CLUSTER_LIKE_CONF | {BROADCAST_SETTING: "6000"}):
        plan = physical_plan(feature_rows(Tables(spark, large_sample_dir)))
    assert len(find_transaction_scans(plan)) == 1
    assert plan.count("SortMergeJoin") == 2
    assert len(re.findall(r"Exchange hashpartitioning\(user_id#\d+, _slice", plan)) == 3


def test_country_not_null_filter_is_pushed_down(spark, sample_dir):
    [scan] = find_transaction_scans(
        physical_plan(feature_rows(Tables(spark, sample_dir)))
    )
    assert "isnotnull(merchant_country" in scan


def test_amount_statistics_prune_columns_and_shuffle_once(spark, sample_dir):
    tables = Tables(spark, sample_dir)
    plan = physical_plan(
        user_activity.compute_amount_statistics(tables.transactions, tables)
    )
    [scan] = find_transaction_scans(plan)
    assert "ReadSchema: struct<user_id:string,amount_usd:bigint>" in scan
    assert plan[: plan.index(scan)].count("Exchange hashpartitioning") == 1


def test_read_after_large_merge_is_single_scan_with_pushdown(
    spark, sample_dir, like_a_cluster
):
    merged_df = maintenance.upsert_transactions(spark, sample_dir)
    plan = physical_plan(
        merged_df.filter("amount_usd > 500").select("user_id", "amount_usd")
    )
    [scan] = re.findall("FileScan.*", plan)
    assert "GreaterThan(amount_usd,500)" in scan
    assert "ReadSchema: struct<user_id:string,amount_usd:bigint>" in scan
    assert "Exchange" not in plan


def test_transactions_of_unchanged_users_are_filtered_before_id_join(
    spark, sample_dir, tmp_path
):
    tables = Tables(spark, sample_dir)
    changes = maintenance._get_transaction_changes(tables, str(tmp_path))
    affected_df = changes.new_or_owned_by(tables.fraudsters.distinct())
    assert not find_transaction_scans(physical_plan(affected_df))
    assert changes.new.count() < affected_df.count() < tables.transactions.count()


def test_histogram_range_filter_is_pushed_down(spark, sample_dir):
    [scan] = find_transaction_scans(
        physical_plan(profiles.amount_histogram(spark, sample_dir))
    )
    assert "GreaterThanOrEqual(amount_usd,500)" in scan


@pytest.mark.parametrize(
    "job", [user_activity.user_history_features, user_activity.user_velocity_features]
)
def test_user_features_use_one_shuffle_and_one_window(spark, sample_dir, job):
    plan = physical_plan(job(spark, sample_dir))
    assert (plan.count("Exchange "), plan.count("Window ")) == (1, 1)
