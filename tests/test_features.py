"""Test feature rows, statistics and profiles on small tables against hand-computed results."""

import pytest

from riskloom.plans import enrichment, profiles, user_activity
from riskloom.plans.drift import input_drift
from riskloom.plans.enrichment import CountryMatching
from riskloom.plans.features import (
    FeatureSettings,
    filter_complete_rows,
    feature_rows,
    feature_table,
    build_joined_features,
    null_profile,
)
from riskloom.sources.tables import Tables
from tests import made_up
from tests.made_up import event, make_fraudster_rows, transaction, user, uuid
from tests.support import (
    assert_same_rows,
    index_by_key,
    run_reference_query,
    physical_plan,
    collect_rows,
)


def write_feature_inputs(
    data_dir, transactions: list[dict], **extra_tables: list[dict]
) -> str:
    return made_up.write_tables(
        data_dir,
        bank_transactions=transactions,
        users=[user(1)],
        fraudsters=make_fraudster_rows(3, 3, None),
        currency_details=made_up.CURRENCIES,
        countries=made_up.COUNTRIES,
        **extra_tables,
    )


def test_feature_table_returns_expected_row_and_writes_null_profile(spark, tmp_path):
    data_dir = write_feature_inputs(
        tmp_path / "data", [transaction(100), transaction(101, currency="aaa")]
    )
    features_df = feature_table(
        spark, data_dir, str(tmp_path), FeatureSettings(as_of_year=2021)
    )
    expected = {
        "id": uuid(100),
        "user_id": uuid(1),
        "fraudster": 0,
        "currency": "AAA",
        "transaction_state": "SETTLED",
        "type": "PURCHASE",
        "source": "TILL",
        "entry_method": "CHIP",
        "amount_usd": 70_000,
        "is_crypto": False,
        "merchant_country": "ØRLAND",
        "month": 3,
        "day": 11,
        "day_of_week": 6,
        "is_weekend": 1,
        "quarter": 1,
        "has_email": True,
        "phone_country": "XA||XB",
        "user_country": "ØRLAND",
        "age": 50,
        "kyc": "VERIFIED",
        "failed_sign_in_attempts": 0,
        "diff_in_days": 0,
    }
    assert_same_rows(features_df, [expected])
    null_profile_df = spark.read.parquet(str(tmp_path / "null_profile"))
    assert_same_rows(null_profile_df, run_reference_query(data_dir, "null_profile"))


@pytest.mark.parametrize(
    ("matching", "found"),
    [
        (CountryMatching(), {"xb": "BETA"}),
        (CountryMatching(null_codes=True), {"xb": "BETA", None: "BETA"}),
        (
            CountryMatching(numeric_codes=True),
            {"xb": "BETA", "4": "ØRLAND", "93": "ZETA, REPUBLIC OF", "1": "BETA"},
        ),
    ],
)
def test_country_lookup_respects_matching_options(spark, tmp_path, matching, found):
    codes = {uuid(i): code for i, code in enumerate(["xb", "4", "93", "1", "XN", None])}
    transactions = [
        transaction(0, id=txn_id, merchant_country=code)
        for txn_id, code in codes.items()
    ]
    settings = FeatureSettings(countries=matching)
    rows = index_by_key(
        feature_table(
            spark, write_feature_inputs(tmp_path, transactions), settings=settings
        ),
        "id",
    )
    assert {
        codes[txn_id]: row["merchant_country"] for txn_id, row in rows.items()
    } == found


def test_upper_case_follows_unicode(spark, tmp_path):
    data_dir = write_feature_inputs(
        tmp_path, [transaction(100, merchant_category="straße ǆ ")]
    )
    [row] = collect_rows(enrichment.clean_transactions(spark, data_dir))
    assert row["merchant_category"] == "STRASSE Ǆ "


def test_amount_stats_exclude_fraudsters_and_interpolate_median(spark, tmp_path):
    user_amounts = [(1, 100), (1, 200), (1, 400), (1, 1000), (2, 220), (3, 50)]
    transactions = [
        transaction(i, user_no, amount_usd=amount)
        for i, (user_no, amount) in enumerate(user_amounts)
    ]
    rows = index_by_key(
        user_activity.user_amount_stats(
            spark, write_feature_inputs(tmp_path, transactions)
        ),
        "user_id",
    )
    assert {key: list(row.values())[1:] for key, row in rows.items()} == {
        uuid(1): [1700, 425, pytest.approx(403.112887), 300],
        uuid(2): [220, 220, None, 220],
    }


def test_last_histogram_bin_includes_upper_bound(spark, tmp_path):
    transactions = [
        transaction(amount, amount_usd=amount)
        for amount in (499, 500, 510, 511, 1500, 1501)
    ]
    rows = collect_rows(
        profiles.amount_histogram(spark, write_feature_inputs(tmp_path, transactions))
    )
    densities = {row["bin"]: row["density"] for row in rows if row["n"]}
    assert densities == pytest.approx({1: 0.0495, 2: 0.02475, 99: 0.02475})
    assert [row["density"] for row in rows if row["fraudster"]] == [None] * 99


def test_overflowing_amount_is_profiled_but_feature_table_raises_with_its_id(
    spark, tmp_path
):
    data_dir = write_feature_inputs(
        tmp_path, [transaction(100), transaction(101, amount_usd=10**17)]
    )
    assert (
        index_by_key(null_profile(spark, data_dir), "column_name")["amount_usd"][
            "null_percent"
        ]
        == 0
    )
    with pytest.raises(Exception, match=f"transaction {uuid(101)} is too large"):
        feature_table(spark, data_dir).collect()


def test_drift_compares_only_non_null_values(spark, tmp_path, like_a_cluster):
    baseline_values = [(10, "CASH"), (20, "WIRE"), (30, "WIRE"), (40, "WIRE")]
    transactions = [
        transaction(usd, amount_usd=usd, type=txn_type)
        for usd, txn_type in baseline_values
    ]
    incoming_values = [(25, "wire"), (40, "GIFT"), (41, None), (None, None)]
    events = [
        event(i, 0, 9, amount_usd=usd, type=txn_type)
        for i, (usd, txn_type) in enumerate(incoming_values)
    ]
    data_dir = write_feature_inputs(
        tmp_path / "both", transactions, incoming_transactions=events * 2
    )
    drift = {
        row.input: tuple(row)[1:] for row in input_drift(spark, data_dir).collect()
    }
    assert len(drift) == 14
    assert drift["amount_usd"] == ("numeric", 4, 4, 1, 1, 0.5)
    assert drift["type"] == ("categorical", 4, 4, 2, 1, 0.5)
    assert drift["age"] == ("numeric", 4, 4, 0, 0, 0)

    data_dir = write_feature_inputs(tmp_path / "feed", [], incoming_transactions=events)
    drift = {
        row.input: tuple(row)[2:] for row in input_drift(spark, data_dir).collect()
    }
    assert (drift["amount_usd"], drift["type"]) == (
        (0, 4, 1, 3, None),
        (0, 4, 2, 2, None),
    )
    empty_input_drift = input_drift(
        spark, write_feature_inputs(tmp_path / "neither", [])
    ).collect()
    assert [tuple(row)[2:] for row in empty_input_drift] == [(0, 0, 0, 0, None)] * 14


def test_filters_incomplete_rows_without_recomputing_features(spark, awkward_dir):
    tables = Tables(spark, awkward_dir)
    features_df = feature_rows(tables)
    null_filters = [
        node
        for node in physical_plan(features_df).splitlines()
        if "atleastnnonnulls" in node
    ]
    [amount_filter] = [node for node in null_filters if "amount_usd" in node]
    assert "upper(" not in amount_filter and "month(" not in amount_filter
    assert_same_rows(
        features_df,
        collect_rows(
            filter_complete_rows(build_joined_features(tables.transactions, tables))
        ),
    )
