"""Test reports on a small synthetic payments dataset against hand-computed results."""

from collections import Counter
from datetime import date, datetime, timedelta

import pytest

from riskloom.registry import all_jobs
from tests import made_up
from tests.made_up import (
    DST_GAP_TIMESTAMP,
    SIGN_UP_TIMESTAMP,
    delivery,
    make_fraudster_rows,
    make_score_row,
    review,
    transaction,
    user,
    uuid,
)
from tests.support import run_cases_concurrently, collect_rows

COUNTRY_COLUMNS = ("code", "name", "code3", "numcode", "phonecode")
MARCH, APRIL = date(2018, 3, 1), date(2018, 4, 1)
HOURS_TO_APRIL = 21 * 24 - 2.5


def timestamp_at_hour(offset_hours: float) -> datetime:
    return DST_GAP_TIMESTAMP + timedelta(hours=offset_hours)


# Users 2 and 9 are in the fraudsters table; 8 and 9 are missing from the users table.
# All sign-ups are on Saturday 10 March at 03:00.
TABLES = {
    "users": [
        user(1),
        user(2, country="NA", state="locked "),
        user(3, is_fraudster=True, country=None, kyc=None, phone_country=None),
        user(4, country="zz", birth_year=None),
    ],
    "fraudsters": make_fraudster_rows(2, 2, 9, None),
    "currency_details": made_up.CURRENCIES,
    "countries": [
        dict(zip(COUNTRY_COLUMNS, row))
        for row in [
            ("xa", "Zed", "XAA", 4, 93),
            ("XA", "alpha", None, None, 4),
            ("NA", "North", "NAN", 7, 93),
            ("ZZ", None, None, None, None),
        ]
    ],
    "bank_transactions": [
        transaction(
            11, 1, amount_usd=100, created_date=SIGN_UP_TIMESTAMP - timedelta(hours=1)
        ),
        transaction(
            12, 1, amount_usd=200, created_date=SIGN_UP_TIMESTAMP - timedelta(hours=1)
        )
        | {
            "state": "declined",
            "currency": "BBB",
            "amount": -7,
            "merchant_country": "4",
        },
        transaction(
            13, 1, amount_usd=300, created_date=timestamp_at_hour(25), currency="aaa"
        )
        | {"state": "DECLINED ", "merchant_country": "93"},
        transaction(
            21,
            2,
            amount_usd=40,
            created_date=timestamp_at_hour(2),
            merchant_country="xa",
        ),
        transaction(
            22, 2, amount_usd=50, created_date=timestamp_at_hour(3), currency="CCC"
        ),
        transaction(
            23, 2, amount_usd=60, created_date=timestamp_at_hour(3), state="DECLINED"
        )
        | {"merchant_country": None},
        transaction(41, 4, amount_usd=0, created_date=timestamp_at_hour(0.5)),
        transaction(81, 8, created_date=timestamp_at_hour(1), merchant_country="zz"),
    ],
    "incoming_transactions": [
        *[made_up.event(1, 0, 11, 1, amount_usd=450)] * 2,
        made_up.event(2, 0, 11, 1, amount_usd=None),
        made_up.event(3, 0, 21, 2),
        made_up.event(4, 0, 41, 4),
        made_up.event(5, 0, 81, 8, amount_usd=350),
    ],
    "score_log": [
        *[make_score_row(21, 2, 1.0, "a", hour=2)] * 2,
        make_score_row(22, 2, 0.6, "a", hour=2),
        make_score_row(23, 2, 0.5, "a", hour=HOURS_TO_APRIL),
        make_score_row(11, 1, 0.6, "a"),
        make_score_row(12, 1, 0.0, "a"),
        make_score_row(13, 1, 1.5, "a"),
        make_score_row(81, 8, None, "a"),
        make_score_row(21, 2, 0.9, "B", hour=1),
        make_score_row(23, 2, 0.9, "B", hour=2),
        make_score_row(11, 1, 0.5, "B"),
        make_score_row(91, 9, 0.1, "B"),
    ],
    "reviews": [
        review(1, 21, "genuine"),
        review(2, 21, " FRAUD "),
        review(3, 21, "unsure", hour=9),
        review(5, 11, "fraud"),
        review(4, 11, "Genuine", hour=1),
        review(6, 23, "fraud"),
    ],
    "csv_lines": [
        *delivery("currency_details", 1, "AAA,2,f", ",x,f", "AAA,2", "", "AAA,1,maybe"),
        *delivery(
            "currency_details", 2, "t,AAA,1.0,x", head="IS_CRYPTO,CCY,EXPONENT,CCY"
        ),
        *delivery("currency_details", 3, "AAA,x,x", head="CCY,exponent,IS_CRYPTO "),
        *delivery("fraudsters", 4, head='"USER_ID'),
    ],
}

# Job name -> (columns to compare, equality filters on other columns, expected rows).
EXPECTED_RESULTS = {
    "csv_header_audit": (
        "file_id missing_columns extra_fields usable conforms",
        {},
        [
            (1, "", 0, True, True),
            (2, "", 1, True, False),
            (3, "exponent,is_crypto", 2, False, False),
            (4, "user_id", 0, False, False),
        ],
    ),
    "constraint_violations": (
        "column_name rule violations files",
        {"table_name": "currency_details"},
        [
            ("*", "malformed", 1, 1),
            ("ccy", "repeated_key", 2, 2),
            ("ccy", "required", 1, 1),
            ("exponent", "missing_column", 1, 1),
            ("exponent", "type", 2, 2),
            ("is_crypto", "missing_column", 1, 1),
            ("is_crypto", "type", 1, 1),
        ],
    ),
    "unmatched_references": (
        "link total_rows null_rows unmatched_rows unmatched_values",
        {},
        [
            ("transaction_user", 8, 0, 1, 1),
            ("fraudster_user", 4, 1, 1, 1),
            ("transaction_currency", 8, 0, 1, 1),
            ("merchant_country", 8, 1, 3, 3),
            ("user_country", 4, 1, 1, 1),
        ],
    ),
    "dropped_rows_by_cause": (
        "fraudster cause transactions percent",
        {},
        [
            (0, "kept", 1, 20),
            (0, "merchant_country", 1, 20),
            (0, "unknown_currency", 1, 20),
            (0, "user_country", 1, 20),
            (0, "unknown_user", 1, 20),
            (1, "kept", 2, 200 / 3),
            (1, "merchant_country", 1, 100 / 3),
        ],
    ),
    "label_disagreements": (
        "user_id kind transactions amount_sum",
        {},
        [
            (2, "listed_only", 3, 150),
            (3, "flagged_only", 0, 0),
            (9, "no_account", 0, 0),
        ],
    ),
    "labelled_transactions": (
        "id fraudster ccy exponent is_crypto",
        {},
        [
            *((transaction_no, 0, "AAA", 2, False) for transaction_no in (11, 41, 81)),
            *((transaction_no, 1, "AAA", 2, False) for transaction_no in (21, 23)),
            (12, 0, "BBB", 0, False),
            (13, 0, None, None, None),
            (22, 1, "CCC", None, True),
        ],
    ),
    "clean_users": (
        "id phone_country state country kyc country_name",
        {},
        [
            (1, "XA||XB", "OPEN", "XA", "VERIFIED", "ALPHA"),
            (2, "XA||XB", "LOCKED ", "NA", "VERIFIED", "NORTH"),
            (3, None, "OPEN", None, None, None),
            (4, "XA||XB", "OPEN", "ZZ", "VERIFIED", None),
        ],
    ),
    "country_lookup": (
        "code_kind code name",
        {},
        [
            (kind, code, name)
            for name, codes in [
                ("ZED", ("XA", "XAA", "4", "93")),
                ("ALPHA", ("XA", None, None, "4")),
                ("NORTH", ("NA", "NAN", "7", "93")),
                (None, ("ZZ", None, None, None)),
            ]
            for kind, code in zip(("code", "code3", "numcode", "phonecode"), codes)
        ],
    ),
    "resolve_all_country_codes": (
        "id code_kind country_name candidates",
        {},
        [
            *((transaction_no, "code3", "ZED", 1) for transaction_no in (11, 22, 41)),
            *((transaction_no, None, None, 0) for transaction_no in (23, 81)),
            (12, "numcode", "ZED", 2),
            (13, "phonecode", "NORTH", 2),
            (21, "code", "ALPHA", 2),
        ],
    ),
    "major_unit_amounts": (
        "id exponent amount_major",
        {},
        [
            *((transaction_no, 2, 2.5) for transaction_no in (11, 21, 23, 41, 81)),
            *((transaction_no, None, None) for transaction_no in (13, 22)),
            (12, 0, -7),
        ],
    ),
    "class_profile": (
        "fraud_class value n percent place",
        {"entity": "transaction", "attribute": "merchant_country"},
        [(0, "ZED", 2, 100, 1), (1, "ALPHA", 1, 50, 1), (1, "ZED", 1, 50, 2)],
    ),
    "fraud_rate_by_category": (
        "value transactions fraud_transactions fraud_users fraud_rate lift",
        {"attribute": "state"},
        [
            ("SETTLED", 5, 2, 1, 0.4, 16 / 15),
            ("DECLINED", 2, 1, 1, 0.5, 4 / 3),
            ("DECLINED ", 1, 0, 0, 0, 0),
        ],
    ),
    "fraud_rate_by_calendar": (
        "feature value transactions fraud_transactions fraud_rate",
        {},
        [
            ("month", 3, 8, 3, 3 / 8),
            ("quarter", 1, 8, 3, 3 / 8),
            ("day", 10, 2, 0, 0),
            ("day", 11, 5, 3, 0.6),
            ("day", 12, 1, 0, 0),
            ("day_of_week", 5, 2, 0, 0),
            ("day_of_week", 6, 5, 3, 0.6),
            ("day_of_week", 0, 1, 0, 0),
            ("is_weekend", 1, 7, 3, 3 / 7),
            ("is_weekend", 0, 1, 0, 0),
        ],
    ),
    "fraud_rate_by_country_pair": (
        "user_country merchant_country transactions fraud_transactions fraud_amount fraud_rate",
        {},
        [
            ("ALPHA", "ZED", 1, 0, 0, 0),
            ("NORTH", "ALPHA", 1, 1, 40, 1),
            ("NORTH", "ZED", 1, 1, 50, 1),
        ],
    ),
    "incoming_amount_deviation": (
        "event_id z_score median_ratio",
        {},
        [
            (1, 2.5, 2.25),
            (2, None, None),
            (3, None, None),
            (4, None, None),
            (5, None, 0.5),
        ],
    ),
    "user_decline_rates": (
        "user_id fraudster transactions declined declined_amount decline_rate",
        {},
        [
            (1, 0, 3, 1, 200, 1 / 3),
            (2, 1, 3, 1, 60, 1 / 3),
            (4, 0, 1, 0, 0, 0),
            (8, 0, 1, 0, 0, 0),
        ],
    ),
    "days_to_first_transaction": (
        "user_id fraudster transaction_id diff_in_days",
        {},
        [(1, 0, 11, -1), (2, 1, 21, 1), (3, 0, None, None), (4, 0, 41, 1)],
    ),
    "user_activity_profile": (
        "user_id transactions active_days per_day amount_mean days_since_last",
        {},
        [
            (1, 3, 2, 1, 200, 0),
            (2, 3, 1, 3, 50, 0),
            (4, 1, 1, 1, 0, 1),
            (8, 1, 1, 1, 700, 1),
        ],
    ),
    "precision_recall_curve": (
        "basis point_no threshold precision recall",
        {"model_name": "a"},
        [
            ("score", 0, None, 1, 0),
            ("score", 1, 1, 1, 1 / 3),
            ("score", 2, 0.6, 2 / 3, 2 / 3),
            ("score", 3, 0.5, 3 / 4, 1),
            ("score", 4, 0, 3 / 5, 1),
            ("prediction", 0, None, 1, 0),
            ("prediction", 1, 1, 2 / 3, 2 / 3),
            ("prediction", 2, 0, 3 / 5, 1),
        ],
    ),
    "threshold_for_recall": (
        "target_percent threshold tp fp precision recall",
        {"model_name": "a"},
        [
            (50, 0.6, 2, 1, 2 / 3, 2 / 3),
            *((target, 0.5, 3, 1, 0.75, 1) for target in (80, 90, 95)),
        ],
    ),
    "monthly_model_quality": (
        "model_name month_start scored positives flagged precision recall roc_auc",
        {},
        [
            ("a", MARCH, 4, 2, 3, 2 / 3, 1, 3.5 / 4),
            ("a", APRIL, 1, 1, 0, 0, 0, None),
            ("B", MARCH, 4, 3, 2, 1, 2 / 3, 2 / 3),
        ],
    ),
    "compare_logged_models": (
        "model_a model_b fraudster shared both_flag only_a only_b neither",
        {},
        [("B", "a", 0, 1, 0, 0, 1, 0), ("B", "a", 1, 2, 1, 1, 0, 0)],
    ),
    "user_strikes": (
        "user_id strikes first_flag_at blocked blocked_at",
        {},
        [
            (1, 1, timestamp_at_hour(0), False, None),
            (2, 3, timestamp_at_hour(1), True, timestamp_at_hour(2)),
        ],
    ),
    "transactions_after_block": (
        "user_id fraudster transactions amount_sum",
        {},
        [(2, 1, 1, 50)],
    ),
    "strike_limit_comparison": (
        "strike_limit fraudsters_blocked honest_blocked fraudsters_missed precision recall",
        {},
        [
            (1, 1, 1, 1, 0.5, 0.5),
            *((limit, 1, 0, 1, 1, 0.5) for limit in (2, 3)),
            *((limit, 0, 0, 2, 0, 0) for limit in (4, 5)),
        ],
    ),
    "review_outcomes_by_model": (
        "model_name flagged confirmed cleared undecided missed confirm_rate",
        {},
        [("a", 3, 1, 1, 1, 1, 0.5), ("B", 2, 2, 0, 0, 0, 1)],
    ),
}

NUMBERS = {uuid(number): number for number in range(100)}


@pytest.fixture(scope="module")
def outcomes(spark, tmp_path_factory):
    data_dir = made_up.write_tables(tmp_path_factory.mktemp("by_hand"), **TABLES)
    jobs = all_jobs()
    return run_cases_concurrently(
        lambda name: collect_rows(jobs[name](spark, data_dir)), EXPECTED_RESULTS
    )


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_matches_hand_computed_result(outcomes, name):
    columns, filters, expected = EXPECTED_RESULTS[name]
    actual = [
        tuple(NUMBERS.get(row[column], row[column]) for column in columns.split())
        for row in outcomes[name].result()
        if filters.items() <= row.items()
    ]

    def normalise_rows(rows: list[tuple]) -> Counter:
        return Counter(
            tuple(round(x, 9) if type(x) is float else x for x in row) for row in rows
        )

    assert normalise_rows(actual) == normalise_rows(expected)
