"""Tests for classification metrics (hand-computed cases) and approximate aggregate error bounds."""

import math

import pytest

from riskloom.ml import metrics
from riskloom.plans import profiles, user_activity
from riskloom.session import create_small_dataframe
from tests.support import index_by_key, run_reference_query, query, collect_rows

LABELLED_SCORES = [
    (1, 0.9),
    (0, 0.8),
    (1, 0.6),
    (0, 0.6),
    (1, 0.3),
    (0, 0.2),
    (0, 0.1),
    (0, 0.1),
]


@pytest.fixture(params=["large_sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_evaluation_tables_match_hand_computed_values(spark):
    tables = metrics.evaluation_tables(
        create_small_dataframe(spark, LABELLED_SCORES, "label int, score double")
    )
    [summary] = collect_rows(tables["summary"])
    assert summary == pytest.approx(
        {
            "tn": 3,
            "fp": 2,
            "fn": 1,
            "tp": 2,
            "roc_auc": 23 / 30,
            "hard_roc_auc": 19 / 30,
            "average_precision": 0.7,
            "hard_average_precision": 11 / 24,
            "accuracy": 5 / 8,
        }
    )
    points = collect_rows(
        tables["roc_curve"].filter("basis = 'score'").orderBy("point_no")
    )
    steps = [(point["fp"], point["tp"]) for point in points]
    assert steps == [(0, 0), (0, 1), (1, 1), (2, 2), (2, 3), (3, 3), (5, 3)]


def test_classification_report_handles_64_bit_counts(spark):
    billion = 10**9
    counts = [(90 * billion, 2 * billion, 5 * billion, 3 * billion)]
    confusion_df = create_small_dataframe(
        spark, counts, "tn long, fp long, fn long, tp long"
    )
    report = index_by_key(metrics.classification_report(confusion_df), "entry")
    assert list(report["1"].values()) == pytest.approx(
        ["1", 3 / 5, 3 / 8, 6 / 13, 8 * billion]
    )
    assert report["accuracy"]["f1"] == pytest.approx(0.93)
    assert report["weighted avg"]["recall"] == pytest.approx(0.93)
    assert report["macro avg"]["precision"] == pytest.approx((90 / 95 + 3 / 5) / 2)


@pytest.mark.parametrize(
    ("cells", "fraud", "macro", "weighted"),
    [
        (
            (124031, 293, 975, 1734),
            (0.86, 0.64, 0.73),
            (0.92, 0.82, 0.86),
            (0.99, 0.99, 0.99),
        ),
        (
            (122089, 2235, 468, 2241),
            (0.5, 0.83, 0.62),
            (0.75, 0.9, 0.81),
            (0.99, 0.98, 0.98),
        ),
    ],
)
def test_classification_report_for_known_confusion_matrices(
    spark, cells, fraud, macro, weighted
):
    confusion_df = create_small_dataframe(
        spark, [cells], "tn long, fp long, fn long, tp long"
    )
    report = index_by_key(metrics.classification_report(confusion_df), "entry")
    for entry, expected in [
        ("1", fraud),
        ("macro avg", macro),
        ("weighted avg", weighted),
    ]:
        scores = (report[entry][name] for name in ("precision", "recall", "f1"))
        assert tuple(round(score, 2) for score in scores) == expected
    assert (round(report["accuracy"]["f1"], 2), report["1"]["support"]) == (
        weighted[1],
        2709,
    )


def test_approx_median_rank_error_is_within_one_percent(spark, data_dir):
    user_amounts = query(
        data_dir,
        """SELECT user_id, list(amount_usd ORDER BY amount_usd) AS amounts
           FROM bank_transactions ANTI JOIN fraudsters USING (user_id) GROUP BY user_id""",
    )
    estimates = index_by_key(
        user_activity.user_amount_median_approx(spark, data_dir), "user_id"
    )
    assert len(estimates) == len(user_amounts)
    for row in user_amounts:
        values = row["amounts"]
        estimate = estimates[row["user_id"]]
        low = values[math.ceil(0.49 * len(values)) - 1]
        high = values[math.floor(0.51 * len(values))]
        assert estimate["transactions"] == len(values)
        assert low <= estimate["amount_median"] <= high


def test_approx_distinct_user_counts_are_within_five_percent(spark, data_dir):
    key_columns = ("attribute", "value", "fraudster")
    users_by_group = {}
    for row in run_reference_query(data_dir, "transaction_categories"):
        users_by_group.setdefault(tuple(row[name] for name in key_columns), []).append(
            row["user_id"]
        )
    estimates = index_by_key(
        profiles.users_by_category_approx(spark, data_dir), *key_columns
    )
    assert estimates.keys() == users_by_group.keys()
    for group, user_ids in users_by_group.items():
        assert estimates[group]["transactions"] == len(user_ids)
        assert estimates[group]["distinct_users"] == pytest.approx(
            len(set(user_ids)), rel=0.05
        )
