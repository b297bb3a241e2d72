"""Tests that skew-safe operators match plain Python and spread hot keys across partitions."""

import itertools
import random
import statistics
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, repeat, spark_partition_id

from riskloom.operators import claims as claims_module
from riskloom.operators.claims import find_rejected_claimants
from riskloom.operators.lookups import (
    BROADCAST_SETTING,
    drop_matching,
    join_lookups,
    keep_matching,
)
from riskloom.operators.picking import top_n_per_key
from riskloom.operators.running import ROW_COUNT, Aggregate, with_running_aggregates
from riskloom.operators.sizes import measured_bytes
from riskloom.operators.skew import (
    BUCKET_COLUMN,
    MIN_BUCKET_ROWS_SETTING,
    estimate_size_bytes,
    find_skewed_groups,
)
from riskloom.operators.summaries import compute_exact_summary
from riskloom.operators.trailing import compute_trailing_totals
from riskloom.scratch import materialise
from riskloom.session import create_small_dataframe
from tests.support import (
    assert_same_rows,
    index_by_key,
    configured,
    physical_plan,
    collect_rows,
)


@pytest.fixture(params=["whole groups", "sliced groups"])
def either_way(request):
    if request.param == "sliced groups":
        request.getfixturevalue("like_a_cluster")


def make_skewed_rows(count: int = 900) -> list[tuple]:
    """Generate skewed (id, key, value) rows.

    One hot key and the null key each hold about a third of the rows. About half of the values
    are equal.
    """
    rng = random.Random(1)
    return [
        (
            i,
            rng.choice(["hot", None, f"k{rng.randrange(150)}"]),
            rng.choice([7, rng.randint(-99, 99)]),
        )
        for i in range(count)
    ]


def group_by_key(rows: list[tuple]) -> dict:
    groups = defaultdict(list)
    for row in sorted(rows, key=lambda row: (row[2], row[0])):
        groups[row[1]].append(row)
    return groups


def max_partition_fraction(df) -> float:
    partition_ids_df = df.withColumn("task", spark_partition_id())
    sizes = Counter(row["task"] for row in collect_rows(partition_ids_df))
    return max(sizes.values()) / sizes.total()


def test_running_aggregates_match_python_reference(spark, either_way):
    rows = make_skewed_rows()
    result_df = with_running_aggregates(
        create_small_dataframe(spark, rows, "id long, key string, value long"),
        ["key"],
        ["value", "id"],
        {
            "n": ROW_COUNT,
            "added": Aggregate("sum", "value"),
            "highest_id": Aggregate("max", "id"),
        },
        {"total": Aggregate("sum", "value"), "lowest_id": Aggregate("min", "id")},
    )
    expected = [
        {
            "id": row[0],
            "key": key,
            "value": row[2],
            "n": i,
            "added": sum(other[2] for other in group[:i]),
            "highest_id": max((other[0] for other in group[:i]), default=None),
            "total": sum(other[2] for other in group),
            "lowest_id": min(other[0] for other in group),
        }
        for key, group in group_by_key(rows).items()
        for i, row in enumerate(group)
    ]
    assert_same_rows(result_df.select(*expected[0]), expected)


def test_exact_summary_matches_statistics_module(spark, either_way):
    rows = make_skewed_rows()
    df = create_small_dataframe(spark, rows, "id long, key string, value long")
    expected = [
        {
            "key": key,
            "v_count": len(values),
            "v_sum": sum(values),
            "v_mean": statistics.fmean(values),
            "v_standard_deviation": (
                statistics.stdev(values) if len(values) > 1 else None
            ),
            "v_median": float(statistics.median(values)),
        }
        for key, group in group_by_key(rows).items()
        if (values := [row[2] for row in group])
    ]
    assert_same_rows(compute_exact_summary(df, ["key"], "value", "v"), expected)


def test_stddev_is_numerically_stable_for_large_nearly_equal_values(spark):
    large_value = 10**15 + 1
    rows = [
        ("near", large_value),
        ("near", large_value + 2),
        *[("same", 3 * 10**17 + 1)] * 7,
    ]
    df = create_small_dataframe(spark, rows, "k string, x long")
    summary = index_by_key(compute_exact_summary(df, ["k"], "x", "x"), "k")
    assert summary["near"]["x_standard_deviation"] == pytest.approx(2**0.5)
    assert summary["same"]["x_standard_deviation"] == 0


def test_trailing_totals_match_brute_force(spark, either_way):
    start = datetime(2018, 3, 11)
    rows = [
        (i, key or "other", start + timedelta(minutes=v), i)
        for i, key, v in make_skewed_rows()
    ]
    df = create_small_dataframe(
        spark, rows, "id long, key string, at timestamp_ntz, amount long"
    )
    window = timedelta(minutes=30)
    expected = []
    for row_id, key, ts, _ in rows:
        window_amounts = [
            row[3] for row in rows if row[1] == key and ts - window <= row[2] < ts
        ]
        totals = {"count_x": len(window_amounts), "amount_x": sum(window_amounts)}
        expected.append({"id": row_id, "key": key} | totals)
    assert_same_rows(
        compute_trailing_totals(df, "id", "key", "at", "amount", {"x": window}),
        expected,
    )


def test_lookup_joins_do_not_drop_or_duplicate_rows(spark, either_way):
    rows = make_skewed_rows()
    df = create_small_dataframe(
        spark, rows, "id long, key string, value long"
    ).repartition(5, "id")
    names = {"hot": "H", "k1": "one", "absent": "A"}
    lookup_df = create_small_dataframe(
        spark, [*names.items(), (None, "null")], "key string, name string"
    )
    joined = index_by_key(join_lookups(df, ["key"], lookup_df), "id")
    assert {i: row["name"] for i, row in joined.items()} == {
        r[0]: names.get(r[1]) for r in rows
    }
    matched_count = keep_matching(df, ["key"], lookup_df).count()
    assert matched_count == sum(row[1] in names for row in rows)
    assert drop_matching(df, ["key"], lookup_df).count() == len(rows) - matched_count


@pytest.fixture
def one_key_holds_half(spark):
    """Yield a DataFrame with half its rows on one hot key, all with the same value.

    Shuffles are fixed at 32 partitions.
    """
    settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        MIN_BUCKET_ROWS_SETTING: "1000",
    }
    with configured(spark, settings):
        df = spark.range(0, 100_000, 1, 32)
        yield df.selectExpr("id", "IF(id % 2 = 0, -1, id) AS key", "0 AS x")


def test_running_aggregates_spread_hot_key_across_partitions(one_key_holds_half):
    result_df = with_running_aggregates(
        one_key_holds_half, ["key"], ["x", "id"], {"n": ROW_COUNT}
    )
    assert max_partition_fraction(result_df) < 0.15


def test_lookup_join_spreads_hot_key_across_partitions(
    like_a_cluster, one_key_holds_half
):
    lookup_df = one_key_holds_half.groupBy("key").count()
    assert (
        max_partition_fraction(join_lookups(one_key_holds_half, ["key"], lookup_df))
        < 0.15
    )


def test_skewed_group_buckets_are_contiguous_ranges(one_key_holds_half):
    skewed = find_skewed_groups(one_key_holds_half, ["key"])
    bucketed_df = skewed.ranges(one_key_holds_half, ["id"]).assign(
        one_key_holds_half, hot_only=True
    )
    buckets = [row[BUCKET_COLUMN] for row in collect_rows(bucketed_df.orderBy("id"))]
    assert len(buckets) == 50_000
    assert buckets == sorted(buckets)
    assert max(Counter(buckets).values()) < 3000


def test_uniform_keys_have_no_skewed_groups(spark):
    assert (
        find_skewed_groups(spark.range(500_000).selectExpr("id % 1000 AS key"), ["key"])
        is None
    )


def test_top_n_applies_partial_limit_before_shuffle(one_key_holds_half):
    plan = physical_plan(top_n_per_key(one_key_holds_half, ["key"], ["id"], 3))
    assert plan.index("Exchange") < plan.index("row_number(), 3, Partial")


@pytest.mark.parametrize("block_claims", [0, 10, 10_000])
def test_claims_are_resolved_in_claimant_order(spark, block_claims):
    rng = random.Random(3)
    requests = {i: {f"link{i}", f"link{i + 1}"} for i in range(6)}
    requests |= {
        i: {f"item{rng.randrange(25)}" for _ in range(2)} for i in range(10, 30)
    }
    requests |= {i: {f"shared{n}" for n in range(50)} for i in (40, 41, 42)}
    allocated_items, expected_rejected = set(), set()
    for claimant, items in requests.items():
        if allocated_items & items:
            expected_rejected.add(claimant)
        else:
            allocated_items |= items
    claims = [
        (claimant, item) for claimant, items in requests.items() for item in items
    ]
    df = create_small_dataframe(spark, claims, "claimant long, item string")
    rejected_df = find_rejected_claimants(df, block_claims)
    assert sorted(row["claimant"] for row in collect_rows(rejected_df)) == sorted(
        expected_rejected
    )


def test_long_conflict_chain_takes_one_pass_per_block(spark, monkeypatch):
    calls, serve = [], claims_module._serve
    monkeypatch.setattr(
        claims_module, "_serve", lambda *args: calls.append(1) or serve(*args)
    )
    chain_df = spark.range(1000).selectExpr(
        "id AS claimant", "explode(array(id, id + 1)) AS item"
    )
    rejected_df = find_rejected_claimants(chain_df, block_claims=700)
    assert sorted(row["claimant"] for row in collect_rows(rejected_df)) == list(
        range(1, 1000, 2)
    )
    assert len(calls) == 3


def test_measured_bytes_includes_nested_fields(spark):
    schema = "id long, name string, parts array<struct<tag: string>>"
    populated_row = (1, "né", [{"tag": "abc"}, None])
    null_row = (None, None, None)
    sizes = [
        measured_bytes(create_small_dataframe(spark, rows, schema))
        for rows in ([], [null_row], [populated_row])
    ]
    assert sizes == [0, 48, 48 + 3 + (8 + 8 + 3) + 8]


@pytest.mark.parametrize(
    "width, join", [(1, "BroadcastHashJoin"), (5000, "SortMergeJoin")]
)
def test_broadcast_decision_uses_uncompressed_lookup_size(spark, width, join):
    lookup_df = materialise(
        spark.range(2000).withColumn("text", repeat(lit("x"), width))
    )
    with configured(spark, {BROADCAST_SETTING: str(estimate_size_bytes(lookup_df))}):
        joined_df = join_lookups(spark.range(3000), ["id"], lookup_df)
        assert join in physical_plan(joined_df)
        assert tuple(joined_df.agg(F.count("*"), F.count("text")).first()) == (
            3000,
            2000,
        )
