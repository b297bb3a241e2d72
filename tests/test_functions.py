"""Unit tests for column functions against known expected values."""

import csv
import io
import random
from datetime import datetime, timedelta

import pytest
from pyspark.ml.linalg import SparseVector
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, corr, lit, struct, transform

from riskloom.functions import times
from riskloom.functions.csv_fields import field_text, join_fields, split_fields
from riskloom.functions.draws import random_uniform
from riskloom.ml.vectors import with_sparse_vector
from riskloom.session import create_small_dataframe
from tests.made_up import DST_GAP_TIMESTAMP, SIGN_UP_TIMESTAMP
from tests.support import collect_rows


def evaluate_column(spark, column, values, data_type):
    df = create_small_dataframe(spark, [(value,) for value in values], f"x {data_type}")
    return [row["y"] for row in collect_rows(df.select(column.alias("y")))]


def test_whole_days_between_floors_elapsed_time(spark):
    hours = [0, 2, -1, 23.5, 24, -24, -24.5, 49]
    timestamps = [SIGN_UP_TIMESTAMP + timedelta(hours=offset) for offset in hours]
    days = times.whole_days_between(
        lit(str(SIGN_UP_TIMESTAMP)).cast("timestamp_ntz"), col("x")
    )
    assert evaluate_column(spark, days, timestamps, "timestamp_ntz") == [
        0,
        0,
        -1,
        0,
        1,
        -1,
        -2,
        2,
    ]


def test_timestamp_in_dst_gap_is_not_shifted(spark):
    timestamp = DST_GAP_TIMESTAMP + timedelta(microseconds=7)
    hour_and_epoch = struct(
        times.start_of_hour(col("x")), times.epoch_microseconds(col("x"))
    )
    [result] = evaluate_column(spark, hour_and_epoch, [timestamp], "timestamp_ntz")
    epoch_micros = (timestamp - datetime(1970, 1, 1)) // timedelta(microseconds=1)
    assert list(result.values()) == [datetime(2018, 3, 11, 2), epoch_micros]


def test_weeks_start_on_monday(spark):
    features = array(*times.calendar_features("x").values())
    days = [
        datetime(2017, 12, 20),
        datetime(2017, 12, 24, 23, 59),
        datetime(2018, 1, 1),
    ]
    expected = [[12, 20, 2, 0, 4], [12, 24, 6, 1, 4], [1, 1, 0, 0, 1]]
    assert evaluate_column(spark, features, days, "timestamp_ntz") == expected


def test_split_fields_parses_csv_strictly(spark):
    # Synthetic test data; the last five lines are intentionally malformed.
    cases = {
        "a, b ,NA": ["a", " b ", "NA"],
        ',"",': [None, None, None],
        '"a,b","say ""hi""",""""': ["a,b", 'say "hi"', '"'],
        "": [None],
        'a"b': None,
        '"a"b': None,
        ' "a"': None,
        '"open': None,
        '"""': None,
    }
    fields = transform(split_fields(col("x")), field_text)
    assert evaluate_column(spark, fields, cases, "string") == list(cases.values())


def test_join_fields_matches_csv_writer_and_round_trips(spark):
    rng = random.Random(2)
    records = [
        ["".join(rng.choices('a ,"é\\', k=rng.randrange(5))) or None for _ in range(3)]
        for _ in range(300)
    ]
    expected = io.StringIO()
    csv.writer(expected).writerows(records)
    lines = evaluate_column(spark, join_fields(col("x")), records, "array<string>")
    assert lines == expected.getvalue().splitlines()
    fields = transform(split_fields(col("x")), field_text)
    assert evaluate_column(spark, fields, lines, "string") == records


def test_random_draws_are_uniform_and_uncorrelated(spark):
    first = random_uniform("id", 42, "one")
    second = random_uniform("id", 42, "two")
    mean, stddev, correlation = (
        spark.range(50_000)
        .select(avg(first), F.stddev(first), corr(first, second))
        .first()
    )
    assert (mean, stddev, correlation) == pytest.approx((0.5, 12**-0.5, 0), abs=0.015)


def test_sparse_vectors_preserve_full_precision(spark):
    values = [0.1 + 0.2, -1e-300]
    [vector] = with_sparse_vector(
        spark.range(1), [], "v", 9, lit([2, 8]), lit(values)
    ).first()
    assert vector == SparseVector(9, [2, 8], values)
