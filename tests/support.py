"""Test helpers for running jobs and their reference SQL and comparing the results."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pytest
from pyspark.sql import DataFrame, SparkSession

from riskloom.definitions import load_sql_definition
from riskloom.operators.lookups import BROADCAST_SETTING
from riskloom.operators.skew import MIN_BUCKET_ROWS_SETTING
from riskloom.plans.features import MODEL_INPUTS
from riskloom.sources.stored import StoredTable
from riskloom.sources.tables import SCHEMAS

# Disable broadcast joins and lower the hot-key threshold to a few dozen rows, so that small
# tables exercise the same code paths as very large ones.
CLUSTER_LIKE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_SETTING: "-1",
    MIN_BUCKET_ROWS_SETTING: "16",
}


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def index_by_key(rows: DataFrame | list[dict], *key: str) -> dict:
    """Index rows by the given key columns, asserting that the key is unique."""
    rows = collect_rows(rows) if isinstance(rows, DataFrame) else rows
    rows_by_key = {
        row[key[0]] if len(key) == 1 else tuple(row[k] for k in key): row
        for row in rows
    }
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def query(data_dir: str, sql: str) -> list[dict]:
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(data_dir) / f"{table}.parquet"
            source = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM read_parquet('{source}')")
        cursor = connection.execute(sql)
        column_names = [column[0] for column in cursor.description]
        return [dict(zip(column_names, row)) for row in cursor.fetchall()]


def run_reference_query(data_dir: str, name: str) -> list[dict]:
    return query(data_dir, load_sql_definition(name))


def assert_same_rows(actual: DataFrame | list[dict], expected: list[dict]) -> None:
    """Assert that columns and rows match, ignoring row order, with a float tolerance of 1e-9."""
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    assert len(actual) == len(expected)

    def sort_key(row: dict) -> str:
        return repr([value for value in row.values() if not isinstance(value, float)])

    for got, wanted in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        assert list(got) == list(wanted)
        assert all(
            map(_values_match, got.values(), wanted.values())
        ), f"{got} != {wanted}"


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return type(got) is type(wanted) and got == wanted


def pairwise_roc_auc(
    rows, label_col: str = "fraudster", score_col: str = "score"
) -> float:
    """Return the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    positives, negatives = (
        np.array([row[score_col] for row in rows if row[label_col] == label])
        for label in (1, 0)
    )
    return float(np.mean((np.sign(positives[:, None] - negatives) + 1) / 2))


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(spark: SparkSession, tag: str) -> int:
    return sum(stage.shuffleWriteRecords() for stage in _get_stages(spark, tag))


def count_scanned_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the rows the action reads from files, including its own intermediate outputs."""
    tag = uuid.uuid4().hex
    spark.sparkContext.addJobTag(tag)
    try:
        action()
    finally:
        spark.sparkContext.removeJobTag(tag)
    return sum(stage.inputRecords() for stage in _get_stages(spark, tag))


def _get_stages(spark: SparkSession, tag: str) -> list:
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, context.statusTracker().getJobIdsForTag(tag))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    tracked_stage_ids = [
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)
    ]
    return [
        context.statusStore().lastStageAttempt(stage_id)
        for stage_id in tracked_stage_ids
    ]


def to_dense_vectors(encoded_rows: list[dict]) -> dict[str, np.ndarray]:
    """Convert ``encode_feature_rows`` output to dense vectors keyed by id."""
    vectors = {}
    for row in encoded_rows:
        vector = np.isin(np.arange(row["vector_size"]), row["hot_slots"]).astype(float)
        vector[: len(MODEL_INPUTS.numeric)] = [
            row[name] for name in MODEL_INPUTS.numeric
        ]
        vectors[row["id"]] = vector
    return vectors


class SimulatedCrash(Exception):
    """Raised to simulate a crash in tests."""


@contextmanager
def failing_write(method: str, path_end: str) -> Iterator[None]:
    """Patch a ``StoredTable`` write to raise ``SimulatedCrash`` on paths ending in ``path_end``."""
    original_write = getattr(StoredTable, method)

    def patched_write(table: StoredTable, *args, **kwargs):
        if table.path.endswith(path_end):
            raise SimulatedCrash("stopped for the test")
        return original_write(table, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(StoredTable, method, patched_write)
        yield


@contextmanager
def stopping_at(method: str, path_end: str) -> Iterator[None]:
    """Inject a crash just before the matching write and assert that the block fails with it."""
    with failing_write(method, path_end), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def run_cases_concurrently(run_case: Callable, cases: Iterable) -> dict[object, Future]:
    """Run cases concurrently, since small jobs leave cores idle.

    Exceptions are captured in each case's future, so a failure does not affect other cases.
    """
    with ThreadPoolExecutor(6) as pool:
        return {case: pool.submit(run_case, case) for case in cases}
