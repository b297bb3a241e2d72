"""Streaming results match batch results regardless of batching, arrival order and restarts."""

import shutil
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from riskloom.plans.loading import get_quarantine_table
from riskloom.plans.maintenance import is_valid_event, rejected_events
from riskloom.sources.stored import StoredTable
from riskloom.sources.tables import Tables
from riskloom.streaming import activity, flags, loading, scoring
from riskloom.streaming.runner import Pace
from tests.made_up import delivery, transaction, write_rows, write_tables
from tests.support import (
    assert_same_rows,
    index_by_key,
    run_reference_query,
    run_cases_concurrently,
    collect_rows,
    stopping_at,
)

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)

STREAMED_TABLES = {
    loading.stream_load_files: ["csv_lines"],
    loading.stream_upsert_transactions: ["incoming_transactions"],
    activity.stream_user_amount_stats: ["bank_transactions"],
    activity.stream_hourly_activity: ["incoming_transactions"],
    scoring.stream_feature_rows: ["incoming_transactions"],
    flags.stream_user_strikes: ["score_log"],
    flags.stream_flags_with_reviews: ["score_log", "reviews"],
}


def copy_without_late_parts(source: str, target: Path, late_tables: list[str]) -> str:
    def ignore_late_parts(directory: str, _) -> list[str]:
        return ["part-0.parquet"] if Path(directory).stem in late_tables else []

    return str(shutil.copytree(source, target, ignore=ignore_late_parts))


@pytest.fixture(scope="module")
def after_a_restart(spark, awkward_dir, tmp_path_factory):
    """Return each stream's result after two batches, a crash and a late-arriving file."""
    job_dirs = {job: tmp_path_factory.mktemp("stream") for job in STREAMED_TABLES}

    def run_with_restart(job):
        data_dir = copy_without_late_parts(
            awkward_dir, job_dirs[job] / "data", STREAMED_TABLES[job]
        )
        work_dir = job_dirs[job] / "work"
        trigger = (
            Pace(files_per_batch=5)
            if job is loading.stream_load_files
            else ONE_FILE_PER_BATCH
        )
        job(spark, data_dir, str(work_dir), trigger)

        # Simulate a crash after the last batch was written but before its checkpoint commit.
        commit_files = list(work_dir.glob("progress/*/commits/*1*"))
        assert commit_files
        for commit_file in commit_files:
            commit_file.unlink()
        shutil.copytree(awkward_dir, data_dir, dirs_exist_ok=True)
        return collect_rows(job(spark, data_dir, str(work_dir), trigger))

    return run_cases_concurrently(run_with_restart, STREAMED_TABLES)


@pytest.mark.parametrize("job", STREAMED_TABLES)
def test_stream_matches_reference_after_late_files_and_replay(
    after_a_restart, awkward_dir, job
):
    assert_same_rows(
        after_a_restart[job].result(), run_reference_query(awkward_dir, job.__name__)
    )


def feed_while_running(
    spark, base_dir: Path, job, table: str, batches: list[list[dict]], is_processed
):
    """Feed a running stream one file per batch, waiting for ``is_processed`` after each."""
    data_dir = write_tables(base_dir / "data")
    trigger = Pace(interval="200 milliseconds")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(job, spark, data_dir, str(base_dir / "work"), trigger)
        while not (spark.streams.active or future.done()):
            time.sleep(0.1)
        [stream] = spark.streams.active
        try:
            for batch_number, batch in enumerate(batches, 1):
                staging_path = base_dir / "draft.parquet"
                write_rows(staging_path, table, batch)
                staging_path.rename(
                    f"{data_dir}/{table}.parquet/new-{batch_number}.parquet"
                )
                deadline = time.monotonic() + 120
                while not is_processed(batch_number):
                    assert stream.isActive and time.monotonic() < deadline
                    time.sleep(0.2)
            stream.processAllAvailable()
        finally:
            stream.stop()
    return collect_rows(future.result())


def test_running_stream_ingests_new_files_until_stopped(spark, tmp_path):
    path = f"{tmp_path}/work/user_totals"
    totals_table = StoredTable(spark, path, activity.USER_TOTALS_SCHEMA, ["user_id"])
    rows = feed_while_running(
        spark,
        tmp_path,
        activity.stream_user_amount_stats,
        "bank_transactions",
        [[transaction(1)], [transaction(2)]],
        lambda count: totals_table.read().filter(f"transactions = {count}").count(),
    )
    assert [row["amount_sum"] for row in rows] == [1400]


def test_running_load_ingests_newly_archived_files(spark, tmp_path):
    landed_table = StoredTable(
        spark, f"{tmp_path}/work/landed_transactions", "id string", ["id"]
    )
    rows = feed_while_running(
        spark,
        tmp_path,
        loading.stream_load_files,
        "csv_lines",
        [delivery("bank_transactions", i, transaction(i)) for i in (2, 1)],
        lambda count: landed_table.read().count() == count,
    )
    assert_same_rows(rows, [transaction(i, file_id=i, line_no=2) for i in (1, 2)])


def test_crash_at_block_list_merge_does_not_double_count_strikes(
    spark, awkward_dir, tmp_path
):
    with stopping_at("merge", "block_list"):
        flags.stream_user_strikes(spark, awkward_dir, str(tmp_path))
    result_df = flags.stream_user_strikes(spark, awkward_dir, str(tmp_path))
    assert_same_rows(result_df, run_reference_query(awkward_dir, "stream_user_strikes"))


def test_invalid_events_are_quarantined_once(spark, awkward_dir, tmp_path):
    loading.stream_upsert_transactions(spark, awkward_dir, str(tmp_path))
    invalid_events = collect_rows(
        Tables(spark, awkward_dir).feed.filter(~is_valid_event()).distinct()
    )
    assert invalid_events
    assert_same_rows(rejected_events(spark, str(tmp_path)).read(), invalid_events)


def test_lowest_file_id_takes_precedence_even_if_it_arrives_late(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    work_dir = str(tmp_path / "work")
    landing_dir.mkdir()
    for file_id in (2, 1, 3):
        row = transaction(100, amount=file_id)
        lines = delivery("bank_transactions", file_id, row, "made up,and cut short")
        text = "\n".join(row["line"] for row in lines)
        (landing_dir / f"bank_transactions.{file_id}.csv").write_text(text)
        loaded_df = loading.stream_load_files(spark, str(landing_dir), work_dir)
    assert_same_rows(loaded_df, [transaction(100, amount=1, file_id=1, line_no=2)])
    quarantine = index_by_key(
        get_quarantine_table(spark, work_dir).read(), "file_id", "line_no", "reason"
    )
    assert quarantine.keys() == {(file_id, 3, "malformed") for file_id in (1, 2, 3)}
