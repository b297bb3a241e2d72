"""Tests for stored tables, result folders, scratch storage, table specs and the landing zone."""

import csv
import gzip
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, raise_error, when

from riskloom import scratch
from riskloom.operators.lookups import BROADCAST_SETTING
from riskloom.plans.user_activity import user_amount_stats, user_decline_rates
from riskloom.session import map_concurrently, create_small_dataframe
from riskloom.sources import stored
from riskloom.sources.arrivals import LandingSnapshot
from riskloom.sources.declared import TABLE_SPECS, read_table_specs
from riskloom.sources.deliveries import read_landing, unpack_archive
from riskloom.sources.results import ResultFolder
from riskloom.sources.stored import StoredTable
from riskloom.sources.tables import Tables
from tests.support import (
    assert_same_rows,
    index_by_key,
    configured,
    run_reference_query,
    collect_rows,
    count_scanned_rows,
    count_shuffled_rows,
)

SCHEMA = "id long, value string, rank int"


@pytest.fixture
def rows(spark):
    return lambda *values: create_small_dataframe(spark, values, SCHEMA)


@pytest.fixture
def failing_rows(spark):
    """Return a DataFrame whose last task fails after the others have written their partitions."""
    value = when(F.col("id") == 99, raise_error(lit("lost"))).otherwise("new")
    return spark.range(0, 100, 1, 4).withColumn("value", value)


def read_values_by_id(table: StoredTable) -> dict:
    return {key: row["value"] for key, row in index_by_key(table.read(), "id").items()}


def test_table_supports_append_merge_and_delete(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["id"])
    assert not table.exists() and read_values_by_id(table) == {}
    table.create_if_absent(rows((1, "a", 0), (2, "b", 0))).create_if_absent(
        rows((9, "z", 0))
    )
    initial_df = table.read()
    table.append(rows((3, "c", 0)))
    table.merge(rows((1, None, 0), (4, "d", 0)), deleted=rows((2, "", 0), (3, "", 0)))
    table.append(rows((2, "again", 0)))
    assert read_values_by_id(table) == {1: None, 2: "again", 4: "d"}
    assert initial_df.count() == 2

    table.compact()
    assert read_values_by_id(table) == {1: None, 2: "again", 4: "d"}
    assert len(table.obsolete_folders()) == 4


def test_merge_deletes_by_condition_unless_key_is_also_upserted(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["id"])
    table.replace(rows(*((i, "old", 0) for i in range(1, 6))))
    conflicts = [(2, "gone", -1), (2, "new", 0), (3, "new", 0), (3, "gone", -1)]
    changes_df = rows(
        (1, "gone", -1), *conflicts, (4, "unranked", None), (None, "gone", -1)
    )
    table.merge(changes_df, deleted=F.col("rank") < 0)
    assert read_values_by_id(table) == {2: "new", 3: "new", 4: "unranked", 5: "old"}
    table.merge(rows((2, "gone", -1)), deleted=F.col("rank") < 0)
    assert read_values_by_id(table).keys() == {3, 4, 5}


def test_size_of_changed_keys_is_measured_once_without_shuffle(spark, tmp_path):
    base_df = spark.range(5000).selectExpr("id", "md5(string(id)) AS value")
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["id"]).create_if_absent(base_df)
    with configured(spark, {BROADCAST_SETTING: "200000"}):
        spark.sparkContext.addJobTag("measure")
        table.merge(base_df)
        spark.sparkContext.removeJobTag("measure")
        assert count_scanned_rows(spark, table.read) == 0
    assert count_shuffled_rows(spark, "measure") < 1000
    assert not table.obsolete_folders()


def test_precedence_overrides_merge_order(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["id"], precedence=["rank"])
    table.replace(rows((1, "unranked", None), (2, "high", 5), (3, "first", 1)))
    table.merge(rows((1, "ranked", 0), (2, "low", 4), (3, "second", 1)))
    assert read_values_by_id(table) == {1: "ranked", 2: "high", 3: "second"}


def test_labelled_write_is_idempotent(spark, tmp_path, rows):
    table = StoredTable(spark, str(tmp_path), SCHEMA)
    for label in ("batch-1", "batch-1", "batch-11"):
        table.append(rows((1, "a", 0)), label)
    assert table.read().count() == 2


def test_failed_merge_leaves_table_unchanged(spark, tmp_path, rows, failing_rows):
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["id"]).create_if_absent(
        rows((1, "old", 0))
    )
    with pytest.raises(Exception, match="lost"):
        table.merge(failing_rows, label="try")
    assert read_values_by_id(table) == {1: "old"}
    table.merge(rows((1, "new", 0)), label="try")
    assert read_values_by_id(table) == {1: "new"}


def test_table_is_compacted_when_changes_exceed_base_size(
    spark, tmp_path, rows, monkeypatch
):
    monkeypatch.setattr(stored, "MOST_LIVE_FOLDERS", 2)
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["id"])
    for value in "abc":
        assert not table.obsolete_folders()
        table.merge(rows((1, value, 0)))
    assert len(table.obsolete_folders()) == 3
    assert read_values_by_id(table) == {1: "c"}


@pytest.mark.parametrize("write", ["append", "merge"])
def test_small_writes_are_compacted_without_rewriting_base(
    spark, tmp_path, rows, monkeypatch, write
):
    monkeypatch.setattr(stored, "MOST_LIVE_FOLDERS", 3)
    base_df = spark.range(100, 5100).selectExpr("id", "md5(string(id)) AS value")
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["id"]).create_if_absent(base_df)
    for i in [*range(8), 0]:
        delete_kwargs = {"deleted": rows((100 + i, "", 0))} if write == "merge" else {}
        getattr(table, write)(rows((i, "new", 0)), label=f"batch-{i}", **delete_kwargs)

    reopened = StoredTable(spark, str(tmp_path), SCHEMA, ["id"])
    folders = sorted({Path(file).parent.name for file in reopened.read().inputFiles()})
    assert len(folders) <= 3 and folders[0].startswith("0000000001.")
    assert read_values_by_id(reopened).keys() == {
        *range(8),
        *range(108 if write == "merge" else 100, 5100),
    }


def test_compacting_large_merge_does_not_shuffle_unchanged_rows(spark, tmp_path):
    base_df = spark.range(100_000).selectExpr("id", "'old' AS value")
    table = StoredTable(spark, str(tmp_path), SCHEMA, ["id"]).create_if_absent(base_df)
    spark.sparkContext.addJobTag("merge")
    with configured(spark, {BROADCAST_SETTING: "4096"}):
        table.merge(
            spark.range(99_500, 100_500).selectExpr("id", "'new' AS value"),
            spark.range(9),
        )
    spark.sparkContext.removeJobTag("merge")
    assert len(table.obsolete_folders()) == 2
    assert 0 < count_shuffled_rows(spark, "merge") < 10_000
    assert read_values_by_id(table) == {
        i: "old" if i < 99_500 else "new" for i in range(9, 100_500)
    }


@pytest.mark.parametrize("limit", ["-1", "16", "256"])
def test_large_merge_respects_precedence_regardless_of_prefilter_saturation(
    spark, tmp_path, limit
):
    base_df = spark.range(1000).selectExpr("id", "'old' AS value", "1 AS rank")
    changes_df = spark.range(300).selectExpr(
        "id", "'new' AS value", "int(id % 3) AS rank"
    )
    table = StoredTable(
        spark, str(tmp_path), SCHEMA, ["id"], ["rank"]
    ).create_if_absent(base_df)
    with configured(spark, {BROADCAST_SETTING: limit}):
        table.merge(changes_df)
    assert read_values_by_id(table) == {
        i: "new" if i < 300 and i % 3 else "old" for i in range(1000)
    }


def test_result_writes_are_atomic_and_never_overwrite(
    spark, tmp_path, rows, failing_rows
):
    results = ResultFolder(spark, str(tmp_path))
    with pytest.raises(Exception, match="lost"):
        results.write_table("report", failing_rows)
    results.write_table("report", rows((1, "first", 0)))
    with pytest.raises(FileExistsError):
        results.write_table("report", rows((1, "second", 0)))
    resumed = ResultFolder(spark, str(tmp_path), resume=True)
    assert resumed.stage("report", pytest.fail).first().value == "first"


def test_statistics_export_is_sorted_by_user_id(spark, sample_dir, tmp_path):
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        statistics = index_by_key(
            user_amount_stats(spark, sample_dir, str(tmp_path)), "user_id"
        )
    parts = sorted(tmp_path.glob("user_amount_stats/*.csv"))
    exported = [
        row for part in parts for row in csv.DictReader(part.read_text().splitlines())
    ]
    assert len(parts) > 1
    assert [row["user_id"] for row in exported] == sorted(statistics)
    for row in exported:
        expected = statistics[row.pop("user_id")]
        assert all(
            (float(text) if text else None) == expected[col]
            for col, text in row.items()
        )


def test_intermediates_use_shared_folder_and_temporary_ones_are_cleaned_up(
    spark, tmp_path
):
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {scratch.SHARED_FOLDER_SETTING: str(tmp_path)}):
            retained_df = scratch.materialise(spark.range(3))
            with scratch.short_lived_intermediates(spark):
                map_concurrently(
                    spark, scratch.materialise, [spark.range(1), spark.range(2)]
                )
                assert len(list(tmp_path.rglob("_SUCCESS"))) == 3
    assert len(list(tmp_path.rglob("_SUCCESS"))) == 1
    assert retained_df.count() == 3


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda *_: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(spark)


def test_jobs_read_catalog_tables(spark, awkward_dir):
    spark.sql("CREATE DATABASE IF NOT EXISTS payments")
    for name in ("bank_transactions", "fraudsters"):
        Tables(spark, awkward_dir).read(name).write.saveAsTable(f"payments.{name}")
    expected = run_reference_query(awkward_dir, "user_decline_rates")
    assert_same_rows(user_decline_rates(spark, "catalog:payments"), expected)


@pytest.mark.parametrize(
    "text",
    [
        '[t.columns]\na = { type = "money" }',
        '[t.columns]\na = { type = "varchar" }',
        '[t.columns]\n"a b" = { type = "int" }',
        '[t]\nkey = "a"\n[t.columns]\na = { type = "int" }',
    ],
)
def test_invalid_table_specs_are_rejected(tmp_path, text):
    (tmp_path / "tables.toml").write_text(text)
    with pytest.raises(ValueError):
        read_table_specs(str(tmp_path / "tables.toml"))


def test_line_numbers_are_continuous_across_file_splits(spark, tmp_path):
    landing_dir = tmp_path / "landing zone"
    landing_dir.mkdir()
    lines = ["HEADER", *(f"line {i}" if i % 7 else "" for i in range(2, 3000))]
    (landing_dir / "users.12.csv").write_text("\n".join(lines))
    (landing_dir / "countries.csv").write_text(
        "\r\n".join(lines) + "\r\n", encoding="utf-8-sig"
    )
    (landing_dir / "fraudsters.3.csv.gz").write_bytes(
        gzip.compress("\n".join(lines).encode())
    )
    (landing_dir / "notes.txt").write_text("not a delivery")
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        lines_df = LandingSnapshot(
            spark, str(landing_dir), str(tmp_path / "warehouse"), TABLE_SPECS
        ).lines()
    # With the config restored, Spark would split the files differently, as after executor loss.
    expected = [
        {"table_name": table, "file_id": file_id, "line_no": line_no, "line": line}
        for table, file_id in [("users", 12), ("countries", 0), ("fraudsters", 3)]
        for line_no, line in enumerate(lines, 1)
    ]
    assert_same_rows(lines_df, expected)


def test_duplicate_file_ids_are_rejected(spark, tmp_path):
    (tmp_path / "fraudsters.1.csv").write_text("USER_ID,NOTE\n,a\n")
    (tmp_path / "fraudsters.01.csv").write_text("NOTE,USER_ID\nb,\n")
    with pytest.raises(Exception, match="same id as another file"):
        read_landing(spark, str(tmp_path))


def test_archive_round_trips_through_multipart_files(spark, awkward_dir, tmp_path):
    archive_df = Tables(spark, awkward_dir).delivered_lines.filter(
        F.col("table_name").isin(*TABLE_SPECS)
    )
    landing_dir = str(tmp_path / "landing")
    unpack_archive(archive_df, TABLE_SPECS, landing_dir, lines_per_part=8)
    assert len(list(Path(landing_dir).glob("*bank_transactions.7.*"))) == 11

    def collect_by_file(lines_df) -> dict:
        files = {}
        for row in collect_rows(lines_df.orderBy("line_no")):
            if row["file_id"] not in files:
                files[row["file_id"]] = [row["table_name"], row["line"]]
            elif row["line"]:
                files[row["file_id"]].append((row["line_no"], row["line"]))
        return files

    assert collect_by_file(read_landing(spark, landing_dir)) == collect_by_file(
        archive_df
    )
