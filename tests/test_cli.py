"""End-to-end CLI tests, from CSV ingestion to scoring."""

import csv

import pyarrow.parquet as pq
import pytest
from pyspark.ml import PipelineModel

from riskloom.cli import main
from riskloom.plans.features import FeatureSettings
from riskloom.sources.declared import TABLE_SPECS
from tests import made_up
from tests.support import assert_same_rows, run_reference_query


def test_load_analyse_and_score_end_to_end(spark, awkward_dir, tmp_path, capsys):
    landing, warehouse, results = (
        tmp_path / name for name in ("landing", "warehouse", "results")
    )
    landing.mkdir()
    tables = made_up.make_edge_case_tables()
    for name in TABLE_SPECS:
        with open(landing / f"{name}.csv", "w", newline="", encoding="utf-8") as file:
            writer = csv.writer(file)
            writer.writerow(column.upper() for column in tables[name][0])
            writer.writerows(row.values() for row in tables[name])

    main(["load", str(landing), str(warehouse)], spark)
    assert capsys.readouterr().out.count("|loaded") == len(TABLE_SPECS)

    main(
        [
            "run",
            "user_amount_stats",
            str(warehouse),
            "--output",
            str(tmp_path / "stats"),
        ],
        spark,
    )
    statistics = pq.read_table(tmp_path / "stats").to_pylist()
    assert_same_rows(statistics, run_reference_query(awkward_dir, "user_amount_stats"))

    analyse_args = [
        "analyse",
        str(warehouse),
        str(results),
        "--max-depth",
        "3",
        "--as-of-year",
        "2031",
    ]
    main(analyse_args, spark)
    model = PipelineModel.load(str(results / "model"))
    assert FeatureSettings.recorded_in(model) == FeatureSettings(as_of_year=2031)
    with pytest.raises(SystemExit, match="exists already"):
        main(analyse_args, spark)

    main(["score", str(results / "model"), awkward_dir, str(results)], spark)
    scores = pq.read_table(results / "scores")["score"].to_pylist()
    assert len(scores) == len(
        {event["event_id"] for event in tables["incoming_transactions"]}
    )
    assert all(0 <= score <= 1 for score in scores)


def test_load_accepts_custom_table_specs(spark, tmp_path, capsys):
    (tmp_path / "tables.toml").write_text(
        '[desks]\nkey = "no"\n[desks.columns]\nno = { type = "int", required = true }'
    )
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "desks.csv").write_text("NO\n7\n+007\n")
    paths = [str(tmp_path / "landing"), str(tmp_path / "warehouse")]
    options = ["--line-by-line", "--declarations", str(tmp_path / "tables.toml")]
    main(["load", *paths, *options], spark)
    assert "repeated_key|no" in capsys.readouterr().out


def test_lists_jobs_with_descriptions(capsys):
    main(["jobs"])
    assert "exact area under the ROC curve" in capsys.readouterr().out


def test_rejects_unsupported_job_option(spark, awkward_dir):
    with pytest.raises(SystemExit, match="takes no work_dir"):
        main(["run", "roc_auc", awkward_dir, "--work-dir", "anywhere"], spark)
