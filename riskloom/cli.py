"""Command-line interface to load files, analyse tables, score events, or run any job by name."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from riskloom.ml.forest import ForestSettings
from riskloom.plans.features import FeatureSettings
from riskloom.plans.loading import load_files, load_lines, load_log, log_unrecognised
from riskloom.plans.maintenance import compact_warehouse
from riskloom.plans.runs import full_analysis_run
from riskloom.plans.training import write_feed_scores
from riskloom.registry import all_jobs
from riskloom.session import build_session
from riskloom.sources.arrivals import LandingSnapshot
from riskloom.sources.declared import read_table_specs
from riskloom.sources.results import ResultFolder
from riskloom.sources.tables import Tables
from riskloom.streaming.runner import Pace

TABLES_HELP = "a folder of Parquet tables, a warehouse folder, or catalog:<namespace>"


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand and show the first rows of its result."""
    arguments = _build_parser().parse_args(argv)
    if arguments.command == "jobs":
        for name, job in all_jobs().items():
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}")
        return
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    try:
        result_df = arguments.action(spark or build_session(), arguments)
    except FileExistsError as error:
        raise SystemExit(str(error)) from error
    result_df.show(arguments.show, truncate=False)


def _load(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    table_specs = read_table_specs(arguments.declarations)
    folders = arguments.landing, arguments.warehouse
    if arguments.line_by_line:
        snapshot = LandingSnapshot(spark, *folders, table_specs)
        log_unrecognised(snapshot.strays, load_log(spark, arguments.warehouse))
        return load_lines(snapshot.lines(), arguments.warehouse, table_specs)
    return load_files(spark, *folders, table_specs, arguments.conform).orderBy(
        "file_id"
    )


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return compact_warehouse(
        spark, arguments.warehouse, read_table_specs(arguments.declarations)
    )


def _analyse(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return full_analysis_run(
        spark,
        arguments.tables,
        arguments.results,
        FeatureSettings(arguments.as_of_year),
        ForestSettings(
            arguments.trees,
            arguments.max_depth,
            arguments.oversampling,
            arguments.rows_per_class,
        ),
        arguments.resume,
    )


def _score(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return write_feed_scores(
        PipelineModel.load(arguments.model),
        Tables(spark, arguments.tables),
        ResultFolder(spark, arguments.results),
    )


def _run(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    job = all_jobs()[arguments.job]
    cli_options = {
        "work_dir": arguments.work_dir,
        "pace": Pace(arguments.interval) if arguments.interval else None,
    }
    job_kwargs = {name: value for name, value in cli_options.items() if value}
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(f"{arguments.job} takes no {' or '.join(sorted(unsupported))}")
    result_df = job(spark, arguments.tables, **job_kwargs)
    if not arguments.output:
        return result_df
    result_df.write.parquet(arguments.output)
    return spark.read.parquet(arguments.output)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="riskloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("jobs", help="list the jobs that 'run' knows")

    def add_command(name: str, action, summary: str) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=summary, description=summary)
        subparser.add_argument(
            "--show", type=int, default=20, help="how many rows to print"
        )
        subparser.set_defaults(action=action)
        return subparser

    load = add_command(
        "load", _load, "validate delivered CSV files and load them into a warehouse"
    )
    load.add_argument(
        "landing", help="the folder of <table>.csv or <table>.<file_id>.csv files"
    )
    load.add_argument(
        "warehouse", help="the folder of the stored tables, created if absent"
    )
    mode_group = load.add_mutually_exclusive_group()
    mode_group.add_argument(
        "--line-by-line",
        action="store_true",
        help="quarantine bad lines instead of whole files",
    )
    mode_group.add_argument(
        "--conform", action="store_true", help="keep conformed files and load those"
    )

    compact = add_command(
        "compact", _compact, "fold merged changes into a warehouse's tables"
    )
    compact.add_argument("warehouse", help="the folder of the stored tables")

    for command_parser in (load, compact):
        command_parser.add_argument(
            "--declarations", help="a TOML file that declares other tables"
        )

    analyse = add_command(
        "analyse", _analyse, "write statistics, profiles, a model and its evaluation"
    )
    analyse.add_argument("tables", help=TABLES_HELP)
    analyse.add_argument("results", help="the result folder, created if absent")
    analyse.add_argument("--as-of-year", type=int, default=FeatureSettings.as_of_year)
    analyse.add_argument("--trees", type=int, default=ForestSettings.trees)
    analyse.add_argument("--max-depth", type=int, default=ForestSettings.max_depth)
    analyse.add_argument(
        "--oversampling", type=float, default=ForestSettings.oversampling
    )
    analyse.add_argument(
        "--rows-per-class", type=int, default=ForestSettings.rows_per_class
    )
    analyse.add_argument(
        "--resume", action="store_true", help="go on with a stopped run"
    )

    score = add_command("score", _score, "score the feed's events with a saved model")
    score.add_argument("model", help="the model folder that 'analyse' wrote")
    score.add_argument("tables", help=TABLES_HELP)
    score.add_argument("results", help="the folder to write the table 'scores' into")

    run = add_command("run", _run, "run any job by name")
    run.add_argument("job", choices=all_jobs(), metavar="job")
    run.add_argument("tables", help=TABLES_HELP)
    run.add_argument("--work-dir", help="where the job keeps what it writes")
    run.add_argument(
        "--output", help="a new folder to write the job's result to, as Parquet"
    )
    run.add_argument(
        "--interval", help="keep a stream running, with a batch this often"
    )
    return parser
