"""Ingest delivered CSV files into the warehouse, with file-level or line-level rejection."""

import logging
import uuid
from collections.abc import Mapping
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from riskloom.operators.lookups import drop_matching, keep_matching
from riskloom.registry import job
from riskloom.scratch import (
    new_intermediate_path,
    materialise,
    short_lived_intermediates,
    resolve_work_folder,
)
from riskloom.session import map_concurrently, run_concurrently
from riskloom.sources.arrivals import LandingSnapshot
from riskloom.sources.conforming import conform_lines, write_conformed
from riskloom.sources.declared import TABLE_SPECS, TRANSACTIONS, TableSpecs, only
from riskloom.sources.deliveries import read_landing
from riskloom.sources.results import ResultFolder
from riskloom.sources.stored import StoredTable
from riskloom.sources.tables import Tables, get_warehouse_table
from riskloom.sources.validation import (
    FILE_KEY,
    QUARANTINE_SCHEMA,
    converted_rows,
    flag_duplicate_keys,
    read_headers,
    reject_existing_keys,
    select_valid_rows,
    validate,
)
from riskloom.sources.verdicts import (
    FAULTS_SCHEMA,
    LOADED,
    FileValidationResults,
    find_existing_keys,
)

logger = logging.getLogger(__name__)

UNRECOGNISED = "unrecognised"
LOAD_LOG_SCHEMA = (
    "table_name string, file_id bigint, status string, data_lines bigint, path string"
)


def load_log(spark: SparkSession, warehouse_dir: str) -> StoredTable:
    """Return the status log of all files ``load_files`` has seen; unrecognised ones have a path."""
    return StoredTable(spark, f"{warehouse_dir}/load_log", LOAD_LOG_SCHEMA)


def load_faults(spark: SparkSession, warehouse_dir: str) -> StoredTable:
    """Return the validation error table (line, column, rule) for files ``load_files`` rejected."""
    return StoredTable(spark, f"{warehouse_dir}/load_faults", FAULTS_SCHEMA)


def get_quarantine_table(spark: SparkSession, warehouse_dir: str) -> StoredTable:
    """Return the quarantine table, which holds one row per rejected line with its reason."""
    return StoredTable(
        spark, f"{warehouse_dir}/quarantine", QUARANTINE_SCHEMA, [*FILE_KEY, "line_no"]
    )


def quarantine_lines(
    validated_lines: DataFrame, warehouse_dir: str, label: str = ""
) -> None:
    """Upsert lines with a rejection ``reason`` into the quarantine table."""
    quarantine = get_quarantine_table(validated_lines.sparkSession, warehouse_dir)
    quarantine.merge(validated_lines.filter("reason IS NOT NULL"), label=label)


def log_unrecognised(strays: DataFrame, log: StoredTable) -> None:
    """Append unrecognised files that are not yet in the load log, and emit a warning."""
    unlogged_files = strays.join(log.read(), strays.columns, "left_anti")
    if count := unlogged_files.count():
        logger.warning(
            "%d files are no delivery for a declared table; see %s", count, log.path
        )
        log.append(unlogged_files.withColumn("status", lit(UNRECOGNISED)))


def load_files(
    spark: SparkSession,
    landing_dir: str,
    warehouse_dir: str,
    table_specs: TableSpecs = TABLE_SPECS,
    conform: bool = False,
) -> DataFrame:
    """Create any missing tables and load each new file on an all-or-nothing basis.

    A file is rejected for a ``bad_header``, any ``bad_line``, or a ``repeated_key`` (a key that is
    duplicated within the file or present in a previously loaded one). Files that are still empty
    or do not match the naming convention are ``unrecognised``. Returns one row per file seen in any
    run, with its ``status`` and its table's row count. With ``conform``, files are first rewritten
    to the warehouse's ``conformed`` folder and loaded from there.

    Validation errors are written first, then data rows, then the log, each tagged with the source
    file. Retries are therefore idempotent: after a failure between writes, the next run recognises
    those files and writes no duplicates.
    """
    tables = _get_warehouse_tables(spark, warehouse_dir, table_specs)
    log = load_log(spark, warehouse_dir)
    with short_lived_intermediates(spark):
        snapshot = LandingSnapshot(spark, landing_dir, warehouse_dir, table_specs)
        logged_files = log.read()
        lines, _ = run_concurrently(
            spark,
            partial(snapshot.lines, logged_files),
            partial(log_unrecognised, snapshot.strays, log),
        )
        if conform:
            lines = _round_trip_conformed_lines(
                lines, f"{warehouse_dir}/conformed", table_specs
            )
        headers = materialise(read_headers(lines, table_specs))
        if not headers.isEmpty():
            validation = FileValidationResults(
                lines,
                headers,
                _read_stored_keys(tables),
                table_specs,
                keep_values=conform,
            )
            _append_faults(validation, load_faults(spark, warehouse_dir))
            accepted_files = validation.files.filter(
                f"status = '{LOADED}' AND NOT stored_before"
            )
            get_table_rows = partial(
                converted_rows, validation.checked if conform else lines, accepted_files
            )
            map_concurrently(
                spark,
                lambda spec: tables[spec.name].append(get_table_rows(spec)),
                table_specs.values(),
            )
            log.append(validation.files)
    map_concurrently(spark, StoredTable.create_if_absent, tables.values())

    row_counts = (
        _read_stored_keys(tables)
        .groupBy("table_name")
        .agg(F.count("*").alias("table_rows"))
    )
    return (
        log.read()
        .join(row_counts, "table_name", "left")
        .selectExpr(
            *log.schema.names,
            f"IF(status = '{LOADED}', data_lines, 0) AS rows_loaded",
            "coalesce(table_rows, 0) AS table_rows",
        )
    )


def load_lines(
    lines: DataFrame, warehouse_dir: str, table_specs: TableSpecs = TABLE_SPECS
) -> DataFrame:
    """Append valid lines with new keys, quarantine the rest, and return the quarantine table.

    For duplicate keys, the first line delivered is loaded. Existing rows are never updated. Files
    that already have rows in their target table were processed by an earlier run and are skipped.
    """
    spark = lines.sparkSession
    tables = _get_warehouse_tables(spark, warehouse_dir, table_specs)
    stored_keys = _read_stored_keys(tables)
    # Predicate pushdown lets Parquet skip rows with no source file without reading them.
    loaded_files = materialise(
        stored_keys.filter("file_id IS NOT NULL").select(*FILE_KEY).distinct()
    )
    validated_lines = validate(lines, table_specs, skip=loaded_files)
    is_valid = isnull("reason")
    existing_keys = materialise(
        find_existing_keys(validated_lines.filter(is_valid), stored_keys)
    )
    classified_lines = reject_existing_keys(
        flag_duplicate_keys(validated_lines, is_valid, existing_keys),
        col("repeated"),
        table_specs,
    )
    # The quarantine reads only raw text and a target table only parsed values, so a single-table
    # load does not need to be materialised.
    if len(table_specs) > 1:
        classified_lines = materialise(classified_lines)
    quarantine_lines(classified_lines, warehouse_dir)
    map_concurrently(
        spark,
        lambda spec: tables[spec.name].append(
            select_valid_rows(classified_lines, spec)
        ),
        table_specs.values(),
    )
    return get_quarantine_table(spark, warehouse_dir).read()


def read_registered_lines(
    tables: Tables, table_name: str, warehouse_dir: str
) -> DataFrame:
    """Read one table's delivered lines, using the file IDs registered in the warehouse."""
    landing_dir = tables.landing_folder([table_name], keep_in=warehouse_dir)
    return LandingSnapshot(
        tables.spark, landing_dir, warehouse_dir, only(table_name)
    ).lines()


@job
def load_all_tables(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load delivered files into the five tables in ``work_dir``, all-or-nothing per file."""
    warehouse_dir = resolve_work_folder(spark, work_dir)
    landing_dir = Tables(spark, data_dir).landing_folder(
        TABLE_SPECS, keep_in=warehouse_dir
    )
    report = load_files(spark, landing_dir, warehouse_dir)
    return report.filter(col("status") != UNRECOGNISED).drop("path")


@job
def rejected_file_reasons(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load delivered files and return all errors in rejected files, for reporting upstream."""
    warehouse_dir = resolve_work_folder(spark, work_dir)
    load_all_tables(spark, data_dir, warehouse_dir)
    return load_faults(spark, warehouse_dir).read()


@job
def conform_then_load(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Conform new files, load the conformed output, and return the union of all five tables.

    The resulting tables match those from ``load_all_tables``. Each row has its ``table_name``, and
    nulls in the other tables' columns. Every file's load status is recorded in ``load_log``.
    """
    source = Tables(spark, data_dir)
    warehouse_dir = resolve_work_folder(spark, work_dir)
    landing_dir = source.landing_folder(TABLE_SPECS, keep_in=warehouse_dir)
    load_files(spark, landing_dir, warehouse_dir, conform=True)
    if source.has_archive():
        unknown_table_lines = source.delivered_lines.filter(
            ~col("table_name").isin(*TABLE_SPECS)
        )
        log_unrecognised(
            unknown_table_lines.select(*FILE_KEY).distinct(),
            load_log(spark, warehouse_dir),
        )

    warehouse = Tables(spark, warehouse_dir)
    table_dfs = (
        warehouse.read(name).select(lit(name).alias("table_name"), "*")
        for name in TABLE_SPECS
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), table_dfs
    )


@job
def quarantine_bad_lines(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load valid lines from all delivered files, and return quarantined lines with their reason."""
    return load_lines(
        Tables(spark, data_dir).delivered_lines, resolve_work_folder(spark, work_dir)
    )


@job
def append_transactions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append the delivered transactions that are valid and new, and return the updated table."""
    tables = Tables(spark, data_dir)
    warehouse_dir = resolve_work_folder(spark, work_dir)
    transactions = tables.stored_copy(TRANSACTIONS, warehouse_dir)
    lines = read_registered_lines(tables, TRANSACTIONS, warehouse_dir)
    load_lines(lines, warehouse_dir, only(TRANSACTIONS))
    return transactions.read().select(
        *TABLE_SPECS[TRANSACTIONS].stored_names, "file_id"
    )


def _get_warehouse_tables(
    spark: SparkSession, warehouse_dir: str, table_specs: TableSpecs
) -> dict[str, StoredTable]:
    return {
        name: get_warehouse_table(spark, warehouse_dir, spec)
        for name, spec in table_specs.items()
    }


def _read_stored_keys(tables: Mapping[str, StoredTable]) -> DataFrame:
    """Return ``table_name``, ``file_id`` and ``key`` (a string, or null) for all stored rows."""

    def read_table_keys(name: str, table: StoredTable) -> DataFrame:
        key = col(table.key[0]) if table.key else lit(None)
        return (
            table.read()
            .select(lit(name), "file_id", key.cast("string"))
            .toDF(*FILE_KEY, "key")
        )

    return reduce(
        DataFrame.union,
        (read_table_keys(name, table) for name, table in tables.items()),
    )


def _append_faults(validation: FileValidationResults, table: StoredTable) -> None:
    faults = validation.faults()
    if table.exists():
        faults = drop_matching(
            faults, FILE_KEY, materialise(table.read().select(*FILE_KEY).distinct())
        )
    table.append(faults)


def _round_trip_conformed_lines(
    lines: DataFrame, conformed_dir: str, table_specs: TableSpecs
) -> DataFrame:
    """Write and read back conformed files, keeping raw lines for files that cannot be conformed."""
    spark = lines.sparkSession
    headers = materialise(read_headers(lines, table_specs))
    if headers.isEmpty():
        return lines
    output_folder = ResultFolder(spark, f"{conformed_dir}/run-{uuid.uuid4().hex}")
    scratch_folder = ResultFolder(spark, new_intermediate_path(spark))
    # Once the conformed files are written, only the list of invalid files is still needed.
    with short_lived_intermediates(spark):
        conformed = materialise(conform_lines(lines, headers))
        malformed_files = conformed.filter("line IS NULL").select(*FILE_KEY)
        bad_header_files = headers.filter("NOT usable").select(*FILE_KEY)
        invalid_files = scratch_folder.write_table(
            "unfit", malformed_files.union(bad_header_files).distinct()
        )
        valid_lines, valid_headers = (
            drop_matching(df, FILE_KEY, invalid_files) for df in (conformed, headers)
        )
        write_conformed(valid_lines, valid_headers, table_specs, output_folder)

    # Materialise these lines so that later passes do not rescan all delivered files to find them.
    invalid_file_lines = materialise(keep_matching(lines, FILE_KEY, invalid_files))
    return read_landing(spark, output_folder.path).unionByName(invalid_file_lines)
