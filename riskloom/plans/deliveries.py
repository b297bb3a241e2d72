"""Validate delivered CSV files and conform them to the declared schemas before loading."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, isnull

from riskloom.registry import job
from riskloom.scratch import materialise
from riskloom.sources.conforming import conform_lines, write_conformed
from riskloom.sources.declared import TABLE_SPECS
from riskloom.sources.deliveries import read_landing
from riskloom.sources.results import ResultFolder
from riskloom.sources.tables import Tables
from riskloom.sources.validation import (
    FILE_KEY,
    validate_lines,
    key_column_name,
    flag_duplicate_keys,
    read_headers,
)


def _audit_headers(headers: DataFrame) -> DataFrame:
    return headers.selectExpr(
        *FILE_KEY,
        "array_join(missing, ',') AS missing_columns",
        "width - size(positions) + size(missing) AS extra_fields",
        "usable",
        "width = size(positions) AND positions = sequence(1, size(positions)) AS conforms",
    )


@job
def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the missing columns and the number of extra fields in each delivered file's header.

    A header is ``usable`` if no declared column is missing, and ``conforms`` if it matches the
    schema exactly.
    """
    return _audit_headers(
        read_headers(Tables(spark, data_dir).delivered_lines, TABLE_SPECS)
    )


@job
def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the violations and affected files for each table, column and rule.

    The rules are ``missing_column``, ``malformed`` (for the column ``*``), ``required``,
    ``length``, ``type`` and ``repeated_key``. One line may have violations in several columns.
    """
    lines = Tables(spark, data_dir).delivered_lines
    headers = materialise(read_headers(lines, TABLE_SPECS))
    validated = materialise(
        validate_lines(lines, headers, TABLE_SPECS).select(
            *FILE_KEY, "line_no", "fault", "broken", "key"
        )
    )
    flagged = flag_duplicate_keys(validated, among=isnull("fault"))
    row_level_violation = """CASE WHEN fault = 'malformed' THEN struct('*' AS column_name, fault AS rule)
                         WHEN repeated THEN struct(key_name AS column_name, 'repeated_key' AS rule)
                    END"""
    line_violations = flagged.withColumn(
        "key_name", key_column_name(TABLE_SPECS)
    ).selectExpr(
        *FILE_KEY,
        f"inline(array_compact(concat(coalesce(broken, array()), array({row_level_violation}))))",
    )
    header_violations = headers.selectExpr(
        *FILE_KEY, "explode(missing) AS column_name", "'missing_column' AS rule"
    )
    return (
        line_violations.unionByName(header_violations)
        .groupBy("table_name", "column_name", "rule")
        .agg(count("*").alias("violations"), count_distinct("file_id").alias("files"))
    )


@job
def conform_csv_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rewrite the delivered lines with only the declared columns, in order. Values are unchanged.

    Writes a directory of load-ready files for each table, and lists files with missing columns in
    ``unusable_files``. Malformed lines are dropped.
    """
    lines = read_landing(spark, Tables(spark, data_dir).landing_folder(TABLE_SPECS))
    headers = materialise(read_headers(lines, TABLE_SPECS))
    conformed = materialise(conform_lines(lines, headers)).filter("line IS NOT NULL")

    results = ResultFolder(spark, work_dir)
    results.write_table("unusable_files", _audit_headers(headers).filter("NOT usable"))
    write_conformed(conformed, headers.filter("usable"), TABLE_SPECS, results)
    return conformed.withColumnRenamed("line", "conformed_line")
