"""Conform deliveries to the declared columns and column order without changing their values."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from riskloom.functions.csv_fields import join_fields
from riskloom.session import map_concurrently
from riskloom.sources.declared import TableSpecs, TableSpec
from riskloom.sources.deliveries import unpack_archive
from riskloom.sources.results import ResultFolder
from riskloom.sources.validation import FILE_KEY, extract_fields


def conform_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Conform each data ``line``, or set it to null if it is malformed or its header is invalid.

    A single null field is written as ``""``, because readers would skip an empty line.
    """
    csv_line = join_fields(col("fields"))
    conformed = extract_fields(lines, headers).select(
        *FILE_KEY, "line_no", csv_line.alias("line")
    )
    return conformed.replace("", '""', "line")


def write_conformed(
    conformed: DataFrame,
    headers: DataFrame,
    table_specs: TableSpecs,
    results: ResultFolder,
) -> None:
    """Write one folder per table, in a layout that can be loaded as a landing folder.

    Each delivery in ``headers`` is written separately and keeps its id and line numbers.
    """

    def write_table(table: TableSpec) -> None:
        header_line = lit(",".join(table.names).upper())
        lines = conformed.union(headers.select(*FILE_KEY, "header_no", header_line))
        results.publish(table.name, partial(unpack_archive, lines, [table.name]))

    map_concurrently(results.spark, write_table, table_specs.values())
