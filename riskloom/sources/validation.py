"""Validate delivered CSV lines against the table specs in a single pass over all files.

``lines`` always has the columns ``table_name``, ``file_id``, ``line_no`` and ``line``. The first
line of a file is its header, and the remaining non-empty lines are its data lines. Files for
tables without a spec are ignored.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    coalesce,
    col,
    count,
    element_at,
    expr,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from riskloom.functions.csv_fields import field_text, split_fields
from riskloom.operators.lookups import (
    drop_matching,
    join_lookups,
    keep_matching,
    mark_matching,
)
from riskloom.operators.skew import repartition_if_small
from riskloom.scratch import materialise
from riskloom.sources.declared import TableSpecs, ColumnSpec, TableSpec

FILE_KEY = ["table_name", "file_id"]
DELIVERY_ORDER = ["file_id", "line_no"]

QUARANTINE_SCHEMA = (
    "table_name string, file_id bigint, line_no bigint, reason string, column_name string,"
    " line string"
)

# Required text format for each type. A cast alone would also accept padded or abbreviated values.
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    "int": "[+-]?[0-9]+",
    "bigint": "[+-]?[0-9]+",
    "boolean": "(?i:1|0|t|f|true|false)",
    "date": _DATE_PATTERN,
    "timestamp": _DATE_PATTERN
    + " ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]([.][0-9]{1,6})?",
    "uuid": "[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}",
}


def read_headers(lines: DataFrame, table_specs: TableSpecs) -> DataFrame:
    """Return one row of header metadata per file.

    ``positions`` holds the 1-based position of each declared column, or 0 if it is absent. Header
    names are matched in upper case, and the first occurrence of a duplicate name is used.
    ``missing`` lists the absent columns, and the header is ``usable`` if there are none. ``width``
    is the number of header fields, and ``data_lines`` is the number of data lines in the file.
    """
    expected_names = _case_by_table(
        table_specs, lambda table: f"array({', '.join(map(repr, table.names))})"
    )
    return (
        lines.filter(col("table_name").isin(*table_specs))
        .groupBy(*FILE_KEY)
        .agg(
            expr("min(line_no) AS header_no"),
            expr("min_by(line, line_no) AS header"),
            expr("count_if(line != '') AS filled_lines"),
        )
        .withColumns(
            {
                "fields": transform(split_fields(col("header")), field_text),
                "names": expected_names,
            }
        )
        .selectExpr(
            *FILE_KEY,
            "header_no",
            "filled_lines - IF(header = '', 0, 1) AS data_lines",
            "coalesce(array_size(fields), 0) AS width",
            "transform(names, n -> int(nvl(array_position(fields, upper(n)), 0))) AS positions",
            "filter(names, (n, i) -> positions[i] = 0) AS missing",
            "size(missing) = 0 AS usable",
        )
    )


def extract_fields(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Parse the data lines of the files in ``headers`` into the declared columns' ``fields``.

    If a line cannot be parsed, ``fault`` gives the reason: ``bad_header`` or ``malformed``.
    """
    layouts = headers.select(*FILE_KEY, "header_no", "width", "positions", "usable")
    parse_error_sql = """CASE WHEN NOT usable THEN 'bad_header'
                    WHEN NOT array_size(cells) <=> width THEN 'malformed' END"""
    ordered_fields = transform(
        "positions", lambda position: field_text(element_at("cells", position))
    )
    return (
        join_lookups(
            repartition_if_small(lines.filter("line != ''"), *DELIVERY_ORDER),
            FILE_KEY,
            layouts,
        )
        .filter("line_no > header_no")
        .withColumn("cells", split_fields(col("line")))
        .withColumn("fault", expr(parse_error_sql))
        .select(
            *lines.columns,
            "fault",
            when(isnull("fault"), ordered_fields).alias("fields"),
        )
    )


def validate_lines(
    lines: DataFrame, headers: DataFrame, table_specs: TableSpecs
) -> DataFrame:
    """Cast and validate every data line. Materialise the result before filtering it.

    ``broken`` lists each column that violates the ``required``, ``length`` or ``type`` rule.
    ``reason`` and ``column_name`` describe the line's first error, so a line is valid if its reason
    is null. ``key`` is the typed primary key as a string, if the line has a valid one. The typed
    values are retained for ``select_valid_rows``.
    """
    typed_lines = extract_fields(lines, headers).selectExpr(
        *lines.columns,
        "fault",
        "transform(fields, field -> field IS NULL) AS empty",
        *map(_typed_struct_sql, table_specs.values()),
    )
    validated_lines = typed_lines.withColumns(
        {
            "broken": when(
                isnull("fault"),
                array_compact(_case_by_table(table_specs, _violations_sql)),
            ),
            "key": _case_by_table(table_specs, _primary_key_sql),
        }
    )
    return validated_lines.drop("empty").selectExpr(
        "*",
        "coalesce(fault, get(broken, 0).rule) AS reason",
        "get(broken, 0).column_name AS column_name",
    )


def validate(
    lines: DataFrame, table_specs: TableSpecs, skip: DataFrame | None = None
) -> DataFrame:
    """Read the headers, validate the data lines, and materialise the result for reuse.

    The files in ``skip`` are excluded before their lines are parsed.
    """
    headers = read_headers(lines, table_specs)
    headers = materialise(
        headers if skip is None else drop_matching(headers, FILE_KEY, skip)
    )
    table_lines = lines.filter(col("table_name").isin(*table_specs))
    return materialise(validate_lines(table_lines, headers, table_specs))


def select_valid_rows(validated_lines: DataFrame, table: TableSpec) -> DataFrame:
    """Return one table's valid lines as typed rows, with their source file and line number."""
    valid_lines = validated_lines.filter(
        f"table_name = '{table.name}' AND reason IS NULL"
    )
    return valid_lines.select(f"{_struct_column_name(table)}.*", *DELIVERY_ORDER)


def converted_rows(lines: DataFrame, headers: DataFrame, table: TableSpec) -> DataFrame:
    """Return typed rows for the files in ``headers``, whose lines are known to be valid.

    The output has the same schema as ``select_valid_rows``. Lines that already have typed values
    from ``validate_lines`` are not parsed again.
    """
    table_lines = lines.filter(col("table_name") == table.name)
    if _struct_column_name(table) in lines.columns:
        typed_lines = keep_matching(table_lines, FILE_KEY, headers)
    else:
        typed_lines = extract_fields(table_lines, headers).selectExpr(
            _typed_struct_sql(table), *DELIVERY_ORDER
        )
    return typed_lines.select(f"{_struct_column_name(table)}.*", *DELIVERY_ORDER)


def flag_duplicate_keys(
    validated_lines: DataFrame, among: Column, existing_keys: DataFrame | None = None
) -> DataFrame:
    """Add a ``repeated`` column that flags duplicate keys in the lines matching ``among``.

    The first matching line for a key is flagged only if the key is in ``existing_keys``.
    """
    key_columns = ["table_name", "key"]
    line_position = struct(*DELIVERY_ORDER)
    key_counts = (
        validated_lines.filter(among & isnotnull("key"))
        .groupBy(*key_columns)
        .agg(F.min(line_position).alias("_first"), count("*").alias("_lines"))
    )
    if existing_keys is None:
        key_counts = key_counts.withColumn("_taken", lit(False))
    else:
        key_counts = mark_matching(key_counts, key_columns, existing_keys, "_taken")
    duplicate_keys = materialise(
        key_counts.filter("_lines > 1 OR _taken").drop("_lines")
    )
    is_duplicate = coalesce(
        among & (col("_taken") | (line_position > col("_first"))), lit(False)
    )
    flagged_lines = join_lookups(
        validated_lines, key_columns, duplicate_keys
    ).withColumn("repeated", is_duplicate)
    return flagged_lines.drop("_first", "_taken")


def reject_existing_keys(
    validated_lines: DataFrame, key_exists: Column, table_specs: TableSpecs
) -> DataFrame:
    """Set the reason to ``repeated_key`` on otherwise valid lines where ``key_exists`` is true."""
    should_reject = isnull("reason") & key_exists
    key_name = key_column_name(table_specs)
    return validated_lines.withColumns(
        {
            "reason": when(should_reject, "repeated_key").otherwise(col("reason")),
            "column_name": when(should_reject, key_name).otherwise(col("column_name")),
        }
    )


def key_column_name(table_specs: TableSpecs) -> Column:
    """Return the primary key column name for each line's table."""
    return _case_by_table(
        table_specs, lambda table: repr(table.key) if table.key else "string(NULL)"
    )


def _case_by_table(
    table_specs: TableSpecs, build_sql: Callable[[TableSpec], str]
) -> Column:
    branches = (
        f"WHEN '{name}' THEN {build_sql(table)}" for name, table in table_specs.items()
    )
    return expr(f"CASE table_name {' '.join(branches)} END")


def _struct_column_name(table: TableSpec) -> str:
    return f"_as_{table.name}"


def _typed_struct_sql(table: TableSpec) -> str:
    fields_sql = ", ".join(
        f"{_cast_field_sql(f'fields[{table.columns.index(column)}]', column)} AS `{column.name}`"
        for column in table.stored_columns
    )
    return f"IF(table_name = '{table.name}', struct({fields_sql}), NULL) AS {_struct_column_name(table)}"


def _cast_field_sql(field_sql: str, column: ColumnSpec) -> str:
    """Build SQL that casts a field, yielding null if it is too long or invalid for its type."""
    if column.length is not None:
        string_sql = f"rtrim({field_sql})" if column.type == "char" else field_sql
        return f"IF(char_length({string_sql}) <= {column.length}, {string_sql}, NULL)"
    cast_sql = f"try_cast({field_sql} AS {column.spark_type})"
    value_sql = f"lower({field_sql})" if column.type == "uuid" else cast_sql
    return rf"IF({field_sql} RLIKE r'\A{_TYPE_PATTERNS[column.type]}\z', {value_sql}, NULL)"


def _violations_sql(table: TableSpec) -> str:
    def violation_sql(column: ColumnSpec, rule: str) -> str:
        return f"struct('{column.name}' AS column_name, '{rule}' AS rule)"

    checks = (
        f"""CASE WHEN empty[{index}]
                 THEN {violation_sql(column, "required") if column.required else "NULL"}
                 WHEN {_struct_column_name(table)}.`{column.name}` IS NULL
                 THEN {violation_sql(column, "type" if column.length is None else "length")} END"""
        for index, column in enumerate(table.columns)
    )
    return f"array({', '.join(checks)})"


def _primary_key_sql(table: TableSpec) -> str:
    return (
        f"string({_struct_column_name(table)}.`{table.key}`)"
        if table.key
        else "string(NULL)"
    )
