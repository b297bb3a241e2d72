"""Read delivered CSV files from a landing folder as numbered lines.

A delivery is named ``<table>.<file_id>.csv``, with ids increasing in delivery order, or just
``<table>.csv``, which has id 0. It is UTF-8 text that starts with a header. A large delivery may
be split into parts named ``<table>.<file_id>.<line_no>.csv``: each part repeats the header and
continues from that line number. A name may end in ``.gz`` or ``.bz2``, or refer to a Spark-style
output folder containing a single part file. Delivered files are never modified.
"""

from collections.abc import Iterable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    first,
    greatest,
    isnull,
    lag,
    lit,
    monotonically_increasing_id,
    raise_error,
    rank,
    regexp_extract,
    repeat,
    when,
    xxhash64,
)

from riskloom.operators.lookups import join_lookups
from riskloom.operators.skew import get_shuffle_partitions
from riskloom.scratch import materialise
from riskloom.session import create_small_dataframe
from riskloom.sources.declared import NAME_PATTERN

LINES_SCHEMA = "table_name string, file_id bigint, line_no bigint, line string"
LINES_PER_PART = 250_000

_FILE_KEY = ["table_name", "file_id"]
_BLOCK_KEY = ["path", "block_start"]
_PATH_PATTERN = rf"[/=]({NAME_PATTERN})(?:\.(-?[0-9]+))?(?:\.(-?[0-9]+))?\.csv(?:\.gz|\.bz2|/part-[^/]+)?$"
_READ_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.{csv,txt,gz,bz2}",
    "lineSep": "\n",
}
_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def list_landing_files(spark: SparkSession, landing_dir: str) -> DataFrame:
    """List each non-empty file's path, table, id and ``stamp`` (a hash of offset, size and mtime).

    ``table_name`` is empty if the name does not match the delivery pattern. No files are opened.
    """
    listing = spark.read.format("binaryFile").load(
        landing_dir, recursiveFileLookup=True
    )
    parsed = listing.select("*", *_parse_delivery_path("path"))
    fingerprint = xxhash64("resumes_at", "length", "modificationTime")
    return parsed.select("path", *_FILE_KEY, fingerprint.alias("stamp"))


def find_empty_files(listing: DataFrame) -> DataFrame:
    """Return the ``path`` of each zero-byte file that ``list_landing_files`` found but omitted."""
    # Spark already holds these URIs on the driver. Convert them to match the listing's plain paths.
    paths = [(unquote(uri).replace(":///", ":/", 1),) for uri in listing.inputFiles()]
    all_files = create_small_dataframe(listing.sparkSession, paths, "path string")
    return all_files.join(listing, "path", "left_anti")


def read_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """Read the lines of all delivered files, taking each ``file_id`` from the file name."""
    return number_lines(
        _with_file_metadata(spark.read.options(**_READ_OPTIONS).text(landing_dir))
    )


def read_deliveries(selected_files: DataFrame, ids: DataFrame) -> DataFrame:
    """Read the lines of the file at each ``path``, mapping ``named_id`` to ``file_id``."""
    spark = selected_files.sparkSession
    # Safe to collect: this is a subset of the file listing that Spark already holds on the driver.
    paths = selected_files.toArrow()["path"].to_pylist()
    if not paths:
        return create_small_dataframe(spark, [], LINES_SCHEMA)
    return number_lines(_with_file_metadata(spark.read.text(paths, lineSep="\n")), ids)


def stream_landing(spark: SparkSession, landing_dir: str, **options: str) -> DataFrame:
    """Stream delivered files as text when they arrive. Pass each batch to ``number_lines``."""
    return _with_file_metadata(
        spark.readStream.options(**_READ_OPTIONS, **options).text(landing_dir)
    )


def number_lines(text: DataFrame, ids: DataFrame | None = None) -> DataFrame:
    """Convert raw text rows to ``table_name``, ``file_id``, ``line_no`` and ``line``.

    Spark splits large files into blocks. Per-block line counts allow the lines to be numbered
    without shuffling them. A header gets the number just before its first data line, and only the
    first part's header is kept.
    """
    # Read the files only once, because block boundaries change as executors are added or removed.
    raw_lines = materialise(text.withColumn("serial", monotonically_increasing_id()))
    blocks = _locate_blocks(raw_lines)
    if ids is not None:
        renamed_blocks = blocks.withColumnRenamed("file_id", "named_id")
        blocks = renamed_blocks.join(ids, ["table_name", "named_id"])
    return (
        join_lookups(raw_lines, _BLOCK_KEY, materialise(blocks))
        .filter("NOT (repeats_header AND serial = first_serial)")
        .selectExpr(
            *_FILE_KEY,
            "first_line_no + (serial - first_serial) AS line_no",
            "IF(endswith(value, chr(13)), left(value, length(value) - 1), value) AS line",
        )
    )


def unpack_archive(
    archive: DataFrame,
    tables: Iterable[str],
    landing_dir: str,
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Restore the archived deliveries for the given tables as files in a new folder.

    Large deliveries are split into parts and written in parallel. Lines missing from the archive
    are written as empty lines to preserve line numbers.
    """
    lines = archive.filter(col("table_name").isin(*tables))
    headers = materialise(
        lines.groupBy(*_FILE_KEY).agg(
            expr("min(line_no) AS header_no"), expr("min_by(line, line_no) AS header")
        )
    )
    part_window = Window.partitionBy(*_FILE_KEY, "part").orderBy("line_no")
    partitioned = (
        join_lookups(lines, _FILE_KEY, headers)
        .withColumn("part", expr(f"(line_no - header_no) div {lines_per_part}"))
        .repartition(get_shuffle_partitions(archive.sparkSession), *_FILE_KEY, "part")
        .withColumns(
            {
                "skipped": (col("line_no") - lag("line_no").over(part_window) - 1).cast(
                    "int"
                ),
                "resumes_at": greatest(
                    first("line_no").over(part_window), col("header_no") + 1
                ),
            }
        )
    )
    # Reading strips one byte order mark per file and one carriage return per line. Write an extra
    # one to preserve any that are part of the delivered text.
    extra_bom = when(
        col("header").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    ).otherwise("")
    line_prefix = (
        when(
            col("line").contains("\n"), raise_error("an archived line holds a line end")
        )
        .when(expr("line_no = header_no"), extra_bom)
        .when(isnull("skipped"), concat(extra_bom, "header", lit("\r\n")))
        .otherwise(repeat(lit("\r\n"), col("skipped")))
    )
    text = (
        partitioned.withColumn(
            "delivery", concat_ws(".", *_FILE_KEY, "resumes_at", lit("csv"))
        )
        .sortWithinPartitions("delivery", "line_no")
        .select("delivery", concat(line_prefix, "line").alias("value"))
    )
    writer = text.write.partitionBy("delivery").option("maxRecordsPerFile", 0)
    writer.text(landing_dir, lineSep="\r\n")


def _locate_blocks(raw_lines: DataFrame) -> DataFrame:
    """Return the delivery and first line number of each file block."""
    delivery_window = Window.partitionBy(*_FILE_KEY).orderBy("resumes_at")
    part_window = Window.partitionBy(*_FILE_KEY, "resumes_at").orderBy("block_start")
    line_offset = F.sum("lines").over(part_window) - col("lines")
    first_line_no = when(
        F.min("path").over(part_window) == col("path"),
        col("resumes_at") - 1 + line_offset,
    ).otherwise(raise_error(concat("path", lit(" has the same id as another file"))))
    repeats_header = (col("block_start") == 0) & (rank().over(delivery_window) > 1)
    return (
        raw_lines.groupBy(*_BLOCK_KEY)
        .agg(F.min("serial").alias("first_serial"), count("*").alias("lines"))
        .select("*", *_parse_delivery_path("path"))
        .filter("table_name != ''")
        .withColumns({"repeats_header": repeats_header, "first_line_no": first_line_no})
    )


def _with_file_metadata(text: DataFrame) -> DataFrame:
    return text.selectExpr(
        "value",
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS block_start",
    )


def _parse_delivery_path(path: str) -> list[Column]:
    table, file_id, line_no = (
        regexp_extract(path, _PATH_PATTERN, group) for group in (1, 2, 3)
    )
    return [
        table.alias("table_name"),
        coalesce(file_id.try_cast("long"), lit(0)).alias("file_id"),
        coalesce(line_no.try_cast("long"), lit(2)).alias("resumes_at"),
    ]
