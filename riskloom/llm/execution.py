"""Helpers for running operator steps with bounded memory and disk usage."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.llm.texts import CHUNK_BYTES, iter_chunk_slices
from riskloom.scratch import INTERMEDIATE_ROW_GROUP_BYTES, new_intermediate_path

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = 8 * 2**20

Columns = Sequence


def store(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize rows to shared scratch storage, clean up their shuffle files, and read them back.

    The result survives executor loss, and an operator's disk usage is that of its largest step
    rather than the sum of all steps.
    """
    spark = rows.sparkSession
    path = path or new_intermediate_path(spark)
    previous_setting = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        writer = rows.write.option("parquet.block.size", INTERMEDIATE_ROW_GROUP_BYTES)
        writer.parquet(path, compression="zstd")
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


def limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit."""
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, str(ARROW_BATCH_BYTES))


def make_chunked_udf(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``func`` to one size-bounded chunk of values at a time."""

    def apply(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(values[chunk]) for chunk in iter_chunk_slices(values, chunk_bytes)]
        )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it at every reference.
    return arrow_udf(apply, return_type).asNondeterministic()


def map_partitions(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Map each partition's Arrow batches to any number of column lists matching ``schema``."""
    limit_arrow_batches(rows.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.record_batch(list(columns), schema=arrow_schema)

    return rows.mapInArrow(apply, schema)


def map_chunks(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Map each chunk of rows, bounded by the size of ``text``, to columns matching ``schema``."""

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for chunk in iter_chunk_slices(batch["text"], chunk_bytes):
                yield func(batch[chunk])

    return map_partitions(rows, apply, schema)
