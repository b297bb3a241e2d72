"""Working space in the folder that the cluster shares as ``spark.checkpoint.dir``."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from riskloom.files import TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Small row groups let downstream reads split the data evenly, even if the write was skewed.
INTERMEDIATE_ROW_GROUP_BYTES = 4 * 2**20

_ROW_BY_ROW_WRITE_OPTIONS = {
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}

_application_folders: dict[str, TemporaryFolder] = {}
_scoped_folder: ContextVar[TemporaryFolder | None] = ContextVar("folder", default=None)


@functools.cache
def _create_local_temp_folder() -> str:
    return tempfile.mkdtemp(prefix="riskloom-")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _create_local_temp_folder()


def resolve_work_folder(spark: SparkSession, work_dir: str | None) -> str:
    """Return a job's output folder: ``work_dir`` if set, else a new path in the shared folder."""
    if work_dir:
        return str(work_dir).rstrip("/")
    return f"{get_shared_folder(spark)}/riskloom-output-{uuid.uuid4().hex}"


def new_intermediate_path(spark: SparkSession) -> str:
    """Return a unique path for intermediate data that need not outlive the application."""
    folder = _scoped_folder.get() or _get_application_folder(spark)
    return f"{folder.path}/{uuid.uuid4().hex}"


@contextmanager
def short_lived_intermediates(spark: SparkSession) -> Iterator[None]:
    """Delete data materialised in this context on exit. Results must not depend on that data."""
    folder = TemporaryFolder(spark, _get_application_folder(spark).path)
    token = _scoped_folder.set(folder)
    try:
        yield
    finally:
        _scoped_folder.reset(token)
        folder.remove()


def _get_application_folder(spark: SparkSession) -> TemporaryFolder:
    parent = get_shared_folder(spark)
    if parent not in _application_folders:
        folder = TemporaryFolder(spark, parent)
        folder.remove_at_exit()
        _application_folders[parent] = folder
    return _application_folders[parent]


def materialise(
    rows: DataFrame, read_as: StructType | None = None, large_rows: bool = False
) -> DataFrame:
    """Write a DataFrame to Parquet in shared storage and read it back.

    The copy survives executor loss, supports column pruning, and gives Spark accurate size
    statistics for broadcast decisions. Set ``large_rows`` for rows of megabytes each: by default,
    Parquet buffers 100 rows before checking their size, which is too late for such rows.
    """
    spark = rows.sparkSession
    path = new_intermediate_path(spark)
    writer = rows.write.option("parquet.block.size", INTERMEDIATE_ROW_GROUP_BYTES)
    writer.options(**(_ROW_BY_ROW_WRITE_OPTIONS if large_rows else {})).parquet(path)
    return spark.read.schema(read_as or rows.schema).parquet(path)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame. Unlike ``materialise``, this preserves partitions and row order."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return rows.checkpoint()
