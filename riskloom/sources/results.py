"""A folder of named job outputs, each published atomically."""

import logging
import uuid
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from riskloom import files
from riskloom.scratch import resolve_work_folder
from riskloom.session import map_concurrently

log = logging.getLogger(__name__)

CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class ResultFolder:
    """Writes each output to a hidden staging folder and renames it on completion.

    Outputs are never overwritten. Writing to an existing name is an error unless ``resume`` is
    set, in which case completed outputs are skipped so that an interrupted run can continue.
    """

    def __init__(
        self, spark: SparkSession, path: str | None = None, resume: bool = False
    ):
        self.spark = spark
        self.path = resolve_work_folder(spark, path)
        self.resume = resume

    def path_of(self, name: str) -> str:
        """Return the final path of the named output."""
        return f"{self.path}/{name}"

    def is_done(self, name: str) -> bool:
        """Return whether the output already exists. Raise if it does and ``resume`` is not set."""
        output_exists = files.exists(self.spark, self.path_of(name))
        if output_exists and not self.resume:
            raise FileExistsError(
                f"{self.path_of(name)} exists already; choose a new folder"
            )
        return output_exists

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Call ``write_fn`` on a staging folder, rename it into place and return the final path."""
        target_path = self.path_of(name)
        if not self.is_done(name):
            staging_path = self.path_of(f"_draft-{uuid.uuid4().hex}")
            write_fn(staging_path)
            files.rename(self.spark, staging_path, target_path)
            log.info("wrote %s", target_path)
        return target_path

    def stage(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the named table, building and writing it first unless it is already complete."""
        if self.is_done(name):
            return self.spark.read.parquet(self.path_of(name))
        return self.write_table(name, build_fn())

    def write_table(self, name: str, df: DataFrame) -> DataFrame:
        """Write a DataFrame as Parquet and read it back."""
        return self.spark.read.schema(df.schema).parquet(
            self.publish(name, df.write.parquet)
        )

    def write_tables(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Write several tables concurrently."""
        written = map_concurrently(
            self.spark, lambda item: self.write_table(*item), tables.items()
        )
        return dict(zip(tables, written))

    def write_csv(self, name: str, df: DataFrame) -> str:
        """Write CSV part files with headers. Reading them in name order preserves any sorting."""
        return self.publish(name, df.write.options(**CSV_OPTIONS).csv)

    def read_csv(self, name: str, schema: str) -> DataFrame:
        """Read a CSV output with the given schema."""
        reader = self.spark.read.options(**CSV_OPTIONS, multiLine=True, mode="FAILFAST")
        return reader.schema(schema).csv(self.path_of(name))
