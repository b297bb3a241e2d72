"""Identify and track deliveries in a landing folder, including those that reuse a file name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col

from riskloom import files
from riskloom.scratch import materialise
from riskloom.sources.declared import TableSpecs
from riskloom.sources.deliveries import (
    find_empty_files,
    list_landing_files,
    read_deliveries,
)
from riskloom.sources.stored import StoredTable

MANIFEST_SCHEMA = (
    "table_name string, file_id bigint, named_id bigint, stamp bigint, path string"
)

_FILE_NAME_KEY = ["table_name", "named_id"]


def get_delivery_manifest(spark: SparkSession, warehouse_dir: str) -> StoredTable:
    """Return the warehouse's manifest of all deliveries, with their paths and assigned ids."""
    return StoredTable(spark, f"{warehouse_dir}/deliveries", MANIFEST_SCHEMA)


class LandingSnapshot:
    """The current contents of a landing folder, recorded in the warehouse's delivery manifest.

    A file whose size or modification time has changed is a new delivery. It is assigned the id in
    its file name or, if that is in use, the next id after the table's highest. ``strays`` lists
    zero-byte files and files whose names do not match a delivery for any declared table.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        warehouse_dir: str,
        table_specs: TableSpecs,
    ):
        listing = list_landing_files(spark, landing_dir).withColumnRenamed(
            "file_id", "named_id"
        )
        is_delivery = col("table_name").isin(*table_specs)
        in_warehouse = col("path").startswith(
            f"{files.qualify_path(spark, warehouse_dir)}/"
        )
        unmatched_files = listing.filter(~is_delivery).select("path")
        self.strays = unmatched_files.union(find_empty_files(listing)).filter(
            ~in_warehouse
        )
        self._parts = listing.filter(is_delivery)

        manifest = get_delivery_manifest(spark, warehouse_dir)
        self._deliveries = materialise(_assign_file_ids(self._parts, manifest.read()))
        new_deliveries = self._deliveries.filter("is_new")
        if not new_deliveries.isEmpty():
            manifest.append(new_deliveries)

    def lines(self, exclude: DataFrame | None = None) -> DataFrame:
        """Read delivery lines, without opening files whose table and id are in ``exclude``."""
        file_ids = self._deliveries.select(*_FILE_NAME_KEY, "file_id")
        if exclude is not None:
            file_ids = file_ids.join(exclude, ["table_name", "file_id"], "left_anti")
        return read_deliveries(
            self._parts.join(file_ids, _FILE_NAME_KEY).select("path"), file_ids
        )


def _assign_file_ids(part_files: DataFrame, manifest: DataFrame) -> DataFrame:
    deliveries = part_files.groupBy(*_FILE_NAME_KEY).agg(
        bit_xor("stamp").alias("stamp"), F.min("path").alias("path")
    )
    used_ids = manifest.selectExpr(
        "table_name", "file_id AS named_id", "true AS is_taken"
    )
    max_ids = manifest.groupBy("table_name").agg(F.max("file_id").alias("highest"))
    next_id_sql = """greatest(highest, max(named_id) OVER (PARTITION BY table_name))
        + count_if(is_taken AND file_id IS NULL) OVER (PARTITION BY table_name ORDER BY named_id)"""
    return (
        deliveries.join(manifest.drop("path"), [*_FILE_NAME_KEY, "stamp"], "left")
        .join(used_ids, _FILE_NAME_KEY, "left")
        .join(max_ids, "table_name", "left")
        .selectExpr(
            *deliveries.columns,
            "file_id IS NULL AS is_new",
            f"coalesce(file_id, IF(is_taken, {next_id_sql}, named_id)) AS file_id",
        )
    )
