"""Read the payment service's input tables from Parquet, a warehouse folder or a catalog."""

import copy
import uuid
from collections.abc import Collection
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from riskloom import files
from riskloom.operators.lookups import drop_matching
from riskloom.scratch import new_intermediate_path, materialise
from riskloom.sources.declared import (
    COUNTRIES,
    CURRENCIES,
    TABLE_SPECS,
    FRAUDSTERS,
    TRANSACTIONS,
    USERS,
    TableSpec,
)
from riskloom.sources.deliveries import (
    LINES_SCHEMA,
    list_landing_files,
    read_landing,
    unpack_archive,
)
from riskloom.sources.results import ResultFolder
from riskloom.sources.stored import StoredTable
from riskloom.sources.validation import FILE_KEY

DELIVERY_ARCHIVE = "csv_lines"
FEED = "incoming_transactions"
SCORES = "score_log"
REVIEWS = "reviews"

SCHEMAS = {name: table.schema for name, table in TABLE_SPECS.items()} | {
    DELIVERY_ARCHIVE: LINES_SCHEMA,
    FEED: f"{TABLE_SPECS[TRANSACTIONS].schema}, event_id bigint, received_at timestamp_ntz",
    SCORES: (
        "transaction_id string, model_name string, user_id string, score double,"
        " scored_at timestamp_ntz"
    ),
    REVIEWS: (
        "review_id bigint, transaction_id string, agent string, verdict string,"
        " reviewed_at timestamp_ntz"
    ),
}

CATALOG_PREFIX = "catalog:"

# Row lineage, which also sets merge precedence. Regardless of merge order, later events override
# earlier events, events override files, and later files override earlier files.
LINEAGE_COLUMNS = {
    "received_at": "timestamp_ntz",
    "event_id": "bigint",
    "file_id": "bigint",
    "line_no": "bigint",
}


def get_warehouse_table(
    spark: SparkSession, warehouse_dir: str, table: TableSpec
) -> StoredTable:
    """Return the warehouse table for a table spec, with lineage columns added to its schema."""
    lineage_schema = ", ".join(
        f"{name} {dtype}" for name, dtype in LINEAGE_COLUMNS.items()
    )
    return StoredTable(
        spark,
        f"{warehouse_dir}/{table.name}",
        f"{table.schema}, {lineage_schema}",
        key=[table.key] if table.key else [],
        precedence=list(LINEAGE_COLUMNS),
    )


class Tables:
    """Provides access to the input tables at a location, which is one of:

    * a folder with a file or folder ``<table>.parquet`` for each table;
    * a warehouse folder written by the loading jobs;
    * ``catalog:<namespace>``, for tables in any catalog configured in the session.

    Delivered CSV files are read from the archive table ``csv_lines``, which has one row per line.
    If there is no archive, the location is searched recursively for the files.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = str(location).rstrip("/")

    def read(self, name: str) -> DataFrame:
        """Read a table with exactly its expected schema."""
        if self._in_catalog():
            return self.spark.table(self._catalog_name(name)).to(
                StructType.fromDDL(SCHEMAS[name])
            )
        path = f"{self.location}/{name}.parquet"
        if name in TABLE_SPECS and not files.exists(self.spark, path):
            warehouse_table = get_warehouse_table(
                self.spark, self.location, TABLE_SPECS[name]
            )
            if warehouse_table.exists():
                return warehouse_table.read().drop(*LINEAGE_COLUMNS)
        return self.spark.read.schema(SCHEMAS[name]).parquet(path)

    def stream(self, name: str, **options: str) -> DataFrame:
        """Read a Parquet or catalog table as a stream that picks up newly added files."""
        reader = self.spark.readStream.options(**options)
        if self._in_catalog():
            return reader.table(self._catalog_name(name)).to(
                StructType.fromDDL(SCHEMAS[name])
            )
        path = f"{self.location}/{name}.parquet"
        if files.is_file(self.spark, path):
            # The file stream source accepts a folder or a glob, but not a single file path.
            path = f"{self.location}/{{{name}.parquet}}"
        return reader.schema(SCHEMAS[name]).parquet(path)

    def stored_copy(self, name: str, warehouse_dir: str) -> StoredTable:
        """Return a warehouse table, initialising it from this location if it does not exist."""
        warehouse_table = get_warehouse_table(
            self.spark, warehouse_dir, TABLE_SPECS[name]
        )
        return warehouse_table.create_if_absent(self.read(name))

    def has_archive(self) -> bool:
        """Return whether deliveries are read from ``csv_lines`` rather than from files."""
        path = f"{self.location}/{DELIVERY_ARCHIVE}.parquet"
        return self._in_catalog() or files.exists(self.spark, path)

    def landing_folder(
        self, table_names: Collection[str], keep_in: str | None = None
    ) -> str:
        """Return a folder containing the deliveries for these tables as CSV files.

        An archive is unpacked into scratch storage, or into ``keep_in`` if the files must persist
        across restarts. In that case, each call adds only the missing deliveries.
        """
        if not self.has_archive():
            return self.location
        folder = f"{keep_in}/landing" if keep_in else new_intermediate_path(self.spark)
        lines = self.read(DELIVERY_ARCHIVE).filter(col("table_name").isin(*table_names))
        if files.exists(self.spark, folder):
            existing_keys = materialise(
                list_landing_files(self.spark, folder).select(*FILE_KEY).distinct()
            )
            lines = drop_matching(lines, FILE_KEY, existing_keys)
            if lines.isEmpty():
                return folder
        unpack = partial(unpack_archive, lines, table_names)
        ResultFolder(self.spark, folder).publish(f"unpacked-{uuid.uuid4().hex}", unpack)
        return folder

    def with_users(self, users: DataFrame) -> "Tables":
        """Return a shallow copy with the users table replaced."""
        tables_copy = copy.copy(self)
        tables_copy.users = users
        return tables_copy

    @cached_property
    def transactions(self) -> DataFrame:
        """One row per stored transaction."""
        return self.read(TRANSACTIONS)

    @cached_property
    def users(self) -> DataFrame:
        """One row per account."""
        return self.read(USERS)

    @cached_property
    def fraudsters(self) -> DataFrame:
        """Users known to commit fraud. May contain duplicates and nulls."""
        return self.read(FRAUDSTERS)

    @cached_property
    def currencies(self) -> DataFrame:
        """One row per currency."""
        return self.read(CURRENCIES)

    @cached_property
    def countries(self) -> DataFrame:
        """Country names with four code types. Any column may have duplicate or missing values."""
        return self.read(COUNTRIES)

    @cached_property
    def delivered_lines(self) -> DataFrame:
        """The lines of the delivered CSV files."""
        if self.has_archive():
            return self.read(DELIVERY_ARCHIVE)
        return read_landing(self.spark, self.location)

    @cached_property
    def feed(self) -> DataFrame:
        """Events for new and updated transactions. May contain duplicates."""
        return self.read(FEED)

    @cached_property
    def scores(self) -> DataFrame:
        """Risk model scores logged at transaction time. May contain duplicates."""
        return self.read(SCORES)

    @cached_property
    def reviews(self) -> DataFrame:
        """Manual transaction reviews by agents. May contain duplicates."""
        return self.read(REVIEWS)

    def _in_catalog(self) -> bool:
        return self.location.startswith(CATALOG_PREFIX)

    def _catalog_name(self, name: str) -> str:
        return f"{self.location.removeprefix(CATALOG_PREFIX)}.{name}"
