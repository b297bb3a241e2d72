"""Upsert changes into stored tables and incrementally refresh the affected derived rows."""

from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnull, lit, struct, when

from riskloom.operators.lookups import keep_matching
from riskloom.operators.picking import last_per_key
from riskloom.plans.features import (
    FEATURE_SCHEMA,
    filter_complete_rows,
    feature_rows,
    build_joined_features,
)
from riskloom.plans.loading import read_registered_lines, quarantine_lines
from riskloom.plans.user_activity import STATISTICS_SCHEMA, compute_amount_statistics
from riskloom.registry import job
from riskloom.scratch import materialise, resolve_work_folder
from riskloom.session import map_concurrently, create_small_dataframe
from riskloom.sources.declared import (
    TABLE_SPECS,
    TRANSACTIONS,
    USERS,
    TableSpecs,
    TableSpec,
    only,
)
from riskloom.sources.stored import StoredTable
from riskloom.sources.tables import FEED, SCHEMAS, Tables, get_warehouse_table
from riskloom.sources.validation import DELIVERY_ORDER, select_valid_rows, validate

EVENT_ORDER = ["received_at", "event_id"]


def is_valid_event() -> Column:
    """Return a predicate checking that an event has no nulls in required transaction columns."""
    required_cols = TABLE_SPECS[TRANSACTIONS].required_names
    return expr(" AND ".join(f"{name} IS NOT NULL" for name in required_cols))


def rejected_events(spark: SparkSession, warehouse_dir: str) -> StoredTable:
    """Return the dead-letter table for invalid events."""
    return StoredTable(
        spark, f"{warehouse_dir}/rejected_events", SCHEMAS[FEED], ["event_id"]
    )


def merge_feed(tables: Tables, warehouse_dir: str, label: str = "") -> StoredTable:
    """Route invalid events to ``rejected_events`` and upsert the rest into stored transactions."""
    transactions = tables.stored_copy(TRANSACTIONS, warehouse_dir)
    invalid_events = tables.feed.filter(~is_valid_event()).distinct()
    rejected_events(tables.spark, warehouse_dir).merge(invalid_events, label=label)
    latest_events = last_per_key(
        tables.feed.filter(is_valid_event()), ["id"], EVENT_ORDER
    )
    transactions.merge(latest_events, label=label)
    return transactions


def compact_warehouse(
    spark: SparkSession, warehouse_dir: str, table_specs: TableSpecs = TABLE_SPECS
) -> DataFrame:
    """Compact merged changes into the given tables, and list each remaining ``obsolete_folder``.

    Large merges are compacted on write. Smaller ones add a second scan to every read, so it is
    worth compacting before a series of analyses.
    """

    def compact_table(spec: TableSpec) -> list[tuple[str, str]]:
        table = get_warehouse_table(spark, warehouse_dir, spec)
        table.compact()
        return [(spec.name, folder) for folder in table.obsolete_folders()]

    obsolete_folders = chain.from_iterable(
        map_concurrently(spark, compact_table, table_specs.values())
    )
    return create_small_dataframe(
        spark, obsolete_folders, "table_name string, obsolete_folder string"
    )


class IncrementalChanges:
    """Track upserts to a base table and which of them have been applied to a derived table.

    ``new`` holds the latest row for each key, if not yet applied. Update the derived table before
    calling ``commit``: if the run fails in between, the next run finds the same pending rows and
    repeats the same update.
    """

    def __init__(
        self, base: DataFrame, incoming_changes: DataFrame, applied_changes: StoredTable
    ):
        self._base = base
        self._taken_in = applied_changes
        self._known = applied_changes.read().withColumn("_known", lit(True))
        all_changes = incoming_changes.unionByName(
            self._known, allowMissingColumns=True
        )
        order_cols = [*applied_changes.precedence, "_known"]
        self._winners = materialise(
            last_per_key(all_changes, applied_changes.key, order_cols)
        )
        self.new = self._winners.filter("_known IS NULL")

    def replaced(self) -> DataFrame:
        """Return the previous row versions that the new rows supersede."""
        key_cols = self._taken_in.key
        base, applied = (
            df.join(self.new, key_cols, "left_semi") for df in (self._base, self._known)
        )
        return base.join(applied, key_cols, "left_anti").unionByName(
            applied.select(*base.columns)
        )

    def current(self, user_ids: DataFrame | None = None) -> DataFrame:
        """Return the updated table, optionally limited to the given distinct ``user_id`` values."""
        base, upserts = self._base, self._winners.select(*self._base.columns)
        if user_ids is not None:
            base, upserts = (
                keep_matching(df, ["user_id"], user_ids) for df in (base, upserts)
            )
        return base.join(self._winners, self._taken_in.key, "left_anti").unionByName(
            upserts
        )

    def new_or_owned_by(self, user_ids: DataFrame) -> DataFrame:
        """Return new rows plus all other current rows for the given distinct ``user_id`` values."""
        # Materialise first, or Spark would run the anti-join before the filter and shuffle all rows.
        base = materialise(keep_matching(self._base, ["user_id"], user_ids))
        applied = keep_matching(self._winners.filter("_known"), ["user_id"], user_ids)
        upserts = applied.unionByName(self.new).select(*base.columns)
        return base.join(self._winners, self._taken_in.key, "left_anti").unionByName(
            upserts
        )

    def commit(self) -> None:
        """Record the new rows as applied to the derived table."""
        self._taken_in.merge(self.new)


@job
def upsert_users(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the latest delivered row for each account into the stored users table.

    Returns the table with an ``outcome`` of ``inserted``, ``updated`` or ``unchanged`` for each
    row, relative to the users in ``data_dir``. Invalid lines are quarantined.
    """
    tables = Tables(spark, data_dir)
    warehouse_dir = resolve_work_folder(spark, work_dir)
    user_cols = TABLE_SPECS[USERS].stored_names
    original_users = tables.users.select("id", struct(*user_cols).alias("original"))
    users = tables.stored_copy(USERS, warehouse_dir)

    validated_lines = validate(
        read_registered_lines(tables, USERS, warehouse_dir), only(USERS)
    )
    quarantine_lines(validated_lines, warehouse_dir)
    latest_users = last_per_key(
        select_valid_rows(validated_lines, TABLE_SPECS[USERS]), ["id"], DELIVERY_ORDER
    )
    # Skip previously merged lines so that a replay cannot overwrite later changes to the account.
    users.merge(latest_users.join(users.read(), ["id", *DELIVERY_ORDER], "left_anti"))

    outcome = (
        when(isnull("original"), "inserted")
        .when(struct(*user_cols) == col("original"), "unchanged")
        .otherwise("updated")
    )
    return (
        users.read()
        .join(original_users, "id", "left")
        .select(*user_cols, outcome.alias("outcome"))
    )


@job
def upsert_transactions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert the feed into the stored transactions, and return them with their latest ``event_id``.

    The most recently received event takes precedence, regardless of batching or merge order.
    Events missing a required value go to ``rejected_events``.
    """
    transactions = merge_feed(
        Tables(spark, data_dir), resolve_work_folder(spark, work_dir)
    )
    return transactions.read().select(
        *TABLE_SPECS[TRANSACTIONS].stored_names, "event_id"
    )


@job
def refresh_user_amount_stats(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored per-user statistics from the feed, and return them.

    Only users with a new or superseded transaction version are recomputed and marked
    ``refreshed``. A median cannot be updated incrementally, so all their transactions are used.
    """
    tables = Tables(spark, data_dir)
    folder = f"{resolve_work_folder(spark, work_dir)}/user_statistics"
    statistics = StoredTable(
        spark, f"{folder}/rows", f"{STATISTICS_SCHEMA}, refreshed boolean", ["user_id"]
    )
    if not statistics.exists():
        initial_stats = compute_amount_statistics(tables.transactions, tables)
        statistics.replace(initial_stats.withColumn("refreshed", lit(False)))

    changes = _get_transaction_changes(tables, folder)
    user_ids = changes.new.select("user_id").union(changes.replaced().select("user_id"))
    affected_users = materialise(user_ids.distinct())
    amounts = changes.current(affected_users).select("user_id", "amount_usd")
    refreshed_stats = materialise(
        compute_amount_statistics(materialise(amounts), tables)
    )
    statistics.merge(
        refreshed_stats.withColumn("refreshed", lit(True)),
        deleted=affected_users.join(refreshed_stats, "user_id", "left_anti"),
    )
    changes.commit()
    return statistics.read()


@job
def refresh_feature_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Incrementally refresh the stored feature table from the feed and the delivered accounts.

    Rows are rebuilt for changed transactions and for all transactions of changed accounts. Rows
    that are no longer complete are deleted in the same merge.
    """
    tables = Tables(spark, data_dir)
    folder = f"{resolve_work_folder(spark, work_dir)}/features"
    features = StoredTable(spark, f"{folder}/rows", FEATURE_SCHEMA, ["id"])
    if not features.exists():
        features.replace(feature_rows(tables))

    transaction_changes = _get_transaction_changes(tables, folder)
    incoming_users = select_valid_rows(
        validate(tables.delivered_lines, only(USERS)), TABLE_SPECS[USERS]
    )
    user_changes = IncrementalChanges(
        tables.users,
        incoming_users,
        get_warehouse_table(spark, folder, TABLE_SPECS[USERS]),
    )

    affected_transactions = materialise(
        transaction_changes.new_or_owned_by(
            user_changes.new.selectExpr("id AS user_id")
        )
    )
    joined = build_joined_features(
        affected_transactions, tables.with_users(user_changes.current())
    )
    features.merge(
        filter_complete_rows(joined, mark_as="complete"), deleted=~col("complete")
    )
    transaction_changes.commit()
    user_changes.commit()
    return features.read()


def _get_transaction_changes(tables: Tables, folder: str) -> IncrementalChanges:
    applied_changes = get_warehouse_table(
        tables.spark, folder, TABLE_SPECS[TRANSACTIONS]
    )
    return IncrementalChanges(
        tables.transactions, tables.feed.filter(is_valid_event()), applied_changes
    )
