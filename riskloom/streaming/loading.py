"""Streaming jobs that upsert transactions from landing files and from the feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, max_by, struct, when

from riskloom.plans.loading import quarantine_lines
from riskloom.plans.maintenance import EVENT_ORDER, is_valid_event, rejected_events
from riskloom.registry import job
from riskloom.scratch import short_lived_intermediates, resolve_work_folder
from riskloom.sources.declared import TABLE_SPECS, TRANSACTIONS, only
from riskloom.sources.deliveries import number_lines, stream_landing
from riskloom.sources.stored import StoredTable
from riskloom.sources.tables import DELIVERY_ARCHIVE, FEED, SCHEMAS, Tables
from riskloom.sources.validation import DELIVERY_ORDER, select_valid_rows, validate
from riskloom.streaming.runner import Pace, deduplicate_stream, run_stream


class _LandingFolder:
    """The landing folder for transaction files, synced from the archive if there is one."""

    def __init__(self, tables: Tables, work_dir: str):
        self._tables = tables
        self._work_dir = work_dir
        self._unpacked = None
        self.path = tables.location
        self.refill()

    def refill(self) -> None:
        """Unpack new deliveries into the landing folder if the archive has changed."""
        if self._tables.has_archive():
            archive_files = set(self._tables.read(DELIVERY_ARCHIVE).inputFiles())
            if archive_files != self._unpacked:
                with short_lived_intermediates(self._tables.spark):
                    self.path = self._tables.landing_folder(
                        [TRANSACTIONS], self._work_dir
                    )
                self._unpacked = archive_files


@job
def stream_load_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Load the valid lines of transaction files as they land, and quarantine the invalid ones.

    Duplicate ids resolve to the first line in delivery order, even if its file lands late.
    """
    folder = resolve_work_folder(spark, work_dir)
    table_spec = TABLE_SPECS[TRANSACTIONS]
    transactions_table = StoredTable(
        spark,
        f"{folder}/landed_transactions",
        f"{table_spec.schema}, file_id bigint, line_no bigint, earliness array<bigint>",
        key=["id"],
        precedence=["earliness"],
    )

    def write_batch(lines: DataFrame, batch_label: str) -> None:
        validated_lines = validate(lines, only(TRANSACTIONS))
        quarantine_lines(validated_lines, folder, batch_label)
        valid_rows = select_valid_rows(validated_lines, table_spec)
        ranked_rows = valid_rows.selectExpr(
            "*", "array(-file_id, -line_no) AS earliness"
        )
        transactions_table.merge(ranked_rows, label=batch_label)

    landing = _LandingFolder(Tables(spark, data_dir), folder)
    text_stream = stream_landing(spark, landing.path, **pace.source_options)
    callbacks = {"take_in": number_lines, "replenish": landing.refill}
    run_stream(
        text_stream, write_batch, "landed_transactions", folder, pace, **callbacks
    )
    return transactions_table.read().select(*table_spec.stored_names, *DELIVERY_ORDER)


@job
def stream_upsert_transactions(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, pace: Pace = Pace()
) -> DataFrame:
    """Upsert the latest version of each transaction in the feed, and count its ``versions``.

    A late-arriving older version does not overwrite a newer one. Events missing a required value
    are written to ``rejected_events``.
    """
    folder = resolve_work_folder(spark, work_dir)
    transactions_table = StoredTable(
        spark,
        f"{folder}/current_transactions",
        f"{SCHEMAS[FEED]}, versions bigint",
        ["id"],
    )
    rejected_table = rejected_events(spark, folder)
    events = Tables(spark, data_dir).stream(FEED, **pace.source_options)

    # Put each invalid event in its own group so that one stream can write to both tables.
    latest_events = (
        deduplicate_stream(events, ["event_id"])
        .groupBy("id", when(~is_valid_event(), col("event_id")).alias("unusable_event"))
        .agg(
            max_by(struct(*events.columns), struct(*EVENT_ORDER)).alias("event"),
            count("*").alias("versions"),
        )
    )

    def write_batch(updates: DataFrame, batch_label: str) -> None:
        rows = updates.select("event.*", "versions", "unusable_event")
        rejected_table.merge(
            rows.filter("unusable_event IS NOT NULL"), label=batch_label
        )
        transactions_table.merge(
            rows.filter("unusable_event IS NULL"), label=batch_label
        )

    run_stream(
        latest_events, write_batch, "current_transactions", folder, pace, mode="update"
    )
    return transactions_table.read()
