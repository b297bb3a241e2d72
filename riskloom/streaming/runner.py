"""Run streaming queries that write each micro-batch to stored tables exactly once."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from riskloom.scratch import materialise, short_lived_intermediates

DEDUP_SALT_BUCKETS = 256
STATE_STORE_SETTING = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)

# A query copies the session config on startup, so queries must not start concurrently.
_query_start_lock = threading.Lock()


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a file stream.

    Without an ``interval``, such as ``"30 seconds"``, the query processes all available data and
    stops. With one, it runs until stopped. A batch is limited by ``files_per_batch`` if set, and
    otherwise by ``bytes_per_batch``, so a large backlog is split across several batches.
    """

    interval: str | None = None
    files_per_batch: int | None = None
    bytes_per_batch: int = 64 * 2**30

    @property
    def source_options(self) -> dict[str, str]:
        """The rate limit options for a file source."""
        if self.files_per_batch:
            return {"maxFilesPerTrigger": str(self.files_per_batch)}
        return {"maxBytesPerTrigger": str(self.bytes_per_batch)}

    @property
    def trigger(self) -> dict:
        """The keyword arguments for ``DataStreamWriter.trigger``."""
        return (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )


def deduplicate_stream(stream: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row for each key, no matter how late its duplicates arrive.

    Streaming ``dropDuplicates`` shuffles all rows for a key to one task. Deduplicating on a salted
    key first limits the skew, so even a hot key sends only a bounded number of rows to that task.
    """
    salted = stream.withColumn("_salt", spark_partition_id() % DEDUP_SALT_BUCKETS)
    return (
        salted.dropDuplicates([*keys, "_salt"]).drop("_salt").dropDuplicates(list(keys))
    )


def run_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, str], None],
    stream_name: str,
    work_dir: str,
    pace: Pace,
    mode: str = "append",
    take_in: Callable[[DataFrame], DataFrame] = materialise,
    replenish: Callable[[], None] | None = None,
) -> None:
    """Pass each micro-batch and its label to ``write_batch``, checkpointing under ``work_dir``.

    After a failure, Spark replays the unfinished batch with the same label. Stored tables skip
    writes whose label they have already seen, so no batch is lost or counted twice.

    ``take_in`` evaluates the batch exactly once and returns the input for ``write_batch``. This
    commits the batch's state, whether ``write_batch`` then reads it several times or skips it.

    A long-running stream calls ``replenish`` once per interval to add new data to its source.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with short_lived_intermediates(batch.sparkSession):
            write_batch(take_in(batch), f"{stream_name}-{batch_id}")

    writer = (
        stream.writeStream.outputMode(mode)
        .option("checkpointLocation", f"{work_dir}/progress/{stream_name}")
        .trigger(**pace.trigger)
        .foreachBatch(process_batch)
    )
    with _query_start_lock, _default_to_rocksdb(stream.sparkSession):
        query = writer.start()
    try:
        if replenish and pace.interval:
            [interval] = stream.sparkSession.sql(
                f"SELECT INTERVAL '{pace.interval}'"
            ).first()
            while not query.awaitTermination(interval.total_seconds()):
                replenish()
        query.awaitTermination()
    finally:
        query.stop()


@contextmanager
def _default_to_rocksdb(spark: SparkSession) -> Iterator[None]:
    """Temporarily use the RocksDB state store unless the session already sets a provider.

    Without a watermark, the state would outgrow the heap.
    """
    if spark.conf.get(STATE_STORE_SETTING, None):
        yield
        return
    spark.conf.set(STATE_STORE_SETTING, ROCKSDB_PROVIDER)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE_SETTING)
