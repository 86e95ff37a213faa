"""Read the feed as a stream and run the streaming queries that maintain a table."""

import threading
from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cartcast.operators.deliveries import split_by_receipt_date
from cartcast.schema import DELIVERY_DDL
from cartcast.session import session_settings, get_shuffle_partitions
from cartcast.sources.batch_table import KeyedTable
from cartcast.sources.day_table import DayTable
from cartcast.sources.folders import Folder
from cartcast.sources.tables import conform_to_schema

POLL_INTERVAL_SECONDS = 1
REPLAY_BATCHES = 3
DELIVERIES_PER_PARTITION = 25_000

# Applied unless already set on the session. State has one row per pair, far too many for the heap, and tracking the
# row count would add a read to every write. No job uses a watermark, so no-data micro-batches are unnecessary.
STREAM_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
    "spark.sql.streaming.noDataMicroBatches.enabled": "false",
}
SINGLE_RUN_DEFAULTS = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}

_START_LOCK = threading.Lock()


def read_feed(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Stream deliveries from the Parquet files arriving in `feed_dir`, oldest file first."""
    return spark.readStream.schema(DELIVERY_DDL).parquet(feed_dir)


@dataclass(frozen=True)
class StreamJob:
    """A set of named streaming queries and the table they maintain.

    Offsets and state are stored under `<output_dir>/checkpoints`, so a job recreated with the same
    directories resumes where it stopped. The number of state `partitions` is fixed on the first start and
    defaults to the session's shuffle partition count.
    """

    spark: SparkSession
    output_dir: str
    table: DayTable | KeyedTable
    writers: Mapping[str, DataStreamWriter]
    partitions: int | None = None

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        """Start the queries with a processing-time trigger of `interval`, or an `availableNow` trigger if omitted."""
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        # Each query copies the session config on start, so the overrides can be reverted afterwards.
        with _START_LOCK, session_settings(self.spark, self._settings(interval)):
            return [
                writer.trigger(**trigger).start(
                    checkpointLocation=f"{self.output_dir}/checkpoints/{name}"
                )
                for name, writer in self.writers.items()
            ]

    def run(self, interval: str | None = None) -> None:
        """Start the queries and await termination. If one query fails, the others are stopped."""
        queries = self.start(interval)
        try:
            running = queries
            while running:
                running = [
                    query
                    for query in running
                    if not query.awaitTermination(POLL_INTERVAL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()

    def _settings(self, interval: str | None) -> dict[str, str]:
        defaults = (
            STREAM_DEFAULTS if interval else STREAM_DEFAULTS | SINGLE_RUN_DEFAULTS
        )
        settings = {
            key: value
            for key, value in defaults.items()
            if self.spark.conf.get(key, None) is None
        }
        if self.partitions:
            settings["spark.sql.shuffle.partitions"] = str(self.partitions)
        return settings


def replay_deliveries(
    deliveries_df: DataFrame,
    build_job: Callable[[DataFrame], StreamJob],
    feed_dir: str,
    batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay stored deliveries through a streaming job in order of receipt, and return its output table.

    Deliveries are written to the new directory `feed_dir` one date range at a time, and the job resumes after
    each write. Spark does not coalesce small state partitions, so small feeds use fewer partitions.
    """
    spark = deliveries_df.sparkSession
    Folder(spark, feed_dir).create()
    num_partitions = min(
        get_shuffle_partitions(deliveries_df),
        deliveries_df.count() // DELIVERIES_PER_PARTITION + 1,
    )
    job = replace(build_job(read_feed(spark, feed_dir)), partitions=num_partitions)
    for batch_df in split_by_receipt_date(
        conform_to_schema(deliveries_df, DELIVERY_DDL, "the feed"), batches
    ):
        batch_df.write.mode("append").parquet(feed_dir)
        job.run()
    return job.table.read()
