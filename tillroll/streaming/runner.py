"""Shared streaming infrastructure: file sources and the base job that writes micro-batches."""

import threading
from abc import ABC, abstractmethod
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from tillroll.session import default_settings, get_listing_defaults, parallelism
from tillroll.workspace import save, short_lived_stages

# A query copies the session config on start, so only one may temporarily override it at a time.
_START_LOCK = threading.Lock()

# Spark ignores files a week older than the newest, and a copied file may keep its original mtime.
_UNBOUNDED_DURATION = "36500d"


@dataclass(frozen=True)
class Feed:
    """A streaming source folder, read oldest file first, ``files_per_batch`` at a time."""

    folder: str
    files_per_batch: int = 1000

    def reader(self, spark: SparkSession) -> DataStreamReader:
        """Return a stream reader that caps files per trigger and never skips files by age."""
        return spark.readStream.options(
            maxFilesPerTrigger=self.files_per_batch, maxFileAge=_UNBOUNDED_DURATION
        )

    def parquet(self, spark: SparkSession, schema: str) -> DataFrame:
        """Read the feed's Parquet files as a stream with the given schema."""
        return self.reader(spark).schema(schema).parquet(self.folder)


def _get_stream_defaults(spark: SparkSession) -> dict[str, str]:
    defaults = {
        # Use RocksDB, since state that retains every ticket outgrows the heap.
        "spark.sql.streaming.stateStore.providerClass": (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        ),
        "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
        # Tracking the number of state rows costs a read before every write.
        "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
        # No job waits on a watermark to emit results, so no-data micro-batches are unnecessary.
        "spark.sql.streaming.noDataMicroBatches.enabled": "false",
        **get_listing_defaults(spark),
    }
    if spark.sparkContext.master.startswith("local"):
        # State partitions are never coalesced, and the default of 200 is too many for one machine.
        defaults["spark.sql.shuffle.partitions"] = str(parallelism(spark))
    return defaults


class StreamJob(ABC):
    """A streaming job that writes to tables under ``folder`` with exactly-once semantics.

    Subclasses define the streaming query in :meth:`transform`, and apply each resulting micro-batch
    to their tables in :meth:`store`. After a restart, Spark replays the unfinished batch with the
    same batch ID, and any table that has already committed that version ignores it.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Apply the job's streaming transformations, including any stateful operators."""

    def reading_defaults(self) -> dict[str, str]:
        """Return config defaults for sources, which use the caller's session, not the query's."""
        return {}

    def prepare(self, batch: DataFrame) -> DataFrame:
        """Apply preprocessing that needs the micro-batch as it was read, before it is landed."""
        return batch

    @abstractmethod
    def store(self, batch: DataFrame, version: int) -> None:
        """Apply one micro-batch to the tables. Versions start at 1."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's result as of its last completed micro-batch."""

    def start(self, *streams: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, resuming from its checkpoint.

        It stops after processing all available input, unless ``every`` sets a trigger interval.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._land_and_store)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        with _START_LOCK, default_settings(
            self.spark, _get_stream_defaults(self.spark)
        ):
            return writer.start()

    def run(self, *streams: DataFrame, every: str | None = None) -> DataFrame:
        """Call :meth:`start`, wait for the query to terminate and return the result."""
        with default_settings(self.spark, self.reading_defaults()):
            query = self.start(*streams, every=every)
            try:
                query.awaitTermination()
            finally:
                query.stop()
        return self.read()

    def _land_and_store(self, batch: DataFrame, batch_id: int) -> None:
        # Materialize the batch so the stateful operators run once, however often it is read.
        # Reading it back also avoids the query's cloned session, which disables adaptive execution.
        landing_path = f"{self.folder}/landing"
        with default_settings(self.spark, self.reading_defaults()):
            schema = save(self.prepare(batch), landing_path).schema
        with short_lived_stages():
            self.store(
                self.spark.read.schema(schema).parquet(landing_path), batch_id + 1
            )
