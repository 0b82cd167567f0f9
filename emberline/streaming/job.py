"""Base class for streaming jobs, with checkpointing, a state store and an idempotent sink."""

from abc import ABC, abstractmethod
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from emberline.session import temporary_settings
from emberline.storage.releases import STREAM_CHECKPOINT
from emberline.storage.scratch import job_scratch

# State grows with the number of ids seen, so keep it on disk and use changelog checkpointing.
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_start_lock = Lock()


def consume_batch(batch_df: DataFrame) -> None:
    """Write an already stored batch to the noop sink; Spark must evaluate it to commit state."""
    batch_df.write.format("noop").mode("append").save()


class StreamJob(ABC):
    """A streaming query that stores its checkpoint and tables in a single folder.

    A job created with the same folder resumes after the last completed batch. Spark then replays
    the incomplete batch, so `write_batch` must be idempotent.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def transform(self, stream_df: DataFrame) -> DataFrame:
        """Apply the stateful transformations that Spark runs incrementally."""
        return stream_df

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the job's tables with one micro-batch of `transform`'s output."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the result table as of the last completed batch."""

    def start(self, stream_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the query, triggering at the interval `every` (e.g. `1 minute`).

        Without an interval, the query processes all available input and stops.
        """
        trigger = {"processingTime": every} if every else {"availableNow": True}
        writer = (
            self.transform(stream_df)
            .writeStream.outputMode(self.output_mode)
            .option("checkpointLocation", f"{self.folder}/{STREAM_CHECKPOINT}")
            .trigger(**trigger)
            .foreachBatch(self._write_with_scratch)
        )
        # A query copies the session config on start, so the settings can be restored afterwards.
        with _start_lock, temporary_settings(self.spark, self._state_store_settings()):
            return writer.start()

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input, stop the query and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _state_store_settings(self) -> dict[str, str]:
        return {
            key: self.spark.conf.get(key, default)
            for key, default in _STATE_STORE_CONF.items()
        }

    def _write_with_scratch(self, batch_df: DataFrame, batch_id: int) -> None:
        with job_scratch(self.spark):
            self.write_batch(batch_df, batch_id)
