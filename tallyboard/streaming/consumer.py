"""Shared stream consumer logic: per-consumer checkpoints and outputs numbered by micro-batch.

On restart, Spark replays the unfinished micro-batch with the same rows and batch id. Each output
is a write-once part numbered by that id, so replays are idempotent.
"""

from abc import ABC, abstractmethod
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyboard.sources.filesystem import FileSystem
from tallyboard.sources.parts import PartTable

_STREAMING = "org.apache.spark.sql.execution.streaming"
# State grows with the number of ids or messages, so keep it on disk rather than on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": f"{_STREAMING}.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# On a mounted disk, Spark's default checkpoint file manager spawns several processes per file.
MOUNTED_DISK_SETTINGS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        f"{_STREAMING}.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


class Consumer(ABC):
    """A streaming job that stores its checkpoint and outputs together in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def catch_up(self, stream_df: DataFrame) -> None:
        """Process all available data, then stop. Nothing is written if there is no new data."""
        self.start(stream_df, availableNow=True).awaitTermination()

    def start(self, stream_df: DataFrame, **trigger: str | bool) -> StreamingQuery:
        """Start or resume the query, with a trigger such as ``processingTime="1 minute"``."""
        checkpoint_path = f"{self.folder}/checkpoint"
        fs = FileSystem(self.spark, self.folder)
        if fs.names(self.folder) and not fs.exists(checkpoint_path):
            # Batch ids would restart at 0, so new micro-batches would be skipped as already written.
            raise FileExistsError(
                f"{self.folder} holds outputs but not their checkpoint."
            )
        writer = self._prepare(stream_df).writeStream.foreachBatch(self._absorb)
        if trigger:
            writer = writer.trigger(**trigger)
        settings = STATE_SETTINGS | (
            MOUNTED_DISK_SETTINGS if fs.is_mounted_disk() else {}
        )
        with _with_default_settings(stream_df.sparkSession, settings):
            return writer.start(outputMode="update", checkpointLocation=checkpoint_path)

    @abstractmethod
    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply streaming transformations. Column pruning and filter pushdown only work here."""

    @abstractmethod
    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the outputs for one micro-batch of the prepared stream."""


def commit_stateful(table: PartTable, batch_id: int, df: DataFrame) -> None:
    """Commit the output of a streaming aggregation.

    Spark updates state only as rows are consumed, so a replay must still evaluate them.
    """
    if table.has(batch_id):
        df.write.save(format="noop", mode="append")
    else:
        table.commit(batch_id, df)


@contextmanager
def _with_default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``defaults`` for config keys that the session has not set."""
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
