"""Ingest a stream of queue files into an event table, quarantining invalid files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.sources.parts import PART, PartTable
from tallyboard.sources.queue import EVENT_TABLE_SCHEMA, event_files, parse_events
from tallyboard.sources.screening import (
    ACCEPTED,
    REJECTED,
    ValidatedTable,
    accepted,
    rejected,
)
from tallyboard.streaming.consumer import Consumer

INGESTED_SCHEMA = f"{EVENT_TABLE_SCHEMA}, file_text string"
INGEST_COUNTS_SCHEMA = f"{ACCEPTED} bigint, {REJECTED} bigint"


class QueueIngest(Consumer):
    """Parses each event file once and appends it to either the events or the quarantine.

    Both are partitions of one table, so a micro-batch commits to them atomically.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.files = ValidatedTable(spark, f"{folder}/files", INGESTED_SCHEMA)
        self.tallies = PartTable(spark, f"{folder}/tallies", INGEST_COUNTS_SCHEMA)

    def events(self) -> DataFrame:
        """Return the accepted events with their source file paths."""
        return accepted(self.files.read_all()).drop("file_text")

    def quarantine(self) -> DataFrame:
        """Return the quarantined files with their rejection reason and raw text."""
        return rejected(self.files.read_all()).select(
            "file_path", "reason", "file_text"
        )

    def progress(self) -> DataFrame:
        """Return accepted and rejected file counts per micro-batch (the ``increment`` column)."""
        return self.tallies.read_numbered().withColumnRenamed(PART, "increment")

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        parsed_df = parse_events(
            event_files(stream_df).select("file_path", "file_text")
        )
        rejected_text = F.when(F.col("event_id").isNull(), F.col("file_text"))
        return parsed_df.withColumn("file_text", rejected_text)

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        if not self.files.has(batch_id):
            self.files.take_in(batch_df, "queue files", batch_id)
        count_cols = [
            F.count_if(F.col("outcome") == outcome).alias(outcome)
            for outcome in (ACCEPTED, REJECTED)
        ]
        self.tallies.commit(batch_id, self.files.read(batch_id).agg(*count_cols))
