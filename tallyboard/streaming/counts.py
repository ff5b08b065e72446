"""Exact counts over an event stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyboard.operators.counting import COUNT_SCHEMA, sum_counts, count_items
from tallyboard.sources.parts import PartTable
from tallyboard.streaming.consumer import Consumer, commit_stateful


class StreamCounter(Consumer):
    """Writes each micro-batch's counts as a separate part and needs no other state."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.outputs = PartTable(spark, f"{folder}/outputs", COUNT_SCHEMA)

    def totals(self) -> DataFrame:
        """Return the total ``cnt`` per id across all micro-batches."""
        return sum_counts(self.outputs.read_all())

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select("event_id")

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.outputs.commit(batch_id, count_items(batch_df))


class MessageCounter(StreamCounter):
    """Counts deduplicated messages, however often or late they are redelivered.

    Rows are deduplicated on ``message_id`` and ``event_id``. Each row with a null ``message_id``
    counts as a distinct message. The state store retains all messages indefinitely.
    """

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        events_df = stream_df.filter(F.col("event_id").isNotNull())
        has_null_message_id = F.col("message_id").isNull()
        # Partial aggregation collapses duplicates before the shuffle, whereas dropDuplicates would
        # send them all to one task. current_timestamp is fixed for a micro-batch and its replay,
        # so a message is new as long as it has only one distinct seen_at value.
        messages_df = events_df.filter(~has_null_message_id).withColumn(
            "seen_at", F.current_timestamp()
        )
        is_new = (F.min("seen_at") == F.max("seen_at")).alias("is_new")
        new_messages_df = (
            messages_df.groupBy("message_id", "event_id").agg(is_new).filter("is_new")
        )
        return new_messages_df.select("event_id").union(
            events_df.filter(has_null_message_id).select("event_id")
        )

    def _absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        commit_stateful(self.outputs, batch_id, count_items(batch_df))
