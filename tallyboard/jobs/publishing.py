"""Publish requests in bulk as JSON events with message IDs and timestamps."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.file_names import BULK_SUFFIX
from tallyboard.operators.counting import with_default_type
from tallyboard.sources.filesystem import FileSystem
from tallyboard.sources.screening import quarantine_invalid_rows


def publish(requests: DataFrame, queue_folder: str) -> DataFrame:
    """Enqueue an event for each request with an ``event_id``, and report the rest as invalid.

    Returns the published requests with their ``message_id`` and ``event_ts``. These values are
    persisted first, so a retried task cannot write values that differ from those returned.
    Events are written to new bulk files (``*.jsonl``) to avoid the small files problem.
    Counters read them with ``read_queue(..., bulk=True)``.
    """
    metadata_cols = {
        "message_id": F.uuid(),
        "event_ts": F.unix_timestamp(),
        "reason": F.when(F.col("event_id").isNull(), "no_event_id"),
    }
    events = quarantine_invalid_rows(
        with_default_type(requests).withColumns(metadata_cols), "publish requests"
    )
    timestamp = F.col("event_ts").alias("timestamp")
    messages = events.select("message_id", "event_id", "event_type", timestamp)
    fs = FileSystem(requests.sparkSession, queue_folder)
    with fs.staging(queue_folder) as staging_path:
        messages.write.json(staging_path, compression="none")
        for part_name in fs.names(staging_path, "part-"):
            bulk_name = part_name.removesuffix(".json") + BULK_SUFFIX
            fs.move(f"{staging_path}/{part_name}", f"{queue_folder}/{bulk_name}")
    return events
