"""Parse queue events, given as one row per JSON document with ``file_path`` and ``file_text``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.file_names import is_event_file, archive_relative_path
from tallyboard.functions.strict_json import (
    as_id,
    as_integer,
    as_text,
    is_missing_or_null,
    evaluate_once,
    get_json_value,
    parse_json_document,
)

# Maps each event column to its JSON key and type converter. A type mismatch affects only that
# column, and columns that a job does not use are never extracted.
EVENT_SCHEMA = {
    "message_id": ("message_id", as_text),
    "event_id": ("event_id", as_id),
    "event_type": ("event_type", as_text),
    "event_ts": ("timestamp", as_integer),
}
EVENT_TABLE_SCHEMA = "file_path string, message_id string, event_id string, event_type string, event_ts bigint"


def event_files(queue: DataFrame) -> DataFrame:
    """Return the files the counters consume, excluding subdirectories and other extensions."""
    return queue.filter(is_event_file(F.col("file_path")))


def retained_files(queue: DataFrame) -> DataFrame:
    """Return the event files in the queue and its archive, with the archive prefix removed.

    If a file name exists in both, only the queue copy is kept.
    """
    queued = event_files(queue)
    archived = event_files(
        queue.withColumn("file_path", archive_relative_path(F.col("file_path")))
    )
    return queued.unionByName(
        archived.join(queued.select("file_path"), "file_path", "left_anti")
    )


def parse_events(files: DataFrame) -> DataFrame:
    """Add the typed event columns and a reject ``reason`` for files that cannot be counted.

    Reasons are checked in order: ``bad_json``, ``not_object``, ``no_event_id`` and
    ``bad_event_id`` (neither a string nor an integer). Only ``event_id`` is required.
    """
    columns = {
        name: convert(get_json_value(key))
        for name, (key, convert) in EVENT_SCHEMA.items()
    }
    documents = parse_json_document(files, [key for key, _ in EVENT_SCHEMA.values()])
    events = documents.withColumns(
        columns | {"event_id": evaluate_once(columns["event_id"])}
    )
    reject_reason = (
        F.when(F.col("event_id").isNotNull(), F.lit(None))
        .when(F.col("document").isNull(), "bad_json")
        .when(get_json_value(schema="struct<>").isNull(), "not_object")
        .when(is_missing_or_null(get_json_value("event_id")), "no_event_id")
        .otherwise("bad_event_id")
    )
    return events.withColumn("reason", reject_reason).drop("document", "first_element")


def valid_events(queue: DataFrame) -> DataFrame:
    """Return the valid events with all their file columns except ``file_text``."""
    parsed_events = parse_events(event_files(queue))
    return parsed_events.filter(F.col("event_id").isNotNull()).drop(
        "file_text", "reason"
    )
