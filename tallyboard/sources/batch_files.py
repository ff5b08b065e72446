"""Parse JSON batch outputs, given as one row per file with ``file_name`` and ``file_text``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyboard.functions.file_names import is_batch_file, parse_run_timestamp
from tallyboard.functions.strict_json import (
    as_id,
    as_integer,
    evaluate_once,
    get_json_value,
    parse_json_document,
)
from tallyboard.sources.screening import quarantine_invalid_rows

# A batch file is an array of entries. Variant fields keep one bad entry from failing the others.
BATCH_SCHEMA = "array<struct<event_id:variant, count:variant>>"
FILE_REJECT_REASONS = ("bad_json", "not_array")
ENTRY_REJECT_REASONS = ("bad_event_id", "bad_count")


def parse_entries(files: DataFrame) -> DataFrame:
    """Parse ``batch_*.json`` files into entries: file_name, run_ts, position, event_id and cnt.

    A file without entries yields one row with ``reason`` set to ``bad_json``, ``not_array`` or
    ``no_entries``. For a rejected entry, it is ``bad_event_id`` or ``bad_count``.
    """
    batch_files = files.filter(is_batch_file(F.col("file_name")))
    parsed_files = parse_json_document(
        batch_files, ["event_id", "count"], with_elements=True
    ).select(
        "file_name",
        parse_run_timestamp(F.col("file_name")).alias("run_ts"),
        "first_element",
        F.col("document").isNull().alias("is_bad_json"),
        get_json_value(schema=BATCH_SCHEMA).alias("entries"),
    )
    file_reject_reason = (
        F.when(F.col("is_bad_json"), "bad_json")
        .when(F.col("entries").isNull(), "not_array")
        .when(F.size("entries") == 0, "no_entries")
    )
    raw_entries = parsed_files.withColumn("reason", file_reject_reason).select(
        "*", F.posexplode_outer("entries")
    )
    entry = F.struct(
        as_id(F.col("col.event_id")).alias("event_id"),
        as_integer(F.col("col.count")).alias("cnt"),
    )
    position = (F.zeroifnull("first_element") + F.col("pos")).alias("position")
    typed_entries = raw_entries.withColumn("entry", evaluate_once(entry)).select(
        "file_name", "run_ts", position, "entry.*", "reason"
    )
    reject_reason = F.coalesce(
        "reason",
        F.when(F.col("event_id").isNull(), "bad_event_id"),
        F.when(F.col("cnt").isNull(), "bad_count"),
    )
    return typed_entries.withColumn("reason", reject_reason)


def filter_timestamped_files(files: DataFrame) -> DataFrame:
    """Return the files whose name contains a valid run timestamp."""
    return files.filter(parse_run_timestamp(F.col("file_name")).isNotNull())


def stored_totals(files: DataFrame, per: Sequence[Column] = ()) -> DataFrame:
    """Return each event ID's total, overall or per group, and report rejected files and entries.

    Valid entries are aggregated before anything is written; only rejects keep their file name.
    """
    rejected_file_name = F.when(F.col("reason").isNotNull(), F.col("file_name")).alias(
        "file_name"
    )
    grouped = parse_entries(files).groupBy(
        *per, "event_id", rejected_file_name, "reason"
    )
    totals = quarantine_invalid_rows(
        grouped.agg(F.sum("cnt").alias("cnt")), "batch files and entries"
    )
    return totals.drop("file_name")
