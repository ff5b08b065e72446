"""Queries over the event queue and the batch and sketch consumer ledgers."""

from pyspark.sql import DataFrame, SparkSession

from tallyboard.jobs.loading import quarantine
from tallyboard.jobs.monitoring import (
    get_backlog,
    compute_next_run_metrics,
    trace_logged_files,
)
from tallyboard.jobs.publishing import publish
from tallyboard.operators.counting import distinct_ids
from tallyboard.plans.inputs import CONSUMERS, events_consumed_by, read_ledgers
from tallyboard.session import unique_work_dir
from tallyboard.sources.queue import valid_events
from tallyboard.sources.tables import read_table


def publish_events(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Add metadata to pending requests, publish them to a queue directory and return the events."""
    requests_df = read_table(spark, folder, "publish_requests")
    events_df = publish(requests_df, output or unique_work_dir(spark, "queue"))
    return events_df.select(
        "request_id", "message_id", "event_id", "event_type", "event_ts"
    )


def scan_queue_events(spark: SparkSession, folder: str) -> DataFrame:
    """Parse valid queue files into typed events, each with its source file path."""
    return valid_events(read_table(spark, folder, "queue_files")).drop("modified_at")


def quarantine_rejects(
    spark: SparkSession, folder: str, output: str | None = None
) -> DataFrame:
    """Quarantine invalid queue files with their raw text and rejection reason."""
    queue_df = read_table(spark, folder, "queue_files")
    return quarantine(queue_df, output or unique_work_dir(spark, "quarantine"))


def ingest_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Report how many files each consumer's next run would ignore, skip, count and reject."""
    return compute_next_run_metrics(
        read_table(spark, folder, "queue_files"), read_ledgers(spark, folder)
    )


def pending_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return each consumer's backlog: the event files not yet recorded in its ledger."""
    return get_backlog(
        read_table(spark, folder, "queue_files"), read_ledgers(spark, folder)
    )


def ledger_union(spark: SparkSession, folder: str) -> DataFrame:
    """List each consumed file, its consumers and whether it still exists."""
    return trace_logged_files(
        read_table(spark, folder, "queue_files"), read_ledgers(spark, folder)
    )


def candidate_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Return approximate top-K candidates: distinct IDs from consumed files still in the queue."""
    return distinct_ids(events_consumed_by(spark, folder, *CONSUMERS))
